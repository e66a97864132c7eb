"""Lazy DataFrame-to-DataFrame transformations. They read no files and trigger no Spark jobs."""
