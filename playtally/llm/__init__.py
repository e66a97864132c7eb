"""Operators that prepare text, web pages, chats and embeddings for training language models.

Each operator reads only the columns listed in its docstring, so other columns can have any name. Intermediate tables
are checkpointed to new directories under `spark.checkpoint.dir`, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
