"""Data sources and sinks: the five input tables, stored tables, views and exports."""
