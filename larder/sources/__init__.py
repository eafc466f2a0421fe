"""Data sources and sinks: the data lake, source files and relational databases."""
