"""Data sources and sinks: files, topics, input datasets and the data lake."""
