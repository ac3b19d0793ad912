"""Data sources and sinks: datasets, topic folders, streams, databases and stored tables."""
