"""Data sources and sinks: file systems, databases, topics and the archive."""
