"""Data sources and sinks: table definitions, files, the lake and SQL databases."""
