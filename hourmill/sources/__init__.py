"""Data sources and sinks: file systems, versioned tables, databases and web services."""
