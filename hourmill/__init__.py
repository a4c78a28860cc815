"""Incremental ELT on PySpark: land JSON responses, merge them by key and maintain daily marts."""
