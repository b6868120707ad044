"""Data I/O: schemas, files, catalog tables, databases and scratch storage."""
