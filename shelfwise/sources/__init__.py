"""I/O for input tables, partitioned datasets, catalog tables and delimited text."""
