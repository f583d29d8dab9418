"""I/O for input files, SQL databases, output tables and scratch storage."""
