"""I/O for input tables, text archives and restartable output folders."""
