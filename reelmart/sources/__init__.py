"""I/O for directories, CSV files, databases and the name service."""
