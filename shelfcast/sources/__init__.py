"""Data I/O: explicit schemas, text file formats and tables with atomic overwrites."""
