"""Data I/O: declared schemas, published tables, CSV files and JDBC."""
