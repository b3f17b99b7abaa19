"""Data I/O: explicit schemas, input tables, text formats, streams and output tables."""
