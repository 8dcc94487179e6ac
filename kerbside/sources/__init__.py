"""Table schemas, file formats, readers and writers."""
