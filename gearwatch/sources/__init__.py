"""Input tables: declared schemas, readers, generators and parsers."""
