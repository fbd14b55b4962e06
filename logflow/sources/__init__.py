"""Table schemas, table readers and topic sources."""
