"""Table readers with declared schemas, files, versioned tables and the model table."""
