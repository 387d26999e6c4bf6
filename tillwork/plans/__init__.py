"""Jobs that change stored tables: load, transform, export, repair and restate."""
