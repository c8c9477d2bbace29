"""Files, tables and databases that jobs read from and write to."""
