"""Migration of the legacy customer database to a new store."""
