"""Column expressions: team codes, name keys, cell parsing and scoring."""
