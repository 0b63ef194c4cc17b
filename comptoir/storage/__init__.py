"""Storage layer: scratch tables, the published warehouse, the SQL catalog and databases."""
