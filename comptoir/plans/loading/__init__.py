"""Warehouse loading and maintenance: full loads, incremental loads, repairs and copies."""
