"""Readers for the shop's tables, CSV exports and JSON catalogs. Source values are left unchanged."""
