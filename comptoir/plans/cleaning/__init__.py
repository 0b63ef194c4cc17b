"""Cleaning rules for orders, customers and products, and audit reports on their effects."""
