"""Approximate aggregations using fixed-size sketches, for queries where an exact result needs a full shuffle."""
