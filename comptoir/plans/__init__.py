"""The shop's data pipelines, organized by domain.

In each package, the modules define DataFrame transformations, `jobs.py` applies them to the tables
in a data directory, and the `.sql` files provide reference queries for the tests.
"""
