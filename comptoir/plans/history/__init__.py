"""Slowly changing dimensions (SCD) for products and customers, so past sales keep their original categories."""
