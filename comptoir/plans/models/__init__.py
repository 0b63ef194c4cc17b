"""Predictive models trained on warehouse data. To avoid leakage, each uses only data predating the rows it scores."""
