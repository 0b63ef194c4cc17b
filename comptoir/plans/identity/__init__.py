"""Identity resolution: find the accounts that belong to the same person."""
