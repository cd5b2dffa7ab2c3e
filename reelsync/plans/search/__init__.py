"""Batch search queries and the browse pages that the indexes are designed to serve."""
