"""Data quality audits for the catalog, the stored indexes, and changes that a cursor can miss."""
