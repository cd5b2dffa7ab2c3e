"""Incremental sync from the catalog to the indexes, by polling a change feed for each entity."""
