"""Readers and writers: catalog tables, stored indexes, cursors, bulk files and the search server."""
