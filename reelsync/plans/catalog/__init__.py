"""Jobs that copy the catalog tables, merge edits into them, and flatten them for downstream consumers."""
