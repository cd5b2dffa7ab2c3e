"""Build search documents from a relational film catalog with Spark, and keep them in sync."""

__version__ = "0.1.0"
