"""Column expressions for names, timestamps, JSON values, tokenization and stemming."""
