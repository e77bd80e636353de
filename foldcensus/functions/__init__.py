"""Column expressions for domain-specific file formats and values."""
