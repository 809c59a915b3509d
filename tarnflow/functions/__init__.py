"""Column-level functions: payload text, JSON decode and encode of records."""
