"""Column expressions for hash keys, lenient parsing, path identifiers and JSON fields."""
