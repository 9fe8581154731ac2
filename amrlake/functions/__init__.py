"""Column expressions: field parsing, lenient numbers, escape repair and blank-aware arithmetic."""
