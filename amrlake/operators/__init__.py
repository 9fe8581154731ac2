"""Scalable building blocks: blocked forward fill, dense surrogate keys, size-checked lookups."""
