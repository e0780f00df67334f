"""Output storage: published tables, incrementally updated tables and scratch space."""
