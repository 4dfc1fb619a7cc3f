"""Relational building blocks: deduplication, lookups, load strategies and checks."""
