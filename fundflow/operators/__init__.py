"""Reusable relational operators: ranking, top-k, size-checked broadcast, statistics."""
