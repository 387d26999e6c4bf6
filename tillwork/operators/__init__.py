"""Reusable DataFrame transformations, including skew-safe windows, ranks and joins."""
