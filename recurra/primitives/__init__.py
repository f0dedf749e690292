"""Skew-resistant relational primitives that stay parallel when a single key holds a large share of the rows."""
