"""Exact distributed primitives for operations that Spark would otherwise run in one task per key.

Each handles data skew, where a single key or duplicated row makes up a large share of the input.
"""
