"""General-purpose DataFrame operators with no clinical logic.

Each operator handles data skew, where a single key may hold a large fraction of all rows.
"""
