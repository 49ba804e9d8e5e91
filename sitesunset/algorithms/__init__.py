"""General-purpose distributed algorithms with no site-specific logic.

All are skew-tolerant: they assume one key may account for a third of all rows, and never collect
all of a key's rows in a single task.
"""
