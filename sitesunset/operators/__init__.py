"""Transformations used by the jobs, as functions from tables to a result or to `Changes`.

`tables` is any mapping from table name to DataFrame, and `ids` a DataFrame with a `site_id` column.
Operators never modify a table; the jobs in `sitesunset.plans` perform all writes.
"""
