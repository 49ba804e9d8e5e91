"""Entry points that run each job or report as `query(spark, export_folder)` and return its result.

Queries run against an export, using its ID lists and the settings in `trial`. Jobs perform real
writes, but to a new directory under `spark.checkpoint.dir`, so they preview a run without modifying
the source data. Each module has a companion `<module>_sql.py` with the equivalent DuckDB SQL, which
the tests use as a reference.
"""
