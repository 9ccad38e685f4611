"""Job entry points. Each takes a Spark session and a data directory, and returns its result.

Jobs that write data also take an ``output``. Rerunning with the same output resumes the job; if it
is omitted, the job starts in a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with DuckDB reference queries used by the tests.
"""
