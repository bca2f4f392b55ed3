"""Job definitions. Each job reads its inputs from a source directory, applies operators and returns the result.

Jobs are called as ``job(spark, source)``. Jobs that write files also accept an ``output`` directory and write to named
subdirectories of it; by default they create a new directory under ``spark.checkpoint.dir``. All other parameters are
keyword arguments with defaults.

Each job module has a ``*_sql`` counterpart with DuckDB reference queries for the jobs that have exact results.
"""
