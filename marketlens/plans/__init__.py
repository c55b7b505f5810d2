"""End-to-end jobs over the landed tables.

Each job is a function ``(spark, tables_dir, ...) -> DataFrame``: it reads the
tables it needs from ``tables_dir`` and returns the lazy result.  Writers that
land a job's output live beside it as ``write_*`` functions.
"""
