"""Batch jobs. Each takes a Spark session and a source, and returns its main result as a DataFrame.

The source is a directory of Parquet tables or a :class:`shelfcast.Tables`. Jobs that write results
also take an ``output`` directory; if it is omitted, a new one is created under
``spark.checkpoint.dir``. The ``*_sql`` modules contain reference implementations in plain DuckDB
SQL, which the tests compare the jobs against.
"""
