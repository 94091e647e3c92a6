"""Spark jobs, organized into one module per domain.

Each job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that write output also take
``out_dir``: rerunning with the same directory updates or resumes the existing output, and omitting it
creates a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries,
which the tests use as reference implementations.
"""
