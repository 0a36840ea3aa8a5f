"""Built-in reports and jobs that run on a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
project in the shared scratch folder and report on that output; input tables are never modified.

Where possible, a ``*_SQL`` constant next to the function provides a DuckDB reference query. It is
written for clarity rather than scale, and the tests check that both return the same result.
"""
