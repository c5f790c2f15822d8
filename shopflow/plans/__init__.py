"""Jobs: each reads the tables below a folder and returns one DataFrame.

Every job is a function of `(spark, path, **parameters)`. Module constants
ending in `_SQL` state in plain SQL what the job of the same name returns;
the tests run them in DuckDB over the same Parquet files and compare.
"""
