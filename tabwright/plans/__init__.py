"""The risk, wine and retail workflows.

Jobs take DataFrames or paths and an output folder. Queries take ``(spark, data_dir)``, where
``data_dir`` contains one ``<table>.parquet`` per table, and return a DataFrame. Where a query
can be expressed in SQL, the adjacent ``*_sql`` module provides a DuckDB reference query, and
the tests compare their results.
"""
