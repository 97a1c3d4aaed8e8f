"""Named queries. Each takes a session and a directory of Parquet tables and returns a DataFrame.

Queries only pass tables to functions from the other packages and select the output columns. Most
have an equivalent DuckDB query in the `sql` directory, and the tests compare the two results.
"""
