"""Named queries. Each takes a SparkSession and a warehouse location and returns a DataFrame.

Queries expressible in plain SQL are followed by a ``<NAME>_SQL`` constant: an unoptimized
DuckDB reference query that the tests compare the Spark result against.
"""
