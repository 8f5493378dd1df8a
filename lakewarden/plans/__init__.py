"""Built-in queries. Each takes a SparkSession and a directory of input tables.

Queries that persist data write to a new directory in the shared scratch space and read the result
back. The input directory is never modified. To work with permanent tables, use the underlying
classes in ``lakewarden.jobs`` and ``lakewarden.streaming``.

Each query that can be expressed in SQL has an adjacent DuckDB statement that the tests use to
compute its expected result.
"""
