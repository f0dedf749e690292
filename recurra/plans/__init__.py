"""Named queries. Each takes a SparkSession and a directory of raw exports, and returns a DataFrame.

Queries only select the input tables and parameters; the logic is implemented and documented in `operators` and
`models`. The `sql/` directory contains plain SQL equivalents of most queries.
"""
