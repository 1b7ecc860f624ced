"""Named queries, each a function that takes a SparkSession and a directory of input tables.

A query that wraps a job runs the actual job on the stored tables, in a new workspace under
`spark.checkpoint.dir`, and returns the job's output. Where a result can be expressed in plain SQL,
an adjacent `*_SQL` constant holds the DuckDB equivalent, and tests check that the two match.
"""
