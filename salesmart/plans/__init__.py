"""Batch jobs.

Each job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that also write
tables or models take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Amounts are computed as exact decimals and returned as doubles.

Each `<name>_sql` module holds DuckDB reference queries for the jobs in `<name>`. The queries favor
readability over scalability, and the tests compare job output against them.
"""
