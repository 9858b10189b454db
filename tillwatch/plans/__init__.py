"""Built-in jobs. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Jobs that write output also take `lake_dir`, which defaults to shared temporary storage that
lasts for the lifetime of the application. Each `*_sql` module holds the DuckDB reference queries
that the tests use to validate the corresponding jobs.
"""
