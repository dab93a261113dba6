"""Predefined jobs that read Parquet input tables from a data directory.

Every job is a function ``job(spark, data_dir)`` that returns a DataFrame. Jobs that write output also
take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a job can be expressed in SQL, the adjacent ``JOB_NAME_SQL`` constant holds a DuckDB reference
query, written for clarity rather than scale. The tests verify that both return the same result.
"""
