"""Batch jobs.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write
output also take an output directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain independent DuckDB SQL reference
implementations that the tests compare the jobs against.
"""
