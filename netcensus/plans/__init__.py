"""Predefined jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

The input tables are documented in `inputs`. Jobs that write output take an `output_dir`, which
defaults to a new directory under `spark.checkpoint.dir`. Jobs with an exact result also have a
reference SQL implementation in `sql/`, which the tests compare them against.
"""
