"""Predefined jobs over a directory of Parquet tables, each called as ``plan(spark, data_dir)``.

A plan that writes takes the lake's ``root`` as a third argument, defaulting to a new directory under
``spark.checkpoint.dir``, and returns the data read back from there. Each plan's ``*_SQL`` constant
defines its expected result in DuckDB SQL, and the tests compare the two.
"""
