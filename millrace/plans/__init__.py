"""Entry points for running each job and report against a directory of exported tables.

A plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write data run their jobs to
completion in a temporary data lake under ``spark.checkpoint.dir`` and never modify the input. Most
plans have an equivalent DuckDB SQL query alongside them; the tests compare the two results.
"""
