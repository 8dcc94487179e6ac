"""Spark jobs: functions that take `(spark, data_dir)`, read the input tables and return a DataFrame.

Jobs that also write files take an `output_dir`, which defaults to a new folder inside the shared
checkpoint folder. Each module has a companion module with the equivalent DuckDB SQL queries.
"""
