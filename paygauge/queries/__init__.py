"""All jobs and reports with default settings, exposed as functions of ``(spark, data_dir)``.

Queries write any output to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules provide independent DuckDB SQL reference implementations for the tests to compare against.
"""
