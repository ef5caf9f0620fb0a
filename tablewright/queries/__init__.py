"""Predefined jobs over the source tables. Each takes ``(spark, data_dir)`` and returns its main table.

Jobs with additional outputs, such as fitted models or extra report tables, also take an ``output_dir``
and write them there. If it is omitted, they write to scratch space and log the path.
Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, used by the tests.
"""
