"""The jobs: one function per published table or report.

Each job module has pure functions over DataFrames and, for every report,
a function of ``(spark, data_dir)`` that reads the source tables from
``data_dir`` and returns the report as a DataFrame.  SQL files beside a
module state the same reports for DuckDB; the tests compare both.
"""
