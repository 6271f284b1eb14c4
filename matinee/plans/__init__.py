"""Batch jobs: functions of ``(spark, tables_dir)`` that read the input tables and return a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory in the shared scratch space.
Each ``*_sql`` module defines the expected results of the corresponding jobs in plain SQL.
"""
