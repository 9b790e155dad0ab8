"""Cartwright: Spark data pipelines for an online shop.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write
tables or models also take an ``output_dir``. See ``cartwright.jobs`` for the job registry.
"""
