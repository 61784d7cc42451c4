"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and a job ``(spark, tables_dir)`` that
applies it to a whole table. Nothing else in the library imports this package.
"""
