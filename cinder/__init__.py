"""cinder: batch and streaming analytics over rating logs, graphs, text and small business tables.

Every job is a plain function over Spark DataFrames. Readers in ``cinder.sources`` turn the raw tables into typed
frames, ``cinder.operators`` holds the transformations, ``cinder.plans`` wires readers, operators and writers into
named jobs of ``(spark, tables_dir)``, and ``cinder.streaming`` keeps the same results current over arriving data.
"""

__all__ = ["session"]
