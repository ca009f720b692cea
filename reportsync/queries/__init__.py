"""All jobs and reports exposed as functions of ``(spark, data_dir)`` that run at a fixed reference time.

The queries serve as usage examples and are exercised by the end-to-end tests. Queries that modify
tables write to a new warehouse in the scratch directory, never to ``data_dir``.
"""
