"""Whole queries over a folder of input tables, and the runnable jobs.

Every query function takes ``(spark, data_dir)`` and returns a lazy DataFrame. Where a
query can be stated in SQL over the input tables, the module holds that statement as a
constant beside the function, for checking the Spark plan against an independent engine.
"""
