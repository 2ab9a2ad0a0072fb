"""Predefined queries over an input directory. Each is a function ``(spark, data_dir) -> DataFrame``.

Queries that write output also accept an ``output_dir``, which defaults to a new directory in the
cluster's shared scratch space.
"""
