"""End-to-end jobs that run on a directory of exported data.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist tables write to a
new directory under ``spark.checkpoint.dir``, never to ``data_dir``. Each job module has a
companion ``*_sql`` module with reference queries for the tests.
"""
