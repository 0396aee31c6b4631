"""Predefined queries. Each takes a SparkSession and a folder of raw tables and returns a DataFrame.

Queries use the default settings and write any outputs to a new folder under
``spark.checkpoint.dir``. To customize settings and paths, call the jobs in ``shelfshare.plans``.
"""
