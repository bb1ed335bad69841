"""Batch jobs and reports over the landed feeds, each a function of ``(spark, data_dir)``."""
