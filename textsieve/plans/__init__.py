"""Batch jobs and reports. Each takes a SparkSession and the directory of input tables.

Jobs that write output also accept a :class:`~textsieve.sources.workspace.Workspace`, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
