"""Batch jobs and reports over the loan tables.

Each job is a function ``(spark, root, ...)`` that reads the tables under
``root`` and returns its result as a DataFrame; jobs that publish a table also
take the folder to publish to.
"""
