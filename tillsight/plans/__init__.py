"""Whole jobs over a folder of input tables.

Each public job takes ``(spark, tables_dir)`` plus keyword parameters with
business defaults, reads only the tables it needs, and returns a DataFrame.
Jobs that own an output table also write it under a run folder on shared
storage (see :func:`tillsight.sources.sinks.work_dir`).
"""
