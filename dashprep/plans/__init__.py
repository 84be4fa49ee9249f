"""Bike-share dashboard jobs.

Each job function takes ``(spark, base_dir)``, reads the tables it needs
from ``<base_dir>/<table>.parquet`` and returns a lazy DataFrame.  The
DataFrame-level functions beside them do the work and can be reused on any
table of the same shape.
"""
