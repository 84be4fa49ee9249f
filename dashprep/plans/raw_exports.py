"""Trip exports delivered as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dashprep.sources import schemas
from dashprep.sources.files import read_table


def read_trip_exports_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV trip exports (header, comma, double quotes, microsecond
    timestamps, empty unquoted field = null, "" = empty text) read with the
    declared trip schema; types are never inferred."""
    return read_table(spark, path, "csv", schema=schemas.TRIPS)
