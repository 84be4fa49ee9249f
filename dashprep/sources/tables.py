"""A folder of named Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dashprep.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


class TableSet:
    """Lazy access to the tables below ``base_dir``.

    ``tables.trips`` scans ``<base_dir>/trips.parquet``.  Bike-share tables
    are read with their declared schema; others with the file's own.
    Nothing is read until an action runs, and Catalyst prunes the columns
    and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = schemas.BY_NAME.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
