"""Tables that are replaced as a whole while others read them.

Each write makes a new version in a folder of its own below the table's path.
A version counts from the moment Spark marks it complete, so readers see the
old table or the new one, and a stop in the middle of a write changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/v*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().getName() for f in found or [])


def write_version(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` in one step; ``df`` may read that table."""
    last = _complete_versions(df.sparkSession, path)[-1:]
    number = int(last[0][1:11]) + 1 if last else 0
    df.write.parquet(f"{path}/v{number:010d}-{uuid.uuid4().hex}")


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    return spark.read.parquet(f"{path}/{_complete_versions(spark, path)[-1]}")
