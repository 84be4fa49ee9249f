"""File sources and sinks: Parquet, CSV and JSON lines.

Text formats lose information unless timestamps keep microseconds and nulls
stay distinguishable from empty strings, so both directions share one set of
options.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Timestamp text with microseconds, so that a CSV or JSON round trip keeps
# every timestamp exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

_TEXT_OPTIONS = {
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}

# CSV: header line, comma, double-quote quoting, null as an empty unquoted
# field and the empty string as two quotes; quoted fields may hold new lines.
_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "allowNonNumericNumbers": "true",
    "mode": "FAILFAST",
}

_FORMATS = ("parquet", "csv", "json")

# Spark reads an empty quoted CSV field and an empty unquoted one alike as
# null.  Reading quoted empties as this marker first keeps them apart; the
# marker is then turned back into the empty string.
_EMPTY_MARK = "\u0001"


def _options(fmt: str, reading: bool) -> dict:
    if fmt == "parquet":
        return {}
    opts = dict(_TEXT_OPTIONS)
    if fmt == "csv":
        opts.update(_CSV_OPTIONS)
        if reading:
            opts["emptyValue"] = _EMPTY_MARK
    else:
        opts.update(_JSON_OPTIONS)
    if not reading:
        opts.pop("mode", None)
        opts.pop("multiLine", None)
    return opts


def read_table(spark: SparkSession, path: str | Sequence[str], fmt: str = "parquet",
               schema: StructType | str | None = None, **opts) -> DataFrame:
    """Scan Parquet, CSV or JSON-lines files.

    Parquet carries its own schema.  For CSV and JSON a declared ``schema``
    is used as given; types are inferred only when none is passed.  A CSV
    file may have line breaks inside fields and is read by one task; pass
    ``multiLine=False`` for files without them, which are then split.
    """
    if fmt not in _FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {_FORMATS}")
    reader = spark.read.format(fmt).options(**_options(fmt, reading=True)).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt == "csv":
        reader = reader.option("inferSchema", "true")
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.load(paths[0] if len(paths) == 1 else paths)
    if fmt == "csv":
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        df = df.withColumns({c: F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c))
                             for c in text})
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), mode: str = "errorifexists", **opts) -> None:
    """Export a table; by default the write fails when ``path`` already exists.

    Executors write the files; no rows pass through the Python driver.  A
    partitioned write first gathers the rows of each output folder, so that
    not every task writes a small file into every folder; adaptive execution
    deals a large folder's rows to several tasks, by
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    if fmt not in _FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {_FORMATS}")
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.format(fmt).mode(mode).options(**_options(fmt, reading=False)).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
