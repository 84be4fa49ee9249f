"""Load-and-clean operators: derived columns, filters, casts, missing values,
de-duplication, text cleaning, calendar parts, binning and flattening."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, DoubleType, FloatType, StructField, StructType

from dashprep.functions.text import clean_label
from dashprep.functions.timecols import wall_clock
from dashprep.operators.combine import lookup_join
from dashprep.session import written


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_columns(df: DataFrame, exprs: Mapping[str, Column] | None = None,
                   rename: Mapping[str, str] | None = None,
                   keep: Sequence[str] | None = None) -> DataFrame:
    """Add computed columns, then rename, then keep (and order) columns."""
    if exprs:
        df = df.withColumns(dict(exprs))
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    if keep is not None:
        df = df.select(*keep)
    return df


def filter_rows(df: DataFrame, isin: Mapping[str, Iterable] | None = None,
                between: Mapping[str, tuple] | None = None,
                contains: Mapping[str, str] | None = None) -> DataFrame:
    """Keep rows passing every test (logical AND).

    ``isin``: column value in a set (an empty set matches nothing);
    ``between``: inclusive range; ``contains``: literal, case-sensitive
    substring.  A null in a tested column fails that test.
    """
    # A filter drops rows whose condition is null, so a null value fails its
    # test; the plain comparisons stay eligible for Parquet pushdown.
    tests = []
    for name, values in (isin or {}).items():
        values = list(values)
        tests.append(_col(name).isin(values) if values else F.lit(False))
    for name, (lo, hi) in (between or {}).items():
        tests.append((_col(name) >= wall_clock(lo)) & (_col(name) <= wall_clock(hi)))
    for name, fragment in (contains or {}).items():
        tests.append(_col(name).contains(F.lit(fragment)))
    for test in tests:
        df = df.where(test)
    return df


def coerce_types(df: DataFrame, types: Mapping[str, str | DataType]) -> DataFrame:
    """Cast columns; values that do not parse become null instead of failing."""
    return df.withColumns({name: _col(name).try_cast(t) for name, t in types.items()})


def nan_to_null(c) -> Column:
    """Floating-point NaN as null; other values unchanged."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def is_finite(c) -> Column:
    """True for a present, finite number (not null, NaN or infinite)."""
    col = _col(c)
    return (col.isNotNull() & ~F.isnan(col)
            & (col != F.lit(float("inf"))) & (col != F.lit(float("-inf"))))


def handle_missing(df: DataFrame, cols: Sequence[str], how: str, value=None,
                   by: Sequence[str] = (), flag_suffix: str | None = None) -> DataFrame:
    """Treat null and NaN as missing, then drop rows or fill.

    ``how``: ``"drop"`` drops rows with any missing ``cols``; ``"value"``
    fills with ``value``; ``"group_mean"`` fills with the mean of the present
    values of the same ``by`` group (a null key is its own group; null when
    the group has no value).  With ``flag_suffix`` a boolean column
    ``<col><flag_suffix>`` marks filled values.
    """
    float_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    norm = {c: (nan_to_null(c) if c in float_cols else F.col(c)) for c in cols}
    df = df.withColumns(norm)
    if flag_suffix:
        df = df.withColumns({c + flag_suffix: F.col(c).isNull() for c in cols})
    if how == "drop":
        return df.dropna(how="any", subset=list(cols))
    if how == "value":
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})
    if how == "group_mean":
        # Written first: the planner then sees how small the means are and leaves the rows where they are.
        means = written(df.groupBy(*by).agg(*[F.avg(c).alias(f"__mean_{c}") for c in cols]), "group-means")
        joined = lookup_join(df, means, list(by), how="left")
        filled = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"__mean_{c}")) for c in cols})
        return filled.drop(*[f"__mean_{c}" for c in cols])
    raise ValueError(f"unknown how={how!r}")


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order_by``.

    Planned as ``row_number() = 1``, which Spark turns into a group limit:
    each map task keeps one row per key before the shuffle, so repeated rows
    are dropped early and a frequent key sends one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def clean_text(df: DataFrame, cols: Sequence[str], lower: bool = True,
               suffix: str = "") -> DataFrame:
    """NFC, trim, collapse white space, optionally lower-case; empty as null."""
    return df.withColumns({c + suffix: clean_label(c, lower=lower) for c in cols})


_PARTS = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "day": F.dayofmonth,
    "weekday": F.weekday,  # Monday = 0
    "hour": F.hour,
}


def date_parts(df: DataFrame, col: str,
               parts: Sequence[str] = ("year", "quarter", "month", "day", "weekday", "hour"),
               prefix: str = "") -> DataFrame:
    """Calendar parts of a wall-clock timestamp (weekday: Monday = 0)."""
    return df.withColumns({prefix + p: _PARTS[p](F.col(col)).cast("int") for p in parts})


def bin_values(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str],
               out: str, close_last: bool = True) -> DataFrame:
    """Label each row by the interval ``[edges[i], edges[i+1])`` holding it.

    With ``close_last`` the last interval also holds its upper edge.  Values
    outside all intervals, and nulls, get a null label.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    x = F.col(col)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        last = i == len(labels) - 1
        test = (x >= F.lit(lo)) & ((x <= F.lit(hi)) if (last and close_last) else (x < F.lit(hi)))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return df.withColumn(out, expr.otherwise(F.lit(None).cast("string")))


def _strict_json(text: Column, schema: DataType) -> Column:
    """The value of JSON text, or null if anything but white space surrounds it.

    The parser ignores what follows the first value.  So the text is put into
    an array, before an object with a random name that the text cannot hold:
    if the array has these two entries, the text was one whole value.
    """
    options = {"allowSingleQuotes": "false"}
    if not isinstance(schema, StructType):
        values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), options)
        return F.when(F.size(values) == 1, values[0])
    end = f"end_{uuid.uuid4().hex}"
    entries = F.from_json(F.concat(F.lit("["), text, F.lit(f', {{"{end}": true}}]')),
                          ArrayType(StructType([*schema.fields, StructField(end, BooleanType())])), options)
    value = F.struct(*[entries[0][f.name].alias(f.name) for f in schema.fields])
    return F.when((F.size(entries) == 2) & entries[1][end], value)


def flatten_column(df: DataFrame, col: str, json_schema: StructType | str | None = None,
                   fields: Mapping[str, str] | None = None, explode: bool = False,
                   prefix: str = "") -> DataFrame:
    """Nested values to columns or rows.

    JSON text is parsed with ``json_schema``; text that is not one valid JSON
    value of that type gives nulls, the row stays.  ``fields`` maps output names to dotted paths inside the
    struct.  With ``explode`` an array or map column becomes one row per
    entry with its position; null or empty collections keep one row of nulls.
    """
    c = F.col(col)
    if json_schema is not None:
        schema = DataType.fromDDL(json_schema) if isinstance(json_schema, str) else json_schema
        c = _strict_json(c, schema)
    if explode:
        return df.select("*", F.posexplode_outer(c).alias(f"{prefix}pos", f"{prefix}value"))
    parsed = df.withColumn("__parsed", c)
    names = fields or {f.name: f.name for f in parsed.schema["__parsed"].dataType.fields}
    out = parsed.withColumns({prefix + name: F.col("__parsed." + path) for name, path in names.items()})
    return out.drop("__parsed")
