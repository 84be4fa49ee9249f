"""File round trips keep every value, and writes never overwrite by default."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import datetime

import pytest

from dashprep.sources import schemas
from dashprep.sources.files import read_table, write_table


def _rows(spark):
    # Made-up trip records for the test: empty text versus null, quotes,
    # commas, new lines, accents, NaN and microsecond timestamps.
    base = datetime(2025, 1, 2, 3, 4, 5, 123456)
    rows = [
        (1, None, 7, 1, None, base, None, base, float("nan"), "", " classic", '{"a": "x, y"}'),
        (2, 5, 8, None, 2, base, base, base, -1.5, None, "Electric", 'say "hi"\nnext line'),
        (3, 6, 9, 1, 3, base, base, base, 1e9, "2,35 €", "çargo", None),
        (3, 6, 9, 1, 3, base, base, base, 1e9, "2,35 €", "çargo", None),
    ]
    return spark.createDataFrame(rows, schemas.TRIPS)


def _key(r):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_round_trip_keeps_rows(spark, fmt):
    df = _rows(spark)
    path = os.path.join(tempfile.mkdtemp(prefix="dashprep-rt-"), "out")
    write_table(df, path, fmt)
    back = read_table(spark, path, fmt, schema=schemas.TRIPS)
    assert sorted(map(_key, back.collect()), key=repr) == sorted(map(_key, df.collect()), key=repr)
    with pytest.raises(Exception):
        write_table(df, path, fmt)


def test_partitioned_write_reads_back_partition_column(spark):
    df = _rows(spark).selectExpr("trip_id", "to_date(started_at) AS day")
    path = os.path.join(tempfile.mkdtemp(prefix="dashprep-rt-"), "out")
    write_table(df, path, "csv", partition_by=["day"])
    back = read_table(spark, path, "csv", schema="trip_id bigint, day date")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
