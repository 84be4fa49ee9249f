"""Generic operators on small literal tables, including nulls, NaN,
infinity, ties, values on bin edges and constant columns."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dashprep.operators.charts import (box_stats, category_shares, fixed_histogram, histogram,
                                       scatter_sample, trendline)
from dashprep.operators.clean import (bin_values, deduplicate, filter_rows, flatten_column,
                                      handle_missing)
from dashprep.operators.combine import concat_tables, join_tables, lookup_join
from dashprep.operators.ordered import period_change, resample, running_agg, running_sum, top_n
from dashprep.operators.panels import kpi_summary, sort_page
from dashprep.operators.sketches import approx_distinct, heavy_hitters
from dashprep.operators.summarize import (correlation_matrix, describe_columns, pivot_table,
                                          subtotals, value_counts)

MEASURES = "id bigint, grp string, x double, y double"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def measures(spark):
    rows = [
        (1, "a", 1.0, 2.0), (2, "a", 2.0, 4.0), (3, "a", 3.0, 6.0), (4, "a", 10.0, 20.0),
        (5, "b", 5.0, 1.0), (6, "b", 5.0, 1.0), (7, None, 0.0, None), (8, None, NAN, 3.0),
        (9, "c", None, None), (10, "c", None, None), (11, "a", INF, 1.0), (12, "b", 100.0, 1.0),
    ]
    return spark.createDataFrame(rows, MEASURES)


def test_filter_rows_empty_set_matches_nothing(measures):
    assert filter_rows(measures, isin={"grp": []}).count() == 0
    kept = filter_rows(measures, isin={"grp": ["a", "b"]}, between={"x": (2.0, 5.0)})
    assert sorted(r.id for r in kept.collect()) == [2, 3, 5, 6]


def test_group_mean_fill_keeps_null_group(measures):
    out = handle_missing(measures, ["x"], "group_mean", by=["grp"], flag_suffix="_filled")
    got = {r.id: (r.x, r.x_filled) for r in out.collect()}
    assert got[8] == (0.0, True)          # NaN filled from the null group's mean
    assert got[9] == (None, True)         # group with no value stays null
    assert got[1] == (1.0, False)


def test_deduplicate_is_idempotent_and_order_free(spark):
    rows = [(k, t, f"v{k}{t}") for k in range(20) for t in range(3)] + [(5, 2, "v52")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    once = deduplicate(df, ["k"], [F.col("t").desc()])
    twice = deduplicate(once, ["k"], [F.col("t").desc()])
    shuffled = deduplicate(df.repartition(7), ["k"], [F.col("t").desc()])
    expect = sorted((k, 2, f"v{k}2") for k in range(20))
    assert sorted(map(tuple, once.collect())) == expect
    assert sorted(map(tuple, twice.collect())) == expect
    assert sorted(map(tuple, shuffled.collect())) == expect


def test_bin_values_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 17, 18, 64, 65, 120, 121, None]], "age int")
    out = bin_values(df, "age", [0, 18, 65, 120], ["young", "adult", "senior"], "band")
    assert [r.band for r in out.collect()] == [None, "young", "young", "adult", "adult", "senior",
                                               "senior", None, None]


def test_flatten_json_keeps_broken_rows(spark):
    # Made-up property texts for the test, including malformed JSON.
    df = spark.createDataFrame([(1, '{"a": "x", "n": 3, "d": {"os": "ios"}}'), (2, '{"a": '),
                                (3, None), (4, '[1, 2]'), (5, '{"A": "upper", "n": null}')],
                               "id int, p string")
    out = flatten_column(df, "p", json_schema="a STRING, n INT, d STRUCT<os: STRING>",
                         fields={"a": "a", "n": "n", "os": "d.os"})
    got = {r.id: (r.a, r.n, r.os) for r in out.collect()}
    assert got == {1: ("x", 3, "ios"), 2: (None, None, None), 3: (None, None, None),
                   4: (None, None, None), 5: (None, None, None)}


def test_join_suffixes_and_null_keys(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "k string, v bigint")
    right = spark.createDataFrame([("a", 10), ("c", 30), (None, 40)], "k string, v bigint")
    inner = join_tables(left, right, ["k"], "inner")
    assert sorted(inner.columns) == ["k", "v_left", "v_right"]
    assert sorted((r.v_left, r.v_right) for r in inner.collect()) == [(1, 10), (4, 10)]
    anti = join_tables(left, right, ["k"], "left_anti")
    assert sorted(r.v for r in anti.collect()) == [2, 3]
    looked = lookup_join(left, right.withColumnRenamed("v", "w"), ["k"], "left")
    assert sorted((r.v, r.w) for r in looked.collect()) == [(1, 10), (2, None), (3, 40), (4, 10)]


def test_concat_tables_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([("y", 2.5)], "s string, f double")
    out = concat_tables([a, b])
    assert sorted(out.columns) == ["f", "id", "s"]
    assert sorted(map(lambda r: (r.id, r.s, r.f), out.collect()), key=repr) == \
        sorted([(1, "x", None), (None, "y", 2.5)], key=repr)


def test_value_counts_shares_sum_to_one(measures):
    rows = value_counts(measures, "grp").collect()
    assert {r.grp: r.n for r in rows} == {"a": 5, "b": 3, None: 2, "c": 2}
    assert math.isclose(sum(r.share for r in rows), 1.0)


def test_describe_columns_exact(measures):
    row = {r.column: r for r in describe_columns(measures, ["x"], exact=True).collect()}["x"]
    present = sorted([1.0, 2.0, 3.0, 10.0, 5.0, 5.0, 0.0, 100.0])
    assert (row.n, row.n_missing) == (8, 4)
    assert row.min == 0.0 and row.max == 100.0
    assert row.median == (present[3] + present[4]) / 2


def test_describe_all_missing_gives_nulls(spark):
    df = spark.createDataFrame([(None,), (NAN,)], "x double")
    row = describe_columns(df, ["x"], exact=True).collect()[0]
    assert row.n == 0 and row.n_missing == 2 and row.mean is None and row.median is None


def test_pivot_fills_counts(spark):
    df = spark.createDataFrame([(0, 1), (0, 1), (1, 2)], "h int, d int")
    out = pivot_table(df, ["h"], "d", [1, 2, 3], F.count(F.lit(1)), names=["one", "two", "three"],
                      fill=0)
    assert sorted(map(tuple, out.collect())) == [(0, 2, 0, 0), (1, 0, 1, 0)]


def test_subtotals_level_separates_null_keys(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", "x", 2), (None, "y", 3)], "g string, s string, v int")
    out = subtotals(df, ["g", "s"], [F.sum("v").alias("t")])
    got = sorted(((r.level, r.g, r.s, r.t) for r in out.collect()), key=repr)
    assert (0, "a", None, 1) in got and (1, "a", None, 3) in got
    assert (2, None, None, 6) in got and (1, None, None, 3) in got


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.5, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    got = {(r.col_a, r.col_b): (r.n_pairs, r.r) for r in correlation_matrix(df, ["c", "b", "a"]).collect()}
    assert got[("a", "c")] == (3, None)
    assert got[("a", "b")][0] == 3 and got[("a", "b")][1] > 0.99


def test_histogram_laws(spark, measures):
    finite = measures.where(F.col("x").isNotNull() & ~F.isnan("x") & (F.col("x") != INF))
    rows = histogram(finite, "x", 4).collect()
    assert [r.bin for r in rows] == [0, 1, 2, 3] or sorted(r.bin for r in rows) == [0, 1, 2, 3]
    assert sum(r.n for r in rows) == 8
    last = max(rows, key=lambda r: r.bin)
    assert last.hi == 100.0 and last.n >= 1
    const = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    assert [(r.bin, r.lo, r.hi, r.n) for r in histogram(const, "x", 10).collect()] == [(0, 7.0, 7.0, 2)]
    empty = spark.createDataFrame([], "x double")
    assert histogram(empty, "x", 10).count() == 0


def test_fixed_histogram_upper_edge(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 3.99, 4.0, 120.0, 120.5, -0.1]], "m double")
    rows = {r.bin: r.n for r in fixed_histogram(df, "m", 0.0, 120.0, 4.0).collect()}
    assert len(rows) == 30 and rows[0] == 2 and rows[1] == 1 and rows[29] == 1
    assert sum(rows.values()) == 4


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    r = box_stats(df, "v", ["g"], exact=True).collect()[0]
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert (r.whisker_low, r.whisker_high, r.n_outliers) == (1.0, 8.0, 1)


def test_category_shares_remainder(spark):
    df = spark.createDataFrame([(c, float(v)) for c, v in
                                [("a", 5), ("b", 3), ("c", 2), (None, 2), ("d", 1)]], "c string, v double")
    rows = category_shares(df, "c", F.sum("v"), 2).collect()
    top = [(r.c, r.rank, r.is_other, r.value) for r in rows if not r.is_other]
    other = [r for r in rows if r.is_other]
    assert top == [("a", 1, False, 5.0), ("b", 2, False, 3.0)] or sorted(top) == [("a", 1, False, 5.0), ("b", 2, False, 3.0)]
    assert len(other) == 1 and other[0].value == 5.0
    assert math.isclose(sum(r.share for r in rows), 1.0)


def test_scatter_sample_ignores_partitioning(spark):
    df = spark.range(500).withColumnRenamed("id", "k")
    a = sorted(r.k for r in scatter_sample(df, "k", 50, 7).collect())
    b = sorted(r.k for r in scatter_sample(df.repartition(9), "k", 50, 7).collect())
    assert a == b and len(a) == 50


def test_trendline_perfect_line_and_constant(spark):
    df = spark.createDataFrame([("g", float(x), 2.0 * x + 1) for x in range(5)]
                               + [("h", 1.0, 3.0), ("h", 1.0, 4.0)], "g string, x double, y double")
    got = {r.g: r for r in trendline(df, "x", "y", ["g"]).collect()}
    assert math.isclose(got["g"].slope, 2.0) and math.isclose(got["g"].intercept, 1.0)
    assert math.isclose(got["g"].r2, 1.0)
    assert got["h"].slope is None and got["h"].r2 is None


def test_top_n_ties(spark):
    df = spark.createDataFrame([("r", 1, 9.0), ("r", 2, 8.0), ("r", 3, 7.0), ("r", 4, 7.0), ("r", 5, 6.0)],
                               "g string, id int, d double")
    ids = sorted(r.id for r in top_n(df, ["g"], [F.col("d").desc()], 3, ties=True).collect())
    assert ids == [1, 2, 3, 4]


def test_sort_page_order_and_limit(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(40)], "id int, v double")
    page = sort_page(df, [F.col("v").desc(), F.col("id").asc()], 1, 10).orderBy("page_row").collect()
    ranked = sorted(range(40), key=lambda i: (-(i % 7), i))[10:20]
    assert [r.id for r in page] == ranked and [r.page_row for r in page] == list(range(10))
    large = spark.range(150_000).withColumn("v", F.col("id") % 7)
    deep = sort_page(large, [F.col("v").desc(), F.col("id")], 1300, 100).orderBy("page_row").collect()
    assert [r.id for r in deep] == sorted(range(150_000), key=lambda i: (-(i % 7), i))[130_000:130_100]
    assert sort_page(df, [F.col("id")], 9, 10).count() == 0


def test_resample_and_period_change(spark):
    df = spark.createDataFrame([("s", date(2025, 1, 1)), ("s", date(2025, 1, 1)), ("s", date(2025, 3, 1))],
                               "g string, month date")
    series = resample(df, "month", "1 month", [], by=["g"], count_col="n")
    out = period_change(series, "n", ["g"], ["month"]).orderBy("month").collect()
    assert [(r.n, r.change, r.pct_change) for r in out] == [(2, None, None), (0, -2, -1.0), (1, 1, None)]


def test_running_aggregates_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    base = datetime(2025, 1, 1)
    for i in range(600):
        key = "hot" if i % 3 else f"k{i % 5}"
        rows.append((key, i, base + timedelta(hours=rng.randrange(24 * 20)),
                     None if rng.random() < 0.2 else rng.randrange(100)))
    df = spark.createDataFrame(rows, "k string, id int, ts timestamp_ntz, v int")
    order = [F.col("ts"), F.col("id")]
    out = running_sum(df, ["k"], order, {"s": F.col("v")}, F.to_date("ts"))
    mx = running_agg(df, ["k"], order, {"m": F.col("v")}, F.to_date("ts"), "max", inclusive=False)
    got_s = {r.id: r.s for r in out.collect()}
    got_m = {r.id: r.m for r in mx.collect()}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        total, best, seen = None, None, False
        for r in seq:
            assert got_m[r[1]] == best
            if r[3] is not None:
                total = (total or 0) + r[3]
                best = r[3] if best is None else max(best, r[3])
            assert got_s[r[1]] == total
            seen = True
        assert seen


def test_kpi_summary_previous_zero(spark):
    df = spark.createDataFrame([(datetime(2026, 12, 5), 1, 2.0), (datetime(2026, 12, 6), 2, None)],
                               "ts timestamp_ntz, r int, f double")
    out = {r.metric: r for r in kpi_summary(
        df, "ts", (datetime(2026, 12, 1), datetime(2027, 1, 1)), (datetime(2026, 11, 1), datetime(2026, 12, 1)),
        {"n": ("count", F.lit(1)), "rev": ("sum", F.col("f")), "avg": ("mean", F.col("f"))}).collect()}
    assert (out["n"].current, out["n"].previous, out["n"].change, out["n"].pct_change) == (2.0, 0.0, 2.0, None)
    assert out["rev"].previous == 0.0 and out["avg"].previous is None


def test_heavy_hitters_error_bounds(spark):
    rng = random.Random(11)
    keys = [(1, 1)] * 900 + [(2, 3)] * 400 + [(5, 5)] * 120
    keys += [(rng.randrange(50, 400), rng.randrange(50, 400)) for _ in range(20000)]
    df = spark.createDataFrame(keys, "a bigint, b bigint").repartition(6)
    n = len(keys)
    k = 200
    got = {(r.a, r.b): r.est for r in heavy_hitters(df, ["a", "b"], k=k, min_share=0.004, max_rows=50).collect()}
    exact = {}
    for key in keys:
        exact[key] = exact.get(key, 0) + 1
    for key, c in exact.items():
        if c >= 0.005 * n + n / (k + 1):
            assert key in got
    for key, est in got.items():
        assert est <= exact[key] and exact[key] - est <= n / (k + 1)


def test_approx_distinct_exact_for_small_groups(spark):
    rows = [(g, r) for g in range(5) for r in range(g * 37 + 1)] * 2
    df = spark.createDataFrame(rows, "g int, r bigint")
    got = {r.g: r.e for r in df.groupBy("g").agg(approx_distinct("r").alias("e")).collect()}
    assert got == {g: g * 37 + 1 for g in range(5)}


def test_exact_quantiles_match_percentile(spark):
    from dashprep.operators.quantiles import exact_quantiles
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", "b", None]),
             rng.choice([rng.random() * 100, 5.0, None, float(rng.randrange(10))])) for _ in range(5000)]
    rows += [("single", 3.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs, names = [0.0, 0.25, 0.5, 0.75, 1.0], ["p0", "q1", "med", "q3", "p100"]

    def as_dict(out):
        return {r.g: tuple(round(x, 9) for x in r[1:]) for r in out.collect()}

    want = as_dict(df.where("v is not null").groupBy("g").agg(
        F.count("v"), *[F.percentile("v", F.lit(p)) for p in probs]))
    assert as_dict(exact_quantiles(df, "v", ["g"], probs, names, partitions=7)) == want
    assert "empty" not in want
    whole = exact_quantiles(df, "v", [], [0.5], ["med"]).first()
    assert whole.med == pytest.approx(df.agg(F.percentile("v", F.lit(0.5))).first()[0])


def test_flattened_text_must_be_one_json_object(spark):
    # Made-up broken texts.
    texts = ['{"app": "ios"}', '{"app": "ios"} junk', "{'app': 'ios'}", '{"app": "a"}, {"app": "b"}', "[", "", None, "3"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, props string")
    got = {r.id: r.app for r in flatten_column(df, "props", json_schema="app STRING").collect()}
    assert got == {0: "ios", **{i: None for i in range(1, len(texts))}}


def test_time_limits_mean_the_wall_clock(spark):
    df = spark.createDataFrame([(datetime(2026, 12, 1),), (datetime(2026, 12, 31, 23, 59),), (datetime(2027, 1, 1),)],
                               "ts timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        kpi = kpi_summary(df, "ts", (datetime(2026, 12, 1), datetime(2027, 1, 1)),
                          (datetime(2026, 11, 1), datetime(2026, 12, 1)), {"n": ("count", F.lit(1))}).first()
        inside = filter_rows(df, between={"ts": (datetime(2026, 12, 1), datetime(2026, 12, 2))}).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (kpi.current, kpi.previous, inside) == (2.0, 0.0, 1)


def test_neighbor_values_match_lag_and_lead(spark):
    from pyspark.sql import Window

    from dashprep.operators.ordered import neighbor_values
    rng = random.Random(9)
    base = datetime(2025, 5, 1)
    rows = [("hot" if i % 4 else f"k{i % 3}", i, base + timedelta(hours=rng.randrange(24 * 9)), rng.randrange(5))
            for i in range(400)]
    df = spark.createDataFrame(rows, "k string, id int, ts timestamp_ntz, v int")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = {r.id: (r.p, r.n) for r in df.select("id", F.lag("v").over(w).alias("p"),
                                                  F.lead("ts").over(w).alias("n")).collect()}
    prev = neighbor_values(df, ["k"], ["ts", "id"], F.to_date("ts"), ["v"], "prev", "prev_")
    nxt = neighbor_values(df, ["k"], ["ts", "id"], F.to_date("ts"), ["ts"], "next", "next_")
    got_p = {r.id: r.prev_v for r in prev.collect()}
    got_n = {r.id: r.next_ts for r in nxt.collect()}
    assert {i: (got_p[i], got_n[i]) for i in got_p} == want
