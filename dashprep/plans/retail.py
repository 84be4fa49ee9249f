"""Order, line-item, part, customer and event jobs.

Each job applies one generic operator to the shared star-schema tables, so
every operator has an end-to-end job with reference SQL beside it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.functions.timecols import hour_start, month_start
from dashprep.operators.charts import (box_stats, category_shares, density_grid, histogram,
                                       scatter_sample, trendline)
from dashprep.operators.clean import (bin_values, date_parts, deduplicate, derive_columns,
                                      filter_rows, flatten_column, is_finite)
from dashprep.operators.combine import concat_tables, join_tables, lookup_join
from dashprep.operators.ordered import period_change, resample, rolling_stats, top_n
from dashprep.operators.panels import filter_options, kpi_summary, sort_page
from dashprep.operators.quantiles import exact_quantiles
from dashprep.operators.summarize import (correlation_matrix, describe_columns, group_summary,
                                          melt_table, pivot_table, subtotals, value_counts)
from dashprep.session import fresh_folder
from dashprep.sources.files import read_table, write_table
from dashprep.sources.tables import TableSet

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
PRIORITIES = ["1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "5-LOW"]
LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def scan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """All orders, read through ``read_table``."""
    return read_table(spark, TableSet(spark, base_dir).path("orders"), "parquet")


def events_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events exported as JSON lines to a fresh folder and read back with
    the declared schema."""
    path = fresh_folder(spark, "events-json")
    write_table(TableSet(spark, base_dir).events, path, "json")
    return read_table(spark, path, "json", schema=EVENT_SCHEMA)


def lineitem_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net price and unit price of each line item."""
    li = TableSet(spark, base_dir).lineitem
    net = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    unit = F.try_divide(F.col("l_extendedprice"), F.col("l_quantity"))
    return derive_columns(li, {"net_price": net, "unit_price": unit},
                          rename={"l_orderkey": "order_key", "l_linenumber": "line"},
                          keep=["order_key", "line", "net_price", "unit_price"])


def selected_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parts of two types, size 10 to 20, whose name mentions 'blue'."""
    part = TableSet(spark, base_dir).part
    return filter_rows(part, isin={"p_type": ["MEDIUM", "PROMO"]}, between={"p_size": (10, 20)},
                       contains={"p_name": "blue"})


def latest_event_per_user_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest event of each user and event type."""
    ev = TableSet(spark, base_dir).events
    return deduplicate(ev, ["user_id", "event_type"], [F.col("ts").desc(), F.col("event_id").desc()])


def event_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of each event time."""
    ev = TableSet(spark, base_dir).events.select("event_id", "ts")
    return date_parts(ev, "ts")


# Customer account-balance bands: edges and labels.
BALANCE_EDGES = [-1000.0, 0.0, 2500.0, 5000.0, 7500.0, 10000.0]
BALANCE_LABELS = ["negative", "low", "medium", "high", "top"]


def customer_balance_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's account-balance band."""
    c = TableSet(spark, base_dir).customer.select("c_custkey", "c_acctbal")
    return bin_values(c, "c_acctbal", BALANCE_EDGES, BALANCE_LABELS, "band")


def event_props(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``k`` property of each event's JSON properties."""
    ev = TableSet(spark, base_dir).events.select("event_id", "props")
    return flatten_column(ev, "props", json_schema="k INT", fields={"k": "k"}).drop("props")


def documents_with_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with their quality labels, unlabelled ones kept."""
    t = TableSet(spark, base_dir)
    docs = t.documents.select("doc_id", "lang", "source", "n_chars")
    return join_tables(docs, t.labels, ["doc_id"], "left")


def accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer and supplier accounts stacked by column name."""
    t = TableSet(spark, base_dir)
    c = t.customer.select(F.lit("customer").alias("kind"), F.col("c_custkey").alias("key"),
                          F.col("c_name").alias("name"), F.col("c_acctbal").alias("balance"),
                          F.col("c_mktsegment").alias("segment"))
    s = t.supplier.select(F.lit("supplier").alias("kind"), F.col("s_suppkey").alias("key"),
                          F.col("s_name").alias("name"), F.col("s_acctbal").alias("balance"))
    return concat_tables([c, s])


def lineitem_flag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-item metrics per return flag and line status."""
    li = TableSet(spark, base_dir).lineitem
    return group_summary(li, ["l_returnflag", "l_linestatus"], {
        "n": ("count", "*"), "n_orders": ("count_distinct", "l_orderkey"),
        "sum_qty": ("sum", "l_quantity"), "mean_price": ("mean", "l_extendedprice"),
        "median_qty": ("median", "l_quantity"), "min_discount": ("min", "l_discount"),
        "max_discount": ("max", "l_discount"), "sd_price": ("stddev", "l_extendedprice")})


def event_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of each event type."""
    return value_counts(TableSet(spark, base_dir).events, "event_type")


def describe_lineitem(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact summary of the line-item measures."""
    return describe_columns(TableSet(spark, base_dir).lineitem, LINEITEM_MEASURES, exact=True)


def priority_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders cross-tabulated by priority (rows) and status (columns)."""
    o = TableSet(spark, base_dir).orders
    return pivot_table(o, ["o_orderpriority"], "o_orderstatus", ["F", "O", "P"], F.count(F.lit(1)),
                       names=["F", "O", "P"], fill=0)


def melt_tax_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-item tax and discount in long form."""
    li = TableSet(spark, base_dir).lineitem.select("l_orderkey", "l_linenumber", "l_tax", "l_discount")
    return melt_table(li, ["l_orderkey", "l_linenumber"], ["l_tax", "l_discount"], "measure", "value")


def order_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and value by status, then priority, with subtotals."""
    o = TableSet(spark, base_dir).orders
    return subtotals(o, ["o_orderstatus", "o_orderpriority"],
                     [F.count(F.lit(1)).alias("n_orders"),
                      F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("total")])


def lineitem_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations between the line-item measures."""
    return correlation_matrix(TableSet(spark, base_dir).lineitem, LINEITEM_MEASURES)


def hourly_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free hourly event counts and mean value per event type."""
    ev = TableSet(spark, base_dir).events.select("event_type", hour_start("ts").alias("hour"), "value")
    return resample(ev, "hour", "1 hour", [F.avg("value").alias("mean_value")], by=["event_type"])


def rolling_user_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's mean event value over their last seven events."""
    ev = TableSet(spark, base_dir).events.select("user_id", "event_id", "ts", "value")
    return rolling_stats(ev, "value", ["user_id"], [F.col("ts"), F.col("event_id")], 7,
                         "sum_7", "mean_7", chunk=F.to_date("ts"))


def monthly_status_revenue_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month order revenue per status, gaps filled."""
    o = TableSet(spark, base_dir).orders.select("o_orderstatus", month_start("o_orderdate").alias("month"),
                                                "o_totalprice")
    series = resample(o, "month", "1 month", [F.sum("o_totalprice").alias("revenue")],
                      by=["o_orderstatus"], count_col="n_orders")
    series = series.withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    return period_change(series, "revenue", ["o_orderstatus"], ["month"])


def largest_orders_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's three largest orders."""
    o = TableSet(spark, base_dir).orders.select("o_custkey", "o_orderkey", "o_totalprice")
    return top_n(o, ["o_custkey"], [F.col("o_totalprice").desc(), F.col("o_orderkey")], 3)


def order_price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty equal-width bins of order value."""
    return histogram(TableSet(spark, base_dir).orders, "o_totalprice", 20)


def event_value_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact box-plot statistics of event value per type."""
    ev = TableSet(spark, base_dir).events.select("event_type", "value")
    return box_stats(ev, "value", ["event_type"], exact=True)


def quantity_price_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items per quantity (5 units) and price (10,000) cell."""
    li = TableSet(spark, base_dir).lineitem
    return density_grid(li, "l_quantity", "l_extendedprice", (0.0, 50.0, 5.0), (0.0, 110000.0, 10000.0))


def brand_revenue_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of the top ten part brands plus the rest, with shares."""
    t = TableSet(spark, base_dir)
    li = t.lineitem.select(F.col("l_partkey").alias("p_partkey"), "l_extendedprice")
    rows = join_tables(li, t.part.select("p_partkey", "p_brand"), ["p_partkey"])
    # Money is summed as exact decimals, so the totals do not depend on
    # the order in which partitions are added.
    revenue = F.sum(F.col("l_extendedprice").cast("decimal(18,2)"))
    return category_shares(rows, "p_brand", revenue, 10, value_col="revenue", value_type="decimal(18,2)")


def event_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable sample of 500 events."""
    ev = TableSet(spark, base_dir).events.select("event_id", "ts", "value")
    return scatter_sample(ev, "event_id", 500, 42)


def price_quantity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line-item price on quantity, per return flag."""
    li = TableSet(spark, base_dir).lineitem
    return trendline(li, "l_quantity", "l_extendedprice", ["l_returnflag"])


def part_filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most common part brands and types."""
    part = TableSet(spark, base_dir).part
    return filter_options([("brand", part, F.col("p_brand")), ("type", part, F.col("p_type"))], 10)


def order_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders in 2000 against 1999."""
    o = TableSet(spark, base_dir).orders
    return kpi_summary(o, "o_orderdate", (datetime(2000, 1, 1), datetime(2001, 1, 1)),
                       (datetime(1999, 1, 1), datetime(2000, 1, 1)),
                       {"orders": ("count", F.lit(1)), "customers": ("count_distinct", F.col("o_custkey")),
                        "revenue": ("sum", F.col("o_totalprice").cast("decimal(18,2)")),
                        "mean_order": ("mean", F.col("o_totalprice"))})


def order_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page 2 (20 rows) of orders by value, highest first, then key."""
    o = TableSet(spark, base_dir).orders.select("o_orderkey", "o_totalprice", "o_orderdate")
    return sort_page(o, [F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey")], 2, 20)


def exact_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median line-item price per return flag, order price per status and event value per type."""
    t = TableSet(spark, base_dir)
    values = concat_tables([
        table.select(F.lit(measure).alias("measure"), F.col(group).alias("group_value"),
                     F.when(is_finite(measure), F.col(measure).cast("double")).alias("value"))
        for table, measure, group in ((t.lineitem, "l_extendedprice", "l_returnflag"),
                                      (t.orders, "o_totalprice", "o_orderstatus"), (t.events, "value", "event_type"))])
    groups = values.groupBy("measure", "group_value").agg(F.count("value").alias("n"))
    medians = exact_quantiles(values, "value", ["measure", "group_value"], [0.5], ["median"]).drop("n")
    return lookup_join(groups, medians, ["measure", "group_value"])


# ------------------------------------------------- reference SQL (DuckDB)

EXACT_MEDIANS_SQL = " UNION ALL ".join(
    f"SELECT '{measure}' AS measure, {group} AS group_value, count(*) FILTER (isfinite({measure}::DOUBLE)) AS n, "
    f"quantile_cont({measure}::DOUBLE, 0.5) FILTER (isfinite({measure}::DOUBLE)) AS median FROM {table} GROUP BY 2"
    for table, measure, group in (("lineitem", "l_extendedprice", "l_returnflag"), ("orders", "o_totalprice", "o_orderstatus"),
                                  ("events", "value", "event_type")))

SCAN_ORDERS_SQL = "SELECT * FROM orders"

EVENTS_ROUND_TRIP_SQL = "SELECT * FROM events"

LINEITEM_PRICES_SQL = """
SELECT l_orderkey AS order_key, l_linenumber AS line, l_extendedprice * (1 - l_discount) AS net_price,
       l_extendedprice / nullif(l_quantity, 0) AS unit_price
FROM lineitem"""

SELECTED_PARTS_SQL = """
SELECT * FROM part
WHERE p_type IN ('MEDIUM', 'PROMO') AND p_size >= 10 AND p_size <= 20 AND contains(p_name, 'blue')"""

LATEST_EVENT_PER_USER_TYPE_SQL = """
SELECT * FROM events
QUALIFY row_number() OVER (PARTITION BY user_id, event_type ORDER BY ts DESC NULLS LAST,
                           event_id DESC NULLS LAST) = 1"""

EVENT_DATE_PARTS_SQL = """
SELECT event_id, ts, CAST(year(ts) AS INT) AS year, CAST(quarter(ts) AS INT) AS quarter,
       CAST(month(ts) AS INT) AS month, CAST(day(ts) AS INT) AS day,
       CAST(isodow(ts) - 1 AS INT) AS weekday, CAST(hour(ts) AS INT) AS hour
FROM events"""

CUSTOMER_BALANCE_BANDS_SQL = """
SELECT c_custkey, c_acctbal,
       CASE WHEN c_acctbal >= -1000 AND c_acctbal < 0 THEN 'negative'
            WHEN c_acctbal >= 0 AND c_acctbal < 2500 THEN 'low'
            WHEN c_acctbal >= 2500 AND c_acctbal < 5000 THEN 'medium'
            WHEN c_acctbal >= 5000 AND c_acctbal < 7500 THEN 'high'
            WHEN c_acctbal >= 7500 AND c_acctbal <= 10000 THEN 'top' END AS band
FROM customer"""

EVENT_PROPS_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
            THEN TRY_CAST(json_extract(props, '$.k') AS INT) END AS k
FROM events"""

DOCUMENTS_WITH_LABELS_SQL = """
SELECT d.doc_id, d.lang, d.source, d.n_chars, l.quality, l.toxic
FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id"""

ACCOUNTS_SQL = """
SELECT 'customer' AS kind, c_custkey AS key, c_name AS name, c_acctbal AS balance, c_mktsegment AS segment
FROM customer
UNION ALL
SELECT 'supplier', s_suppkey, s_name, s_acctbal, NULL FROM supplier"""

LINEITEM_FLAG_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus, count(*) AS n, count(DISTINCT l_orderkey) AS n_orders,
       sum(l_quantity) AS sum_qty, avg(l_extendedprice) AS mean_price,
       quantile_cont(l_quantity, 0.5) AS median_qty, min(l_discount) AS min_discount,
       max(l_discount) AS max_discount, stddev_samp(l_extendedprice) AS sd_price
FROM lineitem GROUP BY 1, 2"""

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM events GROUP BY 1"""

DESCRIBE_LINEITEM_SQL = """
WITH l AS (SELECT 'l_quantity' AS "column", l_quantity AS x FROM lineitem
           UNION ALL SELECT 'l_extendedprice', l_extendedprice FROM lineitem
           UNION ALL SELECT 'l_discount', l_discount FROM lineitem
           UNION ALL SELECT 'l_tax', l_tax FROM lineitem),
     f AS (SELECT "column", CASE WHEN x IS NOT NULL AND isfinite(x) THEN x END AS x FROM l)
SELECT "column", count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM f GROUP BY 1"""

PRIORITY_BY_STATUS_SQL = """
SELECT o_orderpriority, count(*) FILTER (WHERE o_orderstatus = 'F') AS "F",
       count(*) FILTER (WHERE o_orderstatus = 'O') AS "O", count(*) FILTER (WHERE o_orderstatus = 'P') AS "P"
FROM orders GROUP BY 1"""

MELT_TAX_DISCOUNT_SQL = """
SELECT l_orderkey, l_linenumber, 'l_tax' AS measure, l_tax AS value FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'l_discount', l_discount FROM lineitem"""

ORDER_SUBTOTALS_SQL = """
SELECT o_orderstatus, o_orderpriority, count(*) AS n_orders,
       sum(CAST(o_totalprice AS DECIMAL(18,2))) AS total,
       CAST(bit_count(grouping(o_orderstatus, o_orderpriority)) AS INT) AS level
FROM orders GROUP BY ROLLUP (o_orderstatus, o_orderpriority)"""

_LI_PAIRS = [("l_discount", "l_extendedprice"), ("l_discount", "l_quantity"), ("l_discount", "l_tax"),
             ("l_extendedprice", "l_quantity"), ("l_extendedprice", "l_tax"), ("l_quantity", "l_tax")]

LINEITEM_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(x) AS n_pairs,
        CASE WHEN count(x) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
             THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS r
        FROM (SELECT CASE WHEN ok THEN {a} END AS x, CASE WHEN ok THEN {b} END AS y
              FROM (SELECT *, {a} IS NOT NULL AND isfinite({a}) AND {b} IS NOT NULL
                              AND isfinite({b}) AS ok FROM lineitem))"""
    for a, b in _LI_PAIRS)

HOURLY_EVENTS_SQL = """
WITH v AS (SELECT event_type, date_trunc('hour', ts) AS h, value FROM events),
     b AS (SELECT event_type, min(h) AS lo, max(h) AS hi FROM v GROUP BY 1),
     grid AS (SELECT event_type, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b
              WHERE lo IS NOT NULL),
     g AS (SELECT event_type, h, count(*) AS n, avg(value) AS mean_value FROM v GROUP BY 1, 2)
SELECT grid.event_type, grid.hour, coalesce(g.n, 0) AS n, g.mean_value
FROM grid LEFT JOIN g ON grid.event_type IS NOT DISTINCT FROM g.event_type AND g.h = grid.hour"""

ROLLING_USER_VALUE_SQL = """
SELECT user_id, event_id, ts, value, sum(value) OVER w AS sum_7, avg(value) OVER w AS mean_7
FROM events
WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, event_id ASC NULLS FIRST
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

MONTHLY_STATUS_REVENUE_CHANGE_SQL = """
WITH v AS (SELECT o_orderstatus, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, o_totalprice
           FROM orders),
     b AS (SELECT o_orderstatus, min(month) AS lo, max(month) AS hi FROM v GROUP BY 1),
     grid AS (SELECT o_orderstatus, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
              FROM b WHERE lo IS NOT NULL),
     g AS (SELECT o_orderstatus, month, count(*) AS n, sum(o_totalprice) AS revenue FROM v GROUP BY 1, 2),
     s AS (SELECT grid.o_orderstatus, grid.month, coalesce(g.n, 0) AS n_orders,
                  coalesce(g.revenue, 0.0) AS revenue
           FROM grid LEFT JOIN g ON grid.o_orderstatus IS NOT DISTINCT FROM g.o_orderstatus
                                AND grid.month = g.month)
SELECT o_orderstatus, month, n_orders, revenue,
       revenue - lag(revenue) OVER w AS change,
       (revenue - lag(revenue) OVER w) / nullif(lag(revenue) OVER w, 0) AS pct_change
FROM s WINDOW w AS (PARTITION BY o_orderstatus ORDER BY month)"""

LARGEST_ORDERS_PER_CUSTOMER_SQL = """
SELECT * FROM (SELECT o_custkey, o_orderkey, o_totalprice,
                      CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST,
                                                          o_orderkey ASC NULLS FIRST) AS INT) AS rank
               FROM orders) WHERE rank <= 3"""

ORDER_PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT o_totalprice AS x FROM orders WHERE o_totalprice IS NOT NULL AND isfinite(o_totalprice)),
     b AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM v),
     idx AS (SELECT CASE WHEN lo = hi THEN 0
                         ELSE least(CAST(floor((x - lo) / ((hi - lo) / 20.0)) AS INT), 19) END AS bin FROM v, b),
     cnt AS (SELECT bin, count(*) AS n FROM idx GROUP BY bin),
     grid AS (SELECT CAST(range AS INT) AS bin FROM range(20))
SELECT grid.bin, lo + grid.bin * ((hi - lo) / 20.0) AS lo,
       CASE WHEN lo = hi THEN hi ELSE lo + (grid.bin + 1) * ((hi - lo) / 20.0) END AS hi, coalesce(cnt.n, 0) AS n
FROM grid CROSS JOIN b LEFT JOIN cnt ON cnt.bin = grid.bin
WHERE b.n > 0 AND (grid.bin = 0 OR b.lo <> b.hi)"""

EVENT_VALUE_BOX_SQL = """
WITH v AS (SELECT event_type, value AS d FROM events WHERE value IS NOT NULL AND isfinite(value)),
     q AS (SELECT event_type, count(*) AS n, quantile_cont(d, 0.25) AS q1, quantile_cont(d, 0.5) AS median,
                  quantile_cont(d, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.event_type, n, q1, median, q3, q3 - q1 AS iqr,
       min(d) FILTER (WHERE d >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(d) FILTER (WHERE d <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE d < q1 - 1.5 * (q3 - q1) OR d > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v ON q.event_type IS NOT DISTINCT FROM v.event_type
GROUP BY q.event_type, n, q1, median, q3"""

QUANTITY_PRICE_GRID_SQL = """
SELECT CAST(least(floor(l_quantity / 5.0), 9) AS INT) AS x_bin,
       CAST(least(floor(l_extendedprice / 10000.0), 10) AS INT) AS y_bin, count(*) AS n
FROM lineitem
WHERE l_quantity >= 0 AND l_quantity <= 50 AND l_extendedprice >= 0 AND l_extendedprice <= 110000
GROUP BY 1, 2"""

BRAND_REVENUE_SHARES_SQL = """
WITH per AS (SELECT p_brand, CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
             FROM lineitem
             JOIN part ON l_partkey = p_partkey GROUP BY 1),
     r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, p_brand ASC NULLS LAST) AS rn FROM per),
     tot AS (SELECT sum(revenue) AS total FROM per),
     rows_ AS (SELECT p_brand, CAST(rn AS INT) AS rank, false AS is_other, revenue FROM r WHERE rn <= 10
               UNION ALL
               SELECT NULL, NULL, true, CAST(sum(revenue) AS DECIMAL(18,2)) FROM r WHERE rn > 10 HAVING count(*) > 0)
SELECT p_brand, rank, is_other, revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST((SELECT total FROM tot) AS DOUBLE), 0) AS share FROM rows_"""

EVENT_SAMPLE_SQL = """
SELECT event_id, ts, value FROM events ORDER BY md5('42:' || CAST(event_id AS VARCHAR)), event_id LIMIT 500"""

PRICE_QUANTITY_TREND_SQL = """
WITH w AS (SELECT l_returnflag,
                  CASE WHEN l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL THEN l_quantity END AS x,
                  CASE WHEN l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL THEN l_extendedprice END AS y
           FROM lineitem),
     g AS (SELECT l_returnflag, count(x) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy,
                  avg(x) AS mx, avg(y) AS my FROM w GROUP BY 1)
SELECT l_returnflag, n, CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g"""

PART_FILTER_OPTIONS_SQL = """
WITH v AS (SELECT 'brand' AS field, p_brand AS value FROM part UNION ALL SELECT 'type', p_type FROM part),
     c AS (SELECT field, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY n DESC, value) AS rank FROM c)
SELECT field, CAST(rank AS INT) AS rank, value, n FROM r WHERE rank <= 10"""

ORDER_KPIS_SQL = """
WITH v AS (SELECT o_orderdate >= TIMESTAMP '2000-01-01' AS is_cur, o_custkey, o_totalprice FROM orders
           WHERE o_orderdate >= TIMESTAMP '1999-01-01' AND o_orderdate < TIMESTAMP '2001-01-01'),
     a AS (SELECT 'orders' AS metric, CAST(count(*) FILTER (WHERE is_cur) AS DOUBLE) AS current,
                  CAST(count(*) FILTER (WHERE NOT is_cur) AS DOUBLE) AS previous FROM v
           UNION ALL SELECT 'customers', CAST(count(DISTINCT o_custkey) FILTER (WHERE is_cur) AS DOUBLE),
                  CAST(count(DISTINCT o_custkey) FILTER (WHERE NOT is_cur) AS DOUBLE) FROM v
           UNION ALL SELECT 'revenue',
                  coalesce(CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) FILTER (WHERE is_cur) AS DOUBLE), 0),
                  coalesce(CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) FILTER (WHERE NOT is_cur) AS DOUBLE), 0)
           FROM v
           UNION ALL SELECT 'mean_order', avg(o_totalprice) FILTER (WHERE is_cur),
                  avg(o_totalprice) FILTER (WHERE NOT is_cur) FROM v)
SELECT metric, current, previous, current - previous AS change,
       (current - previous) / nullif(previous, 0) AS pct_change FROM a"""

ORDER_PAGE_SQL = """
WITH o AS (SELECT o_orderkey, o_totalprice, o_orderdate,
                  row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey ASC NULLS FIRST) - 1 AS pos
           FROM orders)
SELECT o_orderkey, o_totalprice, o_orderdate, CAST(pos - 40 AS INT) AS page_row FROM o
WHERE pos >= 40 AND pos < 60"""
