"""Order jobs: the flagship regional revenue summary and order cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashprep.functions.text import squish
from dashprep.functions.timecols import month_start
from dashprep.operators.clean import filter_rows, handle_missing
from dashprep.operators.combine import join_tables
from dashprep.operators.summarize import group_summary
from dashprep.sources.tables import TableSet

# Reference result of the flagship summary, for DuckDB over the same tables.
MONTHLY_REGION_REVENUE_SQL = """
SELECT r_name AS region,
       CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
       count(*) AS n_orders,
       CAST(sum(round(CAST(o_totalprice AS DECIMAL(38, 10)), 2)) AS DOUBLE) AS revenue
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE o_orderstatus = 'F'
GROUP BY 1, 2
"""


def region_month_revenue(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                         region: DataFrame) -> DataFrame:
    """Orders with status 'F' per customer region and month: count and
    revenue (each price rounded half up to cents, summed exactly)."""
    finished = filter_rows(orders.select("o_custkey", "o_orderstatus", "o_orderdate", "o_totalprice"),
                           isin={"o_orderstatus": ["F"]})
    cust = customer.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey")
    nat = nation.select(F.col("n_nationkey").alias("c_nationkey"), "n_regionkey")
    reg = region.select(F.col("r_regionkey").alias("n_regionkey"), F.col("r_name").alias("region"))
    cust_geo = join_tables(cust, join_tables(nat, reg, ["n_regionkey"]), ["c_nationkey"])
    joined = join_tables(finished, cust_geo, ["o_custkey"])
    priced = joined.select(
        "region", month_start("o_orderdate").alias("month"),
        F.round(F.col("o_totalprice").cast("decimal(38,10)"), 2).cast("decimal(18,2)").alias("price"))
    out = group_summary(priced, ["region", "month"],
                        {"n_orders": ("count", "*"), "revenue": ("sum", "price")})
    return out.withColumn("revenue", F.col("revenue").cast("double"))


def monthly_region_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly number and revenue of finished orders per customer region."""
    t = TableSet(spark, base_dir)
    return region_month_revenue(t.orders, t.customer, t.nation, t.region)


def clean_orders(dirty: DataFrame) -> DataFrame:
    """Clean a dirtied orders table (o_orderkey, o_orderstatus, price,
    price_text, priority): fill missing prices with the status mean, parse
    the price text, normalize the priority text."""
    filled = handle_missing(dirty, ["price"], "group_mean", by=["o_orderstatus"])
    return filled.select(
        "o_orderkey", "o_orderstatus", F.col("price").alias("price_filled"),
        F.col("price_text").try_cast("decimal(18,2)").alias("price_parsed"),
        F.nullif(F.lower(squish("priority")), F.lit("")).alias("priority_clean"))
