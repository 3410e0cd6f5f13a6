"""Transformer-sales reporting.

Money is ``decimal(18,2)`` and every figure is exact decimal arithmetic, so
results never depend on row order.  Rounding is half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.times import utc_date
from stratus.session import cut_lineage

MONEY = "decimal(38,2)"
SALE_ORDER = ["sale_timestamp", "sales_rep", "region", "product_type", "units_sold", "unit_price"]


def rounded_ratio(sum_name: str, count_name: str) -> Column:
    """``sum / count`` to 2 places, half away from zero, computed exactly.

    Works in integer cents with integral division, so no intermediate
    rounding can push a value across a tie.  Null when the count is 0.
    """
    cents = f"CAST({sum_name} * 100 AS DECIMAL(38,0))"
    q = f"((abs({cents}) * 2 + {count_name}) div ({count_name} * 2))"
    signed = f"CASE WHEN {cents} < 0 THEN -{q} ELSE {q} END"
    return F.expr(f"CASE WHEN {count_name} > 0 THEN CAST({signed} AS DECIMAL(38,0)) / 100 END").cast(MONEY)


def money(c: Column) -> Column:
    """A decimal sum, rounded to cents (half up) as ``decimal(38,2)``."""
    return F.round(c, 2).cast(MONEY)


def sales_summary(sales: DataFrame) -> DataFrame:
    """Total revenue, mean unit price and the product type with the most revenue.

    One shuffle: a partial aggregate per product type, then a one-row
    aggregate over those (few) groups.
    """
    per_type = sales.groupBy("product_type").agg(
        F.sum("total_sale").alias("rev"), F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_n"))
    ranked = F.when(F.col("product_type").isNotNull() & F.col("rev").isNotNull(),
                    F.struct((-F.col("rev")).alias("neg_rev"), F.col("product_type")))
    one = per_type.agg(F.sum("rev").alias("total"), F.sum("price_sum").alias("psum"),
                       F.sum("price_n").alias("pn"), F.min_by("product_type", ranked).alias("top"))
    return one.select(money(F.col("total")).alias("total_revenue"),
                      rounded_ratio("psum", "pn").alias("avg_unit_price"),
                      F.col("top").alias("top_product_type"))


def sales_by_region(sales: DataFrame) -> DataFrame:
    """Revenue per region (null is its own group), highest first."""
    return (sales.groupBy("region").agg(money(F.sum("total_sale")).alias("revenue"))
                 .orderBy(F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_last()))


def sales_window_summary(sales: DataFrame, as_of: str) -> DataFrame:
    """Today's and this month's revenue, mean price and count, in one scan."""
    day = dt.date.fromisoformat(as_of)
    today = F.col("sale_date") == F.lit(day)
    month = F.col("sale_date") >= F.lit(day.replace(day=1))
    one = sales.agg(
        F.sum(F.when(today, F.col("total_sale"))).alias("t_rev"),
        F.sum(F.when(today, F.col("unit_price"))).alias("t_psum"),
        F.count(F.when(today, F.col("unit_price"))).alias("t_pn"),
        F.count_if(today).alias("today_count"),
        F.sum(F.when(month, F.col("total_sale"))).alias("m_rev"),
        F.sum(F.when(month, F.col("unit_price"))).alias("m_psum"),
        F.count(F.when(month, F.col("unit_price"))).alias("m_pn"),
        F.count_if(month).alias("month_count"),
    )
    return one.select(money(F.col("t_rev")).alias("today_revenue"),
                      rounded_ratio("t_psum", "t_pn").alias("today_avg_price"),
                      F.col("today_count").cast("long").alias("today_count"),
                      money(F.col("m_rev")).alias("month_revenue"),
                      rounded_ratio("m_psum", "m_pn").alias("month_avg_price"),
                      F.col("month_count").cast("long").alias("month_count"))


def top_reps(sales: DataFrame, as_of: str, k: int = 5) -> DataFrame:
    """The k reps with the highest rounded revenue since 1 January of ``as_of``'s year."""
    start = dt.date.fromisoformat(as_of).replace(month=1, day=1)
    per_rep = (sales.filter(F.col("sale_date") >= F.lit(start)).groupBy("sales_rep")
                    .agg(F.count(F.lit(1)).alias("num_sales"),
                         F.sum("units_sold").cast("long").alias("total_units"),
                         money(F.sum("total_sale")).alias("total_sales")))
    return (per_rep.orderBy(F.col("sales_rep").isNull(), F.col("total_sales").desc_nulls_last(),
                            F.col("sales_rep").asc())
                   .limit(k))


TOP_REPS_LABELS = {"sales_rep": "Sales Rep", "num_sales": "# Sales", "total_units": "Units",
                   "total_sales": "Revenue"}


def append_orders(target: DataFrame, batch: DataFrame, ranges: int | None = None) -> DataFrame:
    """New sales rows with consecutive ids after the target's maximum.

    Ids follow ``SALE_ORDER``; identical rows each get an id.  Numbering is
    distributed and holds up when one hour or one set of identical rows
    carries much of the batch: rows are range-partitioned on the sale order
    with a random tie-breaker (so copies spread over ranges), numbered inside
    their range, and each range's offset is a running sum over the table of
    range counts, which also carries the target's maximum id.  That table has
    at most ``ranges + 1`` rows, so it is broadcast.
    """
    spark = batch.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in SALE_ORDER] + [F.col("_tie").asc()]
    # Materialised once: the tie-breaker is random, and the counts and the
    # numbering must see the same range of every row.
    ranged = cut_lineage(batch.select(*SALE_ORDER).withColumn("_tie", F.rand(17))
                              .repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).cast("long").alias("_n"))
    start = target.agg(F.coalesce(F.max("order_id"), F.lit(0)).cast("long").alias("_n")) \
        .select(F.lit(-1).alias("_range"), "_n")
    offsets = counts.unionByName(start).select(
        "_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"))
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    out = numbered.join(F.broadcast(offsets), "_range")
    return out.select(
        (F.col("_offset") + F.col("_rn")).cast("long").alias("order_id"),
        "sale_timestamp", utc_date(F.col("sale_timestamp")).alias("sale_date"),
        "sales_rep", "region", "product_type", F.col("units_sold").cast("long").alias("units_sold"),
        F.col("unit_price").cast("decimal(18,2)").alias("unit_price"),
        F.round(F.col("units_sold") * F.col("unit_price"), 2).cast("decimal(18,2)").alias("total_sale"),
    )


def daily_totals(sales: DataFrame) -> DataFrame:
    """Revenue, order rows and units per sale date."""
    return sales.groupBy("sale_date").agg(
        F.sum("total_sale").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders"),
        F.sum("units_sold").cast("long").alias("units"))


def monthly_report(sales: DataFrame) -> DataFrame:
    """Per month, region and product type: sales, units, revenue, its change on the month before and its share.

    Rows that are equal in every column are one sale inserted repeatedly.  A
    month without a sale counts as revenue 0 for the month after it.
    """
    group = ["month", "region", "product_type"]
    months = (sales.distinct().groupBy(F.trunc("sale_date", "month").alias("month"), "region", "product_type")
                   .agg(F.count(F.lit(1)).alias("orders"), F.sum("units_sold").alias("units"),
                        F.sum("total_sale").cast("decimal(38,2)").alias("revenue")))
    earlier = Window.partitionBy("region", "product_type").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    before = F.coalesce(F.when(follows, F.lag("revenue").over(earlier)), F.lit(0).cast("decimal(38,2)"))
    total = F.sum("revenue").over(Window.partitionBy("month")).cast("double")
    return months.select(*group, "orders", "units", "revenue",
                         (F.col("revenue") - before).cast("decimal(38,2)").alias("revenue_change"),
                         F.when(total != 0, F.col("revenue").cast("double") / total).alias("share_of_month"))
