"""Sales queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import sales
from stratus.session import cut_lineage, drop_scratch, scratch_location
from stratus.sources.tables import append_table, export_csv, read_csv_text, read_table

AS_OF_DATE = "2024-06-15"
APPEND_CUTOFF = "2024-10-01T00:00:00Z"


def sales_table(spark: SparkSession, root: str) -> DataFrame:
    """The sales orders."""
    return read_table(spark, root, "transformer_sales")


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue, mean unit price and the product type with the highest revenue."""
    return sales.sales_summary(sales_table(spark, root))


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per region, highest first."""
    return sales.sales_by_region(sales_table(spark, root))


def sales_window_summary(spark: SparkSession, root: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """Revenue, mean unit price and count for one day and for its month so far."""
    return sales.sales_window_summary(sales_table(spark, root), as_of)


def top_reps(spark: SparkSession, root: str, as_of: str = AS_OF_DATE) -> DataFrame:
    """The five sales reps with the highest revenue since the first of January."""
    return sales.top_reps(sales_table(spark, root), as_of)


def export_top_reps_csv(spark: SparkSession, root: str, as_of: str = AS_OF_DATE,
                        path: str | None = None) -> DataFrame:
    """Write the top-reps report as one CSV file and return its data lines read back."""
    path = path or scratch_location(spark, "top-reps-csv")
    export_csv(sales.top_reps(sales_table(spark, root), as_of), path, sales.TOP_REPS_LABELS)
    back = read_csv_text(spark, path)
    return back.select(*[F.col(f"`{label}`").alias(name) for name, label in sales.TOP_REPS_LABELS.items()])


def append_to_sales(spark: SparkSession, batch: DataFrame, location: str) -> DataFrame:
    """Append new sales to the stored table with ids that go on from its largest; returns the appended rows."""
    rows = cut_lineage(sales.append_orders(spark.read.parquet(location), batch))
    append_table(rows, location)
    return rows


def append_sales_orders(spark: SparkSession, root: str, cutoff: str = APPEND_CUTOFF) -> DataFrame:
    """Store the sales before ``cutoff``, append the later ones to that table and return what was appended."""
    table, location = sales_table(spark, root), scratch_location(spark, "sales")
    c = F.lit(cutoff).cast("timestamp")
    table.filter(F.col("sale_timestamp") < c).write.parquet(location)
    appended = append_to_sales(spark, table.filter(F.col("sale_timestamp") >= c), location)
    drop_scratch(spark, location)
    return appended


def sales_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per region and product type, with its change and its share of the month."""
    return sales.monthly_report(sales_table(spark, root))
