"""Daily sales KPIs kept current while order lines land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import day_start
from shoplens.operators import sales, staging
from shoplens.streaming.common import read_batches, read_landing_stream, run_available, write_batch

PARTIAL_SCHEMA = "sales_day timestamp_ntz, order_id string, revenue decimal(31,2), priced_lines long"
HEADER_PARTS = 256


def _month_key(col: str):
    return F.coalesce(F.date_format(col, "yyyy-MM"), F.lit("none"))


def _header_part():
    return F.pmod(F.xxhash64("order_id"), F.lit(HEADER_PARTS)).cast("int")


def store_headers(orders: DataFrame, headers_dir: str) -> None:
    """Write staged order headers to a new folder, by the hash of their order id, for the stream to look up."""
    orders.where("order_id IS NOT NULL").withColumn("part", _header_part()).repartition("part").write.partitionBy("part").parquet(headers_dir)


def headers_of(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Those parts of the stored ``headers`` that can hold the orders of ``lines``."""
    parts = [r[0] for r in lines.where("order_id IS NOT NULL").select(_header_part()).distinct().collect()]  # HEADER_PARTS at most
    return headers.where(F.col("part").isin(parts)).drop("part")


def sales_batch(lines: DataFrame, batch_id: int, headers: DataFrame, partials_dir: str, kpi_dir: str) -> None:
    """Join a batch of landed lines to the stored order headers and refresh the days it touches.

    Only the parts of the headers that the batch's orders fall into are read.

    Each batch stores per (day, order) partial sums once, by batch id and
    month; then only the months the batch touched are recomputed from their
    partials (the read is pruned to those month partitions) and replaced in
    the KPI table, partitioned by month, by dynamic partition overwrite. Late
    lines therefore update old days, and a retried batch replaces its own
    partials. Months keep the partition count small while bounding the
    work one late line causes to its month.
    """
    spark = lines.sparkSession
    joined = sales.order_lines(headers_of(lines, headers), staging.stage_order_items(lines))
    partial = joined.groupBy(day_start("order_date").alias("sales_day"), "order_id").agg(
        F.sum("line_total").alias("revenue"), F.count("line_total").alias("priced_lines")
    )
    write_batch(partial.withColumn("month_key", _month_key("sales_day")), partials_dir, batch_id, ["month_key"])
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(PARTIAL_SCHEMA).add("month_key", "string")
    stored = read_batches(spark, partials_dir, schema)
    # the months one batch touches, bounded by the calendar: read to prune the stored partials by month
    touched = [r[0] for r in stored.where(F.col("batch") == batch_id).select("month_key").distinct().collect()]
    months = stored.where(F.col("month_key").isin(touched))
    kpi = months.groupBy("month_key", "sales_day").agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.sum("revenue").cast("decimal(31,2)").alias("revenue"),
        F.sum("priced_lines").alias("_priced"),
    ).select(
        "month_key", "sales_day", "orders_count", "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.col("_priced").cast("double")).alias("avg_order_value"),
    )
    kpi.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month_key").parquet(kpi_dir)


def run_daily_sales_stream(spark: SparkSession, landing_dir: str, headers_dir: str, work_dir: str,
                           checkpoint_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Process every landed order-lines file not yet processed; returns the daily KPI table.

    ``headers_dir`` holds the order headers, as :func:`store_headers` writes them.
    """
    headers = spark.read.parquet(headers_dir)
    stream = read_landing_stream(spark, landing_dir, "order_lines", files_per_trigger)
    partials_dir, kpi_dir = f"{work_dir}/partials", f"{work_dir}/kpi"
    query = (
        stream.writeStream.foreachBatch(lambda df, i: sales_batch(df, i, headers, partials_dir, kpi_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.parquet(kpi_dir).select("sales_day", "orders_count", "revenue", "avg_order_value") \
        .orderBy(F.asc_nulls_last("sales_day"))
