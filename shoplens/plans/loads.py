"""Raw loads: replacing the raw layer from landing files, and upserting order headers."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.refresh import PUBLISHED
from shoplens.session import shared_dir
from shoplens.sources.parts import PartedTable
from shoplens.sources.sinks import path_exists, publish_tables
from shoplens.sources.tables import RAW_SCHEMAS, read_landing, table_path

LANDING_TABLES = ["products", "shop_customers", "customer_extracts", "shop_orders", "order_lines", "web_events",
                  "task_runs"]


def load_replace(spark: SparkSession, landing_dir: str, raw_root: str, tables=LANDING_TABLES) -> DataFrame:
    """Replace every raw table from its landing files, all together or none.

    Every table is conformed to its declared schema before anything is
    written, so a missing column or unreadable type fails the whole load and
    leaves the raw layer as it was. The new tables are written to a fresh
    version and made current in one step. Returns each table's row count.
    """
    frames = {name: read_landing(spark, table_path(landing_dir, name), name) for name in tables}
    paths = publish_tables(spark, frames, raw_root)
    rows = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, PUBLISHED)


def raw_load_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the raw tables after replacing them all from landing files."""
    return load_replace(spark, base_dir, f"{shared_dir(spark)}/raw-{uuid.uuid4().hex}")


ORDER_COLUMNS = list(RAW_SCHEMAS["shop_orders"].fieldNames())


def latest_by_key(rows: DataFrame, key: str, version: str) -> DataFrame:
    """One row per key: the one with the greatest ``version`` (partial aggregation before the shuffle)."""
    cols = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*cols), version).alias("_r")).select(key, "_r.*")


def _order_month() -> Column:
    """The part of the current orders table that an order lies in."""
    return F.coalesce(F.date_format("order_date", "'m'yyyy-MM"), F.lit("undated"))


def _merge_orders(table: PartedTable, batch: DataFrame, note: dict) -> None:
    """Merge new rows of orders, rewriting only the months that they and the earlier rows of the same orders lie in."""
    def months(rows: DataFrame) -> set[str]:
        return {r[0] for r in rows.select(_order_month()).distinct().collect()}  # one per calendar month

    touched, stored = months(batch), table.read()
    if stored is not None:  # an order may have moved to another month; this reads ids and dates only
        touched |= months(stored.join(batch.select("order_id").distinct(), "order_id", "left_semi"))
        before = table.read(touched)
        batch = batch if before is None else before.unionByName(batch)
    table.commit(latest_by_key(batch, "order_id", "loaded_at").select(*ORDER_COLUMNS), _order_month(), touched, note)


def upsert_orders(spark: SparkSession, orders: DataFrame, root: str, days_per_commit: int | None = None) -> DataFrame:
    """Merge the pending daily loads of order headers into the current orders table.

    A load is the rows of one calendar day of loaded_at. A load is pending until the number of its
    rows and the latest loaded_at among them equal those recorded when it was last merged, so late
    loads and additions to earlier ones are merged too. ``days_per_commit`` are merged at a time
    (all at once by default: latest-wins merging is order independent, so merging several loads
    together, or one again, equals merging each once). The table is stored by order month, and a commit
    rewrites only the months that its loads touch. It records the loads with them, so a stopped job
    resumes where it was. Rows with a NULL order_id go to the reject table, whose part for a load is
    replaced with it.
    """
    table = PartedTable(spark, f"{root.rstrip('/')}/orders")
    merged = table.note or {}
    dated = orders.where("loaded_at IS NOT NULL").withColumn("load_day", F.to_date("loaded_at"))
    loads = dated.groupBy("load_day").agg(F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("last"))
    found = {r["load_day"].isoformat(): [r["n"], r["last"].isoformat()] for r in loads.collect()}  # one row per day
    days = sorted(day for day, figures in found.items() if merged.get(day) != figures)
    step = days_per_commit or max(1, len(days))
    rejects = f"{root}/rejects"
    if days and not path_exists(spark, rejects):
        # an empty part with the columns, so that the table can be read while nothing was rejected
        orders.limit(0).write.parquet(f"{rejects}/load_day=__HIVE_DEFAULT_PARTITION__")
    for i in range(0, len(days), step):
        chunk = days[i:i + step]
        batch = dated.where(F.col("load_day").isin([dt.date.fromisoformat(day) for day in chunk]))
        (batch.where(F.col("order_id").isNull()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_day").parquet(rejects))
        merged |= {day: found[day] for day in chunk}
        _merge_orders(table, batch.where(F.col("order_id").isNotNull()).select(*ORDER_COLUMNS), merged)
    current = table.read()
    return spark.createDataFrame([], orders.select(*ORDER_COLUMNS).schema) if current is None else current


def orders_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders after merging every daily load, latest load winning."""
    from shoplens.sources import read_raw

    root = f"{shared_dir(spark)}/orders_current-{uuid.uuid4().hex}"
    return upsert_orders(spark, read_raw(spark, base_dir, "shop_orders"), root)
