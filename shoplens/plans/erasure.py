"""Erasing customers who were deleted at the source, as privacy rules demand."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import shared_dir
from shoplens.sources.sinks import publish_tables
from shoplens.sources.tables import table_path

PERSONAL = ["shop_customers", "customer_extracts"]  # their rows go
TRAFFIC = ["shop_orders", "web_events"]  # their rows stay, without the customer


class ErasureError(RuntimeError):
    """Raised when a table to be published still names an erased customer."""


def deleted_customers(extracts: DataFrame) -> DataFrame:
    """The ids that some dump holds but the latest one does not. Who has returned is not deleted."""
    latest = extracts.agg(F.max("extract_ts").alias("latest"))  # one row
    seen = extracts.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("extract_ts").alias("seen"))
    return seen.join(F.broadcast(latest), F.col("seen") < F.col("latest")).select("customer_id")


def without_customers(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """All rows, with ``customer_id`` NULL where it is an erased one."""
    gone = erased.select(F.col("customer_id").alias("_gone"))
    kept = F.when(F.col("_gone").isNull(), F.col("customer_id")).alias("customer_id")
    return rows.join(gone, F.col("customer_id") == F.col("_gone"), "left").select(
        *[kept if c == "customer_id" else F.col(f"`{c}`") for c in rows.columns])


def erase_customers(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Publish the raw tables below ``root`` without the deleted customers, all of them or none.

    Customer records lose the rows of erased customers. Orders and events keep theirs, so that revenue
    and traffic stay as they were, but no longer name the customer. Returns, per table, its rows before
    and how many were removed and changed. If an erased id is left anywhere, nothing is published.
    """
    raw = {name: spark.read.parquet(table_path(raw_dir, name)) for name in PERSONAL + TRAFFIC}
    erased = deleted_customers(raw["customer_extracts"]).checkpoint()
    cleaned = {name: raw[name].join(erased, "customer_id", "left_anti").select(*raw[name].columns) for name in PERSONAL}
    cleaned |= {name: without_customers(raw[name], erased) for name in TRAFFIC}

    def accept(written: dict[str, DataFrame]) -> None:
        for name, rows in written.items():
            if not rows.join(erased, "customer_id", "left_semi").isEmpty():
                raise ErasureError(f"{name} still names an erased customer")

    paths = publish_tables(spark, cleaned, root, accept=accept)
    report = []
    for name, path in paths.items():
        rows, named = raw[name].agg(F.count(F.lit(1)), F.count("customer_id")).first()
        left, still_named = spark.read.parquet(path).agg(F.count(F.lit(1)), F.count("customer_id")).first()
        report.append((name, rows, rows - left, named - still_named if name in TRAFFIC else 0))
    return spark.createDataFrame(report, "table_name string, rows bigint, removed bigint, changed bigint")


def customer_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """What erasing the deleted customers removes from and changes in each raw table."""
    return erase_customers(spark, base_dir, f"{shared_dir(spark)}/erased-{uuid.uuid4().hex}")
