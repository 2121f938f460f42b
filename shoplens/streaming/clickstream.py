"""Clickstream streams: validated ingestion and the live conversion funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from shoplens.functions import cents
from shoplens.operators import funnel
from shoplens.sources.tables import RAW_SCHEMAS
from shoplens.streaming.common import read_batches, read_landing_stream, run_available, write_batch

EVENT_TYPES = ("view", "add_to_cart", "remove_from_cart", "purchase")
EVENT_COLUMNS = ["event_id", "customer_id", "event_type", "page", "timestamp", "product_id", "price", "received_at"]
ID_PARTS = 32
IDS = StructType([StructField("event_id", StringType()), StructField("part", IntegerType())])


def invalid_reason(event_types=EVENT_TYPES):
    """Why an event is rejected, or NULL when it is valid (exact comparison of the type)."""
    return (
        F.when(F.col("event_id").isNull(), F.lit("missing event_id"))
        .when(F.col("customer_id").isNull(), F.lit("missing customer_id"))
        .when(F.col("event_type").isNull() | ~F.col("event_type").isin(*event_types), F.lit("unknown event_type"))
    )


def ingest_batch(batch: DataFrame, batch_id: int, events_dir: str, quarantine_dir: str, ids_dir: str) -> None:
    """Quarantine invalid events and append new valid ones, each event id once.

    Within the batch the earliest delivery of each event id wins; deliveries of ids already stored
    are dropped, however late they come and whatever else changed in them. The ids of stored events are
    kept in ``ids_dir`` by their hash, and a batch looks only into the parts that its own ids fall into.
    A retried batch replaces only its own output.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        marked = batch.withColumn("reason", invalid_reason())
        write_batch(marked.where(F.col("reason").isNotNull()), quarantine_dir, batch_id)
        valid = marked.where(F.col("reason").isNull()).drop("reason")
        cols = [c for c in EVENT_COLUMNS if c != "event_id"]
        earliest = valid.groupBy("event_id").agg(F.min_by(F.struct(*cols), "received_at").alias("_e")).select(
            "event_id", "_e.*"
        )
        part = F.pmod(F.xxhash64("event_id"), F.lit(ID_PARTS)).cast("int")
        parts = [r[0] for r in valid.select(part).distinct().collect()]  # ID_PARTS at most
        stored = read_batches(spark, ids_dir, IDS).where((F.col("batch") != batch_id) & F.col("part").isin(parts))
        fresh = earliest.join(stored.select("event_id"), "event_id", "left_anti").select(
            *EVENT_COLUMNS[:-2], cents("price", "price").alias("price"), "received_at").persist()
        try:
            write_batch(fresh.select("event_id", part.alias("part")).repartition("part"), ids_dir, batch_id, ["part"])
            write_batch(fresh, events_dir, batch_id)
        finally:
            fresh.unpersist()
    finally:
        batch.unpersist()


def _stored_schema():
    fields = [f if f.name != "price" else StructField("price", DecimalType(10, 2), True)
              for f in RAW_SCHEMAS["web_events"].fields]
    return StructType(fields)


def run_events_ingest(spark: SparkSession, landing_dir: str, events_dir: str, quarantine_dir: str,
                      checkpoint_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Ingest every landed clickstream file not yet processed; returns the clean events table.

    The ids of stored events lie beside ``events_dir``, in a folder of the same name that ends in ``-ids``.
    """
    ids_dir = f"{events_dir.rstrip('/')}-ids"
    stream = read_landing_stream(spark, landing_dir, "web_events", files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, i: ingest_batch(df, i, events_dir, quarantine_dir, ids_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_batches(spark, events_dir, _stored_schema()).drop("batch")


STEP_SCHEMA = "customer_id string, view_time timestamp_ntz, cart_time timestamp_ntz, purchase_time timestamp_ntz"


def run_funnel_stream(spark: SparkSession, landing_dir: str, steps_dir: str, checkpoint_dir: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Keep per-customer latest step times current; returns the one-row funnel over them.

    The per-customer maxima are a streaming aggregation whose state holds one
    row per customer; each batch writes the customers it changed, and the
    latest row per customer is the current step table.
    """
    from shoplens.operators.staging import stage_events

    stream = read_landing_stream(spark, landing_dir, "web_events", files_per_trigger)
    steps = funnel.funnel_steps(stage_events(stream))
    query = (
        steps.writeStream.outputMode("update")
        .foreachBatch(lambda df, i: write_batch(df, steps_dir, i))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return funnel.conversion_funnel(current_steps(spark, steps_dir))


def current_steps(spark: SparkSession, steps_dir: str) -> DataFrame:
    """The latest step times per customer from the batches written so far."""
    from pyspark.sql.types import _parse_datatype_string

    rows = read_batches(spark, steps_dir, _parse_datatype_string(STEP_SCHEMA))
    return rows.groupBy("customer_id").agg(
        F.max_by(F.struct("view_time", "cart_time", "purchase_time"), "batch").alias("_s")
    ).select("customer_id", "_s.*")
