"""Visits to the shop: runs of a customer's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTED = {"views": "view", "carts": "add_to_cart", "purchases": "purchase"}


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event id: the one that was received first."""
    others = [c for c in events.columns if c != "event_id"]
    return events.groupBy("event_id").agg(F.min_by(F.struct(*others), "received_at").alias("row")).select("event_id", "row.*")


def web_sessions(events: DataFrame) -> DataFrame:
    """One row per visit of a customer, with its first and last time and its events by type.

    A pause of more than 30 minutes ends a visit. Events within one half hour of the clock are never
    further apart than that, so they are first added up by customer and half hour. That leaves at most 48 rows
    a day for the windows below, however many events a customer has.
    """
    known = first_deliveries(events).where("customer_id IS NOT NULL")
    counts = [F.count(F.lit(1)).alias("events"), *(F.count_if(F.col("event_type") == t).alias(n) for n, t in COUNTED.items())]
    half_hours = known.groupBy(
        "customer_id", F.to_date("timestamp").alias("day"), F.floor((F.hour("timestamp") * 60 + F.minute("timestamp")) / 30).alias("half")
    ).agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), *counts)
    in_time = Window.partitionBy("customer_id").orderBy("session_start")
    pause = F.col("session_start") - F.lag("session_end").over(in_time) > F.expr("INTERVAL 30 MINUTES")
    numbered = half_hours.withColumn("new", pause.cast("int")).withColumn("session", F.sum("new").over(in_time))
    return numbered.groupBy("customer_id", F.coalesce("session", F.lit(0)).alias("session")).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *(F.sum(c).alias(c) for c in ("events", *COUNTED)),
    ).drop("session")
