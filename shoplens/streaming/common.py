"""Shared pieces of the streaming jobs: sources, event time and idempotent sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import ntz
from shoplens.sources.tables import RAW_SCHEMAS

EPOCH = "1970-01-01 00:00:00"


def read_landing_stream(spark: SparkSession, landing_dir: str, name: str, files_per_trigger: int = 1,
                        fmt: str = "parquet") -> DataFrame:
    """A stream over the landing files of a raw table, oldest file first, with its declared schema."""
    return (
        spark.readStream.format(fmt)
        .schema(RAW_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .load(landing_dir)
    )


def event_time(col: Column | str) -> Column:
    """The instant of a zone-less time read as UTC, as the timestamp type watermarks need."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz(EPOCH), c))


def zoneless(col: Column | str) -> Column:
    """Back from an instant to the zone-less wall-clock time in UTC."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), ntz(EPOCH))


def after_watermark(condition: Column, event_column: str = "_event") -> Column:
    """A row filter that stays above the watermark.

    Spark pushes a filter that does not read the event-time column below the
    watermark, and down into the file scan, where it would also hide the rows
    that only carry event time. Mentioning the (never NULL) event-time column
    keeps the filter after the watermark has seen every row.
    """
    return condition | F.col(event_column).isNull()


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output to its own folder, replacing an earlier attempt of it.

    A batch re-run after a failure overwrites what it wrote before, so each
    batch's output lands exactly once. ``partition_by`` adds partition
    folders inside the batch folder, so later reads can prune by them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch={batch_id:012d}")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All batches written by :func:`write_batch`, with their batch number."""
    from pyspark.sql.types import LongType, StructField, StructType
    from pyspark.sql.utils import AnalysisException

    with_batch = StructType([*schema.fields, StructField("batch", LongType(), True)])
    try:
        return spark.read.schema(with_batch).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], with_batch)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
