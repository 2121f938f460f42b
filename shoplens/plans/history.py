"""Customer history jobs: daily dump snapshots and the dimension history.

Each merge writes the open versions and those that it closes, and then
records them, with the last input applied, in a small file. Versions closed
earlier keep their files. A stopped job resumes after the recorded input;
re-applying an input changes nothing because the merge is idempotent.
Writing also cuts the lineage, so a long replay never builds an ever-growing plan.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import ntz
from shoplens.operators import history
from shoplens.plans import marts
from shoplens.session import shared_dir
from shoplens.sources import read_raw
from shoplens.sources.parts import PartedTable
from shoplens.sources.sinks import path_exists

EXTRACT_COLUMNS = ["customer_id", "email", "country", "city", "age", "updated_at"]
DIMENSION_COLUMNS = ["customer_id", "first_order_date", "last_order_date", "total_orders", "lifetime_value"]


class HistoryStore:
    """A history below a root folder: the open versions, and for each merge those that it closed."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartedTable(spark, root)

    def applied(self) -> str | None:
        """The last input merged."""
        return self.table.note

    def current(self) -> DataFrame | None:
        return self.table.read()

    def merge(self, source: DataFrame, updated_at: str, columns: list[str], run_ts: dt.datetime, applied: str) -> DataFrame:
        """Merge one input, keyed by customer, with deletes closed at ``run_ts``, and note it as ``applied``."""
        current = self.current()
        if current is None:
            merged = history.snapshot_initial(source, "customer_id", updated_at, columns)
        else:
            merged = history.snapshot_merge(current, source, "customer_id", updated_at, columns, close_deleted=True,
                                            run_ts=run_ts, with_closed=False)
        closed = f"closed-{uuid.uuid4().hex}"
        part = F.when(F.col("valid_to").isNull(), F.lit("open")).otherwise(F.lit(closed))
        self.table.commit(merged, part, ["open", closed], applied)
        found = self.current()
        return merged.limit(0) if found is None else found


def dump_times(extracts: DataFrame) -> list[dt.datetime]:
    """The distinct dump times in order: one value per daily dump, read to plan the replay."""
    return [r[0] for r in extracts.select("extract_ts").distinct().orderBy("extract_ts").collect()]


def _dump(extracts: DataFrame, ts) -> DataFrame:
    return extracts.where(F.col("extract_ts") == ntz(ts)).select(*EXTRACT_COLUMNS)


def snapshot_initial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer history opened from the first daily dump."""
    extracts = read_raw(spark, base_dir, "customer_extracts")
    first = dump_times(extracts)[0]
    return history.snapshot_initial(_dump(extracts, first), "customer_id", "updated_at", EXTRACT_COLUMNS)


def _second_merge(spark: SparkSession, base_dir: str, close_deleted: bool) -> DataFrame:
    extracts = read_raw(spark, base_dir, "customer_extracts")
    times = dump_times(extracts)
    initial = history.snapshot_initial(_dump(extracts, times[0]), "customer_id", "updated_at", EXTRACT_COLUMNS)
    return history.snapshot_merge(
        initial, _dump(extracts, times[1]), "customer_id", "updated_at", EXTRACT_COLUMNS,
        close_deleted=close_deleted, run_ts=times[1],
    )


def snapshot_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer history after merging the second dump."""
    return _second_merge(spark, base_dir, close_deleted=False)


def snapshot_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer history after merging the second dump, closing deleted customers."""
    return _second_merge(spark, base_dir, close_deleted=True)


def replay_dumps(spark: SparkSession, extracts: DataFrame, root: str) -> DataFrame:
    """Apply every dump after the last one recorded under ``root``, in time order.

    The first dump opens the history; each later one is merged with deletes
    closed at its extract time. Rejected rows of every dump are appended to a
    quarantine table with their extract time. A dump older than the last one
    applied that was never applied itself cannot be merged any more and raises.
    """
    store = HistoryStore(spark, root)
    times = dump_times(extracts)
    done = dt.datetime.fromisoformat(store.applied()) if store.applied() else None
    current = store.current()
    for ts in times:
        rejects = f"{root}/quarantine/extract={ts:%Y%m%dT%H%M%S}"
        if done is not None and ts <= done:
            if not path_exists(spark, rejects):
                raise ValueError(f"the dump of {ts} came after that of {done} was applied")
            continue
        dump = _dump(extracts, ts)
        _, rejected = history.split_source(dump, "customer_id", "updated_at")
        rejected.withColumn("extract_ts", ntz(ts)).write.mode("overwrite").parquet(rejects)
        current = store.merge(dump, "updated_at", EXTRACT_COLUMNS, ts, ts.isoformat())
    return current


def customer_snapshot_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer history after replaying every daily dump in order."""
    root = f"{shared_dir(spark)}/customer_history-{uuid.uuid4().hex}"
    return replay_dumps(spark, read_raw(spark, base_dir, "customer_extracts"), root)


def sales_fact_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales facts with where the customer lived, and how old they were, when the order was placed."""
    facts = marts.sales_fact(spark, base_dir).drop("unique_products")
    return history.with_version_at(facts, customer_snapshot_replay(spark, base_dir), "customer_id", "order_date", ["country", "city", "age"])


def load_day(loaded_at: Column | str) -> Column:
    """The day whose nightly load takes a row in. One loaded at midnight belongs to the day that ends."""
    return F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), loaded_at))


def dimension_history(orders: DataFrame) -> DataFrame:
    """The customer dimension's type-2 history over nightly loads, in one plan.

    Equivalent to building the dimension after each load day d (orders with
    loaded_at up to the end of d) and merging it with key customer_id and
    updated_at = last_order_date. Because the dimension only grows, its
    last_order_date never falls, so a version opens exactly on the days it
    rises, holding that day's dimension values, and closes when the next one
    opens. Orders are first reduced to per-(customer, load day) partial
    aggregates, so the per-customer window holds at most one row per load day
    however many orders a customer has; distinct orders count on the day an
    order id is first loaded.
    """
    o = orders.where(F.col("customer_id").isNotNull() & F.col("loaded_at").isNotNull()).withColumn("_day", load_day("loaded_at"))
    first_seen = o.where(F.col("order_id").isNotNull()).groupBy("customer_id", "order_id").agg(
        F.min("_day").alias("_day")
    )
    new_orders = first_seen.groupBy("customer_id", "_day").agg(F.count(F.lit(1)).alias("_new_orders"))
    daily = o.groupBy("customer_id", "_day").agg(
        F.min("order_date").alias("_min"),
        F.max("order_date").alias("_max"),
        F.sum("total_amount").alias("_amount"),
    )
    per_day = daily.join(new_orders, ["customer_id", "_day"], "left")
    upto = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select(
        "customer_id",
        "_day",
        F.min("_min").over(upto).alias("first_order_date"),
        F.max("_max").over(upto).alias("last_order_date"),
        F.coalesce(F.sum("_new_orders").over(upto), F.lit(0)).cast("bigint").alias("total_orders"),
        F.sum("_amount").over(upto).cast("decimal(20,2)").alias("lifetime_value"),
    )
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    opened = running.where(F.col("last_order_date").isNotNull()).withColumn(
        "_prev", F.lag("last_order_date").over(by_day)
    ).where(F.col("_prev").isNull() | (F.col("last_order_date") > F.col("_prev")))
    by_version = Window.partitionBy("customer_id").orderBy("last_order_date")
    return opened.select(
        *DIMENSION_COLUMNS,
        F.col("last_order_date").alias("valid_from"),
        F.lead("last_order_date").over(by_version).alias("valid_to"),
    )


def dim_customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 history of the customer dimension over nightly order loads."""
    from shoplens.operators import staging

    raw = read_raw(spark, base_dir, "shop_orders")
    staged = staging.stage_orders(raw, keep=("loaded_at",))
    return dimension_history(staged)


def merge_load_day(spark: SparkSession, orders: DataFrame, day: dt.date, store: HistoryStore) -> DataFrame:
    """One nightly step: rebuild the dimension from orders loaded up to ``day`` and merge it."""
    from shoplens.operators import sales

    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    loaded = orders.where(F.col("loaded_at") <= ntz(end))
    dim = sales.customer_dimension(loaded).where(
        F.col("customer_id").isNotNull() & F.col("last_order_date").isNotNull()
    )
    return store.merge(dim, "last_order_date", DIMENSION_COLUMNS, end, day.isoformat())


def nightly_dimension_history(spark: SparkSession, orders: DataFrame, root: str,
                              until: dt.date | None = None) -> DataFrame:
    """Merge every load day after the last one recorded under ``root``, in order.

    ``orders`` are staged order headers carrying loaded_at. This is the
    incremental form of :func:`dimension_history`; a stopped run resumes
    from the day after the last merged one.
    """
    store = HistoryStore(spark, root)
    done = dt.date.fromisoformat(store.applied()) if store.applied() else None
    days = [r[0] for r in orders.where("loaded_at IS NOT NULL").select(load_day("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    current = store.current()
    for day in days:
        if (done is not None and day <= done) or (until is not None and day > until):
            continue
        current = merge_load_day(spark, orders, day, store)
    return current
