"""Type-2 history (slowly changing dimension) as pure DataFrame functions.

A history row is a version of a key: the source columns, ``scd_id``,
``valid_from`` and ``valid_to`` (NULL while open). Merging never rewrites a
table in place; callers write each merged history to a new location.

Rules, for a source row and the key's open version:

* no version of the key: insert with valid_from = updated_at;
* open version and a later updated_at: close it at the new updated_at and
  insert the new row;
* equal or earlier updated_at: no change, even if other columns differ;
* with ``close_deleted``: an open key missing from the source closes at
  ``run_ts``, and a key with only closed versions that returns reopens at the
  later of its updated_at and ``run_ts``.

Source rows whose key repeats within the source, or whose updated_at is NULL,
are rejected: they produce no version and leave their key untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import ntz


def _ts(value) -> Column:
    return ntz(value)


def scd_id(key: str, valid_from: Column) -> Column:
    """Version id: a hash of the key and the version's start, unique per (key, valid_from)."""
    text = F.concat_ws("|", F.col(key).cast("string"), F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return F.md5(text)


def keyed_source(source: DataFrame, key: str, updated_at: str) -> DataFrame:
    """One row per source key: ``_k``, its row count ``_copies``, its row ``_row`` and ``_ok``.

    ``_row`` is exact when the key has one row; ``_ok`` marks keys that are
    accepted (not NULL, one row, updated_at present). One grouped
    aggregation with partial counts, so a heavily repeated key stays cheap.
    """
    grouped = source.groupBy(F.col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first(F.struct(*source.columns)).alias("_row"),
    )
    ok = F.col("_k").isNotNull() & (F.col("_copies") == 1) & F.col(f"_row.{updated_at}").isNotNull()
    return grouped.withColumn("_ok", ok)


def split_source(source: DataFrame, key: str, updated_at: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a reason).

    Accepted rows come straight from the per-key aggregation; rejected rows
    are the source rows of the other keys, found by a semi-join on the key,
    and are only computed when asked for (a quarantine table).
    """
    keyed = keyed_source(source, key, updated_at)
    accepted = keyed.where(F.col("_ok")).select("_row.*")
    bad = keyed.where(~F.col("_ok")).select("_k", "_copies")
    rows = source.join(bad, source[key].eqNullSafe(bad["_k"]), "left_semi")
    counted = rows.join(bad, rows[key].eqNullSafe(bad["_k"]), "inner")
    reason = (
        F.when(F.col(key).isNull(), F.lit("null key"))
        .when(F.col("_copies") > 1, F.lit("repeated key"))
        .otherwise(F.lit("null updated_at"))
    )
    rejected = counted.withColumn("reason", reason).drop("_k", "_copies")
    return accepted, rejected


def snapshot_initial(source: DataFrame, key: str, updated_at: str, columns: list[str] | None = None) -> DataFrame:
    """Open one version per accepted source row, valid from its updated_at."""
    columns = columns or source.columns
    accepted, _ = split_source(source.select(*columns), key, updated_at)
    return accepted.select(
        *columns,
        scd_id(key, F.col(updated_at)).alias("scd_id"),
        F.col(updated_at).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )


def snapshot_merge(
    history: DataFrame,
    source: DataFrame,
    key: str,
    updated_at: str,
    columns: list[str] | None = None,
    close_deleted: bool = False,
    run_ts=None,
    with_closed: bool = True,
) -> DataFrame:
    """The whole history after merging ``source`` (see the module rules).

    No merge changes a version that was closed before it. ``with_closed=False`` leaves those out, for
    tables that keep them where they are.

    The source is reduced to one row per key (its row, its copies and
    whether it is accepted); one full outer join of the open versions with
    that decides every key, and closed versions pass through untouched. Only
    keys that are new to the open set are checked against closed history,
    through a join with the distinct closed keys.
    """
    columns = columns or [c for c in history.columns if c not in ("scd_id", "valid_from", "valid_to")]
    out_cols = [*columns, "scd_id", "valid_from", "valid_to"]
    if close_deleted and run_ts is None:
        raise ValueError("close_deleted needs run_ts")
    run = _ts(run_ts) if run_ts is not None else None

    keyed = keyed_source(source.select(*columns), key, updated_at)

    closed = history.where(F.col("valid_to").isNotNull()).select(*out_cols)
    open_ = history.where(F.col("valid_to").isNull()).select(*out_cols)

    o = open_.select(F.col(key).alias("_k"), F.struct(*out_cols).alias("_o"))
    s = keyed.select("_k", F.col("_copies"), F.when(F.col("_ok"), F.col("_row")).alias("_s"))
    j = o.join(s, "_k", "full_outer")

    has_open = F.col("_o").isNotNull()
    in_source = F.col("_copies").isNotNull()
    has_src = F.col("_s").isNotNull()
    newer = has_src & (F.col(f"_s.{updated_at}") > F.col("_o.valid_from"))

    # open versions that stay as they are; a rejected key counts as present
    keep = j.where(has_open & ~newer)
    if close_deleted:
        closed_deleted = keep.where(~in_source).select(
            *[F.col(f"_o.{c}") for c in columns],
            F.col("_o.scd_id"),
            F.col("_o.valid_from"),
            F.greatest(run, F.col("_o.valid_from")).alias("valid_to"),
        )
        kept = keep.where(in_source).select("_o.*")
    else:
        kept = keep.select("_o.*")
        closed_deleted = None

    updated = j.where(has_open & newer)
    closed_by_update = updated.select(
        *[F.col(f"_o.{c}") for c in columns],
        F.col("_o.scd_id"),
        F.col("_o.valid_from"),
        F.col(f"_s.{updated_at}").alias("valid_to"),
    )
    new_versions = updated.select(
        *[F.col(f"_s.{c}").alias(c) for c in columns],
        scd_id("_k", F.col(f"_s.{updated_at}")).alias("scd_id"),
        F.col(f"_s.{updated_at}").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )

    inserts = j.where(~has_open & has_src).select("_k", "_s")
    closed_keys = closed.select(F.col(key).alias("_k")).distinct().withColumn("_returning", F.lit(True))
    inserts = inserts.join(closed_keys, "_k", "left")
    if close_deleted:
        start = F.when(F.col("_returning").isNotNull(), F.greatest(F.col(f"_s.{updated_at}"), run)).otherwise(
            F.col(f"_s.{updated_at}")
        )
    else:
        start = F.col(f"_s.{updated_at}")
    inserted = inserts.withColumn("_start", start).select(
        *[F.col(f"_s.{c}").alias(c) for c in columns],
        scd_id("_k", F.col("_start")).alias("scd_id"),
        F.col("_start").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )

    parts = [kept, closed_by_update, new_versions, inserted]
    if with_closed:
        parts.append(closed)
    if closed_deleted is not None:
        parts.append(closed_deleted)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def with_version_at(facts: DataFrame, versions: DataFrame, key: str, at: str, columns: list[str]) -> DataFrame:
    """Every fact once, with ``columns`` and the start (``version_from``) of its key's version valid at ``at``.

    A version is valid from valid_from until before valid_to. The versions of a key must not overlap.
    Without a valid version, or with a NULL key or time, the added columns are NULL.
    """
    known = versions.select(F.col(key).alias("_key"), F.col("valid_to").alias("_to"), *columns, F.col("valid_from").alias("version_from"))
    valid = (F.col("version_from") <= F.col(at)) & (F.col("_to").isNull() | (F.col(at) < F.col("_to")))
    return facts.join(known, (F.col(key) == F.col("_key")) & valid, "left").drop("_key", "_to")
