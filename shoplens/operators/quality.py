"""Data-quality checks, suites and the gate that stops bad raw data.

A check returns one row: check_name, column_name, element_count,
missing_count, unexpected_count, unexpected_percent, success. It passes when
the passing share of the rows it considers is at least ``mostly``, or when it
considers no rows. All row-level checks on one table are evaluated in a
single aggregation pass; a uniqueness check adds one grouped aggregation on
its column, whose partial aggregation keeps a hot value cheap.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = [
    "check_name", "column_name", "element_count", "missing_count", "unexpected_count",
    "unexpected_percent", "success",
]


@dataclass(frozen=True)
class CheckSpec:
    """One configured check: its type, column and required passing share."""

    check_type: str
    column_name: str
    mostly: float = 1.0
    value_set: tuple[str, ...] | None = None
    check_id: int | None = None
    suite: str | None = None
    table_name: str | None = None
    extra: dict = field(default_factory=dict, compare=False)


class QualityGateError(RuntimeError):
    """Raised when a suite fails; carries the one-row suite summary."""

    def __init__(self, suite: str, failed: list[str], summary: DataFrame):
        super().__init__(f"quality gate failed for suite {suite}: {', '.join(failed)}")
        self.suite = suite
        self.failed = failed
        self.summary = summary


def _row_level_aggregates(spec: CheckSpec, i: int) -> list[Column]:
    c = F.col(spec.column_name)
    missing = F.count_if(c.isNull()).alias(f"_m{i}")
    if spec.check_type == "not_null":
        return [missing, F.count_if(c.isNull()).alias(f"_u{i}")]
    if spec.check_type == "accepted_values":
        values = list(spec.value_set or ())
        bad = c.isNotNull() & ~c.isin(values) if values else c.isNotNull()
        return [missing, F.count_if(bad).alias(f"_u{i}")]
    raise ValueError(f"not a row-level check: {spec.check_type}")


def check_unique(df: DataFrame, column: str, mostly: float = 1.0) -> DataFrame:
    """Every non-NULL row whose value occurs more than once is unexpected."""
    return run_checks(df, [CheckSpec("unique", column, mostly)])


def check_not_null(df: DataFrame, column: str, mostly: float = 1.0) -> DataFrame:
    """NULL rows are unexpected, out of all rows."""
    spec = CheckSpec("not_null", column, mostly)
    return run_checks(df, [spec])


def check_accepted_values(df: DataFrame, column: str, values, mostly: float = 1.0) -> DataFrame:
    """Non-NULL values outside ``values`` (exact comparison) are unexpected."""
    spec = CheckSpec("accepted_values", column, mostly, tuple(values))
    return run_checks(df, [spec])


def _row_level_counts(df: DataFrame, specs: list[tuple[int, CheckSpec]]) -> DataFrame:
    """One aggregation pass for every NULL and accepted-value check on a table, one row per check."""
    aggs = [F.count(F.lit(1)).alias("element_count")]
    for i, s in specs:
        aggs.extend(_row_level_aggregates(s, i))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).alias("_spec"),
            F.col("element_count").alias("element_count"),
            F.col(f"_m{i}").cast("bigint").alias("missing_count"),
            F.col(f"_u{i}").cast("bigint").alias("unexpected_count"),
        )
        for i, _ in specs
    ]
    return wide.select(F.inline(F.array(*rows)))


def _unique_counts_many(df: DataFrame, specs: list[tuple[int, CheckSpec]]) -> DataFrame:
    """Every uniqueness check on a table from one scan and one grouped count.

    Each row contributes one (check, value) pair per checked column; values
    are compared as text, which keeps equality for every column type. Partial
    counts before the shuffle keep a very frequent value cheap.
    """
    pairs = F.array(*[
        F.struct(F.lit(i).alias("_spec"), F.col(f"`{s.column_name}`").cast("string").alias("_v")) for i, s in specs
    ])
    per_value = df.select(F.inline(pairs)).groupBy("_spec", "_v").agg(F.count(F.lit(1)).alias("_n"))
    counted = per_value.groupBy("_spec").agg(
        F.sum("_n").cast("bigint").alias("element_count"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("missing_count"),
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("unexpected_count"),
    )
    # an empty table has no groups: report zero counts for each check
    every = df.sparkSession.createDataFrame([(i,) for i, _ in specs], "_spec int")
    # one row per check on both sides
    return every.join(F.broadcast(counted), "_spec", "left").select(
        "_spec",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("element_count", "missing_count", "unexpected_count")],
    )


def run_checks(df: DataFrame, specs: list[CheckSpec]) -> DataFrame:
    """Evaluate checks on one table: one pass for the row-level checks, one for all uniqueness checks.

    Returns one row per spec, with ``check_id`` and ``suite`` prepended when
    the specs carry them.
    """
    for s in specs:
        if s.check_type not in ("unique", "not_null", "accepted_values"):
            raise ValueError(f"unknown check type {s.check_type}")
    indexed = list(enumerate(specs))
    row_level = [(i, s) for i, s in indexed if s.check_type != "unique"]
    unique = [(i, s) for i, s in indexed if s.check_type == "unique"]
    counts = None
    if row_level:
        counts = _row_level_counts(df, row_level)
    if unique:
        part = _unique_counts_many(df, unique)
        counts = part if counts is None else counts.unionByName(part)
    meta = df.sparkSession.createDataFrame(
        [(i, s.check_id, s.suite, s.check_type, s.column_name, float(s.mostly)) for i, s in indexed],
        "_spec int, check_id bigint, suite string, check_name string, column_name string, mostly double",
    )
    joined = counts.join(F.broadcast(meta), "_spec")  # one row per configured check
    considered = F.when(F.col("check_name") == "not_null", F.col("element_count")).otherwise(
        F.col("element_count") - F.col("missing_count")
    )
    share_failed = F.try_divide(F.col("unexpected_count").cast("double"), considered.cast("double"))
    result = joined.select(
        "_spec", "check_id", "suite", "check_name", "column_name", "element_count", "missing_count",
        "unexpected_count", (share_failed * F.lit(100.0)).alias("unexpected_percent"),
        F.when(considered == 0, F.lit(True)).otherwise(F.lit(1.0) - share_failed >= F.col("mostly")).alias("success"),
    )
    if all(s.check_id is None for s in specs):
        return result.select(*RESULT_COLUMNS)
    return result.select("check_id", "suite", *RESULT_COLUMNS)


def specs_from_table(check_specs: DataFrame) -> list[CheckSpec]:
    """Read the suite configuration.

    The configuration table holds one row per configured check, a handful of
    rows, so it is read to the driver to build the plan; the checks themselves
    run on the executors.
    """
    rows = check_specs.orderBy("check_id").collect()
    return [
        CheckSpec(
            check_type=r["check_type"],
            column_name=r["column_name"],
            mostly=float(r["mostly"]),
            value_set=tuple(r["value_set"]) if r["value_set"] is not None else None,
            check_id=r["check_id"],
            suite=r["suite"],
            table_name=r["table_name"],
        )
        for r in rows
    ]


def run_suite(tables: dict[str, DataFrame], specs: list[CheckSpec]) -> DataFrame:
    """One result row per check; each table is scanned once for its row-level checks."""
    by_table: dict[str, list[CheckSpec]] = {}
    for s in specs:
        by_table.setdefault(s.table_name, []).append(s)
    result = None
    for name, table_specs in by_table.items():
        part = run_checks(tables[name], table_specs)
        result = part if result is None else result.unionByName(part)
    return result


def suite_statistics(results: DataFrame) -> DataFrame:
    """Per suite: checks evaluated, passed and failed; the suite passes if all pass."""
    return results.groupBy("suite").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(F.col("success")).alias("successful"),
        F.count_if(~F.col("success")).alias("unsuccessful"),
        (F.count_if(F.col("success")).cast("double") / F.count(F.lit(1)).cast("double") * F.lit(100.0))
        .alias("success_percent"),
        F.bool_and("success").alias("success"),
    )


def quality_gate(tables: dict[str, DataFrame], specs: list[CheckSpec], suite: str) -> DataFrame:
    """Evaluate a suite and raise :class:`QualityGateError` unless every check passes.

    Only the suite's summary row and the names of failed checks reach the
    driver. Returns the one-row summary when the suite passes.
    """
    chosen = [s for s in specs if s.suite == suite]
    if not chosen:
        raise ValueError(f"no checks configured for suite {suite}")
    results = run_suite(tables, chosen).cache()
    summary = suite_statistics(results).cache()
    row = summary.first()
    if row is None or not row["success"]:
        failed = [
            f"{r['check_name']}({r['column_name']})"
            for r in results.where(~F.col("success")).select("check_name", "column_name").collect()
        ]
        raise QualityGateError(suite, failed, summary)
    return summary


def failing_rows(df: DataFrame, spec: CheckSpec) -> DataFrame:
    """The rows a check counts as unexpected, with all their columns.

    For uniqueness the repeated values are found by a grouped count and the
    rows are kept by a left-semi join, so every offending row appears as often
    as in the input.
    """
    c = F.col(spec.column_name)
    if spec.check_type == "not_null":
        return df.where(c.isNull())
    if spec.check_type == "accepted_values":
        values = list(spec.value_set or ())
        return df.where(c.isNotNull() & ~c.isin(values)) if values else df.where(c.isNotNull())
    if spec.check_type == "unique":
        repeated = (
            df.where(c.isNotNull()).groupBy(c.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select("_v")
        )
        return df.join(repeated, c == repeated["_v"], "left_semi")
    raise ValueError(f"unknown check type {spec.check_type}")
