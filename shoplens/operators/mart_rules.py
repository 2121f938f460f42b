"""Tests of marts, to run before readers see them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MartRules:
    """The columns that identify a row, and the values that some columns may take."""

    key: tuple[str, ...]
    accepted: dict[str, tuple[str, ...]] = field(default_factory=dict)


class MartTestError(RuntimeError):
    """Raised when a mart has several rows for one key, or a value that it must not have."""


def rule_results(mart: DataFrame, rules: MartRules) -> list[tuple[str, int, int]]:
    """(test, rows, failing rows) of each test, from one grouping of the mart by its key.

    ``unique`` fails for rows whose whole key occurs more than once, where NULL equals NULL;
    ``not_null`` for rows with NULL in a key column; ``accepted_values`` for rows with a value that is
    not listed, NULL included.
    """
    refused = F.lit(False)
    for column, values in rules.accepted.items():
        refused |= ~F.coalesce(F.col(column).isin(*values), F.lit(False))
    missing = F.lit(False)
    for column in rules.key:
        missing |= F.col(column).isNull()
    by_key = mart.groupBy(*rules.key).agg(F.count(F.lit(1)).alias("_n"), F.count_if(refused).alias("_refused"))
    rows, *failures = by_key.agg(
        F.sum("_n"), F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.sum(F.when(missing, F.col("_n"))), F.sum("_refused")).first()
    tests = ["unique", "not_null"] + ["accepted_values"] * bool(rules.accepted)
    return [(test, rows or 0, failed or 0) for test, failed in zip(tests, failures)]
