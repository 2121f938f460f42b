"""Table and column profiles computed as distributed aggregates.

Every statistic is an aggregate over the whole table. Exact quantiles and
average ranks come from distributed sorts (see :mod:`shoplens.operators.ranking`)
rather than from aggregates that hold every distinct value of a column in
one task; the ``_approx`` variants use sketches for very large tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, TimestampNTZType, TimestampType

from shoplens.functions import decimals, significant
from shoplens.operators.ranking import with_running_sum

QUANTILES = (("p05", 0.05), ("p25", 0.25), ("p50", 0.50), ("p75", 0.75), ("p95", 0.95))

NUMERIC_COLUMNS = [
    "column_name", "n", "sum", "mean", "stddev", "variance", "p05", "p25", "p50", "p75", "p95", "iqr",
    "skewness", "kurtosis", "zeros", "negatives",
]


def profile_table(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows (rows minus distinct rows).

    One grouped aggregation over all columns gives both the distinct rows and,
    weighted by their counts, the missing cells.
    """
    cols = df.columns
    nulls_in_row = sum((F.col(c).isNull().cast("bigint") for c in cols), F.lit(0).cast("bigint"))
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_nulls", nulls_in_row)
    totals = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.coalesce(F.sum(F.col("_n") * F.col("_nulls")), F.lit(0)).cast("bigint").alias("missing_cells"),
    )
    n_columns = len(cols)
    return totals.select(
        "n_rows",
        F.lit(n_columns).cast("int").alias("n_columns"),
        "missing_cells",
        (F.try_divide(F.col("missing_cells").cast("double"), (F.col("n_rows") * n_columns).cast("double"))
         * F.lit(100.0)).alias("missing_percent"),
        (F.col("n_rows") - F.col("_distinct")).alias("duplicate_rows"),
    )


def _as_text(c: Column, dtype) -> Column:
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.when(
            F.date_format(c, "SSSSSS") == "000000", F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        ).otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return c.cast("string")


def profile_columns(df: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """One row per column: type, non-NULL and NULL counts, distinct values,
    minimum and maximum as text, and the character-length range of strings.

    All columns are profiled in one aggregation; exact distinct counts are
    planned by Spark as one expand-and-shuffle, approximate ones as
    HyperLogLog++ sketches merged across tasks.
    """
    aggs = []
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        distinct = F.count_distinct(c) if exact else F.approx_count_distinct(c, rsd)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(c.isNull()).alias(f"m{i}"),
            distinct.alias(f"d{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
        ]
        if isinstance(f.dataType, StringType):
            aggs += [F.min(F.length(c)).alias(f"ll{i}"), F.max(F.length(c)).alias(f"lh{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        is_text = isinstance(f.dataType, StringType)
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                F.col(f"m{i}").cast("bigint").alias("missing"),
                F.col(f"d{i}").cast("bigint").alias("distinct"),
                _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
                _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
                (F.col(f"ll{i}") if is_text else F.lit(None)).cast("int").alias("min_length"),
                (F.col(f"lh{i}") if is_text else F.lit(None)).cast("int").alias("max_length"),
            )
        )
    return wide.select(F.inline(F.array(*rows)))


def _moments(df: DataFrame, names: list[str]) -> DataFrame:
    """Per column: count, sum, mean, sample spread, bias-corrected shape, zeros and negatives.

    Every column is summarised in the same aggregation pass (each aggregate
    skips that column's NULLs), then unpivoted to one row per column.
    """
    aggs = []
    for i, name in enumerate(names):
        x = F.col(f"`{name}`").cast("double")
        # whole numbers are added up exactly
        whole = isinstance(df.schema[name].dataType, IntegralType)
        total = F.sum(F.col(f"`{name}`").cast("decimal(20,0)")).cast("double") if whole else F.sum(x)
        aggs += [
            F.count(x).alias(f"n{i}"), total.alias(f"s{i}"), F.avg(x).alias(f"a{i}"),
            F.stddev_samp(x).alias(f"sd{i}"), F.var_samp(x).alias(f"v{i}"), F.var_pop(x).alias(f"m2{i}"),
            F.skewness(x).alias(f"g1{i}"), F.kurtosis(x).alias(f"g2{i}"),
            F.count_if(x == 0).alias(f"z{i}"), F.count_if(x < 0).alias(f"ng{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, name in enumerate(names):
        n = F.col(f"n{i}").cast("double")
        usable = F.col(f"m2{i}") > 0
        skew = F.when(usable & (F.col(f"n{i}") > 2), F.col(f"g1{i}") * F.sqrt(n * (n - 1)) / (n - 2))
        kurt = F.when(usable & (F.col(f"n{i}") > 3),
                      ((n + 1) * F.col(f"g2{i}") + 6) * (n - 1) / ((n - 2) * (n - 3)))
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"s{i}").alias("sum"),
            significant(F.col(f"a{i}")).alias("mean"), significant(F.col(f"sd{i}")).alias("stddev"),
            significant(F.col(f"v{i}")).alias("variance"), significant(skew).alias("skewness"),
            significant(kurt).alias("kurtosis"), F.col(f"z{i}").alias("zeros"), F.col(f"ng{i}").alias("negatives"),
        ))
    return wide.select(F.inline(F.array(*rows)))


def _with_positions(counts: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Add which places each value takes among its group's sorted rows: after ``_from``, up to ``_to``, of ``_n``.

    ``counts`` has one row per group and distinct ``value``, with its number of rows in ``_c``. All
    groups share one distributed sort, in which a frequent value is a single row.
    """
    running = with_running_sum(counts, [*map(F.asc, groups), F.asc(value)], "_c", "_through")
    spans = running.groupBy(*groups).agg(F.sum("_c").alias("_n"), F.min(F.col("_through") - F.col("_c")).alias("_before"))
    # one row per group, and groups are columns or pairs of columns
    return (
        running.join(F.broadcast(spans), groups)
        .withColumn("_to", F.col("_through") - F.col("_before"))
        .withColumn("_from", F.col("_to") - F.col("_c"))
        .drop("_through", "_before")
    )


def _exact_quantiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """Linear-interpolated quantiles of each column that has values."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("x")) for c in columns])
    counts = df.select(F.inline(cells)).where("x IS NOT NULL").groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("_c"))
    aggs, cols = [F.max("_n").alias("_n")], []
    for key, p in QUANTILES:
        h = (F.col("_n") - 1) * F.lit(p)
        for side, place in (("lo", F.floor(h) + 1), ("hi", F.least(F.floor(h) + 2, F.col("_n")))):
            aggs.append(F.max(F.when((F.col("_from") < place) & (place <= F.col("_to")), F.col("x"))).alias(f"{key}_{side}"))
        low, high = F.col(f"{key}_lo"), F.col(f"{key}_hi")
        cols.append(significant(low + (h - F.floor(h)) * (high - low)).alias(key))
    out = _with_positions(counts, ["column_name"], "x").groupBy("column_name").agg(*aggs).select("column_name", *cols)
    return out.withColumn("iqr", significant(F.col("p75") - F.col("p25")))


def _approx_quantiles(df: DataFrame, name: str, accuracy: int) -> DataFrame:
    x = F.col(f"`{name}`").cast("double")
    probs = [p for _, p in QUANTILES]
    q = df.select(x.alias("x")).where(F.col("x").isNotNull()).agg(
        F.percentile_approx("x", probs, accuracy).alias("_q")
    )
    cols = [F.col("_q")[i].alias(key) for i, (key, _) in enumerate(QUANTILES)]
    return q.select(*cols).withColumn("iqr", F.col("p75") - F.col("p25"))


def profile_numeric(df: DataFrame, columns: list[str] | None = None, exact: bool = True,
                    accuracy: int = 10000) -> DataFrame:
    """One row per numeric column over its non-NULL values.

    Quantiles interpolate linearly between order statistics (exact), or come
    from ``percentile_approx`` with rank error about n / ``accuracy``.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    if exact:
        quantiles = _exact_quantiles(df, columns)
    else:
        each = [_approx_quantiles(df, name, accuracy).withColumn("column_name", F.lit(name)) for name in columns]
        quantiles = reduce(DataFrame.unionByName, each)
    # one row per column on both sides: a small join
    return _moments(df, columns).join(F.broadcast(quantiles), "column_name", "left").select(*NUMERIC_COLUMNS)


def profile_histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of a numeric column; the maximum falls in the last bin.

    The range is a one-row aggregate joined to every value; bin counts are a
    grouped count, and all bins appear through a join to the bin numbers.
    """
    spark = df.sparkSession
    x = df.select(F.col(f"`{column}`").cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 0
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    # the range is one row
    binned = x.crossJoin(F.broadcast(bounds)).select(
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.lit(bins), (F.floor((F.col("x") - F.col("lo")) / width) + 1).cast("int")))
        .cast("int")
        .alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(
        F.broadcast(bounds)
    ).where((F.col("hi") > F.col("lo")) | (F.col("bin") == 1))
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width)
    upper = F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width)
    return all_bins.join(counts, "bin", "left").select(
        "bin", lower.alias("lower"), upper.alias("upper"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def profile_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Most common, smallest and largest non-NULL values with their counts.

    Each list is a top-k over the grouped counts, which Spark runs as a
    per-partition top-k followed by a merge of k rows per partition.
    """
    counts = (
        df.where(F.col(f"`{column}`").isNotNull())
        .groupBy(F.col(f"`{column}`").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lists = [
        ("most_common", [F.desc("n"), F.asc("value")]),
        ("smallest", [F.asc("value")]),
        ("largest", [F.desc("value")]),
    ]
    result = None
    for kind, order in lists:
        top = counts.orderBy(*order).limit(k)
        # at most k rows: numbering them in one partition is bounded
        ranked = top.select(
            F.lit(kind).alias("kind"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            F.col("value").cast("string").alias("value"),
            "n",
        )
        result = ranked if result is None else result.unionByName(ranked)
    return result


def profile_correlations(df: DataFrame, columns: list[str], methods=("pearson", "spearman")) -> DataFrame:
    """Pearson and Spearman coefficients per unordered column pair.

    Each pair uses the rows where both values are present.
    """
    known = {"pearson": _pearson_all, "spearman": _spearman_all}
    for method in methods:
        if method not in known:
            raise ValueError(f"unknown correlation method {method}")
    cols = sorted(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    return reduce(DataFrame.unionByName, [known[m](df, pairs) for m in known if m in methods])


def _spearman_all(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Spearman coefficients of every pair, from the counts of its distinct value combinations.

    Tied values share the mean of their positions. One sort ranks both columns of all pairs; ranks
    are taken from the middle one, which keeps their products small.
    """
    cells = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"`{a}`").cast("double").alias("_x"),
                 F.col(f"`{b}`").cast("double").alias("_y")) for a, b in pairs
    ])
    counts = (
        df.select(F.inline(cells)).where("_x IS NOT NULL AND _y IS NOT NULL")
        .groupBy("a", "b", "_x", "_y").agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    )
    sides = F.array(*[F.struct(F.lit(s).alias("_side"), F.col(f"_{s}").alias("_v")) for s in ("x", "y")])
    values = counts.select("a", "b", "_c", F.inline(sides)).groupBy("a", "b", "_side", "_v").agg(F.sum("_c").alias("_c"))
    ranks = _with_positions(values, ["a", "b", "_side"], "_v").select(
        "a", "b", "_side", "_v", ((F.col("_from") + F.col("_to") - F.col("_n")) / F.lit(2.0)).alias("_rank")
    )
    x = ranks.where("_side = 'x'").select("a", "b", F.col("_v").alias("_x"), F.col("_rank").alias("_rx"))
    y = ranks.where("_side = 'y'").select("a", "b", F.col("_v").alias("_y"), F.col("_rank").alias("_ry"))
    xx, yy, xy = (F.sum(F.col("_c") * F.col(p) * F.col(q)) for p, q in (("_rx", "_rx"), ("_ry", "_ry"), ("_rx", "_ry")))
    found = counts.join(x, ["a", "b", "_x"]).join(y, ["a", "b", "_y"]).groupBy("a", "b").agg(
        decimals(F.when((xx > 0) & (yy > 0), xy / (F.sqrt(xx) * F.sqrt(yy)))).alias("coefficient")
    )
    # one row per pair, also for those without values
    return df.sparkSession.createDataFrame(pairs, "a string, b string").join(F.broadcast(found), ["a", "b"], "left").select(
        "a", "b", F.lit("spearman").alias("method"), "coefficient"
    )


def _pearson_all(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Pearson coefficients of every pair in one aggregation pass.

    Each pair's inputs are masked to the rows where both values are present,
    since sample covariance and deviations skip NULLs.
    """
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
        x = F.when(both, F.col(f"`{a}`").cast("double"))
        y = F.when(both, F.col(f"`{b}`").cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"), F.var_samp(x).alias(f"vx{i}"), F.var_samp(y).alias(f"vy{i}"),
                 F.covar_samp(x, y).alias(f"c{i}"), F.stddev_samp(x).alias(f"sx{i}"),
                 F.stddev_samp(y).alias(f"sy{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit("pearson").alias("method"),
            decimals(F.when((F.col(f"n{i}") >= 2) & (F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0),
                            F.try_divide(F.col(f"c{i}"), F.col(f"sx{i}") * F.col(f"sy{i}")))).alias("coefficient"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def profile_cramers_v(df: DataFrame, a: str, b: str) -> DataFrame:
    """Bias-corrected Cramér's V of two categorical columns.

    Pearson's chi-squared comes from the non-empty cells only, using
    chi2 = sum(O^2 / E) - n, so the full contingency table is never built.
    """
    pair = df.select(F.col(f"`{a}`").alias("_a"), F.col(f"`{b}`").alias("_b")).where(
        F.col("_a").isNotNull() & F.col("_b").isNotNull()
    )
    cells = pair.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_o"))
    by_a = cells.groupBy("_a").agg(F.sum("_o").alias("_ra"))
    by_b = cells.groupBy("_b").agg(F.sum("_o").alias("_cb"))
    totals = by_a.agg(F.sum("_ra").alias("n"), F.count(F.lit(1)).alias("r")).crossJoin(
        by_b.agg(F.count(F.lit(1)).alias("k"))
    )
    joined = cells.join(by_a, "_a").join(by_b, "_b")
    ratio = joined.agg(F.sum(F.col("_o").cast("double") * F.col("_o") / (F.col("_ra").cast("double") * F.col("_cb")))
                       .alias("_s"))
    n = F.col("n").cast("double")
    r = F.col("r").cast("double")
    k = F.col("k").cast("double")
    chi2 = n * F.col("_s") - n
    phi2 = chi2 / n
    phi2c = F.greatest(F.lit(0.0), phi2 - (k - 1) * (r - 1) / (n - 1))
    rc = r - (r - 1) * (r - 1) / (n - 1)
    kc = k - (k - 1) * (k - 1) / (n - 1)
    denom = F.least(kc - 1, rc - 1)
    v = F.when((F.col("n") > 1) & (denom > 0), F.sqrt(phi2c / denom))
    return totals.crossJoin(ratio).select(F.lit(a).alias("a"), F.lit(b).alias("b"), decimals(v).alias("v"))


WARNING_THRESHOLDS = {"missing": 0.05, "zeros": 0.10, "skewed": 20.0}


def profile_warnings(df: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Flags columns that are constant, all-unique, often missing, zero-heavy or skewed."""
    t = {**WARNING_THRESHOLDS, **(thresholds or {})}
    cols = profile_columns(df)
    numeric_names = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    base = cols.crossJoin(rows)
    if numeric_names:
        shape = _moments(df, numeric_names).select("column_name", "zeros", "skewness")
        base = base.join(shape, "column_name", "left")
    else:
        base = base.withColumn("zeros", F.lit(None).cast("bigint")).withColumn("skewness", F.lit(None).cast("double"))
    rows_d = F.col("rows").cast("double")
    flags = F.array(
        F.when(F.col("distinct") == 1, F.lit("constant")),
        F.when((F.col("rows") > 0) & (F.col("distinct") == F.col("rows")), F.lit("unique")),
        F.when(F.try_divide(F.col("missing").cast("double"), rows_d) >= t["missing"], F.lit("missing")),
        F.when(F.try_divide(F.col("zeros").cast("double"), rows_d) >= t["zeros"], F.lit("zeros")),
        F.when(F.abs(F.col("skewness")) > t["skewed"], F.lit("skewed")),
    )
    return base.select("column_name", F.explode(flags).alias("warning")).where(F.col("warning").isNotNull())
