"""The same results stated in SQL (DuckDB dialect): the profiles."""

PROFILE_TABLE_SQL = """
WITH g AS (
  SELECT COUNT(*) AS n,
         (CASE WHEN order_id IS NULL THEN 1 ELSE 0 END + CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END
          + CASE WHEN order_date IS NULL THEN 1 ELSE 0 END + CASE WHEN status IS NULL THEN 1 ELSE 0 END
          + CASE WHEN total_amount IS NULL THEN 1 ELSE 0 END + CASE WHEN loaded_at IS NULL THEN 1 ELSE 0 END)
           AS nulls
  FROM shop_orders GROUP BY order_id, customer_id, order_date, status, total_amount, loaded_at),
t AS (SELECT SUM(n) AS n_rows, COUNT(*) AS d, SUM(n * nulls) AS missing_cells FROM g)
SELECT CAST(n_rows AS BIGINT) AS n_rows, 6 AS n_columns, CAST(missing_cells AS BIGINT) AS missing_cells,
       CAST(missing_cells AS DOUBLE) / CAST(n_rows * 6 AS DOUBLE) * 100 AS missing_percent,
       CAST(n_rows - d AS BIGINT) AS duplicate_rows
FROM t"""


def _text_column(name: str, kind: str) -> str:
    if kind == "timestamp_ntz":
        render = ("CASE WHEN microsecond({v}) % 1000000 = 0 THEN strftime({v}, '%Y-%m-%d %H:%M:%S') "
                  "ELSE strftime({v}, '%Y-%m-%d %H:%M:%S.%f') END")
        lo, hi = render.format(v=f"MIN({name})"), render.format(v=f"MAX({name})")
        lengths = "CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)"
    elif kind == "string":
        lo, hi = f"MIN({name})", f"MAX({name})"
        lengths = f"CAST(MIN(length({name})) AS INTEGER), CAST(MAX(length({name})) AS INTEGER)"
    else:
        lo, hi = f"CAST(MIN({name}) AS VARCHAR)", f"CAST(MAX({name}) AS VARCHAR)"
        lengths = "CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)"
    return (f"SELECT '{name}' AS column_name, '{kind}' AS data_type, COUNT({name}) AS n, "
            f"COUNT(*) - COUNT({name}) AS missing, COUNT(DISTINCT {name}) AS \"distinct\", "
            f"{lo} AS min_value, {hi} AS max_value, {lengths} FROM shop_customers")


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    _text_column(n, k)
    for n, k in [("customer_id", "string"), ("email", "string"), ("signup_date", "timestamp_ntz"),
                 ("country", "string"), ("city", "string"), ("age", "int")]
).replace("CAST(MIN(length(customer_id)) AS INTEGER)", "CAST(MIN(length(customer_id)) AS INTEGER) AS min_length", 1) \
 .replace("CAST(MAX(length(customer_id)) AS INTEGER) FROM", "CAST(MAX(length(customer_id)) AS INTEGER) AS max_length FROM", 1)


def sig(expr: str) -> str:
    """Round a double expression to 12 significant digits, as the profiles report them."""
    return f"CAST(printf('%.11e', {expr}) AS DOUBLE)"


def _numeric_sql(table: str, columns: list[str], cast_expr: str = "CAST({c} AS DOUBLE)") -> str:
    parts = []
    for c in columns:
        x = cast_expr.format(c=c)
        parts.append(f"""
SELECT '{c}' AS column_name, COUNT(x) AS n, {sig('SUM(x)')} AS sum, {sig('AVG(x)')} AS mean,
       {sig('CASE WHEN COUNT(x) > 1 THEN stddev_samp(x) END')} AS stddev,
       {sig('CASE WHEN COUNT(x) > 1 THEN var_samp(x) END')} AS variance,
       {sig('quantile_cont(x, 0.05)')} AS p05, {sig('quantile_cont(x, 0.25)')} AS p25,
       {sig('quantile_cont(x, 0.5)')} AS p50, {sig('quantile_cont(x, 0.75)')} AS p75,
       {sig('quantile_cont(x, 0.95)')} AS p95,
       {sig(sig('quantile_cont(x, 0.75)') + ' - ' + sig('quantile_cont(x, 0.25)'))} AS iqr,
       {sig('CASE WHEN COUNT(x) > 2 AND var_pop(x) > 0 THEN skewness(x) END')} AS skewness,
       {sig('CASE WHEN COUNT(x) > 3 AND var_pop(x) > 0 THEN kurtosis(x) END')} AS kurtosis,
       COUNT(*) FILTER (WHERE x = 0) AS zeros, COUNT(*) FILTER (WHERE x < 0) AS negatives
FROM (SELECT {x} AS x FROM {table}) WHERE x IS NOT NULL""")
    return "\nUNION ALL\n".join(parts)


PROFILE_NUMERIC_SQL = _numeric_sql("order_lines", ["quantity", "unit_price", "total_price"])

CUSTOMER_DIMENSION_PROFILE_SQL = _numeric_sql(
    """(SELECT customer_id, CAST(COUNT(DISTINCT order_id) AS DOUBLE) AS total_orders,
              CAST(SUM(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2))) AS DOUBLE) AS lifetime_value
       FROM shop_orders GROUP BY customer_id)""",
    ["total_orders", "lifetime_value"],
)

PROFILE_HISTOGRAM_SQL = """
WITH v AS (SELECT total_amount AS x FROM shop_orders WHERE total_amount IS NOT NULL),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 50.0 AS w FROM v HAVING COUNT(*) > 0),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 51) t(i), b WHERE b.hi > b.lo OR i = 1),
c AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1 ELSE least(50, CAST(floor((v.x - b.lo) / b.w) AS INTEGER) + 1) END AS bin,
         COUNT(*) AS n
  FROM v, b GROUP BY 1)
SELECT bins.bin,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (bins.bin - 1) * b.w END AS lower,
       CASE WHEN b.hi = b.lo THEN b.hi ELSE b.lo + bins.bin * b.w END AS upper,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM bins CROSS JOIN b LEFT JOIN c ON bins.bin = c.bin"""

PROFILE_VALUES_SQL = """
WITH c AS (SELECT country AS value, COUNT(*) AS n FROM shop_customers WHERE country IS NOT NULL GROUP BY 1),
r AS (
  SELECT 'most_common' AS kind, CAST(row_number() OVER (ORDER BY n DESC, value ASC) AS INTEGER) AS rank, value, n
  FROM c
  UNION ALL
  SELECT 'smallest', CAST(row_number() OVER (ORDER BY value ASC) AS INTEGER), value, n FROM c
  UNION ALL
  SELECT 'largest', CAST(row_number() OVER (ORDER BY value DESC) AS INTEGER), value, n FROM c)
SELECT kind, rank, value, n FROM r WHERE rank <= 10"""


def _pair_sql(a: str, b: str) -> str:
    pair = f"(SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM order_lines " \
           f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
    coef = ("CAST(printf('%.12f', CASE WHEN COUNT(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 "
            "THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END) AS DOUBLE)")
    ranks = (f"(SELECT rank() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS x, "
             f"rank() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS y FROM {pair})")
    return (f"SELECT '{a}' AS a, '{b}' AS b, 'pearson' AS method, {coef} AS coefficient FROM {pair}\n"
            f"UNION ALL SELECT '{a}', '{b}', 'spearman', {coef} FROM {ranks}")


PROFILE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    _pair_sql(a, b) for a, b in [("quantity", "total_price"), ("quantity", "unit_price"),
                                 ("total_price", "unit_price")]
)

PROFILE_CRAMERS_V_SQL = """
WITH p AS (SELECT event_type AS a, page AS b FROM web_events WHERE event_type IS NOT NULL AND page IS NOT NULL),
cells AS (SELECT a, b, COUNT(*) AS o FROM p GROUP BY a, b),
ra AS (SELECT a, SUM(o) AS ra FROM cells GROUP BY a),
cb AS (SELECT b, SUM(o) AS cb FROM cells GROUP BY b),
t AS (SELECT (SELECT SUM(o) FROM cells) AS n, (SELECT COUNT(*) FROM ra) AS r, (SELECT COUNT(*) FROM cb) AS k,
             (SELECT SUM(CAST(o AS DOUBLE) * o / (CAST(ra AS DOUBLE) * cb))
              FROM cells JOIN ra USING (a) JOIN cb USING (b)) AS s),
v AS (
  SELECT CAST(n AS DOUBLE) AS n, CAST(r AS DOUBLE) AS r, CAST(k AS DOUBLE) AS k, s,
         greatest(0.0, (n * s - n) / n - (k - 1) * (r - 1) / (n - 1)) AS phi2c FROM t)
SELECT 'event_type' AS a, 'page' AS b,
       CAST(printf('%.12f', CASE WHEN n > 1 AND least(k - (k - 1) * (k - 1) / (n - 1), r - (r - 1) * (r - 1) / (n - 1)) - 1 > 0
            THEN sqrt(phi2c / least(k - (k - 1) * (k - 1) / (n - 1) - 1, r - (r - 1) * (r - 1) / (n - 1) - 1))
       END) AS DOUBLE) AS v
FROM v"""


def _warning_inputs(name: str, numeric: bool) -> str:
    x = f"CAST({name} AS DOUBLE)"
    zeros = f"COUNT(*) FILTER (WHERE {x} = 0)" if numeric else "CAST(NULL AS BIGINT)"
    skew = (f"CASE WHEN COUNT({x}) > 2 AND var_pop({x}) > 0 THEN skewness({x}) END" if numeric
            else "CAST(NULL AS DOUBLE)")
    return (f"SELECT '{name}' AS column_name, COUNT(DISTINCT {name}) AS d, COUNT(*) - COUNT({name}) AS m, "
            f"COUNT(*) AS n, {zeros} AS z, {skew} AS sk FROM order_lines")


PROFILE_WARNINGS_SQL = "WITH c AS (\n" + "\nUNION ALL\n".join(
    _warning_inputs(name, numeric)
    for name, numeric in [("item_id", False), ("order_id", False), ("product_id", False), ("quantity", True),
                          ("unit_price", True), ("total_price", True), ("loaded_at", False)]
) + """)
SELECT column_name, warning FROM c, LATERAL (VALUES
  ('constant', d = 1), ('unique', n > 0 AND d = n), ('missing', CAST(m AS DOUBLE) / n >= 0.05),
  ('zeros', CAST(z AS DOUBLE) / n >= 0.10), ('skewed', abs(sk) > 20)) AS t(warning, flagged)
WHERE flagged"""
