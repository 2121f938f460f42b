"""Hand-worked cases on five orders and six lines (made up for the test).

o4 has no lines, i6 names an unknown order o9, p9 is not in the catalogue and
p4 never sells, so the NULL customer, the NULL month and ties all appear.
"""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from shoplens.functions import whole_months
from shoplens.operators import baskets, cohorts, funnel, growth, products, sales, segments, sessions
from shoplens.operators.ranking import tile_of_rank, with_global_rank

D = dt.datetime


@pytest.fixture(scope="module")
def tables(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", D(2023, 1, 10, 10), "delivered", 30.0), ("o2", "c1", D(2024, 3, 15, 9), "cancelled", 50.0),
         ("o3", "c2", D(2023, 1, 20, 12), "shipped", 15.0), ("o4", "c2", D(2023, 3, 5, 8), "pending", 99.0),
         ("o5", "c3", D(2023, 3, 31, 23), "delivered", 5.0)],
        "order_id string, customer_id string, order_date timestamp_ntz, status string, total_amount double",
    ).withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)"))
    items = spark.createDataFrame(
        [("i1", "o1", "p1", 2, 10.0, 20.0), ("i2", "o1", "p2", 1, 15.0, 15.0), ("i3", "o2", "p1", 4, 10.0, 40.0),
         ("i4", "o3", "p3", 3, 5.0, 15.0), ("i5", "o5", "p9", 1, 4.0, 4.0), ("i6", "o9", "p9", 1, 6.0, 6.0)],
        "item_id string, order_id string, product_id string, quantity int, unit_price double, total_price double",
    ).withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)")) \
     .withColumn("total_price", F.col("total_price").cast("decimal(10,2)"))
    catalogue = spark.createDataFrame(
        [(f"p{i}", f"product {i}", "Books", 10.0) for i in range(1, 5)],
        "product_id string, product_name string, category string, price double",
    ).withColumn("price", F.col("price").cast("decimal(10,2)"))
    return orders, items, catalogue


def _by(rows, key="customer_id"):
    return {r[key]: r for r in rows}


def test_joins_and_facts(tables):
    orders, items, catalogue = tables
    lines = sales.order_lines(orders, items)
    assert lines.count() == 5 and sales.enriched_lines(items, catalogue, orders).count() == 6
    facts = {r["order_id"]: (float(r["total_revenue"]), r["unique_products"]) for r in sales.sales_fact(lines).collect()}
    assert facts == {"o1": (35.0, 2), "o2": (40.0, 1), "o3": (15.0, 1), "o5": (4.0, 1)}
    dim = {r["customer_id"]: (r["total_orders"], float(r["lifetime_value"]))
           for r in sales.customer_dimension(orders).collect()}
    assert dim == {"c1": (2, 80.0), "c2": (2, 114.0), "c3": (1, 5.0)}
    day = [r for r in sales.daily_sales(lines).collect() if r["sales_day"] == D(2023, 1, 10)][0]
    assert (day["orders_count"], float(day["revenue"]), day["avg_order_value"]) == (1, 35.0, 17.5)


def test_retention(tables):
    orders, _, _ = tables
    got = {(r["cohort_month"], r["order_month"]): r["retention_rate"] for r in cohorts.cohort_retention(orders).collect()}
    assert got == {(D(2023, 1, 1), D(2023, 1, 1)): 100.0, (D(2023, 1, 1), D(2023, 3, 1)): 50.0,
                   (D(2023, 1, 1), D(2024, 3, 1)): 50.0, (D(2023, 3, 1), D(2023, 3, 1)): 100.0}


def test_rfm_scores_with_null_customer(tables):
    orders, items, catalogue = tables
    metrics = segments.rfm_metrics(sales.enriched_lines(items, catalogue, orders))
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"])
           for r in segments.rfm_scores(metrics).collect()}
    assert got == {"c1": (2, 4, 4), "c2": (4, 1, 3), "c3": (3, 2, 1), None: (1, 3, 2)}


def test_abc_ties_share_a_class(tables):
    orders, items, catalogue = tables
    shares = products.cumulative_share(products.product_revenue(sales.enriched_lines(items, catalogue, orders)))
    got = {r["product_id"]: (r["cumulative_percent"], r["abc_class"]) for r in products.abc_analysis(shares).collect()}
    assert got == {"p1": (60.0, "A"), "p2": (90.0, "B"), "p3": (90.0, "B"), "p9": (100.0, "C")}


def test_growth_with_null_month_last(tables):
    orders, items, catalogue = tables
    rows = growth.sales_dynamics(growth.monthly_revenue(sales.enriched_lines(items, catalogue, orders))).collect()
    got = [(r["month"], float(r["revenue"]), None if r["mom_growth"] is None else round(r["mom_growth"], 6))
           for r in rows]
    assert got == [(D(2023, 1, 1), 50.0, None), (D(2023, 3, 1), 4.0, -92.0), (D(2024, 3, 1), 40.0, 900.0),
                   (None, 6.0, -85.0)]


def test_funnel_rates(spark):
    events = spark.createDataFrame(
        [("c1", "view"), ("c1", "add_to_cart"), ("c1", "purchase"), ("c2", "purchase"), ("c3", "view"),
         ("c4", "remove_from_cart")], "customer_id string, event_type string",
    ).withColumn("timestamp", F.lit("2025-01-01 10:00:00").cast("timestamp_ntz"))
    row = funnel.conversion_funnel(funnel.funnel_steps(events)).first()
    assert (row["total_customers"], row["views"], row["carts"], row["purchases"]) == (4, 2, 1, 2)
    assert (row["view_to_cart_rate"], row["cart_to_purchase_rate"]) == (25.0, 200.0)
    no_carts = funnel.conversion_funnel(funnel.funnel_steps(events.where("event_type != 'add_to_cart'"))).first()
    assert no_carts["cart_to_purchase_rate"] is None
    empty = funnel.conversion_funnel(funnel.funnel_steps(events.limit(0))).collect()
    assert len(empty) == 1 and empty[0]["total_customers"] == 0


def test_tiles_of_seven_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "v int")
    ranked = with_global_rank(df, [F.asc("v")], "r")
    tiles = [r["t"] for r in ranked.select(tile_of_rank(F.col("r"), 7, 5).alias("t")).orderBy("t").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]


def test_segment_rule_counts(spark):
    triples = spark.createDataFrame(list(itertools.product(range(1, 6), repeat=3)), "recency int, frequency int, monetary int")
    got = {r["segment"]: r["n"] for r in
           segments.rfm_segments(triples.withColumn("customer_id", F.lit("c"))).groupBy("segment")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"Champions": 4, "Loyal": 14, "New Loyal": 4, "Promising": 4, "Need Attention": 9, "At Risk": 8,
                   "Other": 82}


def test_month_field_difference(spark):
    df = spark.createDataFrame([(D(2023, 1, 31, 12), D(2023, 2, 28, 12)), (D(2023, 1, 31, 12), D(2023, 3, 1, 6))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_months("a", "b")).collect()] == [0, 1]


def test_bought_together_whatever_the_parts(spark):
    bought = {"o1": "abc", "o2": "ab", "o3": "c", "o4": "abcdefgh"}  # one order has all products
    lines = [(o, p) for o, products_ in bought.items() for p in products_ * 2] + [("o5", None), (None, "a"), (None, "b")]
    table = spark.createDataFrame(lines, "order_id string, product_id string")
    together = {}
    for pair in itertools.combinations("abcdefgh", 2):
        n = sum(set(pair) <= set(b) for b in bought.values())
        a, b = (sum(p in x for x in bought.values()) for p in pair)
        together[pair] = (n, a, b, n * 4 / (a * b))
    for part_products in (1, 3, 500):
        found = baskets.products_bought_together(table, part_products).collect()
        assert {(r.product_a, r.product_b): tuple(r)[2:] for r in found} == together and len(found) == len(together)
    assert together["a", "b"] == (3, 3, 3, 4 / 3)


def test_sessions_end_after_half_an_hour(spark):
    def event(name, customer, time, kind="view", received="2025-01-03 00:00:00"):
        return name, customer, time, kind, received

    events = [
        event("e1", "c1", "2025-01-01 23:40:00"), event("e2", "c1", "2025-01-02 00:10:00", "add_to_cart"),  # exactly 30 minutes
        event("e3", "c1", "2025-01-02 00:40:00.000001", "purchase"),  # a microsecond more
        event("e3", "c1", "2025-01-02 00:20:00", "purchase", "2025-01-04 00:00:00"),  # delivered again with another time
        event("e4", "c2", "2025-01-01 10:00:00", "View"), event("e5", None, "2025-01-01 10:01:00"),
    ]
    table = spark.createDataFrame(events, "event_id string, customer_id string, timestamp string, event_type string, received_at string")
    table = table.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("timestamp", "received_at")})
    found = {tuple(r) for r in sessions.web_sessions(table.union(table).repartition(3)).collect()}
    assert found == {
        ("c1", D(2025, 1, 1, 23, 40), D(2025, 1, 2, 0, 10), 2, 1, 1, 0),
        ("c1", D(2025, 1, 2, 0, 40, 0, 1), D(2025, 1, 2, 0, 40, 0, 1), 1, 0, 0, 1),
        ("c2", D(2025, 1, 1, 10), D(2025, 1, 1, 10), 1, 0, 0, 0),
    }


def test_revenue_by_country(spark, tables):
    orders, items, catalogue = tables
    customers = spark.createDataFrame(
        [("c1", " GERMANY "), ("c1", "Germany"), ("c1", "Italy"), ("c2", "  "), ("c2", None), (None, "Spain")],
        "customer_id string, country string")
    lines = sales.enriched_lines(items, catalogue, orders)
    found = {(r.country, r.month): float(r.revenue) for r in growth.revenue_by_country_monthly(lines, customers).collect()}
    assert found == {("germany", D(2023, 1, 1)): 35.0, ("germany", D(2024, 3, 1)): 40.0, (None, D(2023, 1, 1)): 15.0,
                     (None, D(2023, 3, 1)): 4.0, (None, None): 6.0}
