"""Matching, money and status rules of the sales reports on small made-up extracts."""

from decimal import Decimal

from lakeshore.functions.dates import snapshot
from lakeshore.operators import sales
from tests.builders import buyers, lines, orders, products

D = "2025-05-22"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_only_exact_delivered_status_counts(spark):
    o = orders(spark, [("o1", "c1", "delivered"), ("o2", "c1", "Delivered"), ("o3", "c1", "canceled"), ("o4", "c1", None), ("o5", "c1", "delivered ")])
    li = lines(spark, [(f"o{i}", 1, "p1", "s1", None, "10.00") for i in range(1, 6)])
    b = buyers(spark, [("c1", "u1", "01037", "city", "SP")])
    assert _rows(sales.sales_per_state(o, li, b)) == [("SP", Decimal("10.00"))]


def test_order_without_items_and_unknown_partners(spark):
    o = orders(spark, [("o1", "c1", "delivered"), ("o2", "c_unknown", "delivered"), ("o3", "c1", "delivered")])
    li = lines(spark, [("o2", 1, "p1", "s1", None, "5.00"), ("o3", 1, "p_unknown", "s1", None, "7.00"), ("o_missing", 1, "p1", "s1", None, "99.00")])
    p = products(spark, [("p1", "toys")])
    b = buyers(spark, [("c1", "u1", "01037", "city", "SP")])
    got = _rows(sales.sales_consolidated(o, li, p, b))
    assert got == [("SP", None, Decimal("7.00"), 1), (None, "toys", Decimal("5.00"), 1)]
    assert _rows(sales.sales_per_state(o, li, b)) == [("SP", Decimal("7.00")), (None, Decimal("5.00"))]


def test_order_without_items_gives_null_total_and_zero_count(spark):
    o = orders(spark, [("o1", "c1", "delivered")])
    li = lines(spark, [("other", 1, "p1", "s1", None, "1.00")])
    p = products(spark, [("p1", "toys")])
    b = buyers(spark, [("c1", "u1", "01037", "city", "SP")])
    assert _rows(sales.sales_consolidated(o, li, p, b)) == [("SP", None, None, 0)]


def test_duplicate_buyer_key_multiplies_revenue(spark):
    o = orders(spark, [("o1", "c1", "delivered")])
    li = lines(spark, [("o1", 1, "p1", "s1", None, "10.00")])
    b = buyers(spark, [("c1", "u1", "01037", "city", "SP"), ("c1", "u1", "01037", "city", "SP")])
    assert _rows(sales.sales_per_state(o, li, b)) == [("SP", Decimal("20.00"))]


def test_null_and_bad_prices_are_ignored_and_sums_are_exact(spark):
    o = orders(spark, [("o1", "c1", "delivered"), ("o2", "c2", "delivered")])
    bad = ["abc", "12,50", "", "n/a", None]
    li = lines(
        spark,
        [("o1", 1, "p1", "s1", None, "10.00"), ("o1", 2, "p1", "s1", None, None)]
        + [("o2", i, "p1", "s1", None, "0.10") for i in range(10)]
        + [("o2", 20 + i, "p1", "s1", None, v) for i, v in enumerate(bad)]
        + [("o2", 40, "p1", "s1", None, " 5.00 ")],
    )
    p = products(spark, [("p1", "toys")])
    b = buyers(spark, [("c1", "u1", "1", "x", "A"), ("c2", "u2", "2", "y", "B")])
    got = _rows(sales.sales_consolidated(o, li, p, b))
    assert got == [("A", "toys", Decimal("10.00"), 1), ("B", "toys", Decimal("6.00"), 11)]


def test_snapshot_matches_padded_and_unpadded_parts_only(spark):
    o = orders(spark, [("o1", "c1", "delivered")], day=("2025", "5", "22")).unionByName(
        orders(spark, [("o2", "c1", "delivered")], day=("2025", "05", "23"))
    )
    assert [r.order_id for r in snapshot(o, D).collect()] == ["o1"]


def test_same_keys_on_two_dates_count_once(spark):
    o = orders(spark, [("o1", "c1", "delivered")]).unionByName(orders(spark, [("o1", "c1", "delivered")], day=("2025", "05", "21")))
    li = lines(spark, [("o1", 1, "p1", "s1", None, "10.00")]).unionByName(
        lines(spark, [("o1", 1, "p1", "s1", None, "10.00")], day=("2025", "05", "21"))
    )
    b = buyers(spark, [("c1", "u1", "1", "x", "A")]).unionByName(buyers(spark, [("c1", "u1", "1", "x", "A")], day=("2025", "05", "21")))
    got = sales.sales_per_state(snapshot(o, D), snapshot(li, D), snapshot(b, D))
    assert _rows(got) == [("A", Decimal("10.00"))]


def test_consolidated_rolls_up_to_per_state_with_unique_catalogue(spark):
    o = orders(spark, [(f"o{i}", f"c{i % 3}", "delivered") for i in range(12)] + [("ox", "c0", "canceled")])
    li = lines(spark, [(f"o{i}", j, f"p{(i + j) % 4}", "s1", None, f"{i}.{j}5") for i in range(12) for j in range(3)])
    p = products(spark, [(f"p{k}", f"cat{k % 2}") for k in range(3)])
    b = buyers(spark, [("c0", "u0", "1", "x", "A"), ("c1", "u1", "1", "x", "B")])
    check = sales.rollup_consistency(sales.sales_per_state(o, li, b), sales.sales_consolidated(o, li, p, b))
    assert all(r.agrees for r in check.collect())


def test_sales_per_state_keyed_by_date_equals_each_date(spark):
    from lakeshore.functions.dates import load_date

    days = [("2025", "05", "21"), ("2025", "05", "22")]
    o = orders(spark, [("o1", "c1", "delivered"), ("o2", "c2", "delivered")], day=days[0]).unionByName(
        orders(spark, [("o1", "c1", "delivered"), ("o3", "c2", "shipped")], day=days[1])
    )
    li = lines(spark, [("o1", 1, "p", "s", None, "1.00"), ("o2", 1, "p", "s", None, "2.00")], day=days[0]).unionByName(
        lines(spark, [("o1", 1, "p", "s", None, "3.00"), ("o3", 1, "p", "s", None, "4.00")], day=days[1])
    )
    b = buyers(spark, [("c1", "u", "1", "x", "A"), ("c2", "u", "1", "x", "B")], day=days[0]).unionByName(
        buyers(spark, [("c1", "u", "1", "x", "C")], day=days[1])
    )
    dated = [df.withColumn("load_date", load_date()) for df in (o, li, b)]
    by_date = _rows(sales.sales_per_state(*dated, by=("load_date",)))
    import datetime as dt

    assert by_date == [
        (dt.date(2025, 5, 21), "A", Decimal("1.00")),
        (dt.date(2025, 5, 21), "B", Decimal("2.00")),
        (dt.date(2025, 5, 22), "C", Decimal("3.00")),
    ]


def test_top_categories_rank_ties_by_category_nulls_last(spark):
    rows = [("A", "x", Decimal("5.00"), 1), ("A", "y", Decimal("5.00"), 1), ("A", None, Decimal("5.00"), 1), ("A", "z", Decimal("1.00"), 1), ("A", "w", None, 0)]
    cons = spark.createDataFrame(rows, "sales_state string, sales_product_category string, sales_total decimal(18,2), sales_qty_items_sold bigint")
    got = [(r.rank, r.sales_product_category) for r in sales.top_categories_per_state(cons, 3).orderBy("rank").collect()]
    assert got == [(1, "x"), (2, "y"), (3, None)]
