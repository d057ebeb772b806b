"""Basket, class, cohort and delivery reports against plain Python, on extracts and on small made-up rows."""

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.dates import snapshot
from lakeshore.operators import baskets, delivery, persons, sales
from lakeshore.sources.tables import BUYERS, LINES, ORDERS, PRODUCTS, SELLERS, Sources
from tests.builders import buyers, lines, orders
from tests.conftest import data_dir

DAY = "2026-03-02"
CENT = Decimal("0.01")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    sources = Sources(spark, data_dir(request.param))
    return {t: snapshot(sources[t], DAY).cache() for t in (ORDERS, LINES, PRODUCTS, BUYERS, SELLERS)}


def delivered(tables):
    return [r for r in tables[ORDERS].collect() if r.order_status == "delivered"]


def price(text):
    try:
        return Decimal((text or "").strip())
    except InvalidOperation:
        return None


def timestamp(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_pairs_are_those_of_all_baskets(tables):
    ids, held = {r.order_id for r in delivered(tables)}, defaultdict(set)
    for r in tables[LINES].collect():
        if r.order_id in ids:
            held[r.order_id].add(r.product_id)
    alone = Counter(p for b in held.values() for p in b)
    both = Counter(pair for b in held.values() for pair in combinations(sorted(b), 2))
    expected = {(a, b, n, alone[a], alone[b]): n * len(held) / (alone[a] * alone[b]) for (a, b), n in both.items() if n >= 2}
    for share in (1e-3, 0.02, 2):  # who counts as common changes the way, not the result
        got = baskets.products_bought_together(tables[ORDERS], tables[LINES], common_share=share).collect()
        assert {tuple(r)[:5]: r.lift for r in got} == pytest.approx(expected) and len(got) == len(expected)


def test_no_task_gets_all_rows_of_a_common_product(spark):
    o = orders(spark, [(f"o{k}", "c", "delivered") for k in range(4000)])
    li = lines(spark, [(f"o{k}", 1, "hit", "s") for k in range(4000)] + [(f"o{k}", 2, f"p{k % 900}", "s") for k in range(4000)])
    plan = baskets.products_bought_together(o, li)
    assert plan.count() == 900
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan._jdf.queryExecution().executedPlan().toString())
    assert keys and all("order_id" in k or "product_a" in k and "product_b" in k for k in keys)


def test_classes_follow_the_running_total(tables):
    times, revenue = Counter(r.order_id for r in delivered(tables)), Counter()
    for r in tables[LINES].collect():
        if times[r.order_id] and price(r.price) is not None:
            revenue[r.product_id] += price(r.price) * times[r.order_id]
    expected, before, total = {}, Decimal(0), sum(revenue.values())
    for product, value in sorted(revenue.items(), key=lambda kv: (-kv[1], kv[0])):
        letter = "A" if before < total * Decimal("0.80") else "B" if before < total * Decimal("0.95") else "C"
        before += value
        expected[product] = (value.quantize(CENT, ROUND_HALF_UP), before.quantize(CENT, ROUND_HALF_UP), letter)
    got = baskets.product_abc_classes(tables[ORDERS], tables[LINES]).collect()
    assert {r.product_id: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_equal_revenue_is_ordered_by_product_and_totals_are_rounded_last(spark):
    o = orders(spark, [("o1", "c", "delivered"), ("o2", "c", "shipped"), ("o1", "c", "delivered")])
    li = lines(spark, [("o1", 1, p, "s", None, v) for p, v in [("b", "0.0025"), ("a", "0.0025"), ("c", "abc"), ("d", "12,50")]] + [("o2", 1, "e", "s", None, "9"), ("gone", 1, "f", "s", None, "9")])
    got = [tuple(r) for r in baskets.product_abc_classes(o, li).orderBy("product_id").collect()]
    assert got == [("a", Decimal("0.01"), Decimal("0.01"), "A"), ("b", Decimal("0.01"), Decimal("0.01"), "A")]
    assert sales.sales_per_state(o, li, buyers(spark, [("c", "u", "1", "x", "A")])).first().sales_total == Decimal("0.01")


def test_cohorts_count_each_person_once_a_month(tables):
    persons, months = defaultdict(set), defaultdict(set)
    for r in tables[BUYERS].collect():
        persons[r.customer_id].add(r.customer_unique_id)
    for r in delivered(tables):
        if when := timestamp(r.order_purchase_timestamp):
            for person in persons[r.customer_id]:
                months[person].add(when.year * 12 + when.month - 1)
    counts, sizes = Counter(), Counter(min(m) for m in months.values())
    for m in months.values():
        counts.update((min(m), k - min(m)) for k in m)
    expected = {(dt.date(c // 12, c % 12 + 1, 1), k): (n, n / sizes[c]) for (c, k), n in counts.items()}
    got = sales.buyer_cohort_retention(tables[ORDERS].unionAll(tables[ORDERS]), tables[BUYERS]).collect()
    assert {(r.cohort_month, r.months_since): (r.buyers, r.share) for r in got} == expected and len(got) == len(expected)


def test_late_orders_get_higher_probabilities_and_later_dates_change_nothing(tables):
    cutoff = dt.datetime(2025, 12, 2)
    given = [tables[t] for t in (LINES, BUYERS, SELLERS)]
    got = {r.order_id: r.late_probability for r in delivery.late_delivery_risk(tables[ORDERS], *given, cutoff).collect()}
    recent = [r for r in tables[ORDERS].collect() if (t := timestamp(r.order_purchase_timestamp)) and t >= cutoff]
    assert set(got) == {r.order_id for r in recent} and all(0 <= p <= 1 for p in got.values())
    late, punctual = [], []
    for r in recent:
        there, promised = timestamp(r.order_delivered_customer_date), timestamp(r.order_estimated_delivery_date)
        if r.order_status == "delivered" and there and promised:
            (late if there.date() > promised.date() else punctual).append(got[r.order_id])
    right = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    assert right / (len(late) * len(punctual)) > 0.8

    is_recent = F.col("order_id").isin([r.order_id for r in recent])
    later = {c: F.when(is_recent, F.lit("2025-12-03 00:00:00")).otherwise(F.col(c)) for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")}
    changed = tables[ORDERS].withColumns(later | {"order_status": F.when(is_recent, "delivered").otherwise(F.col("order_status"))})
    again = {r.order_id: r.late_probability for r in delivery.late_delivery_risk(changed, *given, cutoff).collect()}
    assert again == pytest.approx(got, abs=1e-9)


def test_probabilities_without_earlier_deliveries_are_even(spark):
    o = orders(spark, [("o1", "c", None, "2025-05-01 10:00:00"), ("o2", "c", "shipped", "2025-13-01 10:00:00")])
    got = delivery.late_delivery_risk(o, lines(spark, []), buyers(spark, []), spark.createDataFrame([], "seller_id string, seller_state string"), dt.datetime(2025, 4, 1))
    assert [tuple(r) for r in got.collect()] == [("o1", 0.5)]


def test_segments_and_repeat_buyers_follow_each_persons_orders(tables):
    of, bought = defaultdict(list), defaultdict(list)
    for r in tables[BUYERS].collect():
        of[r.customer_id].append(r.customer_unique_id)
    prices = defaultdict(list)
    for r in tables[LINES].collect():
        prices[r.order_id] += [p for p in [price(r.price)] if p is not None]
    for r in delivered(tables):
        for person in of[r.customer_id]:
            bought[person].append((r.order_id, timestamp(r.order_purchase_timestamp), prices[r.order_id]))
    values = {}
    for person, rows in bought.items():
        sums = [p for _, _, some in rows for p in some]
        values[person] = (max((t.date() for _, t, _ in rows if t), default=None), len({o for o, _, _ in rows}), sum(sums) if sums else None)
    lower = []
    for k in range(3):
        ordered = sorted((v[k] is not None, v[k] or 0) if v[k] is not None else (False, 0) for v in values.values())
        first = {}
        for place, value in enumerate(ordered):
            first.setdefault(value, place)
        lower.append(first)
    score = lambda v, k: 1 + 5 * lower[k][(v is not None, v or 0) if v is not None else (False, 0)] // len(values)
    money = lambda v: v if v is None else Decimal(v).quantize(CENT, ROUND_HALF_UP)
    expected = {p: (v[0], v[1], money(v[2]), *(score(v[k], k) for k in range(3))) for p, v in values.items()}
    got = persons.buyer_segments(tables[ORDERS], tables[LINES], tables[BUYERS]).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)

    again = {}
    for person, rows in bought.items():
        months = {t.date().replace(day=1) for _, t, _ in rows if t}
        if len(months) > 1:
            again[person] = (len(months), len({o for o, t, _ in rows if t}), min(months), max(months))
    got = persons.repeat_buyers(tables[ORDERS], tables[BUYERS]).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == again and len(got) == len(again)


def test_each_day_counts_the_orders_on_their_way(tables):
    today, way, late = dt.date(2026, 3, 2), defaultdict(set), defaultdict(set)
    for r in tables[ORDERS].collect():
        sent, there, promised = (timestamp(r[f"order_{c}"]) for c in ("delivered_carrier_date", "delivered_customer_date", "estimated_delivery_date"))
        end = there.date() - dt.timedelta(1) if there else today if r.order_status == "shipped" else None
        day = sent.date() if sent and end else None
        while day and day <= min(end, today):
            way[day].add(r.order_id)
            if promised and day > promised.date():
                late[day].add(r.order_id)
            day += dt.timedelta(1)
    days = [min(way) + dt.timedelta(k) for k in range((today - min(way)).days + 1)]
    got = delivery.orders_on_the_way(tables[ORDERS], today).orderBy("day").collect()
    assert [tuple(r) for r in got] == [(d, len(way[d]), len(late[d])) for d in days]


def test_category_months_add_up_to_the_category_report(tables):
    months = sales.category_revenue_by_month(tables[ORDERS], tables[LINES], tables[PRODUCTS])
    rolled = months.groupBy("product_category_name").agg(F.sum("sales_total").cast("decimal(18,2)"), F.sum("items_sold"))
    whole = sales.sales_per_category(tables[ORDERS], tables[LINES], tables[PRODUCTS])
    assert sorted(map(tuple, rolled.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    assert months.select("purchase_month").distinct().count() > 12
