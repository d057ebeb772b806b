"""Change causes, demand forecasts and development samples against plain Python, on extracts and on small made-up rows."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.dates import snapshot
from lakeshore.operators import causes, demand, sales
from lakeshore.plans import development, history, reports
from lakeshore.sources.tables import BUYERS, LINES, ORDERS, PAYMENTS, PRODUCTS, SELLERS, SOURCE_TABLES, Sources
from tests.builders import buyers, lines, orders, payments, products, write_sources
from tests.conftest import data_dir

CENT = Decimal("0.01")


def price(text):
    try:
        return Decimal((text or "").strip())
    except InvalidOperation:
        return Decimal(0)


def causes_by_hand(before, after):
    found = []
    for o, li, b in (before, after):
        states, spent, revenue, there, sold = defaultdict(list), Counter(), Counter(), set(), defaultdict(set)
        for r in b.collect():
            states[r.customer_id].append(r.customer_state)
        for r in li.collect():
            spent[r.order_id] += price(r.price)
        for r in o.collect():
            there.add(r.order_id)
            if r.order_status == "delivered":
                for state in states.get(r.customer_id, [None]):
                    revenue[r.order_id, state] += spent[r.order_id]
                    sold[r.order_id].add(state)
        found.append((revenue, there, sold))
    (old, was_there, was_sold), (new, is_there, is_sold) = found
    out = defaultdict(lambda: [0, Decimal(0)])
    for order, state in {*old, *new}:
        change = new[order, state] - old[order, state]
        if not change:
            continue
        if order not in was_there:
            cause = "added"
        elif order not in is_there:
            cause = "removed"
        elif (order in was_sold) != (order in is_sold):
            cause = "status"
        else:
            cause = "buyer" if was_sold[order] != is_sold[order] else "lines"
        out[state, cause][0] += 1
        out[state, cause][1] += change
    return {k: (n, change.quantize(CENT, ROUND_HALF_UP)) for k, (n, change) in out.items()}


def causes_of(df):
    return {(r.customer_state, r.cause): (r.orders, r.change) for r in df.collect()}


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_causes_are_those_of_each_order_and_add_up_to_the_reports(spark, extract):
    sources = Sources(spark, data_dir(extract))
    dates = [tuple(snapshot(sources[t], day).cache() for t in (ORDERS, LINES, BUYERS)) for day in ("2026-03-01", "2026-03-02")]
    found = causes_of(history.sales_change_causes(spark, data_dir(extract)))
    assert found == causes_by_hand(*dates) and found
    totals = [{r.sales_customer_state: r.sales_total or 0 for r in sales.sales_per_state(*d).collect()} for d in dates]
    for state in {*totals[0], *totals[1]}:
        assert sum(change for (s, _), (_, change) in found.items() if s == state) == totals[1].get(state, 0) - totals[0].get(state, 0)


def test_the_first_cause_that_applies_counts(spark):
    states = lambda pairs: buyers(spark, [(c, c, "1", "x", s) for c, s in pairs])
    price_lines = lambda rows: lines(spark, [(o, 1, "p", "s", None, p) for o, p in rows])
    before = (
        orders(spark, [("gone", "a", "delivered"), ("sent", "a", "shipped"), ("moved", "b", "delivered"), ("more", "a", "delivered"), ("same", "z", "delivered")]),
        price_lines([("gone", "1.00"), ("sent", "2.00"), ("moved", "3.00"), ("more", "4.00"), ("same", "9.00"), ("new", "1.00")]),
        states([("a", "A"), ("b", "B")]),
    )
    after = (
        orders(spark, [("new", "a", "delivered"), ("sent", "a", "delivered"), ("moved", "b", "delivered"), ("more", "a", "delivered"), ("more", "a", "delivered"), ("same", "z", "delivered")]),
        price_lines([("new", "0.005"), ("new", "0.005"), ("sent", "2.50"), ("moved", "3.50"), ("more", "4.00"), ("same", "9.00"), ("gone", "n/a")]),
        states([("a", "A"), ("b", None)]),
    )
    d = Decimal
    expected = {
        ("A", "removed"): (1, d("-1.00")),
        ("A", "status"): (1, d("2.50")),
        ("A", "lines"): (1, d("4.00")),  # a repeated order row counts twice
        ("A", "added"): (1, d("0.01")),
        ("B", "buyer"): (1, d("-3.00")),
        (None, "buyer"): (1, d("3.50")),
    }
    assert causes_of(causes.sales_change_causes(before, after)) == expected == causes_by_hand(before, after)
    assert causes_of(causes.sales_change_causes(before, before)) == {}


@pytest.mark.parametrize("extract, total, each", [("sf0.01", 0.2, None), ("sf0.1", 0.2, 0.12)])
def test_forecasts_are_near_the_units_ordered_later(spark, extract, total, each):
    """Held-out weeks: the forecast sees nothing after its cutoff."""
    sources = Sources(spark, data_dir(extract))
    o, li, p = (snapshot(sources[t], "2026-03-02") for t in (ORDERS, LINES, PRODUCTS))
    for cutoff in (dt.date(2025, 12, 8), dt.date(2025, 9, 15)):
        end = cutoff + dt.timedelta(weeks=12)
        forecast = reports.category_demand_forecast(spark, data_dir(extract), cutoff=cutoff).collect()
        assert {(r.week_start - cutoff).days for r in forecast} == {7 * w for w in range(12)} and all(r.units >= 0 for r in forecast)
        expected = Counter()
        for r in forecast:
            expected[r.product_category_name] += r.units
        assert len(forecast) == 12 * len(expected)
        later = demand.weekly_units(o, li, p, end).where("age < 12").groupBy("product_category_name").agg(F.sum("units")).collect()
        actual = {category: n for category, n in later if category in expected}
        assert abs(sum(expected.values()) - sum(actual.values())) <= total * sum(actual.values())
        if each:
            assert sum(abs(expected[c] - actual.get(c, 0)) for c in expected) <= each * sum(actual.values())


def test_units_count_by_category_and_first_purchase_time(spark):
    o = orders(spark, [("a", "c", "x", "2025-05-07 23:59:59"), ("a", "c", "y", "2025-05-20 00:00:00"), ("b", "c", None, "2025-05-08 00:00:00"), ("bad", "c", "x", "2025-13-01 00:00:00"), ("late", "c", "x", "2025-05-15 00:00:00")])
    li = lines(spark, [("a", 1, "p"), ("a", 1, "p"), ("b", 1, "q"), ("b", 2, "?"), ("bad", 1, "p"), ("late", 1, "p"), ("none", 1, "p")])
    p = products(spark, [("p", "toys"), ("p", "toys"), ("p", "Toys "), ("q", None)])
    day = dt.date(2025, 5, 15)
    assert {(r[0], r[1]): r[2] for r in demand.weekly_units(o, li, p, day).collect()} == {("toys", 1): 2, ("Toys ", 1): 2, (None, 0): 2}
    forecast = demand.category_demand_forecast(o, li, p, day)
    without_later = demand.category_demand_forecast(o.where("order_id != 'late'"), li, p, day)
    assert sorted(forecast.collect(), key=str) == sorted(without_later.collect(), key=str) and forecast.count() == 36
    assert demand.category_demand_forecast(o, li, p, dt.date(2025, 5, 1)).count() == 0
    one_week = demand.category_demand_forecast(o, li, p, dt.date(2025, 5, 8)).collect()
    assert {(r[0], r[2]) for r in one_week} == {("toys", 2.0), ("Toys ", 2.0)}


def sorted_rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_samples_hold_all_rows_of_the_chosen_persons(spark, extract, workdir):
    sources, share = Sources(spark, data_dir(extract)), 0.2
    found = {r.person: r for r in development.development_sample(spark, data_dir(extract), share, 5, workdir + "/s").collect()}
    sample = Sources(spark, workdir + "/s")
    persons, owned, bought = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in sources[BUYERS].collect():
        if r.customer_unique_id is not None:
            persons[r.customer_id].add(r.customer_unique_id)
    for r in sources[ORDERS].collect():
        for person in persons.get(r.customer_id, {r.customer_id}):
            owned[person].add(r.order_id)
    n = len(owned)
    assert abs(len(found) - n * share) <= 4 * (n * share * (1 - share)) ** 0.5
    ids = set().union(*(owned[p] for p in found))
    counts = {t: Counter(r.order_id for r in sources[t].collect()) for t in (LINES, PAYMENTS)}
    for person, r in found.items():
        sums = [sum(counts[t][o] for o in owned[person]) for t in (LINES, PAYMENTS)]
        assert [r.orders, r.line_rows, r.payment_rows] == [len(owned[person]), *sums]
    kept = {ORDERS: ("order_id", ids), LINES: ("order_id", ids), PAYMENTS: ("order_id", ids)}
    for table, of, key in ((BUYERS, ORDERS, "customer_id"), (PRODUCTS, LINES, "product_id"), (SELLERS, LINES, "seller_id")):
        kept[table] = key, {r[key] for r in sources[of].collect() if r.order_id in ids}
    for table in SOURCE_TABLES:
        key, wanted = kept[table]
        assert sample[table].schema == sources[table].schema
        assert sorted_rows(sample[table]) == sorted(str(r) for r in sources[table].collect() if r[key] in wanted)


def test_larger_samples_keep_the_persons_of_smaller_ones(spark, workdir):
    rows = [(f"o{i}", f"c{i}", "x") for i in range(60)]
    source = write_sources(
        os.path.join(workdir, "src"),
        {ORDERS: orders(spark, [*rows, ("o1", "c1", "x")]), BUYERS: buyers(spark, [(f"c{i}", f"u{i // 2}") for i in range(40)] + [("c50", None)]), PAYMENTS: payments(spark, [("o1", 1)])},
    )
    persons = lambda share, seed=1: {r.person for r in development.development_sample(spark, source, share, seed).collect()}
    some = persons(0.3)
    assert some == persons(0.3) and some < persons(0.7) < persons(1.0) == {f"u{i}" for i in range(20)} | {f"c{i}" for i in range(40, 60)}
    assert persons(0.3, 2) != some and persons(0.0) == set()
