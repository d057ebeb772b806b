"""Price tiers, cut points and their edge cases on small made-up extracts."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import tiers
from lakeshore.operators.quantiles import approx_cut_values, approx_cuts, exact_cut_values, exact_cuts
from lakeshore.plans.reports import tiered_catalogue
from tests.builders import lines, products

D = "2025-05-22"


def _tiers(df):
    return {r.product_id: r.price_category for r in df.collect()}


def _catalogue(spark, ids):
    return products(spark, [(p, "cat", 1, 2, 3, 4, 5, 6, 7) for p in ids])


def test_exact_tiers_follow_ranks_and_boundaries(spark):
    # Means 1..5: q1 is rank ceil(1.65) = 2 -> 2.00, q2 is rank ceil(3.3) = 4 -> 4.00.
    li = lines(spark, [(f"o{i}", 1, f"p{i}", "s", None, f"{i}.00") for i in range(1, 6)] + [("o9", 1, "pnull", "s", None, "abc")])
    cat = _catalogue(spark, ["p1", "p2", "p3", "p4", "p5", "pnull", "unsold"])
    got = _tiers(tiered_catalogue(cat, li, D, exact=True))
    assert got == {
        "p1": "baixo",
        "p2": "baixo",  # equal to q1
        "p3": "medio",
        "p4": "medio",  # equal to q2
        "p5": "alto",
        "pnull": "alto",  # sold, but only with unreadable prices
        "unsold": None,
    }


def test_all_equal_means_are_low_and_no_prices_give_no_tiers(spark):
    li = lines(spark, [(f"o{i}", 1, f"p{i}", "s", None, "3.00") for i in range(4)])
    got = _tiers(tiered_catalogue(_catalogue(spark, ["p0", "p1", "p2", "p3"]), li, D, exact=True))
    assert set(got.values()) == {"baixo"}
    li_none = lines(spark, [(f"o{i}", 1, f"p{i}", "s", None, None) for i in range(4)])
    got = _tiers(tiered_catalogue(_catalogue(spark, ["p0", "p1"]), li_none, D, exact=False))
    assert set(got.values()) == {None}


def test_uncatalogued_sales_shape_the_cuts_and_repeats_are_kept(spark):
    li = lines(spark, [("o1", 1, "p1", "s", None, "1.00"), ("o2", 1, "ghost", "s", None, "2.00"), ("o3", 1, "p3", "s", None, "3.00")])
    cat = _catalogue(spark, ["p1", "p1", "p3"])
    out = tiered_catalogue(cat, li, D, exact=True)
    rows = sorted((r.product_id, r.price_category) for r in out.collect())
    # n = 3: q1 = rank 1 -> 1.00, q2 = rank 2 -> 2.00 (the uncatalogued product).
    assert rows == [("p1", "baixo"), ("p1", "baixo"), ("p3", "alto")]
    assert out.columns[-3:] == ["YEAR", "MONTH", "DAY"]
    assert {(r.YEAR, r.MONTH, r.DAY) for r in out.collect()} == {("2025", "05", "22")}


def test_category_tiers_use_each_category_cuts(spark):
    li = lines(spark, [(f"o{i}", 1, f"a{i}", "s", None, f"{i}.00") for i in range(1, 4)] + [(f"q{i}", 1, f"b{i}", "s", None, f"{10 * i}.00") for i in range(1, 4)])
    cat = products(spark, [(f"a{i}", "A") for i in range(1, 4)] + [(f"b{i}", "B") for i in range(1, 4)])
    means = tiers.product_means(li)
    got = {r.product_id: r.price_category for r in tiers.category_price_tiers(cat, means, tiers.category_members(cat, means)).collect()}
    assert got == {"a1": "baixo", "a2": "medio", "a3": "alto", "b1": "baixo", "b2": "medio", "b3": "alto"}


def _brute(values, p):
    s = sorted(values)
    return s[max(1, math.ceil(Decimal(str(p)) * len(s))) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_cuts_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    # A hot value holding a third of all rows, many ties, and a spread of others.
    vals = [round(rnd.uniform(0, 50), 1) for _ in range(2000)] + [7.0] * 1000 + [float(rnd.randint(0, 5)) for _ in range(500)]
    groups = [rnd.choice(["x", "y", None]) for _ in vals]
    df = spark.createDataFrame(list(zip(vals, groups)) + [(None, "x")], "v double, g string")
    probs = [0.01, 0.33, 0.5, 0.66, 0.99, 1.0]
    n, cuts = exact_cut_values(df, "v", probs)
    assert n == len(vals)
    assert cuts == [_brute(vals, p) for p in probs]
    by_group = {r.g: r for r in exact_cuts(df, "v", probs, by=["g"]).collect()}
    for g in ("x", "y", None):
        gv = [v for v, gg in zip(vals, groups) if gg == g]
        assert [by_group[g][f"q{i + 1}"] for i in range(len(probs))] == [_brute(gv, p) for p in probs]


def test_approx_cuts_are_observed_values_within_rank_error(spark):
    rnd = random.Random(7)
    vals = [rnd.uniform(0, 1000) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    row = approx_cuts(df, "v", [0.33, 0.66], accuracy=100).first()
    n, values = approx_cut_values(df, "v", [0.33, 0.66])
    assert n == row.n == len(vals)
    s = sorted(vals)
    for q, p in ((row.q1, 0.33), (row.q2, 0.66), (values[0], 0.33), (values[1], 0.66)):
        assert q in set(vals)
        rank = s.index(q) + 1
        assert abs(rank - math.ceil(p * len(s))) <= 0.01 * len(s)
    assert row.q1 <= row.q2


def test_cuts_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_cut_values(df, "v", [0.33, 0.66]) == (0, [None, None])
    assert approx_cut_values(df, "v", [0.33, 0.66]) == (0, [None, None])
    assert tuple(approx_cuts(df, "v", [0.33, 0.66]).first()) == (0, None, None)
    grouped = df.withColumn("g", F.lit("a"))
    assert exact_cuts(grouped, "v", [0.33, 0.66], by=["g"]).count() == 0


def test_target_ranks_use_exact_decimal_products(spark):
    # ceil(0.07 * 100) is 7, but the binary float product 7.000000000000001 rounds up to 8.
    vals = [float(i) for i in range(1, 101)]
    df = spark.createDataFrame([(v, "g") for v in vals], "v double, g string")
    assert exact_cut_values(df, "v", [0.07, 0.33])[1] == [7.0, 33.0]
    row = exact_cuts(df, "v", [0.07, 0.33], by=["g"]).first()
    assert (row.q1, row.q2) == (7.0, 33.0)
