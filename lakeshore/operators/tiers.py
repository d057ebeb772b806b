"""Mean sold price per product and the low / medium / high price tier.

The tier of a product compares its mean sold price with two cut points taken
over the means of every sold product (catalogued or not): ``<= q1`` is
``baixo``, ``<= q2`` is ``medio``, anything else, a NULL mean included, is
``alto``. A product never sold has no tier, and without any priced line no
product has one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.dates import stamp
from lakeshore.functions.values import cents, is_delivered, money_of, values_agree
from lakeshore.operators.joins import join_null_safe
from lakeshore.operators.quantiles import approx_cut_values, exact_cut_values, exact_cuts

# Tier labels, lowest first, and the probabilities of the two cut points.
TIER_LABELS = ("baixo", "medio", "alto")
TIER_PROBABILITIES = (0.33, 0.66)
# Sketch accuracy of the approximate cuts: rank error at most n / 1000, well
# inside the 1% rank error the approximate tiers allow.
CUT_ACCURACY = 1000

CATALOGUE_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
)


def product_means(lines: DataFrame) -> DataFrame:
    """Per product id in the lines: lines, priced lines and exact mean price (double)."""
    return (
        lines.select("product_id", money_of(lines, "price").alias("price"))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("price").alias("priced_lines"),
            F.sum("price").alias("_sum"),
        )
        .select(
            "product_id",
            "lines",
            "priced_lines",
            F.when(F.col("priced_lines") > 0, F.col("_sum").cast("double") / F.col("priced_lines")).alias("avg_price"),
        )
    )


def cut_values(means: DataFrame, exact: bool, probs: Sequence[float] = TIER_PROBABILITIES) -> tuple[int, list]:
    """``(n, [q1, q2])`` over the non-NULL means; runs small Spark jobs.

    Approximate cuts come from the quantile sketch (rank error n / CUT_ACCURACY), exact
    ones from ``exact_cut_values``. Checkpoint ``means`` first: it is read
    by each job.
    """
    if exact:
        return exact_cut_values(means, "avg_price", probs)
    return approx_cut_values(means, "avg_price", probs, relative_error=1 / CUT_ACCURACY)


def tier(mean: Column, sold: Column, q1: Column, q2: Column, labels: Sequence[str] = TIER_LABELS) -> Column:
    """The tier label of a mean against two cuts; NULL when unsold or without cuts."""
    low, mid, high = labels
    return (
        F.when(~sold | q1.isNull(), F.lit(None).cast("string"))
        .when(mean <= q1, F.lit(low))
        .when(mean <= q2, F.lit(mid))
        .otherwise(F.lit(high))
    )


def _cut(value) -> Column:
    return F.lit(value).cast("double")


def tiered_products(means: DataFrame, q1, q2) -> DataFrame:
    """Per sold product id: lines, mean price and tier against the given cuts."""
    return means.select(
        "product_id",
        "lines",
        "avg_price",
        tier(F.col("avg_price"), F.lit(True), _cut(q1), _cut(q2)).alias("price_category"),
    )


def product_price_tiers(products: DataFrame, means: DataFrame, q1, q2, ref_date: str | dt.date) -> DataFrame:
    """The catalogue snapshot, one row per catalogue row, with each product's tier."""
    tiers = tiered_products(means, q1, q2).select("product_id", "price_category")
    catalogue = products.select(
        "product_id",
        "product_category_name",
        *[F.col(c).try_cast("int").alias(c) for c in CATALOGUE_COLUMNS[2:]],
    )
    return stamp(catalogue.join(tiers, "product_id", "left"), ref_date).select(
        *CATALOGUE_COLUMNS, "price_category", "YEAR", "MONTH", "DAY"
    )


def category_members(products: DataFrame, means: DataFrame) -> DataFrame:
    """(product_id, category, mean) for every sold product in each category it
    is catalogued with; sold products missing from the catalogue, or listed
    without a category, fall in the NULL category."""
    pairs = products.select("product_id", "product_category_name").distinct()
    uncatalogued = means.select("product_id").join(pairs, "product_id", "left_anti")
    memberships = pairs.unionByName(uncatalogued.withColumn("product_category_name", F.lit(None).cast("string")))
    return memberships.join(means, "product_id")


def category_price_tiers(products: DataFrame, means: DataFrame, members: DataFrame) -> DataFrame:
    """Tiers with exact cut points computed within each product category.

    ``members`` is ``category_members(products, means)``; cuts per category
    are computed on the executors and joined back on the category key. A sold
    product without a mean is in the top tier, also where its category has no cuts.
    """
    cuts = exact_cuts(members, "avg_price", TIER_PROBABILITIES, by=["product_category_name"]).drop("n")
    rows = products.select("product_id", "product_category_name").join(means, "product_id", "left")
    rows = join_null_safe(rows, cuts, ["product_category_name"], "left")
    sold = F.col("lines").isNotNull()
    by_cuts = tier(F.col("avg_price"), sold, F.col("q1"), F.col("q2"))
    return rows.select(
        "product_id",
        "product_category_name",
        F.coalesce(by_cuts, F.when(sold, F.lit(TIER_LABELS[-1]))).alias("price_category"),
    )


def product_sales_summary(products: DataFrame, lines: DataFrame, orders: DataFrame, means: DataFrame, q1, q2) -> DataFrame:
    """Per catalogued product: units, mean price, delivered revenue and tier."""
    tiers = tiered_products(means, q1, q2)
    delivered = orders.where(is_delivered()).select("order_id")
    delivered_revenue = (
        lines.select("order_id", "product_id", money_of(lines, "price").alias("price"))
        .join(delivered, "order_id")
        .groupBy("product_id")
        .agg(F.sum("price").alias("_delivered"))
    )
    catalogued = products.select("product_id").distinct()
    return (
        catalogued.join(tiers, "product_id", "left")
        .join(delivered_revenue, "product_id", "left")
        .select(
            "product_id",
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("units"),
            "avg_price",
            cents("_delivered").alias("delivered_total"),
            "price_category",
        )
    )


def unsold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogued product ids that no line names, with their agreed category.

    The sold ids are deduplicated (partial aggregate before the shuffle)
    before the anti-join, so a product on a large share of the lines is one
    row, not a skewed join partition on the side a skew split cannot cut.
    """
    sold = lines.select("product_id").distinct()
    return (
        products.join(sold, "product_id", "left_anti")
        .groupBy("product_id")
        .agg(values_agree("product_category_name").alias("product_category_name"))
    )
