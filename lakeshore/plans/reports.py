"""Per-load-date reports over the source extracts.

Each function reads the extracts under ``source_root``, cuts every input to
the snapshot of ``ref_date`` and returns the report as a lazy DataFrame. The
three curated reports (sales per state, sales by state and category, and the
tiered product catalogue) are also written as whole-table overwrites and
returned as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import latest_load_date, parse_ref_date, snapshot
from lakeshore.operators import baskets, delivery, demand, persons, quality, sales, tiers
from lakeshore.operators.quantiles import approx_cuts
from lakeshore.session import fresh_folder, materialize
from lakeshore.sources.lake import Lake
from lakeshore.sources.tables import (
    BUYERS,
    LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    SOURCE_TABLES,
    Sources,
)

DateLike = str | dt.date | None


def resolve_date(src: Sources, ref_date: DateLike, driving_table: str = ORDERS) -> dt.date:
    """``ref_date`` parsed, or the latest load date of ``driving_table``."""
    if ref_date is not None:
        return parse_ref_date(ref_date)
    latest = latest_load_date(src[driving_table])
    if latest is None:
        raise ValueError(f"{driving_table} has no load date to report on")
    return latest


def snapshots(spark: SparkSession, source_root: str, ref_date: DateLike, *names: str) -> tuple[dt.date, list[DataFrame]]:
    """Resolve the report date and cut each named source to its snapshot."""
    src = Sources(spark, source_root)
    day = resolve_date(src, ref_date, names[0])
    return day, [snapshot(src[n], day) for n in names]


def _curated(spark: SparkSession, report: DataFrame, name: str, lake_root: str | None, fmt: str) -> DataFrame:
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    lake.write_report(report, name, fmt)
    return lake.read_report(name, fmt)


# -- curated reports ----------------------------------------------------------


def sales_per_state(spark, source_root, ref_date: DateLike = None, lake_root: str | None = None, fmt: str = "parquet"):
    """Revenue of delivered orders by the buyer's state, written to the curated layer."""
    _, (o, li, b) = snapshots(spark, source_root, ref_date, ORDERS, LINES, BUYERS)
    return _curated(spark, sales.sales_per_state(o, li, b), "sales_per_state", lake_root, fmt)


def sales_consolidated(spark, source_root, ref_date: DateLike = None, lake_root: str | None = None, fmt: str = "parquet"):
    """Revenue and items sold by buyer state and product category, written to the curated layer."""
    _, (o, li, p, b) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PRODUCTS, BUYERS)
    return _curated(spark, sales.sales_consolidated(o, li, p, b), "sales_consolidated", lake_root, fmt)


def tiered_catalogue(products: DataFrame, lines: DataFrame, day: dt.date, exact: bool) -> DataFrame:
    """The tiered catalogue of one date's snapshots.

    The per-product means are checkpointed once; the two cut points are
    computed from them by small Spark jobs (like ``approxQuantile``) and
    enter the report plan as literals.
    """
    means = materialize(tiers.product_means(lines))
    _, (q1, q2) = tiers.cut_values(means, exact)
    return tiers.product_price_tiers(products, means, q1, q2, day)


def product_price_tiers(
    spark, source_root, ref_date: DateLike = None, lake_root: str | None = None, fmt: str = "parquet", exact: bool = False
):
    """The catalogue with a price tier from approximate cuts, written to the curated layer."""
    day, (p, li) = snapshots(spark, source_root, ref_date, PRODUCTS, LINES)
    return _curated(spark, tiered_catalogue(p, li, day, exact), "product_price_tiers", lake_root, fmt)


def product_price_tiers_exact(spark, source_root, ref_date: DateLike = None):
    """The tiered catalogue with exact cut points (reproducible)."""
    day, (p, li) = snapshots(spark, source_root, ref_date, PRODUCTS, LINES)
    return tiered_catalogue(p, li, day, exact=True)


# -- price statistics -----------------------------------------------------------


def product_mean_price(spark, source_root, ref_date: DateLike = None):
    """Lines, priced lines and exact mean price per product id of one load date."""
    _, (li,) = snapshots(spark, source_root, ref_date, LINES)
    return tiers.product_means(li)


def price_tier_cuts(spark, source_root, ref_date: DateLike = None):
    """n and the two approximate cut points from the quantile sketch, lazily."""
    _, (li,) = snapshots(spark, source_root, ref_date, LINES)
    return approx_cuts(tiers.product_means(li), "avg_price", tiers.TIER_PROBABILITIES, accuracy=tiers.CUT_ACCURACY)


def price_tier_cuts_exact(spark, source_root, ref_date: DateLike = None):
    """n and the two exact cut points, as a one-row frame."""
    _, (li,) = snapshots(spark, source_root, ref_date, LINES)
    n, (q1, q2) = tiers.cut_values(materialize(tiers.product_means(li)), exact=True)
    return spark.createDataFrame([(n, q1, q2)], "n bigint, q1 double, q2 double")


def category_price_tiers(spark, source_root, ref_date: DateLike = None):
    """Catalogue rows with tiers cut exactly within each product category."""
    _, (p, li) = snapshots(spark, source_root, ref_date, PRODUCTS, LINES)
    means = materialize(tiers.product_means(li))
    members = materialize(tiers.category_members(p, means))
    return tiers.category_price_tiers(p, means, members)


def product_sales_summary(spark, source_root, ref_date: DateLike = None):
    """Per catalogued product: units, mean price, delivered revenue and exact tier."""
    _, (p, li, o) = snapshots(spark, source_root, ref_date, PRODUCTS, LINES, ORDERS)
    means = materialize(tiers.product_means(li))
    _, (q1, q2) = tiers.cut_values(means, exact=True)
    return tiers.product_sales_summary(p, li, o, means, q1, q2)


def unsold_products(spark, source_root, ref_date: DateLike = None):
    """Catalogued products that no order line of the date names."""
    _, (p, li) = snapshots(spark, source_root, ref_date, PRODUCTS, LINES)
    return tiers.unsold_products(p, li)


def approx_price_percentiles_by_category(spark, source_root, ref_date: DateLike = None):
    """Sketch median and 90th percentile of line prices per product category."""
    _, (li, p) = snapshots(spark, source_root, ref_date, LINES, PRODUCTS)
    return sales.approx_price_percentiles_by_category(li, p)


# -- sales views ------------------------------------------------------------------


def sales_fact_enriched(spark, source_root, ref_date: DateLike = None):
    """Line-level delivered sales with buyer state and product category."""
    _, (o, li, p, b) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PRODUCTS, BUYERS)
    return sales.sales_fact(o, li, p, b)


def sales_per_category(spark, source_root, ref_date: DateLike = None):
    """Delivered revenue and priced items per product category."""
    _, (o, li, p) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PRODUCTS)
    return sales.sales_per_category(o, li, p)


def sales_per_state_by_status(spark, source_root, ref_date: DateLike = None):
    """Revenue and priced items per buyer state and order status, all orders."""
    _, (o, li, b) = snapshots(spark, source_root, ref_date, ORDERS, LINES, BUYERS)
    return sales.sales_per_state_by_status(o, li, b)


def sales_per_state_by_month(spark, source_root, ref_date: DateLike = None):
    """Delivered revenue per buyer state and purchase month."""
    _, (o, li, b) = snapshots(spark, source_root, ref_date, ORDERS, LINES, BUYERS)
    return sales.sales_per_state_by_month(o, li, b)


def sales_per_seller(spark, source_root, ref_date: DateLike = None):
    """Delivered revenue and priced items per seller, with the seller's state."""
    _, (o, li, s) = snapshots(spark, source_root, ref_date, ORDERS, LINES, SELLERS)
    return sales.sales_per_seller(o, li, s)


def sales_per_seller_state(spark, source_root, ref_date: DateLike = None):
    """Delivered revenue from seller state to buyer state."""
    _, (o, li, b, s) = snapshots(spark, source_root, ref_date, ORDERS, LINES, BUYERS, SELLERS)
    return sales.sales_per_seller_state(o, li, b, s)


def buyer_revenue(spark, source_root, ref_date: DateLike = None):
    """Delivered revenue, distinct orders and priced items per person."""
    _, (o, li, b) = snapshots(spark, source_root, ref_date, ORDERS, LINES, BUYERS)
    return sales.buyer_revenue(o, li, b)


def top_categories_per_state(spark, source_root, ref_date: DateLike = None, k: int = 3):
    """The k highest-revenue categories in each buyer state."""
    _, (o, li, p, b) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PRODUCTS, BUYERS)
    return sales.top_categories_per_state(sales.sales_consolidated(o, li, p, b), k)


def top_products_by_revenue(spark, source_root, ref_date: DateLike = None, k: int = 100):
    """The k products with the highest delivered revenue."""
    _, (o, li, p) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PRODUCTS)
    return sales.top_products_by_revenue(o, li, p, k)


def freight_by_state_category(spark, source_root, ref_date: DateLike = None):
    """Freight beside item revenue per buyer state and product category."""
    _, (o, li, p, b) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PRODUCTS, BUYERS)
    return sales.freight_by_state_category(o, li, p, b)


def sales_rollup_consistency(spark, source_root, ref_date: DateLike = None):
    """Per state: the per-state total beside the state-by-category report rolled up."""
    _, (o, li, p, b) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PRODUCTS, BUYERS)
    return sales.rollup_consistency(sales.sales_per_state(o, li, b), sales.sales_consolidated(o, li, p, b))


def delivery_performance_by_state(spark, source_root, ref_date: DateLike = None):
    """Delivered orders, mean delivery days and late share per buyer state and purchase month."""
    _, (o, b) = snapshots(spark, source_root, ref_date, ORDERS, BUYERS)
    return sales.delivery_performance(o, b)


def approx_distinct_buyers_per_state(spark, source_root, ref_date: DateLike = None):
    """Estimated distinct persons buying delivered orders per buyer state."""
    _, (o, b) = snapshots(spark, source_root, ref_date, ORDERS, BUYERS)
    return sales.approx_distinct_buyers_per_state(o, b)


def payments_by_type(spark, source_root, ref_date: DateLike = None):
    """Payments, distinct orders, value and mean installments per payment type."""
    _, (pay,) = snapshots(spark, source_root, ref_date, PAYMENTS)
    return quality.payments_by_type(pay)


def order_totals(spark, source_root, ref_date: DateLike = None):
    """Per order: agreed status, units, item, freight and payment totals."""
    _, (o, li, pay) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PAYMENTS)
    return quality.order_totals(o, li, pay)


def payment_reconciliation_gaps(spark, source_root, ref_date: DateLike = None):
    """Orders of one load date whose payments differ from items plus freight by more than a cent."""
    _, (o, li, pay) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PAYMENTS)
    return quality.payment_reconciliation_gaps(o, li, pay)


def seller_shipping_sla(spark, source_root, ref_date: DateLike = None):
    """Per seller of one load date: lines, lines judged, and lines handed to the carrier after their limit."""
    _, (o, li, s) = snapshots(spark, source_root, ref_date, ORDERS, LINES, SELLERS)
    return quality.seller_shipping_sla(o, li, s)


def late_delivery_risk(spark, source_root, ref_date: DateLike = None, days: int = 90):
    """How likely each order of the last ``days`` is to arrive after its promised date."""
    day, (o, li, b, s) = snapshots(spark, source_root, ref_date, ORDERS, LINES, BUYERS, SELLERS)
    cutoff = dt.datetime.combine(day - dt.timedelta(days=days), dt.time())
    return delivery.late_delivery_risk(o, li, b, s, cutoff)


def category_demand_forecast(spark, source_root, ref_date: DateLike = None, cutoff: DateLike = None):
    """Units of each product category expected in each of the twelve weeks from ``cutoff``, by default 84 days back."""
    day, (o, li, p) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PRODUCTS)
    return demand.category_demand_forecast(o, li, p, parse_ref_date(cutoff) if cutoff else day - dt.timedelta(weeks=demand.WEEKS))


def products_bought_together(spark, source_root, ref_date: DateLike = None, min_orders: int = 2):
    """Pairs of products in the same delivered orders, with how far that exceeds chance."""
    _, (o, li) = snapshots(spark, source_root, ref_date, ORDERS, LINES)
    return baskets.products_bought_together(o, li, min_orders)


def product_abc_classes(spark, source_root, ref_date: DateLike = None):
    """Sold products in classes A, B and C by their cumulative share of delivered revenue."""
    _, (o, li) = snapshots(spark, source_root, ref_date, ORDERS, LINES)
    return baskets.product_abc_classes(o, li)


def buyer_cohort_retention(spark, source_root, ref_date: DateLike = None):
    """How many persons who first bought in a month bought again in later months."""
    _, (o, b) = snapshots(spark, source_root, ref_date, ORDERS, BUYERS)
    return sales.buyer_cohort_retention(o, b)


def category_revenue_by_month(spark, source_root, ref_date: DateLike = None):
    """Delivered revenue per product category and purchase month."""
    _, (o, li, p) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PRODUCTS)
    return sales.category_revenue_by_month(o, li, p)


def repeat_buyers(spark, source_root, ref_date: DateLike = None):
    """Persons with delivered orders in two or more months."""
    _, (o, b) = snapshots(spark, source_root, ref_date, ORDERS, BUYERS)
    return persons.repeat_buyers(o, b)


def buyer_segments(spark, source_root, ref_date: DateLike = None):
    """Every person scored from 1 to 5 by how recently, how often and for how much they bought."""
    _, (o, li, b) = snapshots(spark, source_root, ref_date, ORDERS, LINES, BUYERS)
    return persons.buyer_segments(o, li, b)


def orders_on_the_way_per_day(spark, source_root, ref_date: DateLike = None):
    """Orders on their way to buyers on each day up to the load date, and how many were overdue."""
    day, (o,) = snapshots(spark, source_root, ref_date, ORDERS)
    return delivery.orders_on_the_way(o, day)


# -- data quality -------------------------------------------------------------------


def delivered_orders_without_items(spark, source_root, ref_date: DateLike = None):
    """Delivered orders that no order line refers to."""
    _, (o, li) = snapshots(spark, source_root, ref_date, ORDERS, LINES)
    return quality.delivered_orders_without_items(o, li)


def orphan_order_lines(spark, source_root, ref_date: DateLike = None):
    """Line order ids missing from the orders snapshot, with lines and priced total."""
    _, (o, li) = snapshots(spark, source_root, ref_date, ORDERS, LINES)
    return quality.orphan_order_lines(o, li)


def unknown_reference_keys(spark, source_root, ref_date: DateLike = None):
    """References from orders and lines with no matching buyer, product, seller or order."""
    _, (o, li, p, b, s) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PRODUCTS, BUYERS, SELLERS)
    return quality.unknown_reference_keys(o, li, p, b, s)


def duplicate_keys_report(spark, source_root, ref_date: DateLike = None):
    """Keys on two or more rows of each source snapshot, with copies and versions."""
    _, dfs = snapshots(spark, source_root, ref_date, *SOURCE_TABLES)
    return quality.duplicate_keys(dict(zip(SOURCE_TABLES, dfs)))


def unparseable_values_quarantine(spark, source_root, ref_date: DateLike = None, lake_root: str | None = None):
    """Values of one load date that fail typing, written beside the raw layer by date."""
    from lakeshore.functions.dates import stamp

    day, (o, li, pay) = snapshots(spark, source_root, ref_date, ORDERS, LINES, PAYMENTS)
    bad = quality.unparseable_values({ORDERS: o, LINES: li, PAYMENTS: pay})
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    lake.write_parquet(stamp(bad, day), "_quarantine_values", layer="raw", day=day)
    stored = snapshot(lake.read_parquet("_quarantine_values", layer="raw"), day)
    return stored.select("table_name", "column_name", "row_key", "raw_value")


def missing_snapshot_guard(spark, source_root, ref_date: DateLike = None):
    """Rows of every source table in the date's snapshot, and whether it is present."""
    src = Sources(spark, source_root)
    day = resolve_date(src, ref_date)
    parts = [
        snapshot(src[name], day).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in SOURCE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("present", F.col("rows") > 0)
