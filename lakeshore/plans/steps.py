"""The refresh's building blocks as standalone jobs over the extracts.

Each job runs one step of the pipeline (a scan of a lake layer, one join,
the parse of the feed, the bucketing by cut points) on one load date, so a
step's output can be inspected or reused on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import DATE_COLUMNS, load_date, snapshot
from lakeshore.functions.values import money_of
from lakeshore.operators import sales, tiers
from lakeshore.operators.nested import flatten
from lakeshore.plans import landing, raw
from lakeshore.plans.reports import resolve_date, snapshots
from lakeshore.session import fresh_folder, materialize
from lakeshore.sources import feed
from lakeshore.sources.lake import CSV_READ, LANDING, Lake
from lakeshore.sources.tables import (
    BUYERS,
    LANDING_SCHEMAS,
    LINES,
    ORDERS,
    PRODUCTS,
    RAW_SCHEMAS,
    RESPONSES,
    SOURCE_TABLES,
    Sources,
    text_schema,
)


def _landed_lake(spark: SparkSession, source_root: str, ref_date, lake_root: str | None) -> tuple[Lake, dt.date]:
    sources = Sources(spark, source_root)
    day = resolve_date(sources, ref_date)
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    if not all(lake.partition_exists(LANDING, t, day) for t in SOURCE_TABLES):
        landing.land_tables(spark, source_root, day, lake.root)
    return lake, day


def scan_csv_inferred(spark: SparkSession, source_root: str, ref_date=None, lake_root: str | None = None) -> DataFrame:
    """Landed buyers read back with a header and inferred types.

    Inference turns text such as the postcode prefix ``01037`` into the
    integer 1037 and the date folders into integers; the lake's own readers
    declare schemas instead.
    """
    lake, day = _landed_lake(spark, source_root, ref_date, lake_root)
    inferred = spark.read.options(**CSV_READ).option("inferSchema", "true").csv(lake.path(LANDING, BUYERS))
    return inferred.where((F.col("YEAR") == day.year) & (F.col("MONTH") == day.month) & (F.col("DAY") == day.day))


def scan_csv_partitioned(spark: SparkSession, source_root: str, ref_date=None, lake_root: str | None = None) -> DataFrame:
    """One landed date of order lines, every column as text, dates from the folders."""
    lake, day = _landed_lake(spark, source_root, ref_date, lake_root)
    return snapshot(lake.read_csv(LINES, text_schema(LANDING_SCHEMAS[LINES])), day)


def scan_parquet_partitioned(spark: SparkSession, source_root: str, ref_date=None, lake_root: str | None = None) -> DataFrame:
    """One raw date of order lines, typed, read from the partitioned Parquet layer."""
    lake, day = _landed_lake(spark, source_root, ref_date, lake_root)
    raw.convert_tables(spark, lake, day, (LINES,))
    return snapshot(lake.read_parquet(LINES, RAW_SCHEMAS[LINES]), day)


def ingest_json_payloads(spark: SparkSession, source_root: str) -> DataFrame:
    """Every class object of every good service response, as typed nested rows."""
    return feed.class_rows(Sources(spark, source_root)[RESPONSES], keep=("request_id",))


def flatten_hierarchy(spark: SparkSession, source_root: str) -> DataFrame:
    """The nested class rows flattened to twelve columns named by immediate parent."""
    return flatten(feed.class_rows(Sources(spark, source_root)[RESPONSES]))


def join_orders_items(spark: SparkSession, source_root: str, ref_date=None) -> DataFrame:
    """Delivered orders left-joined to their lines: orders without lines kept, orphan lines dropped."""
    _, (o, li) = snapshots(spark, source_root, ref_date, ORDERS, LINES)
    items = li.select("order_id", F.col("order_item_id").try_cast("int").alias("order_item_id"), "product_id", money_of(li, "price").alias("price"))
    return sales.delivered_orders(o).join(items, "order_id", "left")


def join_customer_lookup(spark: SparkSession, source_root: str, ref_date=None) -> DataFrame:
    """Delivered orders with the buyer's state; unknown customers get NULL."""
    _, (o, b) = snapshots(spark, source_root, ref_date, ORDERS, BUYERS)
    return sales.with_buyer(sales.delivered_orders(o), b)


def join_product_lookup(spark: SparkSession, source_root: str, ref_date=None) -> DataFrame:
    """Order lines with their product category; unknown products get NULL."""
    _, (li, p) = snapshots(spark, source_root, ref_date, LINES, PRODUCTS)
    items = li.select("order_id", F.col("order_item_id").try_cast("int").alias("order_item_id"), "product_id", money_of(li, "price").alias("price"))
    return items.join(p.select("product_id", "product_category_name"), "product_id", "left").select(
        "order_id", "order_item_id", "product_id", "product_category_name", "price"
    )


def join_product_stats(spark: SparkSession, source_root: str, ref_date=None) -> DataFrame:
    """Each catalogue row with its product's mean sold price (NULL when unsold)."""
    _, (p, li) = snapshots(spark, source_root, ref_date, PRODUCTS, LINES)
    means = tiers.product_means(li).select("product_id", "avg_price")
    return p.select("product_id", "product_category_name").join(means, "product_id", "left")


def bucket_by_cuts(spark: SparkSession, source_root: str, ref_date=None) -> DataFrame:
    """Every sold product's mean price labelled by the exact 0.33 / 0.66 cut points."""
    _, (li,) = snapshots(spark, source_root, ref_date, LINES)
    means = materialize(tiers.product_means(li))
    _, (q1, q2) = tiers.cut_values(means, exact=True)
    return tiers.tiered_products(means, q1, q2).select("product_id", "avg_price", "price_category")


def reference_date(spark: SparkSession, source_root: str) -> DataFrame:
    """For each load date of the orders taken as a run's report date: the run
    date, the reference date (run date minus one day) and its padded parts."""
    runs = Sources(spark, source_root)[ORDERS].select((load_date() + F.expr("INTERVAL 1 DAY")).cast("date").alias("run_date"))
    runs = runs.where(F.col("run_date").isNotNull()).distinct()
    ref = F.date_sub("run_date", 1)
    return runs.select(
        "run_date",
        ref.alias("ref_date"),
        F.date_format(ref, "yyyy").alias(DATE_COLUMNS[0]),
        F.date_format(ref, "MM").alias(DATE_COLUMNS[1]),
        F.date_format(ref, "dd").alias(DATE_COLUMNS[2]),
    )
