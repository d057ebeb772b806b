"""Raw: typed Parquet per table and date, converted from landing.

Schemas are declared, never inferred. A date that was never landed fails
before anything is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeshore.functions.dates import DATE_COLUMNS, parse_ref_date, snapshot
from lakeshore.operators.nested import flatten
from lakeshore.operators.taxonomy import FLAT_COLUMNS, FLAT_SCHEMA
from lakeshore.operators.casting import TYPERS
from lakeshore.plans import landing
from lakeshore.session import fresh_folder, run_concurrently
from lakeshore.sources.lake import LANDING, RAW, Lake
from lakeshore.sources.tables import (
    BUYERS,
    LANDING_SCHEMAS,
    LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    RAW_SCHEMAS,
    SELLERS,
    SOURCE_TABLES,
    Sources,
    text_schema,
)


class NotLandedError(RuntimeError):
    """The requested date has no landing partition."""


def landed(lake: Lake, ref_date, tables=SOURCE_TABLES) -> DataFrame:
    """The landed snapshot of each table, all columns as text."""
    return {t: snapshot(lake.read_csv(t, text_schema(LANDING_SCHEMAS[t])), ref_date) for t in tables}


def convert_tables(spark: SparkSession, lake: Lake, ref_date: str | dt.date, tables=SOURCE_TABLES) -> None:
    """Type one landed date of each table and write it to raw."""
    day = parse_ref_date(ref_date)
    missing = [t for t in tables if not lake.partition_exists(LANDING, t, day)]
    if missing:
        raise NotLandedError(f"{day} was never landed for: {', '.join(missing)}")
    sources = landed(lake, day, tables)
    run_concurrently([(lambda t=t: lake.write_parquet(TYPERS[t](sources[t], day), t, day=day)) for t in tables])


def raw_inventory(lake: Lake, tables=SOURCE_TABLES, day=None) -> DataFrame:
    """Rows per table and raw date (or only ``day``), read back from Parquet."""

    def read(t: str) -> DataFrame:
        df = lake.read_parquet(t, RAW_SCHEMAS[t])
        return df if day is None else snapshot(df, day)

    parts = [lake.partition_counts(read(t), RAW, t).drop("layer") for t in tables if lake.exists(lake.path(RAW, t))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_tables(spark: SparkSession, source_root: str, ref_date=None, lake_root: str | None = None) -> DataFrame:
    """Land and convert one date of the six tables; returns the raw inventory."""
    sources = Sources(spark, source_root)
    if ref_date is None:
        from lakeshore.plans.reports import resolve_date

        ref_date = resolve_date(sources, None)
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    if not all(lake.partition_exists(LANDING, t, ref_date) for t in SOURCE_TABLES):
        landing.land_tables(spark, source_root, ref_date, lake.root)
    convert_tables(spark, lake, ref_date)
    return raw_inventory(lake)


FLAT_FEED = "activity_classes"


def convert_feed(spark: SparkSession, lake: Lake, ref_date) -> None:
    """Flatten one landed date of the feed into raw; a date that was never landed fails."""
    day = parse_ref_date(ref_date)
    if not lake.partition_exists(LANDING, landing.FEED, day):
        raise NotLandedError(f"the feed was never landed for {day}")
    rows = landing.read_landed_feed(lake, day)
    lake.write_parquet(flatten(rows, keep=()).select(*_flat_columns(), *DATE_COLUMNS), FLAT_FEED, day=day)


def _flat_columns():
    return FLAT_COLUMNS


def read_raw_feed(lake: Lake, ref_date) -> DataFrame:
    """The flattened raw feed of one date, read back."""
    return snapshot(lake.read_parquet(FLAT_FEED, FLAT_SCHEMA), ref_date).select(*FLAT_COLUMNS, *DATE_COLUMNS)


def raw_feed(spark: SparkSession, source_root: str, ref_date=None, lake_root: str | None = None) -> DataFrame:
    """Land the feed for one date and flatten it into raw Parquet; returns the partition read back."""
    responses = Sources(spark, source_root)[landing.RESPONSES]
    day = parse_ref_date(ref_date) if ref_date is not None else landing.latest_response_date(responses)
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    if not lake.partition_exists(LANDING, landing.FEED, day):
        landing.write_landing_feed(spark, responses, lake, day)
    convert_feed(spark, lake, day)
    return read_raw_feed(lake, day)


def _typed(spark: SparkSession, source_root: str, table: str, ref_date) -> DataFrame:
    from lakeshore.plans.reports import resolve_date

    sources = Sources(spark, source_root)
    day = resolve_date(sources, ref_date, table)
    return TYPERS[table](sources[table], day)


def raw_shop_orders_typed(spark: SparkSession, source_root: str, ref_date=None) -> DataFrame:
    """One load date of orders, typed for the raw layer."""
    return _typed(spark, source_root, ORDERS, ref_date)


def raw_order_lines_typed(spark: SparkSession, source_root: str, ref_date=None) -> DataFrame:
    """One load date of order lines, typed for the raw layer."""
    return _typed(spark, source_root, LINES, ref_date)


def raw_catalog_products_typed(spark: SparkSession, source_root: str, ref_date=None) -> DataFrame:
    """One load date of the product catalogue, typed for the raw layer."""
    return _typed(spark, source_root, PRODUCTS, ref_date)


def raw_buyers_typed(spark: SparkSession, source_root: str, ref_date=None) -> DataFrame:
    """One load date of buyers for the raw layer; postcode prefixes stay text."""
    return _typed(spark, source_root, BUYERS, ref_date)


def raw_merchants_typed(spark: SparkSession, source_root: str, ref_date=None) -> DataFrame:
    """One load date of sellers for the raw layer."""
    return _typed(spark, source_root, SELLERS, ref_date)


def raw_order_payments_typed(spark: SparkSession, source_root: str, ref_date=None) -> DataFrame:
    """One load date of order payments, typed for the raw layer."""
    return _typed(spark, source_root, PAYMENTS, ref_date)
