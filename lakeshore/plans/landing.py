"""Landing: one load date of every source as a dated snapshot.

Tables land as CSV with a header, the activity feed as JSON Lines of typed
nested class rows. Writes replace only the date's partition, so landing date
A, then B, then A again leaves B intact and A replaced.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import DATE_COLUMNS, parse_ref_date, snapshot, stamp
from lakeshore.session import fresh_folder, run_concurrently
from lakeshore.sources import feed
from lakeshore.sources.lake import LANDING, Lake
from lakeshore.sources.tables import LANDING_SCHEMAS, RESPONSES, SOURCE_TABLES, Sources, text_schema

FEED = "activity_classes"
FEED_QUARANTINE = "_quarantine_feed"


class MissingSnapshotError(RuntimeError):
    """A source has no rows for the requested load date."""


def source_counts(sources: Sources, ref_date: str | dt.date, tables=SOURCE_TABLES) -> dict[str, int]:
    """Rows per source table in the date's snapshot, in one Spark job."""
    day = parse_ref_date(ref_date)
    parts = [
        snapshot(sources[t], day).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("t"), "rows") for t in tables
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["t"]: r["rows"] for r in union.collect()}


def source_counts_by_date(
    sources: Sources, first: dt.date, last: dt.date, tables=SOURCE_TABLES
) -> dict[dt.date, dict[str, int]]:
    """``source_counts`` of every date from ``first`` to ``last``, reading each source once for all of them."""
    date = [F.col(c).try_cast("int").alias(c) for c in DATE_COLUMNS]
    union = None
    for t in tables:
        dated = sources[t].select(F.lit(t).alias("t"), *date).where(F.col("YEAR").between(first.year, last.year))
        union = dated if union is None else union.unionByName(dated)
    found = {tuple(r)[:-1]: r["rows"] for r in union.groupBy("t", *DATE_COLUMNS).agg(F.count(F.lit(1)).alias("rows")).collect()}
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return {d: {t: found.get((t, d.year, d.month, d.day), 0) for t in tables} for d in days}


def require_snapshots(sources: Sources, ref_date: str | dt.date, tables=SOURCE_TABLES) -> dict[str, int]:
    """Raise before anything is written if a source lacks the date."""
    counts = source_counts(sources, ref_date, tables)
    missing = sorted(t for t, n in counts.items() if n == 0)
    if missing:
        raise MissingSnapshotError(f"no rows for {parse_ref_date(ref_date)} in: {', '.join(missing)}")
    return counts


def write_landing_tables(spark: SparkSession, sources: Sources, lake: Lake, ref_date, tables=SOURCE_TABLES) -> None:
    """Write one load date of each source table as dated CSV (concurrent jobs)."""
    day = parse_ref_date(ref_date)

    def land(name: str):
        def run():
            lake.write_csv(stamp(snapshot(sources[name], day), day), name, day=day)

        return run

    run_concurrently([land(t) for t in tables])


def landing_inventory(lake: Lake, tables=SOURCE_TABLES, day=None) -> DataFrame:
    """Rows per table and landed date (or only ``day``), read back with every column as text."""

    def read(t: str) -> DataFrame:
        df = lake.read_csv(t, text_schema(LANDING_SCHEMAS[t]))
        return df if day is None else snapshot(df, day)

    parts = [lake.partition_counts(read(t), LANDING, t).drop("layer") for t in tables if lake.exists(lake.path(LANDING, t))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_tables(spark: SparkSession, source_root: str, ref_date=None, lake_root: str | None = None) -> DataFrame:
    """Land one load date of the six source tables as CSV; returns the landing inventory."""
    sources = Sources(spark, source_root)
    if ref_date is None:
        from lakeshore.plans.reports import resolve_date

        ref_date = resolve_date(sources, None)
    day = parse_ref_date(ref_date)
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    require_snapshots(sources, day)
    write_landing_tables(spark, sources, lake, day)
    return landing_inventory(lake)


def latest_response_date(responses: DataFrame) -> dt.date:
    """The date of the latest service response."""
    row = responses.select(F.max(F.to_date("requested_at")).alias("d")).first()
    if row is None or row["d"] is None:
        raise MissingSnapshotError("the feed holds no responses")
    return row["d"]


def write_landing_feed(spark: SparkSession, responses: DataFrame, lake: Lake, ref_date) -> None:
    """Parse every response into class rows stamped with ``ref_date``; failures to quarantine."""
    day = parse_ref_date(ref_date)
    rows = feed.class_rows(responses)
    bad = feed.quarantine(responses)
    run_concurrently(
        [
            lambda: lake.write_json(stamp(rows, day), FEED, day=day),
            lambda: lake.write_parquet(stamp(bad, day), FEED_QUARANTINE, layer=LANDING, day=day),
        ]
    )


def read_landed_feed(lake: Lake, ref_date) -> DataFrame:
    """The landed class rows of one date, read with the nested schema."""
    return snapshot(lake.read_json(FEED, feed.CLASS_SCHEMA), ref_date)


def land_feed(spark: SparkSession, source_root: str, ref_date=None, lake_root: str | None = None) -> DataFrame:
    """Land the activity feed as JSON Lines for one date; returns the landed rows read back."""
    responses = Sources(spark, source_root)[RESPONSES]
    day = parse_ref_date(ref_date) if ref_date is not None else latest_response_date(responses)
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    write_landing_feed(spark, responses, lake, day)
    return read_landed_feed(lake, day).select(*feed.CLASS_SCHEMA.fieldNames(), *DATE_COLUMNS)
