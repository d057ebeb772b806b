"""The daily refresh and the jobs around it: restart, backfill, retention,
catalogue registration and the lake inventory.

A refresh for run date R reports on load date R - 1. Its steps run in a
fixed order and each is idempotent per partition, so a run stopped at any
point is finished by running it again:

1. check that every source has the date (raise before any write);
2. land the six tables and the feed;
3. convert them to raw;
4. build the three curated reports from raw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import DATE_COLUMNS, load_date, load_dates, parse_ref_date, reference_date, snapshot
from lakeshore.operators import sales
from lakeshore.plans import landing, publication, raw
from lakeshore.session import fresh_folder, run_concurrently
from lakeshore.sources import feed
from lakeshore.sources.csv_files import CsvExports
from lakeshore.sources.lake import CURATED, LANDING, RAW, Lake, dated_schema
from lakeshore.sources.tables import BUYERS, LINES, ORDERS, PRODUCTS, RAW_SCHEMAS, RESPONSES, SOURCE_TABLES, Sources

INVENTORY_SCHEMA = "layer string, table_name string, YEAR string, MONTH string, DAY string, rows bigint"
REPORTS = ("sales_per_state", "sales_consolidated", "product_price_tiers")
STEPS = ("land_tables", "land_feed", "raw_tables", "raw_feed", *REPORTS)


def _raw_snapshot(lake: Lake, table: str, day: dt.date) -> DataFrame:
    if not lake.exists(lake.path(RAW, table)):  # no date so far had rows of it
        return lake.spark.createDataFrame([], dated_schema(RAW_SCHEMAS[table]))
    return snapshot(lake.read_parquet(table, RAW_SCHEMAS[table]), day)


def build_report(lake: Lake, day: dt.date, name: str) -> DataFrame:
    """One curated report of one date, computed from the raw layer."""
    from lakeshore.plans.reports import tiered_catalogue

    o, li, p, b = (_raw_snapshot(lake, t, day) for t in (ORDERS, LINES, PRODUCTS, BUYERS))
    if name == "sales_per_state":
        return sales.sales_per_state(o, li, b)
    if name == "sales_consolidated":
        return sales.sales_consolidated(o, li, p, b)
    return tiered_catalogue(p, li, day, exact=False)


def run_refresh(
    spark: SparkSession,
    sources: Sources,
    lake: Lake,
    ref_date: dt.date,
    fmt: str = "parquet",
    stop_after: int | None = None,
    strict: bool = True,
    responses: DataFrame | None = None,
    counts: dict[str, int] | None = None,
) -> list[str]:
    """Run the refresh steps for one load date; returns the steps done.

    ``stop_after`` ends the run after that many steps (for staged runs and
    restart drills). With ``strict`` every source must have the date;
    otherwise tables without rows for the date are skipped. Sources without
    service responses are refreshed without the feed's steps. ``responses``
    may give those of ``sources`` parsed before, ``counts`` the date's rows per
    table counted before.
    """
    has_feed = RESPONSES in sources
    counts = landing.source_counts(sources, ref_date) if counts is None else counts
    present = tuple(t for t in SOURCE_TABLES if counts[t] > 0)
    if strict and len(present) < len(SOURCE_TABLES):
        missing = sorted(set(SOURCE_TABLES) - set(present))
        raise landing.MissingSnapshotError(f"no rows for {ref_date} in: {', '.join(missing)}")
    if not present:
        raise landing.MissingSnapshotError(f"no source has rows for {ref_date}")
    phases = [
        [
            ("land_tables", lambda: landing.write_landing_tables(spark, sources, lake, ref_date, present)),
            *([("land_feed", lambda: landing.write_landing_feed(spark, sources[RESPONSES] if responses is None else responses, lake, ref_date))] if has_feed else []),
        ],
        [
            ("raw_tables", lambda: raw.convert_tables(spark, lake, ref_date, present)),
            *([("raw_feed", lambda: raw.convert_feed(spark, lake, ref_date))] if has_feed else []),
        ],
        [(name, lambda n=name: lake.write_report(build_report(lake, ref_date, n), n, fmt)) for name in REPORTS],
    ]
    done: list[str] = []
    for phase in phases:
        todo = phase if stop_after is None else phase[: max(0, stop_after - len(done))]
        if not todo:
            break
        # Steps of one phase are independent; they run as concurrent Spark jobs.
        run_concurrently([action for _, action in todo])
        done.extend(name for name, _ in todo)
    return done


def lake_inventory(lake: Lake, fmt: str = "parquet", day: dt.date | None = None) -> DataFrame:
    """Rows per layer, table and date partition, read back from storage.

    With ``day``, the dated layers are read for that date only (partition
    pruning), so the cost does not grow with the lake's history.
    """

    def dated(df: DataFrame) -> DataFrame:
        return df if day is None else snapshot(df, day)

    parts = []
    if any(lake.exists(lake.path(LANDING, t)) for t in SOURCE_TABLES):
        land = landing.landing_inventory(lake, day=day)
        parts.append(land.select(F.lit(LANDING).alias("layer"), *land.columns))
    if lake.exists(lake.path(LANDING, landing.FEED)):
        parts.append(lake.partition_counts(dated(lake.read_json(landing.FEED, landing.feed.CLASS_SCHEMA)), LANDING, landing.FEED))
    if any(lake.exists(lake.path(RAW, t)) for t in SOURCE_TABLES):
        r = raw.raw_inventory(lake, day=day)
        parts.append(r.select(F.lit(RAW).alias("layer"), *r.columns))
    if lake.exists(lake.path(RAW, raw.FLAT_FEED)):
        parts.append(lake.partition_counts(dated(lake.read_parquet(raw.FLAT_FEED, raw.FLAT_SCHEMA)), RAW, raw.FLAT_FEED))
    for name in REPORTS:
        if not lake.exists(lake.report_path(name)):
            continue
        report = lake.read_report(name, fmt)
        if all(c in report.columns for c in DATE_COLUMNS):
            parts.append(lake.partition_counts(report, CURATED, name))
        else:
            parts.append(lake.report_count(report, name))
    if not parts:
        return lake.spark.createDataFrame([], INVENTORY_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", "table_name", *DATE_COLUMNS, F.col("rows").cast("bigint"))


def parsed_responses(spark: SparkSession, sources: Sources) -> DataFrame:
    """The service responses with their bodies parsed, stored for several refreshes: each lands all of them."""
    feed.classify_responses(sources[RESPONSES]).drop("body").write.parquet(path := fresh_folder(spark, "responses"))
    return spark.read.parquet(path)


def _default_run_date(sources: Sources) -> dt.date:
    from lakeshore.plans.reports import resolve_date

    return resolve_date(sources, None) + dt.timedelta(days=1)


def daily_refresh(
    spark: SparkSession,
    source_root: str,
    run_date=None,
    lake_root: str | None = None,
    fmt: str = "parquet",
    stop_after: int | None = None,
    database: str | None = None,
) -> DataFrame:
    """Take one run date from sources through landing and raw to the curated
    reports; returns what the run left in the lake: the rows of the date's
    landing and raw partitions and of the curated reports. With ``database``, a
    complete refresh publishes its reports there, all at once."""
    sources = Sources(spark, source_root)
    run_day = parse_ref_date(run_date) if run_date is not None else _default_run_date(sources)
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    ref = reference_date(run_day)
    done = run_refresh(spark, sources, lake, ref, fmt, stop_after)
    if database and set(REPORTS) <= set(done):
        publication.publish(lake, {name: lake.read_report(name, fmt) for name in REPORTS}, database)
    return lake_inventory(lake, fmt, day=ref)


def refresh_from_csv_exports(
    spark: SparkSession, csv_root: str, ref_date, separator: str = ",", lake_root: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Refresh the lake for ``ref_date`` from CSV exports of the six tables alone.

    Each is a file or folder ``<csv_root>/<table>.csv`` with a header. All are looked up and
    counted before the first write, so a missing or empty one stops the refresh there.
    Returns the report by buyer state and product category, read back from the lake.
    """
    day = parse_ref_date(ref_date)
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    run_refresh(spark, CsvExports(spark, csv_root, day, separator), lake, day, fmt)
    return lake.read_report("sales_consolidated", fmt)


def publish_reports_together(
    spark: SparkSession, source_root: str, ref_date=None, other_date=None, database: str = "lakeshore_published", lake_root: str | None = None
) -> DataFrame:
    """What readers find by the reports' names after a complete refresh and one that was stopped.

    The refresh of ``ref_date`` (by default the latest load date) publishes its reports; that of
    ``other_date`` (by default the one before) is stopped while it writes its last report.
    """
    sources = Sources(spark, source_root)
    dates = load_dates(sources[ORDERS])
    day = parse_ref_date(ref_date) if ref_date is not None else dates[-1]
    other = parse_ref_date(other_date) if other_date is not None else max((d for d in dates if d < day), default=day)
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    publication.publish(lake, source_reports(sources, day), database)
    reports = source_reports(sources, other)
    last = reports[REPORTS[-1]]
    reports[REPORTS[-1]] = last.union(last.where(F.raise_error(F.lit(publication.STOPPED)).isNull()))
    try:
        publication.publish(lake, reports, database)
    except Exception as error:  # Spark wraps the message of a failed task in various types
        if publication.STOPPED not in str(error):
            raise
    return publication.published_totals(spark, database, REPORTS)


def daily_refresh_restart(
    spark: SparkSession,
    source_root: str,
    run_date=None,
    lake_root: str | None = None,
    fmt: str = "parquet",
    stopped_after: int = 3,
) -> DataFrame:
    """A refresh stopped after ``stopped_after`` steps, then run again in full
    on the same root; ends as if it had run once."""
    sources = Sources(spark, source_root)
    run_day = parse_ref_date(run_date) if run_date is not None else _default_run_date(sources)
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    ref = reference_date(run_day)
    counts, responses = landing.source_counts(sources, ref), parsed_responses(spark, sources)
    run_refresh(spark, sources, lake, ref, fmt, stop_after=stopped_after, responses=responses, counts=counts)
    run_refresh(spark, sources, lake, ref, fmt, responses=responses, counts=counts)
    return lake_inventory(lake, fmt)


def backfill_refresh(
    spark: SparkSession,
    source_root: str,
    first_date=None,
    last_date=None,
    lake_root: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Refresh every load date in ``[first_date, last_date]``, oldest first.

    Each date lands and converts the sources that have it; a date where no
    source has rows stops the backfill before anything of it is written.
    Landing and raw keep every processed date; the curated reports hold the
    last processed date's result.
    """
    sources = Sources(spark, source_root)
    dates = load_dates(sources[ORDERS])
    first = parse_ref_date(first_date) if first_date is not None else dates[0]
    last = parse_ref_date(last_date) if last_date is not None else dates[-1]
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    responses = parsed_responses(spark, sources)
    for day, counts in landing.source_counts_by_date(sources, first, last).items():
        try:
            run_refresh(spark, sources, lake, day, fmt, strict=False, responses=responses, counts=counts)
        except landing.MissingSnapshotError:
            break
    return lake_inventory(lake, fmt)


def snapshot_retention(spark: SparkSession, source_root: str, as_of=None, days: int = 7) -> DataFrame:
    """Landing snapshots kept by a ``days``-day retention as of ``as_of``.

    A snapshot is kept when its load date is after ``as_of - days``; later
    dates are kept too. Raw and curated layers are not subject to retention.
    """
    sources = Sources(spark, source_root)
    if as_of is None:
        from lakeshore.plans.reports import resolve_date

        as_of = resolve_date(sources, None)
    cutoff = parse_ref_date(as_of) - dt.timedelta(days=days)
    parts = []
    for t in SOURCE_TABLES:
        dated = sources[t].select(load_date().alias("d")).where(F.col("d") > F.lit(cutoff))
        parts.append(dated.groupBy("d").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "d", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        F.date_format("d", "yyyy").alias("YEAR"),
        F.date_format("d", "MM").alias("MONTH"),
        F.date_format("d", "dd").alias("DAY"),
        "rows",
    )


def expired_landing_partitions(spark: SparkSession, lake_root: str, as_of, days: int = 7) -> DataFrame:
    """Landing partitions past retention: (table_name, YEAR, MONTH, DAY, path).

    Only a listing: the files themselves are removed by the storage's
    lifecycle rule or an operator, never by this library.
    """
    lake = Lake(spark, lake_root)
    cutoff = parse_ref_date(as_of) - dt.timedelta(days=days)
    inv = landing.landing_inventory(lake)
    expired = inv.where(load_date() <= F.lit(cutoff))
    return expired.select(
        "table_name",
        *DATE_COLUMNS,
        F.concat_ws("/", F.lit(f"{lake.root}/{LANDING}"), "table_name", F.concat(F.lit("YEAR="), "YEAR"), F.concat(F.lit("MONTH="), "MONTH"), F.concat(F.lit("DAY="), "DAY")).alias("path"),
    )


def source_reports(sources: Sources, day: dt.date) -> dict[str, DataFrame]:
    """The three curated reports of one date, computed from the source extracts."""
    from lakeshore.plans.reports import tiered_catalogue

    o, li, p, b = (snapshot(sources[t], day) for t in (ORDERS, LINES, PRODUCTS, BUYERS))
    return {
        "sales_per_state": sales.sales_per_state(o, li, b),
        "sales_consolidated": sales.sales_consolidated(o, li, p, b),
        "product_price_tiers": tiered_catalogue(p, li, day, exact=False),
    }


def catalog_reports(
    spark: SparkSession,
    source_root: str,
    ref_date=None,
    database: str = "lakeshore_reports",
    lake_root: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Build the three curated reports for ``ref_date`` and register each as
    ``database.<report>`` over its stored path; returns row counts by SQL."""
    from lakeshore.plans.reports import resolve_date

    sources = Sources(spark, source_root)
    day = resolve_date(sources, ref_date)
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    built = source_reports(sources, day)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    parts = []
    for name, df in built.items():
        path = lake.write_report(df, name, fmt)
        register_table(spark, database, name, path, fmt)
        parts.append(spark.sql(f"SELECT '{name}' AS table_name, count(*) AS rows FROM `{database}`.`{name}`"))
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out


def register_table(spark: SparkSession, database: str, name: str, path: str, fmt: str = "parquet") -> None:
    """Point ``database.name`` at ``path``, replacing any earlier entry.

    The table is external: dropping the entry leaves the stored data alone.
    """
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source=fmt)
    spark.sql(f"REFRESH TABLE {qualified}")

