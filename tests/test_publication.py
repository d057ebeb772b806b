"""Reports published as one set, and refreshes from CSV exports (all values made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.dates import DATE_COLUMNS, load_dates, snapshot
from lakeshore.plans import publication, refresh, reports
from lakeshore.plans.landing import MissingSnapshotError
from lakeshore.sources.lake import CSV_WRITE, Lake
from lakeshore.sources.tables import ORDERS, RAW_SCHEMAS, SOURCE_TABLES, Sources
from tests import builders
from tests.conftest import data_dir

DAY = dt.date(2025, 5, 22)


def shown(spark, database):
    return {r.table_name: (r.rows, r.sales_total) for r in publication.published_totals(spark, database, refresh.REPORTS).collect()}


def expected(spark, source, day):
    built = refresh.source_reports(Sources(spark, source), day)
    total = lambda df: df.agg(F.sum("sales_total")).first()[0] if "sales_total" in df.columns else None
    return {name: (df.count(), total(df)) for name, df in built.items()}


def test_readers_keep_the_last_complete_set(spark, workdir):
    source = data_dir("sf0.001")
    *_, other, day = load_dates(Sources(spark, source)[ORDERS])
    first, second = expected(spark, source, day), expected(spark, source, other)
    assert first != second
    rows = refresh.publish_reports_together(spark, source, day, other, "published_drill", workdir).collect()
    assert {r.table_name: (r.rows, r.sales_total) for r in rows} == first
    # the stopped refresh, run again in full, moves all names on
    publication.publish(Lake(spark, workdir), refresh.source_reports(Sources(spark, source), other), "published_drill")
    assert shown(spark, "published_drill") == second


@pytest.mark.parametrize("stop", range(3))
def test_a_publication_stopped_in_any_report_changes_no_name(spark, workdir, stop):
    lake, names = Lake(spark, workdir), ("a", "b", "c")
    publication.publish(lake, {n: spark.createDataFrame([(1, n)], "x int, y string") for n in names}, f"stopped_{stop}")
    new = {n: spark.createDataFrame([(2, n)], "x int, y string") for n in names}
    new[names[stop]] = new[names[stop]].where(F.raise_error(F.lit("stopped")).isNull())
    with pytest.raises(Exception, match="stopped"):
        publication.publish(lake, new, f"stopped_{stop}")
    assert [spark.table(f"stopped_{stop}.{n}").collect() for n in names] == [[(1, n)] for n in names]


def test_a_daily_refresh_publishes_its_reports(spark, workdir):
    refresh.daily_refresh(spark, data_dir("sf0.001"), lake_root=workdir, database="published_daily")
    lake = Lake(spark, workdir)
    assert {n: v[0] for n, v in shown(spark, "published_daily").items()} == {n: lake.read_report(n).count() for n in refresh.REPORTS}


@pytest.fixture()
def extracts(spark):
    odd = 'São "José"; a,b\nnext|line\t '
    return {
        "shop_orders": builders.orders(spark, [("o1", "c1", "delivered", "2025-05-01 10:00:00"), ("o2", "c2", "shipped")]),
        "order_lines": builders.lines(spark, [("o1", 1, "p1", "s1", None, " 10.00", "1.00"), ("o1", 2, "p1", "s1", None, "", None)]),
        "catalog_products": builders.products(spark, [("p1", odd, 1)]),
        "buyers": builders.buyers(spark, [("c1", "u1", "01037", odd, "SP"), ("c2", "u2", "00001", "", None)]),
        "merchants": builders.sellers(spark, [("s1", "01037", "  city  ", "SP")]),
        "order_payments": builders.payments(spark, [("o1", 1, "boleto", 1, "11.00")]),
    }


def export(tables, folder, separator, files):
    for name, df in tables.items():
        df.drop(*DATE_COLUMNS).repartition(files).write.options(**CSV_WRITE | {"sep": separator}).csv(f"{folder}/{name}.csv")


@pytest.mark.parametrize("separator, files", [(",", 1), (";", 3), ("\t", 2), ("|", 1)])
def test_exports_reach_raw_unchanged_whatever_their_form(spark, workdir, extracts, separator, files):
    export(extracts, f"{workdir}/exports", separator, files)
    got = refresh.refresh_from_csv_exports(spark, f"{workdir}/exports", DAY, separator, f"{workdir}/lake").collect()
    category = extracts["catalog_products"].first().product_category_name
    assert [tuple(r) for r in got] == [("SP", category, Decimal("10.00"), 1)]
    lake = Lake(spark, f"{workdir}/lake")
    assert all(lake.exists(lake.report_path(name)) for name in refresh.REPORTS)
    for name in SOURCE_TABLES:
        assert snapshot(lake.read_parquet(name, RAW_SCHEMAS[name]), DAY).count() == extracts[name].count()
    for name in ("buyers", "merchants"):
        raw = lake.read_parquet(name, RAW_SCHEMAS[name])
        assert sorted(map(str, raw.collect())) == sorted(map(str, extracts[name].collect()))


@pytest.mark.parametrize("missing", [True, False])
def test_a_missing_or_empty_export_stops_the_refresh_before_any_write(spark, workdir, extracts, missing):
    if missing:
        del extracts["order_payments"]
    else:
        extracts["order_payments"] = extracts["order_payments"].where("false")
    export(extracts, f"{workdir}/exports", ",", 1)
    with pytest.raises(MissingSnapshotError, match="order_payments"):
        refresh.refresh_from_csv_exports(spark, f"{workdir}/exports", DAY, ",", f"{workdir}/lake")
    lake = Lake(spark, f"{workdir}/lake")
    assert not lake.exists(lake.root)


def test_a_refresh_from_exports_equals_the_report_of_the_extracts(spark, workdir):
    source = data_dir("odd")
    day = reports.resolve_date(Sources(spark, source), None)
    export({t: snapshot(Sources(spark, source)[t], day) for t in SOURCE_TABLES}, f"{workdir}/exports", ";", 2)
    got = refresh.refresh_from_csv_exports(spark, f"{workdir}/exports", day, ";", f"{workdir}/lake")
    assert sorted(map(str, got.collect())) == sorted(map(str, reports.sales_consolidated(spark, source, day).collect()))
