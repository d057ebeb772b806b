"""Landing, raw and refresh jobs on small made-up extracts written to a temporary folder."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeshore.functions.dates import stamp
from lakeshore.plans import landing, raw, refresh
from lakeshore.sources import feed
from lakeshore.sources.lake import LANDING, Lake
from lakeshore.sources.tables import BUYERS, LANDING_SCHEMAS, Sources, text_schema
from tests.builders import buyers, lines, orders, payments, products, sellers, write_sources

A, B = ("2025", "05", "21"), ("2025", "05", "22")


def _sources(spark, root, days=(A, B), extra_buyer=None):
    tables = {}
    for i, day in enumerate(days):
        parts = {
            "shop_orders": orders(spark, [("o1", "c1", "delivered", "2025-05-01 10:00:00"), (f"o{i + 2}", "c2", "shipped ", None)], day),
            "order_lines": lines(spark, [("o1", 1, "p1", "s1", "2025-05-02 00:00:00", "10.00", "1,5"), ("o1", 1, "p1", "s1", "2025-05-02 00:00:00", "10.00", "1,5")], day),
            "catalog_products": products(spark, [("p1", "toys", 1, 2, 3, 4, 5, 6, 7)], day),
            # Made-up buyer rows with the awkward text a landing must keep.
            "buyers": buyers(
                spark,
                [
                    ("c1", "u1", "01037", 'São "Paulo", centro', "SP"),
                    ("c2", "u2", "00001", "  padded  ", None),
                    ("c3", "u3", "12345", "", "rj"),
                    ("c4", "u4", "54321", "x" * 5000, "MG"),
                ]
                + ([extra_buyer] if extra_buyer and i == 0 else []),
                day,
            ),
            "merchants": sellers(spark, [("s1", "04567", "city", "SP")], day),
            "order_payments": payments(spark, [("o1", 1, "boleto", 1, "10.00")], day),
        }
        for k, v in parts.items():
            tables[k] = v if k not in tables else tables[k].unionByName(v)
    return write_sources(root, tables)


def _inventory(df):
    return sorted(tuple(r) for r in df.collect())


def test_landing_round_trip_keeps_text_exactly(spark, workdir):
    src = _sources(spark, os.path.join(workdir, "src"))
    lake_root = os.path.join(workdir, "lake")
    landing.land_tables(spark, src, "2025-05-22", lake_root)
    lake = Lake(spark, lake_root)
    back = lake.read_csv(BUYERS, text_schema(LANDING_SCHEMAS[BUYERS])).select("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    got = sorted(tuple(r) for r in back.collect())
    assert got == [
        ("c1", "01037", 'São "Paulo", centro', "SP"),
        ("c2", "00001", "  padded  ", None),
        ("c3", "12345", "", "rj"),
        ("c4", "54321", "x" * 5000, "MG"),
    ]


def test_inference_drops_leading_zeros_where_a_schema_keeps_them(spark, workdir):
    src = _sources(spark, os.path.join(workdir, "src"))
    lake_root = os.path.join(workdir, "lake")
    landing.land_tables(spark, src, "2025-05-22", lake_root)
    path = Lake(spark, lake_root).path(LANDING, BUYERS)
    inferred = spark.read.option("header", "true").option("inferSchema", "true").csv(path)
    assert 1037 in {r.customer_zip_code_prefix for r in inferred.collect()}


def test_landing_a_then_b_then_a_replaces_only_a(spark, workdir):
    lake_root = os.path.join(workdir, "lake")
    first = _sources(spark, os.path.join(workdir, "src1"))
    second = _sources(spark, os.path.join(workdir, "src2"), extra_buyer=("c9", "u9", "99999", "new", "BA"))
    landing.land_tables(spark, first, "2025-05-21", lake_root)
    landing.land_tables(spark, first, "2025-05-22", lake_root)
    inv = _inventory(landing.land_tables(spark, second, "2025-05-21", lake_root))
    buyers_rows = [r for r in inv if r[0] == "buyers"]
    assert buyers_rows == [("buyers", "2025", "05", "21", 5), ("buyers", "2025", "05", "22", 4)]
    again = _inventory(landing.land_tables(spark, second, "2025-05-21", lake_root))
    assert again == inv


def test_missing_date_fails_before_any_write(spark, workdir):
    src = _sources(spark, os.path.join(workdir, "src"))
    lake_root = os.path.join(workdir, "lake")
    with pytest.raises(landing.MissingSnapshotError):
        landing.land_tables(spark, src, "2025-05-30", lake_root)
    assert not os.path.exists(lake_root)
    with pytest.raises(ValueError):
        landing.land_tables(spark, src, "2025-5-22", lake_root)


def test_raw_needs_a_landed_date_and_keeps_other_dates(spark, workdir):
    src = _sources(spark, os.path.join(workdir, "src"))
    lake = Lake(spark, os.path.join(workdir, "lake"))
    landing.land_tables(spark, src, "2025-05-22", lake.root)
    with pytest.raises(raw.NotLandedError):
        raw.convert_tables(spark, lake, "2025-05-21")
    raw.convert_tables(spark, lake, "2025-05-22")
    landing.land_tables(spark, src, "2025-05-21", lake.root)
    raw.convert_tables(spark, lake, "2025-05-21")
    raw.convert_tables(spark, lake, "2025-05-22")
    inv = _inventory(raw.raw_inventory(lake))
    assert [r for r in inv if r[0] == "order_lines"] == [("order_lines", "2025", "05", "21", 2), ("order_lines", "2025", "05", "22", 2)]
    typed = lake.read_parquet("order_lines").where("DAY = '22'").collect()
    assert {(r.price, r.freight_value) for r in typed} == {(__import__("decimal").Decimal("10.00"), None)}


def _contents(spark, lake):
    """Every stored partition's rows, as sorted text, per layer and table."""
    out = {}
    for layer in ("landing", "raw", "curated"):
        base = os.path.join(lake.root, layer)
        if not os.path.isdir(base):
            continue
        for table in sorted(os.listdir(base)):
            path = os.path.join(base, table)
            if table.startswith("_quarantine_feed"):
                df = spark.read.parquet(path)
            elif layer == "landing" and table != landing.FEED:
                df = spark.read.option("header", "true").csv(path)
            elif layer == "landing":
                df = spark.read.json(path)
            else:
                df = spark.read.parquet(path)
            out[(layer, table)] = sorted(str(tuple(r)) for r in df.collect())
    return out


@pytest.mark.parametrize("stopped_after", [0, 1, 2, 4, 6])
def test_restarted_refresh_ends_as_one_run(spark, workdir, stopped_after):
    src = _sources(spark, os.path.join(workdir, "src"))
    feed = spark.createDataFrame(
        [(1, dt.datetime(2025, 5, 22, 8), "p1", 200, '[{"id": "1", "grupo": null}]'), (2, dt.datetime(2025, 5, 22, 9), "p2", 503, "<html>")],
        "request_id bigint, requested_at timestamp_ntz, endpoint string, status_code int, body string",
    )
    feed.write.parquet(os.path.join(src, "activity_responses.parquet"))
    once = Lake(spark, os.path.join(workdir, "once"))
    refresh.run_refresh(spark, __import__("lakeshore.sources.tables", fromlist=["Sources"]).Sources(spark, src), once, dt.date(2025, 5, 22))
    twice_root = os.path.join(workdir, "twice")
    inv = _inventory(refresh.daily_refresh_restart(spark, src, "2025-05-23", twice_root, stopped_after=stopped_after))
    assert inv == _inventory(refresh.lake_inventory(once))
    assert _contents(spark, Lake(spark, twice_root)) == _contents(spark, once)
    assert ("curated", "sales_per_state", None, None, None, 1) in inv


def test_backfill_keeps_every_date_and_stops_at_a_gap(spark, workdir):
    src = _sources(spark, os.path.join(workdir, "src"))
    spark.createDataFrame([], "request_id bigint, requested_at timestamp_ntz, endpoint string, status_code int, body string").write.parquet(
        os.path.join(src, "activity_responses.parquet")
    )
    inv = _inventory(refresh.backfill_refresh(spark, src, "2025-05-21", "2025-05-25", os.path.join(workdir, "lake")))
    raw_dates = {(r[2], r[3], r[4]) for r in inv if r[0] == "raw" and r[1] == "shop_orders"}
    assert raw_dates == {("2025", "05", "21"), ("2025", "05", "22")}
    tiers = [r for r in inv if r[0] == "curated" and r[1] == "product_price_tiers"]
    assert tiers == [("curated", "product_price_tiers", "2025", "05", "22", 1)]


def test_catalog_registration_replaces_entries(spark, workdir):
    src = _sources(spark, os.path.join(workdir, "src"))
    first = sorted(tuple(r) for r in refresh.catalog_reports(spark, src, "2025-05-21", "shop_reports_test", os.path.join(workdir, "l1")).collect())
    second = sorted(tuple(r) for r in refresh.catalog_reports(spark, src, "2025-05-22", "shop_reports_test", os.path.join(workdir, "l2")).collect())
    assert first == second == [("product_price_tiers", 1), ("sales_consolidated", 1), ("sales_per_state", 1)]
    assert spark.table("shop_reports_test.product_price_tiers").first().DAY == "22"


def test_retention_lists_only_expired_landing_partitions(spark, workdir):
    src = _sources(spark, os.path.join(workdir, "src"))
    lake_root = os.path.join(workdir, "lake")
    landing.land_tables(spark, src, "2025-05-21", lake_root)
    landing.land_tables(spark, src, "2025-05-22", lake_root)
    expired = refresh.expired_landing_partitions(spark, lake_root, "2025-05-28", days=7)
    rows = {(r.table_name, r.DAY) for r in expired.collect()}
    assert rows == {(t, "21") for t in ("shop_orders", "order_lines", "catalog_products", "buyers", "merchants", "order_payments")}
    assert all(os.path.isdir(r.path.replace("file:", "")) for r in expired.collect())
    kept = {(r.table_name, r.DAY) for r in refresh.snapshot_retention(spark, src, "2025-05-28", days=7).collect()}
    assert ("shop_orders", "22") in kept and ("shop_orders", "21") not in kept


def test_reports_can_be_appended_or_refused(spark, workdir):
    lake = Lake(spark, os.path.join(workdir, "lake"))
    df = spark.createDataFrame([("SP", 1)], "s string, n int")
    lake.write_report(df, "r")
    lake.write_report(df, "r", mode="append")
    assert lake.read_report("r").count() == 2
    lake.write_report(df, "r")
    assert lake.read_report("r").count() == 1
    with pytest.raises(Exception):
        lake.write_report(df, "r", mode="error")
    with pytest.raises(Exception):
        lake.write_report(df, "r2", fmt="no_such_format")


def test_leftovers_of_a_crashed_write_are_invisible_and_a_rerun_cleans_up(spark, workdir):
    src = _sources(spark, os.path.join(workdir, "src"))
    feed = spark.createDataFrame([], "request_id bigint, requested_at timestamp_ntz, endpoint string, status_code int, body string")
    feed.write.parquet(os.path.join(src, "activity_responses.parquet"))
    lake_root = os.path.join(workdir, "lake")
    clean = _inventory(refresh.daily_refresh(spark, src, "2025-05-23", lake_root))
    # Made-up debris of writes killed mid-way: staged partitions and task output never committed.
    for layer, table, name in (("raw", "order_lines", ".spark-staging-0001"), ("landing", "buyers", "_temporary")):
        debris = os.path.join(lake_root, layer, table, name, "YEAR=2025", "MONTH=05", "DAY=22")
        os.makedirs(debris)
        with open(os.path.join(debris, "part-00000-broken.parquet"), "wb") as f:
            f.write(b"not a parquet file")
    assert _inventory(refresh.lake_inventory(Lake(spark, lake_root), day=dt.date(2025, 5, 22))) == clean
    assert _inventory(refresh.daily_refresh(spark, src, "2025-05-23", lake_root)) == clean


def test_random_text_survives_the_landing_round_trip(spark, workdir):
    import random

    rnd = random.Random(11)
    alphabet = ['a', 'Z', '0', ' ', ',', '"', "'", '\n', '\r\n', '\t', 'ç', 'ã', '€', ';', '\\', '|', '""', 'N']

    def text():
        roll = rnd.random()
        if roll < 0.05:
            return None
        if roll < 0.1:
            return ""
        return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 40)))

    # Made-up buyer rows: every text column gets random awkward text.
    rows = [(f"c{i}", text(), text(), text(), text()) for i in range(300)]
    src = write_sources(os.path.join(workdir, "src"), {"buyers": buyers(spark, rows)} | {
        name: df for name, df in _tables_for_date(spark).items() if name != "buyers"
    })
    lake_root = os.path.join(workdir, "lake")
    landing.land_tables(spark, src, "2025-05-22", lake_root)
    back = Lake(spark, lake_root).read_csv(BUYERS, text_schema(LANDING_SCHEMAS[BUYERS]))
    got = sorted(tuple(r)[:5] for r in back.collect())
    assert got == sorted(rows)


def _tables_for_date(spark):
    return {
        "shop_orders": orders(spark, [("o1", "c1", "delivered")]),
        "order_lines": lines(spark, [("o1", 1, "p1", "s1", None, "1.00")]),
        "catalog_products": products(spark, [("p1", "toys")]),
        "merchants": sellers(spark, [("s1", "01000", "x", "SP")]),
        "order_payments": payments(spark, [("o1", 1, "boleto", 1, "1.00")]),
    }


def test_a_date_rewritten_without_rows_is_empty_and_others_stay(spark, workdir):
    lake = Lake(spark, os.path.join(workdir, "lake"))
    rows = lambda d, ids: stamp(spark.createDataFrame([(i,) for i in ids], "id string"), d)
    for write, read in ((lake.write_json, lake.read_json), (lake.write_parquet, lake.read_parquet), (lake.write_csv, lake.read_csv)):
        for day, ids in (("2025-05-21", "ab"), ("2025-05-22", "c"), ("2025-05-21", "")):
            write(rows(day, ids), read.__name__, layer="raw", day=day)
        left = read(read.__name__, rows("2025-05-21", "").schema, layer="raw")
        assert [(r.id, r.DAY) for r in left.collect()] == [("c", "22")]
        assert lake.partition_exists("raw", read.__name__, "2025-05-21")


def test_a_failed_report_leaves_the_previous_one(spark, workdir):
    lake = Lake(spark, os.path.join(workdir, "lake"))
    lake.write_report(spark.range(5), "numbers")
    with pytest.raises(Exception, match="half-way"):
        lake.write_report(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("half-way"))).alias("id")), "numbers")
    assert lake.read_report("numbers").count() == 5
    lake.write_report(spark.range(0), "numbers")
    assert lake.read_report("numbers").count() == 0


def test_a_feed_without_classes_is_landed_and_has_no_raw_rows(spark, workdir):
    schema = "request_id bigint, requested_at timestamp_ntz, endpoint string, status_code int, body string"
    responses = spark.createDataFrame([(1, dt.datetime(2025, 5, 21), "p", 200, "[]")], schema)
    src = write_sources(os.path.join(workdir, "src"), {"activity_responses": responses})
    assert raw.raw_feed(spark, src).count() == 0


def test_a_refresh_registers_its_reports(spark, workdir):
    src = _sources(spark, os.path.join(workdir, "src"))
    schema = "request_id bigint, requested_at timestamp_ntz, endpoint string, status_code int, body string"
    spark.createDataFrame([], schema).write.parquet(os.path.join(src, "activity_responses.parquet"))
    refresh.daily_refresh(spark, src, "2025-05-23", os.path.join(workdir, "lake"), database="refreshed_reports")
    assert {t.name for t in spark.catalog.listTables("refreshed_reports")} == set(refresh.REPORTS)
    assert spark.table("refreshed_reports.sales_per_state").count() == 1


def test_a_backfill_parses_the_responses_once_for_all_dates(spark, workdir, monkeypatch):
    _sources(spark, f"{workdir}/src")
    responses = [(1, dt.datetime(2025, 5, 21), "classes", 200, '[{"id": "1"}, {"id": "2"}]'), (2, dt.datetime(2025, 5, 21), "classes", 500, "")]
    schema = "request_id bigint, requested_at timestamp_ntz, endpoint string, status_code int, body string"
    spark.createDataFrame(responses, schema).write.parquet(f"{workdir}/src/activity_responses.parquet")
    parse, calls = feed._parsed, []
    monkeypatch.setattr(feed, "_parsed", lambda body: calls.append(1) or parse(body))
    got = refresh.backfill_refresh(spark, f"{workdir}/src", "2025-05-21", "2025-05-22", f"{workdir}/lake").where("table_name = 'activity_classes'").collect()
    assert len(calls) == 1
    assert sorted((r.layer, r.DAY, r.rows) for r in got) == [(layer, day, 2) for layer in ("landing", "raw") for day in ("21", "22")]


def test_a_backfill_counts_each_source_once_for_all_dates(spark, workdir, monkeypatch):
    _sources(spark, f"{workdir}/src")
    schema = "request_id bigint, requested_at timestamp_ntz, endpoint string, status_code int, body string"
    spark.createDataFrame([], schema).write.parquet(f"{workdir}/src/activity_responses.parquet")
    read, reads = Sources.__getitem__, []
    monkeypatch.setattr(Sources, "__getitem__", lambda self, name: reads.append(name) or read(self, name))
    got = refresh.backfill_refresh(spark, f"{workdir}/src", "2025-05-20", "2025-05-25", f"{workdir}/none").collect()
    assert got == [] and reads.count(BUYERS) == 1  # the first date has no rows, so nothing is written
    refresh.backfill_refresh(spark, f"{workdir}/src", "2025-05-21", "2025-05-25", f"{workdir}/lake")
    assert reads.count(BUYERS) == 1 + 1 + 2  # counted again, then read to land each of the two dates


def test_a_restarted_refresh_counts_sources_and_parses_responses_once(spark, workdir, monkeypatch):
    _sources(spark, f"{workdir}/src")
    schema = "request_id bigint, requested_at timestamp_ntz, endpoint string, status_code int, body string"
    spark.createDataFrame([(1, dt.datetime(2025, 5, 21), "classes", 200, '[{"id": "1"}]')], schema).write.parquet(f"{workdir}/src/activity_responses.parquet")
    parse, count, calls = feed._parsed, landing.source_counts, []
    monkeypatch.setattr(feed, "_parsed", lambda body: calls.append("parse") or parse(body))
    monkeypatch.setattr(landing, "source_counts", lambda *given: calls.append("count") or count(*given))
    got = refresh.daily_refresh_restart(spark, f"{workdir}/src", "2025-05-23", f"{workdir}/lake").where("table_name = 'activity_classes'").collect()
    assert sorted(calls) == ["count", "parse"]
    assert sorted((r.layer, r.DAY, r.rows) for r in got) == [("landing", "22", 1), ("raw", "22", 1)]
    with pytest.raises(landing.MissingSnapshotError):
        refresh.daily_refresh_restart(spark, f"{workdir}/src", "2025-05-30", f"{workdir}/none")
    assert not os.path.exists(f"{workdir}/none")


def test_counts_of_all_dates_are_those_of_each_date(spark, workdir):
    # made-up load dates, some of them incomplete or no dates at all
    days = [A, ("2025", "5", "21"), B, (" 2025", "05", "023"), ("2025", None, "22"), (None, "05", "22"), ("2025", "05", "x"), ("2024", "06", None), ("2026", "05", "22")]
    rows = _tables_for_date(spark) | {"buyers": buyers(spark, [("c1", "u1", "01037", "city", "SP")], days[0])}
    for day in days[1:] + [A]:
        rows["buyers"] = rows["buyers"].unionByName(buyers(spark, [("c1", "u1", "01037", "city", "SP")], day))
    sources = Sources(spark, write_sources(f"{workdir}/src", rows))
    found = landing.source_counts_by_date(sources, dt.date(2025, 5, 20), dt.date(2025, 5, 24))
    assert found == {d: landing.source_counts(sources, d) for d in (dt.date(2025, 5, k) for k in range(20, 25))}
    assert [c[BUYERS] for c in found.values()] == [0, 3, 1, 1, 0]


def test_landed_text_is_compressed(spark, workdir):
    src = _sources(spark, f"{workdir}/src")  # one buyer's city has 5000 letters
    landing.land_tables(spark, src, "2025-05-22", f"{workdir}/lake")
    files = [os.path.join(folder, f) for folder, _, names in os.walk(f"{workdir}/lake/landing/{BUYERS}") for f in names if f.startswith("part-")]
    assert 0 < sum(map(os.path.getsize, files)) < 2500
