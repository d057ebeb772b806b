"""Streaming jobs fed file by file, stopped and restarted (all rows made up for the tests)."""

import datetime as dt
import glob
import os
import shutil

import pytest

from lakeshore.functions.dates import snapshot
from lakeshore.operators import history, sales
from lakeshore.operators.casting import type_lines
from lakeshore.plans import landing
from lakeshore.plans.history import ORDER_COLUMNS, NumberedVersions
from lakeshore.sources.lake import LANDING, RAW, Lake, dated_schema
from lakeshore.sources.tables import LANDING_SCHEMAS, LINES, RAW_SCHEMAS, Sources, text_schema
from lakeshore.streaming import jobs
from tests.builders import buyers, lines, orders, write_sources

_BASE = 1_700_000_000


class Inbox:
    def __init__(self, path):
        self.path = path
        self.n = 0
        os.makedirs(path, exist_ok=True)

    def deliver(self, df, files=1):
        staging = f"{self.path}-staging-{self.n}"
        df.repartition(files).write.parquet(staging)
        for part in sorted(glob.glob(os.path.join(staging, "part-*.parquet"))):
            target = os.path.join(self.path, f"{self.n:05d}.parquet")
            shutil.move(part, target)
            os.utime(target, (_BASE + self.n, _BASE + self.n))
            self.n += 1


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_running_sales_per_state_equals_the_batch_report(spark, workdir):
    o = orders(spark, [("o1", "c1", "delivered"), ("o2", "c2", "delivered"), ("o3", "c3", "delivered"), ("o4", "c1", "shipped"), ("o1", "c1", "delivered")])
    b = buyers(spark, [("c1", "u1", "1", "x", "A"), ("c2", "u2", "1", "x", "B"), ("c3", "u3", "1", "x", "C")])
    batches = [
        [("o1", 0, "p", "s", None, "0.25"), ("o1", 1, "p", "s", None, "1.25"), ("zz", 1, "p", "s", None, "1.00")],
        [("o1", 2, "p", "s", None, "2.25"), ("o2", 1, "p", "s", None, "abc"), ("o4", 1, "p", "s", None, "9.00")],
        [("o1", 3, "p", "s", None, "3.25"), ("o1", 4, "p", "s", None, "4.25"), ("o1", 5, "p", "s", None, "5.25")],
    ]
    li = lines(spark, [row for batch in batches for row in batch])
    inbox = Inbox(os.path.join(workdir, "inbox"))
    totals, ckpt = os.path.join(workdir, "totals"), os.path.join(workdir, "ckpt")
    inbox.deliver(lines(spark, batches[0]))
    jobs.sales_per_state_stream(spark, inbox.path, li.schema, o, b, totals, ckpt)
    inbox.deliver(lines(spark, batches[1]))
    inbox.deliver(lines(spark, batches[2]))
    jobs.sales_per_state_stream(spark, inbox.path, li.schema, o, b, totals, ckpt)
    jobs.sales_per_state_stream(spark, inbox.path, li.schema, o, b, totals, ckpt)
    assert _rows(jobs.sales_per_state_result(spark, o, b, totals)) == _rows(sales.sales_per_state(o, li, b))


def _watermark_brute_force(batches, delay=dt.timedelta(days=30)):
    kept, latest = set(), None
    for batch in batches:
        mark = None if latest is None else latest - delay
        seen = []
        for order_id, text in batch:
            try:
                t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text and len(text) == 19 else None
            except ValueError:
                t = None
            if t is None:
                continue
            seen.append(t)
            if mark is None or t >= mark:
                kept.add((t.date(), order_id))
        if seen:
            latest = max([latest, *seen]) if latest else max(seen)
    out = {}
    for day, order_id in kept:
        out.setdefault(day, set()).add(order_id)
    return sorted((d, len(ids)) for d, ids in out.items())


@pytest.mark.parametrize("files, files_per_batch, together", [(1, None, False), (4, 1, False), (3, 2, True)])
def test_orders_per_purchase_day_drops_rows_behind_the_watermark(spark, workdir, files, files_per_batch, together):
    batches = [
        [("a", "2025-03-01 10:00:00"), ("b", "2025-03-02 11:00:00"), ("bad", "2025-13-45 25:61:00")],
        [("c", "2025-01-15 00:00:00"), ("d", "2025-01-30 12:00:00"), ("a", "2025-03-01 10:00:00"), ("e", "2025-05-01 00:00:00")],
        [("f", "2025-03-31 23:59:59"), ("g", "2025-04-01 00:00:00"), ("a", "2025-03-01 10:00:00"), ("h", None)],
        [("i", "2025-01-01 00:00:00"), ("g", "2025-04-01 00:00:00"), ("edge", "2025-04-01 00:00:00"), ("early", "2025-03-31 23:59:59")],
    ]
    inbox = Inbox(os.path.join(workdir, "inbox"))
    kept, ckpt = os.path.join(workdir, "kept"), os.path.join(workdir, "ckpt")
    for i, batch in enumerate(batches):
        day = ("2025", "06", f"{i + 1:02d}")
        inbox.deliver(orders(spark, [(oid, "c", "delivered", ts) for oid, ts in batch], day), files)
        if not together or i == len(batches) - 1:
            jobs.orders_per_purchase_day_stream(spark, inbox.path, LANDING_SCHEMAS["shop_orders"], kept, ckpt, files_per_batch=files_per_batch)
    got = _rows(jobs.orders_per_purchase_day_result(spark, kept))
    assert got == _watermark_brute_force(batches)


@pytest.mark.parametrize("files, files_per_batch", [(1, None), (3, 1)])
def test_current_orders_stream_equals_the_all_dates_table(spark, workdir, files, files_per_batch):
    days = [("2025", "05", "20"), ("2025", "5", "21"), ("2025", "05", "22")]
    snaps = [
        orders(spark, [("a", "c", "created"), ("b", "c", "x")], days[0]),
        orders(spark, [("a", "c", "shipped"), ("a", "c", "approved")], days[1]),
        orders(spark, [("c", "c", None), ("b", "c", "y")], days[2]),
    ]
    inbox = Inbox(os.path.join(workdir, "inbox"))
    lake_root, ckpt = os.path.join(workdir, "lake"), os.path.join(workdir, "ckpt")
    for group in (snaps[:1], snaps[1:], snaps[:2]):  # the last one delivers two dates again
        for snap in group:
            inbox.deliver(snap, files)
        jobs.current_orders_stream(spark, inbox.path, snaps[0].schema, lake_root, ckpt, files_per_batch=files_per_batch)
    all_rows = snaps[0].unionByName(snaps[1]).unionByName(snaps[2])
    assert _rows(jobs.current_orders_result(spark, lake_root)) == _rows(history.current_state(all_rows, "order_id", ORDER_COLUMNS))


def test_current_orders_survive_a_stop_before_a_version_is_complete(spark, workdir, monkeypatch):
    snaps = [orders(spark, [(i, "c", "created")], ("2025", "05", "22")) for i in "ab"]  # both of one load date
    inbox = Inbox(os.path.join(workdir, "inbox"))
    lake_root, ckpt = os.path.join(workdir, "lake"), os.path.join(workdir, "ckpt")
    run = lambda: jobs.current_orders_stream(spark, inbox.path, snaps[0].schema, lake_root, ckpt)
    held = lambda: sorted(r.order_id for r in jobs.current_orders_result(spark, lake_root).collect())
    inbox.deliver(snaps[0])
    run()
    inbox.deliver(snaps[1])

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(NumberedVersions, "_complete", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            run()
    assert held() == ["a"]
    run()
    assert held() == ["a", "b"]


def test_feed_stream_lands_each_response_once(spark, workdir):
    schema = "request_id bigint, requested_at timestamp_ntz, endpoint string, status_code int, body string"
    t = dt.datetime(2025, 5, 21, 23, 0)
    first = spark.createDataFrame([(1, t, "p", 200, '[{"id": "a"}, {"id": "b"}]'), (2, t, "p", 503, "<html>")], schema)
    second = spark.createDataFrame([(3, t + dt.timedelta(hours=2), "p", 200, '[{"id": "c"}]'), (4, t + dt.timedelta(hours=2), "p", 200, "[oops")], schema)
    inbox = Inbox(os.path.join(workdir, "inbox"))
    rows_path, bad_path, ckpt = (os.path.join(workdir, n) for n in ("rows", "bad", "ckpt"))
    inbox.deliver(first)
    jobs.land_feed_stream(spark, inbox.path, first.schema, rows_path, bad_path, ckpt)
    jobs.land_feed_stream(spark, inbox.path, first.schema, rows_path, bad_path, ckpt)
    inbox.deliver(second)
    jobs.land_feed_stream(spark, inbox.path, first.schema, rows_path, bad_path, ckpt)
    from lakeshore.sources import feed

    landed = spark.read.schema(dated_schema(feed.CLASS_SCHEMA)).json(rows_path)
    assert sorted((r.id, r.DAY) for r in landed.collect()) == [("a", "21"), ("b", "21"), ("c", "22")]
    assert sorted((r.request_id, r.reason) for r in spark.read.parquet(bad_path).collect()) == [(2, "status"), (4, "not_json")]


def test_raw_order_lines_stream_types_each_landed_date_once(spark, workdir):
    days = [("2025", "05", "20"), ("2025", "5", "21"), ("2025", "05", "22")]
    li = lines(spark, [("o1", 1, "p", "s", "2025-05-01 00:00:00", " 1.50 ", "2,00")], days[0])
    for i, d in enumerate(days[1:]):
        li = li.unionByName(lines(spark, [("o1", 1, "p", "s", None, f"{i}.00", None), ("o1", 1, "p", "s", None, f"{i}.00", None)], d))
    src = write_sources(os.path.join(workdir, "src"), {LINES: li})
    sources, lake = Sources(spark, src), Lake(spark, os.path.join(workdir, "lake"))
    ckpt = os.path.join(workdir, "ckpt")
    for i, d in enumerate(["2025-05-20", "2025-05-21", "2025-05-22", "2025-05-20"]):  # the first date lands twice
        landing.write_landing_tables(spark, sources, lake, d, tables=(LINES,))
        if i != 1:
            jobs.raw_order_lines_stream(spark, lake.path(LANDING, LINES), text_schema(LANDING_SCHEMAS[LINES]), lake.path(RAW, LINES), ckpt)
    streamed = spark.read.schema(dated_schema(RAW_SCHEMAS[LINES])).parquet(lake.path(RAW, LINES))
    expected = type_lines(li, "2025-05-20")
    for d in ("2025-05-21", "2025-05-22"):
        expected = expected.unionByName(type_lines(li, d))
    assert _rows(streamed) == _rows(expected)
    assert snapshot(streamed, "2025-05-21").count() == 2
