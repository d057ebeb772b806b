"""Change capture, status history and current-state tables across load dates."""

import datetime as dt
import os

from lakeshore.operators import history
from lakeshore.plans import history as jobs
from tests.builders import orders, write_sources
from tests.conftest import data_dir

D1, D2, D3 = ("2025", "05", "20"), ("2025", "5", "21"), ("2025", "05", "22")


def _orders(spark):
    return (
        orders(spark, [("a", "c", "shipped"), ("b", "c", "created"), ("d", "c", "x"), ("d", "c", "x")], D1)
        .unionByName(orders(spark, [("a", "c", "delivered"), ("b", "c", "created"), ("b", "c", "created"), ("d", "c", "x")], D2))
        .unionByName(orders(spark, [("a", "c", "delivered"), ("e", "c", None), ("d", "c", "y"), ("d", "c", "x")], D3))
    )


def test_changes_between_two_dates(spark):
    got = {tuple(r) for r in history.order_snapshot_changes(_orders(spark), "2025-05-21", "2025-05-22").collect()}
    assert got == {("b", "deleted", "created", None), ("e", "inserted", None, None), ("d", "updated", "x", None)}


def test_status_history_runs_and_validity(spark):
    got = sorted(tuple(r) for r in history.status_history(_orders(spark)).collect())
    d = dt.date
    assert got == [
        ("a", "delivered", d(2025, 5, 21), None, True),
        ("a", "shipped", d(2025, 5, 20), d(2025, 5, 21), False),
        ("b", "created", d(2025, 5, 20), None, True),
        ("d", "x", d(2025, 5, 20), None, True),
        ("e", None, d(2025, 5, 22), None, True),
    ]


def test_incremental_history_equals_all_dates_and_replays_are_no_ops(spark, workdir):
    root = write_sources(os.path.join(workdir, "src"), {"shop_orders": _orders(spark)})
    merged = sorted(tuple(r) for r in jobs.order_status_history(spark, root, os.path.join(workdir, "lake")).collect())
    assert merged == sorted(tuple(r) for r in history.status_history(_orders(spark)).collect())
    again = sorted(tuple(r) for r in jobs.order_status_history(spark, root, os.path.join(workdir, "lake")).collect())
    assert again == merged


def test_current_state_upserts_equal_all_dates(spark, workdir):
    root = write_sources(os.path.join(workdir, "src"), {"shop_orders": _orders(spark)})
    merged = sorted(tuple(r) for r in jobs.current_orders_upsert(spark, root, os.path.join(workdir, "lake")).collect())
    at_once = sorted(tuple(r) for r in history.current_state(_orders(spark), "order_id", jobs.ORDER_COLUMNS).collect())
    assert merged == at_once
    by_id = {r[0]: r for r in merged}
    assert by_id["d"][2] == "x" and by_id["d"][-1] == dt.date(2025, 5, 22)
    assert by_id["b"][-1] == dt.date(2025, 5, 21)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_incremental_forms_match_all_dates_on_extracts(spark, workdir):
    src = data_dir("odd")
    merged = _sorted(jobs.order_status_history(spark, src, os.path.join(workdir, "l1")))
    assert merged == _sorted(jobs.order_status_history_all_dates(spark, src))
    current = _sorted(jobs.current_orders_upsert(spark, src, os.path.join(workdir, "l2")))
    assert current == _sorted(jobs.current_orders_all_dates(spark, src))
