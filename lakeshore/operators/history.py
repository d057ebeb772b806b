"""Histories and current state across load dates.

Snapshots of a table stack up one load date after another. These transforms
turn them into change sets between two dates, a type-2 status history and a
current-state table. Each has an all-dates form (one query over every
snapshot) and an incremental form that merges one more load date into the
previous result; merging the dates one by one gives the same table as the
all-dates form.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.dates import load_date, snapshot

DATE_COLUMNS = ("YEAR", "MONTH", "DAY")


def _order_by_values(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def order_snapshot_changes(orders: DataFrame, from_date: str | dt.date, to_date: str | dt.date) -> DataFrame:
    """Orders whose set of distinct rows differs between two load dates."""
    cols = [c for c in orders.columns if c not in DATE_COLUMNS]
    old = snapshot(orders, from_date).select(*cols).distinct().withColumn("_side", F.lit(1))
    new = snapshot(orders, to_date).select(*cols).distinct().withColumn("_side", F.lit(2))
    rows = old.unionByName(new).groupBy(*cols).agg(
        F.max(F.col("_side") == 1).alias("_in_old"), F.max(F.col("_side") == 2).alias("_in_new")
    )

    def status_on(flag: str) -> Column:
        on_side = F.col(flag)
        n = F.count(F.when(on_side, 1))
        non_null = F.count(F.when(on_side, F.col("order_status")))
        lo = F.min(F.when(on_side, F.col("order_status")))
        hi = F.max(F.when(on_side, F.col("order_status")))
        return F.when((non_null == n) & (lo == hi), lo)

    per_order = rows.groupBy("order_id").agg(
        F.max("_in_old").alias("in_old"),
        F.max("_in_new").alias("in_new"),
        F.max(~(F.col("_in_old") & F.col("_in_new"))).alias("differs"),
        status_on("_in_old").alias("old_status"),
        status_on("_in_new").alias("new_status"),
    )
    return per_order.where("differs").select(
        "order_id",
        F.when(~F.col("in_old"), "inserted").when(~F.col("in_new"), "deleted").otherwise("updated").alias("change_type"),
        "old_status",
        "new_status",
    )


def daily_status(orders: DataFrame) -> DataFrame:
    """Each order's status per load date: the smallest text, NULL only if all are NULL."""
    return orders.groupBy("order_id", load_date().alias("load_date")).agg(F.min("order_status").alias("order_status"))


def status_history(orders: DataFrame) -> DataFrame:
    """Type-2 history of order status over every load date at once.

    Windows are partitioned by ``order_id``; a partition holds one row per
    load date of one order.
    """
    days = daily_status(orders).where(F.col("load_date").isNotNull())
    w = Window.partitionBy("order_id").orderBy("load_date")
    starts = days.withColumn("_prev", F.lag("order_status").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    versions = starts.where(F.col("_first") | ~F.col("order_status").eqNullSafe(F.col("_prev")))
    return _close_versions(versions.select("order_id", "order_status", F.col("load_date").alias("valid_from")))


def _close_versions(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy("order_id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).select(
        "order_id", "order_status", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def merge_status_history(history: DataFrame | None, orders_snapshot: DataFrame, day: dt.date) -> DataFrame:
    """History after one more load date ``day`` (later than every merged date).

    Only the current version of an order whose status changes is closed; a
    new version opens on ``day``. Merging a date already merged is a no-op
    when the caller passes the history as it stood before that date.
    """
    today = orders_snapshot.groupBy("order_id").agg(F.min("order_status").alias("order_status"))
    if history is None:
        return today.select(
            "order_id",
            "order_status",
            F.lit(day).alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"),
            F.lit(True).alias("is_current"),
        )
    # Every order in the history has exactly one current version; an order
    # without one is new.
    current = history.where("is_current").select("order_id", F.col("order_status").alias("_cur"), F.lit(True).alias("_known"))
    changes = today.join(current, "order_id", "left")
    changes = changes.where(F.col("_known").isNull() | ~F.col("order_status").eqNullSafe(F.col("_cur")))
    changed_ids = changes.select("order_id", F.lit(True).alias("_changed"))
    kept = history.join(changed_ids, "order_id", "left")
    kept = kept.select(
        "order_id",
        "order_status",
        "valid_from",
        F.when(F.col("_changed") & F.col("is_current"), F.lit(day)).otherwise(F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & F.col("_changed").isNull()).alias("is_current"),
    )
    opened = changes.select(
        "order_id",
        "order_status",
        F.lit(day).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return kept.unionByName(opened)


def pick_first_row(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one whose values sort first column by column, NULL last."""
    w = Window.partitionBy(key).orderBy(*_order_by_values(cols))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_state(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """The current row of every key over all load dates at once, with its load date.

    The latest load date per key is found with an aggregate first, so only
    that date's rows of a key reach the window.
    """
    dated = df.select(*cols, load_date().alias("last_load_date")).where(F.col("last_load_date").isNotNull())
    latest = dated.groupBy(key).agg(F.max("last_load_date").alias("last_load_date"))
    on_latest = dated.join(latest, [key, "last_load_date"])
    return pick_first_row(on_latest, key, cols).select(*cols, "last_load_date")


def merge_current_state(current: DataFrame | None, day_rows: DataFrame, key: str, cols: Sequence[str], day: dt.date) -> DataFrame:
    """Upsert one load date into a current-state table by ``key``."""
    today = pick_first_row(day_rows.select(*cols), key, cols).withColumn("last_load_date", F.lit(day))
    if current is None:
        return today
    untouched = current.join(today.select(key), key, "left_anti")
    return untouched.unionByName(today)


def upsert_arrivals(current: DataFrame | None, arrived: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """``current`` with rows of any load dates added, by the rule of ``current_state``.

    The result doesn't depend on the order in which rows arrive, on how they are split
    into calls, or on repeats.
    """
    newest = current_state(arrived, key, cols)
    if current is None:
        return newest
    w = Window.partitionBy(key).orderBy(F.col("last_load_date").desc(), *_order_by_values(cols))
    both = current.select(*cols, "last_load_date").unionByName(newest)
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def buyer_state_history(buyers: DataFrame) -> DataFrame:
    """Every (customer id, state) pair ever recorded, with first and last load date."""
    dated = buyers.select("customer_id", "customer_state", load_date().alias("d")).where(F.col("d").isNotNull())
    return dated.groupBy("customer_id", "customer_state").agg(
        F.min("d").alias("first_seen"), F.max("d").alias("last_seen"), F.count(F.lit(1)).alias("rows")
    )

