"""Jobs over every landed snapshot: inventories, change capture, histories,
current-state tables and reports per load date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import load_date, load_dates, parse_ref_date, snapshot
from lakeshore.operators import causes, history, quality, sales
from lakeshore.session import fresh_folder
from lakeshore.sources.lake import CURATED, Lake
from lakeshore.sources.tables import (
    BUYERS,
    LINES,
    ORDER_TIMESTAMPS,
    ORDERS,
    PRODUCT_ATTRIBUTES,
    PRODUCTS,
    SOURCE_TABLES,
    Sources,
)

ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS)
PRODUCT_COLUMNS = ("product_id", "product_category_name", *PRODUCT_ATTRIBUTES)


class DatedVersions:
    """A table kept as one full version per load date: ``<root>/as_of=yyyy-mm-dd``.

    Merging date D reads the latest version before D, writes version D with
    a dynamic partition overwrite (staged and moved in at commit) and leaves
    every other version alone, so rerunning a date gives the same version and
    a stopped run is finished by running it again.
    """

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.path = lake.path(CURATED, name)

    def versions(self) -> list[dt.date]:
        if not self.lake.exists(self.path):
            return []
        fs, p = self.lake._fs(self.path)
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("as_of="):
                out.append(dt.date.fromisoformat(name.split("=", 1)[1]))
        return sorted(out)

    def read(self, day: dt.date) -> DataFrame:
        return self.lake.spark.read.parquet(f"{self.path}/as_of={day.isoformat()}")

    def latest_before(self, day: dt.date) -> DataFrame | None:
        earlier = [d for d in self.versions() if d < day]
        return self.read(earlier[-1]) if earlier else None

    def write(self, df: DataFrame, day: dt.date) -> None:
        (
            df.withColumn("as_of", F.lit(day.isoformat()))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("as_of")
            .parquet(self.path)
        )


class NumberedVersions:
    """A table that is replaced whole, again and again: ``<root>/version=<number>``.

    Each version goes to a folder of its own and then into the list of complete ones, of
    which the last counts. So a write that stops at any point leaves the version before it,
    and nothing is removed. Old versions are left to the storage's own rules.
    """

    def __init__(self, lake: Lake, name: str):
        self.lake, self.path = lake, lake.path(CURATED, name)

    def current(self) -> DataFrame | None:
        """The last complete version, if there is one."""
        listed = f"{self.path}/complete"
        number = self.lake.spark.read.schema("number long").parquet(listed).agg(F.max("number")).first()[0] if self.lake.exists(listed) else None
        return None if number is None else self.lake.spark.read.parquet(f"{self.path}/version={number}")

    def replace(self, df: DataFrame) -> None:
        number = 1 + max(self.lake.numbers(self.path, "version"), default=0)
        df.write.parquet(f"{self.path}/version={number}")
        self._complete(number)

    def _complete(self, number: int) -> None:
        self.lake.spark.range(number, number + 1, 1, 1).toDF("number").write.mode("append").parquet(f"{self.path}/complete")


def snapshot_row_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Rows and distinct keys per source table and load date, every landed date."""
    sources = Sources(spark, source_root)
    return quality.snapshot_row_counts({t: sources[t] for t in SOURCE_TABLES})


def _two_latest(df: DataFrame) -> tuple[dt.date, dt.date]:
    dates = load_dates(df)
    if len(dates) < 2:
        raise ValueError("change capture needs two load dates")
    return dates[-2], dates[-1]


def order_snapshot_changes(spark: SparkSession, source_root: str, from_date=None, to_date=None) -> DataFrame:
    """Orders inserted, deleted or updated between two load dates (default: the two latest)."""
    orders = Sources(spark, source_root)[ORDERS]
    if from_date is None or to_date is None:
        prev, last = _two_latest(orders)
        from_date = from_date or prev
        to_date = to_date or last
    return history.order_snapshot_changes(orders, parse_ref_date(from_date), parse_ref_date(to_date))


def sales_change_causes(spark: SparkSession, source_root: str, from_date=None, to_date=None) -> DataFrame:
    """Why delivered revenue per buyer state differs between two load dates (default: the two latest)."""
    sources = Sources(spark, source_root)
    if from_date is None or to_date is None:
        prev, last = _two_latest(sources[ORDERS])
        from_date, to_date = from_date or prev, to_date or last
    return causes.sales_change_causes(*[tuple(snapshot(sources[t], day) for t in (ORDERS, LINES, BUYERS)) for day in (from_date, to_date)])


def _merge_dates(df: DataFrame, dates, store: DatedVersions, merge) -> DataFrame:
    for day in dates:
        previous = store.latest_before(day)
        store.write(merge(previous, snapshot(df, day), day), day)
    return store.read(dates[-1]).drop("as_of")


def order_status_history(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """Type-2 status history, merged one load date at a time into a stored table."""
    orders = Sources(spark, source_root)[ORDERS]
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    store = DatedVersions(lake, "order_status_history")
    return _merge_dates(orders, load_dates(orders), store, history.merge_status_history).select(
        "order_id", "order_status", "valid_from", "valid_to", "is_current"
    )


def order_status_history_all_dates(spark: SparkSession, source_root: str) -> DataFrame:
    """The same history computed over every snapshot in one query."""
    return history.status_history(Sources(spark, source_root)[ORDERS])


def current_orders_upsert(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """Current-state orders: each load date upserted by ``order_id`` into a stored table."""
    orders = Sources(spark, source_root)[ORDERS]
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))

    def merge(previous, rows, day):
        return history.merge_current_state(previous, rows, "order_id", ORDER_COLUMNS, day)

    store = DatedVersions(lake, "current_orders")
    return _merge_dates(orders, load_dates(orders), store, merge).select(*ORDER_COLUMNS, "last_load_date")


def current_products_upsert(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """Current-state catalogue: each load date upserted by ``product_id`` into a stored table."""
    products = Sources(spark, source_root)[PRODUCTS]
    lake = Lake(spark, lake_root or fresh_folder(spark, "lake"))
    typed = products.withColumns({c: F.col(c).try_cast("int") for c in PRODUCT_ATTRIBUTES})

    def merge(previous, rows, day):
        return history.merge_current_state(previous, rows, "product_id", PRODUCT_COLUMNS, day)

    store = DatedVersions(lake, "current_products")
    return _merge_dates(typed, load_dates(products), store, merge).select(*PRODUCT_COLUMNS, "last_load_date")


def current_orders_all_dates(spark: SparkSession, source_root: str) -> DataFrame:
    """Current-state orders over every snapshot in one query."""
    return history.current_state(Sources(spark, source_root)[ORDERS], "order_id", ORDER_COLUMNS)


def buyer_state_history(spark: SparkSession, source_root: str) -> DataFrame:
    """Every (customer id, state) pair recorded, with first and last load date."""
    return history.buyer_state_history(Sources(spark, source_root)[BUYERS])


def sales_per_state_all_dates(spark: SparkSession, source_root: str) -> DataFrame:
    """``sales_per_state`` for every load date of the orders, in one query keyed by date."""
    sources = Sources(spark, source_root)
    dated = [sources[t].withColumn("load_date", load_date()) for t in (ORDERS, LINES, BUYERS)]
    orders = dated[0].where(F.col("load_date").isNotNull())
    report = sales.sales_per_state(orders, dated[1], dated[2], by=("load_date",))
    return report.select("load_date", "sales_customer_state", "sales_total")
