"""A small copy of the sources that holds together, for work away from the cluster."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import fresh_folder, materialize, run_concurrently
from lakeshore.sources.tables import BUYERS, LINES, ORDERS, PAYMENTS, PRODUCTS, SELLERS, Sources, source_path


def _owned_orders(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct ``person`` and ``order_id``: a customer id without a known person is one itself."""
    owners = buyers.select("customer_id", "customer_unique_id").where("customer_unique_id is not null").distinct()
    owned = orders.select("order_id", "customer_id").distinct().join(owners, "customer_id", "left")
    return owned.select(F.coalesce("customer_unique_id", "customer_id").alias("person"), "order_id").where("person is not null and order_id is not null").distinct()


def _chosen(share: float, seed: int) -> Column:
    """Depends on the person and ``seed`` alone; a larger ``share`` keeps everyone of a smaller one."""
    steps = 1 << 52
    return F.pmod(F.xxhash64(F.lit(seed), "person"), F.lit(steps)) < int(share * steps)


def development_sample(spark: SparkSession, source_root: str, share: float = 0.1, seed: int = 0, sample_root: str | None = None) -> DataFrame:
    """Write all rows that belong to the orders of a ``share`` of all persons, from all load dates.

    The sample has the six tables with their columns and values unchanged, so every job runs
    on ``sample_root`` as it does on the sources; that folder must be new. Returns, as read
    back from it, the orders, line rows and payment rows of each chosen person. Persons and
    their orders are never gathered in one place: each table is cut by a semi-join.
    """
    sources, target = Sources(spark, source_root), sample_root or fresh_folder(spark, "sample")
    ids = materialize(_owned_orders(sources[ORDERS], sources[BUYERS]).where(_chosen(share, seed)).select("order_id").distinct())

    def write(name: str, wanted: DataFrame, key: str) -> None:
        sources[name].join(wanted.select(key).distinct(), key, "left_semi").select(*sources[name].columns).write.parquet(source_path(target, name))

    sample = Sources(spark, target)
    run_concurrently([partial(write, name, ids, "order_id") for name in (ORDERS, LINES, PAYMENTS)])
    related = ((BUYERS, ORDERS, "customer_id"), (PRODUCTS, LINES, "product_id"), (SELLERS, LINES, "seller_id"))
    run_concurrently([partial(write, name, sample[of], key) for name, of, key in related])

    rows = lambda name, count: sample[name].groupBy("order_id").agg(F.count("*").alias(count))
    owned = _owned_orders(sample[ORDERS], sample[BUYERS]).where(_chosen(share, seed))
    counted = owned.join(rows(LINES, "line_rows"), "order_id", "left").join(rows(PAYMENTS, "payment_rows"), "order_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return counted.groupBy("person").agg(F.count("*").alias("orders"), total("line_rows"), total("payment_rows"))
