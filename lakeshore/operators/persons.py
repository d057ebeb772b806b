"""Who buys again, and who is worth a campaign."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.values import cents, is_delivered, timestamp_of
from lakeshore.operators.running import with_running_total
from lakeshore.operators.sales import delivered_orders, line_totals, with_buyer
from lakeshore.session import materialize


def _purchases(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """``customer_unique_id``, ``order_id`` and ``day`` of delivered orders of known customers with a purchase time."""
    day = timestamp_of(orders, "order_purchase_timestamp").cast("date")
    dated = orders.where(is_delivered()).select("order_id", "customer_id", day.alias("day")).where("day is not null")
    return dated.join(buyers.select("customer_id", "customer_unique_id").distinct(), "customer_id").drop("customer_id")


def repeat_buyers(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Persons whose delivered orders fall in two or more months, with their first and last month."""
    months = _purchases(orders, buyers).withColumn("month", F.trunc("day", "month"))
    return (
        months.groupBy("customer_unique_id")
        .agg(
            F.count_distinct("month").alias("purchase_months"),
            F.count_distinct("order_id").alias("orders"),
            F.min("month").alias("first_purchase_month"),
            F.max("month").alias("last_purchase_month"),
        )
        .where("purchase_months > 1")
    )


def _fifth(persons: DataFrame, name: str) -> Column:
    """1 plus the whole part of five times the share of persons with a lower value; NULL is lowest.

    Only the values where the score rises matter, four at most, so persons needn't be joined
    with their ranks.
    """
    values = persons.groupBy(name).agg(F.count("*").alias("n"))
    ranked = with_running_total(values, [F.col(name).asc_nulls_first()], "n")
    rises = ranked.agg(*[F.min(F.when(5 * F.col("before") >= k * F.col("total"), F.col(name))).alias(f"v{k}") for k in range(1, 5)]).first()
    steps = [(F.col(name) >= F.lit(v)).cast("int") for v in rises if v is not None]
    return F.coalesce(reduce(Column.__add__, steps, F.lit(1)), F.lit(1)).cast("int")


def buyer_segments(orders: DataFrame, lines: DataFrame, buyers: DataFrame) -> DataFrame:
    """Each person's latest purchase, orders and revenue, and a score from 1 to 5 for each of the three."""
    per_order = with_buyer(delivered_orders(orders), buyers, cols=("customer_unique_id",)).where("customer_unique_id is not null")
    bought = per_order.join(line_totals(lines), "order_id", "left").groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("orders"), F.sum("_sum").alias("revenue"))
    latest = _purchases(orders, buyers).groupBy("customer_unique_id").agg(F.max("day").alias("last_purchase"))
    persons = materialize(bought.join(latest, "customer_unique_id", "left"))
    scores = {"recency": "last_purchase", "frequency": "orders", "monetary": "revenue"}
    return persons.select(
        "customer_unique_id", "last_purchase", "orders", cents("revenue").alias("sales_total"), *[_fifth(persons, c).alias(score) for score, c in scores.items()]
    )
