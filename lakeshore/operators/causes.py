"""Why a sales total moved between two load dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.values import cents, is_delivered
from lakeshore.operators.sales import line_totals, with_buyer


def _order_revenue(orders: DataFrame, lines: DataFrame, buyers: DataFrame, later: bool) -> DataFrame:
    """Each order row with each state of its buyer; only delivered rows have revenue."""
    rows = orders.select("order_id", "customer_id", F.coalesce(is_delivered(), F.lit(False)).alias("sold"))
    priced = with_buyer(rows, buyers).join(line_totals(lines), "order_id", "left")
    return priced.select("order_id", "customer_state", "sold", F.when(F.col("sold"), F.col("_sum")).alias("revenue"), F.lit(later).alias("later"))


def sales_change_causes(before: tuple[DataFrame, DataFrame, DataFrame], after: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """By how much each cause changed the delivered revenue of each buyer state.

    ``before`` and ``after`` are the orders, lines and buyers of two load dates. An order has
    one cause, the first that applies: it was ``added`` or ``removed``, its ``status`` became
    or ceased to be delivered, its ``buyer`` is in other states, or its ``lines`` changed.
    The changes of a state add up to the difference between its two totals. Both dates are
    brought together by order, so the only wide steps are the joins of the report itself.
    """
    both = _order_revenue(*before, later=False).unionByName(_order_revenue(*after, later=True))
    later, sold = F.col("later"), F.col("sold")
    per_state = both.groupBy("order_id", "customer_state").agg(
        F.max(~later).alias("was_there"),
        F.max(later).alias("is_there"),
        F.max(~later & sold).alias("was_sold"),
        F.max(later & sold).alias("is_sold"),
        F.sum(F.when(later, F.col("revenue")).otherwise(-F.col("revenue"))).alias("change"),
    )
    flags = ("was_there", "is_there", "was_sold", "is_sold")
    per_order = per_state.groupBy("order_id").agg(
        *[F.max(c).alias(c) for c in flags],
        F.max(F.col("was_sold") != F.col("is_sold")).alias("moved"),
        F.collect_list(F.struct("customer_state", "change")).alias("states"),
    )
    cause = (
        F.when(~F.col("was_there"), "added")
        .when(~F.col("is_there"), "removed")
        .when(F.col("was_sold") != F.col("is_sold"), "status")
        .when(F.col("moved"), "buyer")
        .otherwise("lines")
    )
    changes = per_order.select(cause.alias("cause"), F.inline("states")).where("change != 0")
    return changes.groupBy("customer_state", "cause").agg(F.count("*").alias("orders"), cents(F.sum("change")).alias("change"))
