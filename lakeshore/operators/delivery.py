"""Orders on their way, and how likely new ones are to arrive late, learned from earlier deliveries.

For the estimate only what is known at purchase counts: how many days are promised, where the buyer and the
seller are, how much is ordered, and how often earlier orders of the same seller, to the same
state and on the same route were late. The rates of an order that is learned from leave out
its own fifth of the orders, so no order helps to predict itself.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.values import is_delivered, money_of, timestamp_of
from lakeshore.session import materialize

FOLDS = 5
HISTORIES = ("seller_id", "buyer_state", "route")
MEASURES = ("promised_days", "long_promise", "no_promise", "units", "sellers", "freight", "same_state", *(f"{h}_odds" for h in HISTORIES))


def purchases(orders: DataFrame, lines: DataFrame, buyers: DataFrame, sellers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """One row per order id with a purchase time: what was known then, and ``late`` where it may be learned from.

    ``recent`` orders have a row purchased at or after ``cutoff``. ``late`` is NULL for them, and
    for orders that were not delivered before it. Of an order's several sellers, the one of the
    first line counts; of disagreeing copies of a row, the least value.
    """
    bought, promised, received = (timestamp_of(orders, f"order_{c}") for c in ("purchase_timestamp", "estimated_delivery_date", "delivered_customer_date"))
    per_order = (
        orders.select("order_id", "customer_id", bought.alias("bought"), promised.cast("date").alias("promised"), F.when(is_delivered(), received).alias("received"))
        .groupBy("order_id")
        .agg(F.min("customer_id").alias("customer_id"), F.max("bought").alias("bought"), F.min("promised").alias("promised"), F.max("received").alias("received"))
        .where("bought is not null")
    )
    per_line = lines.select("order_id", "order_item_id", "seller_id", money_of(lines, "freight_value").cast("double").alias("freight")).distinct()
    contents = per_line.groupBy("order_id").agg(
        F.min(F.struct("order_item_id", "seller_id"))["seller_id"].alias("seller_id"),
        F.count_distinct("order_item_id").cast("double").alias("units"),
        F.count_distinct("seller_id").cast("double").alias("sellers"),
        F.sum("freight").alias("freight"),
    )
    where = lambda df, key, state, name: df.groupBy(key).agg(F.upper(F.min(state)).alias(name))
    known = (
        per_order.join(where(buyers, "customer_id", "customer_state", "buyer_state"), "customer_id", "left")
        .join(contents, "order_id", "left")
        .join(where(sellers, "seller_id", "seller_state", "seller_state"), "seller_id", "left")
    )
    limit = F.lit(cutoff).cast("timestamp_ntz")
    recent = F.col("bought") >= limit
    days = F.datediff("promised", F.col("bought").cast("date")).cast("double")
    return known.select(
        "order_id",
        recent.alias("recent"),
        F.when(~recent & (F.col("received") < limit), (F.col("received").cast("date") > F.col("promised")).cast("double")).alias("late"),
        F.coalesce(days, F.lit(25.0)).alias("promised_days"),
        F.greatest(F.coalesce(days, F.lit(25.0)) - 25, F.lit(0.0)).alias("long_promise"),
        days.isNull().cast("double").alias("no_promise"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("units", "sellers", "freight")],
        F.coalesce((F.col("buyer_state") == F.col("seller_state")).cast("double"), F.lit(0.0)).alias("same_state"),
        "seller_id",
        "buyer_state",
        F.concat_ws(">", "seller_state", "buyer_state").alias("route"),
        F.when(~recent, F.pmod(F.xxhash64("order_id"), F.lit(FOLDS))).otherwise(-1).alias("fold"),
    )


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def late_rates(learned: DataFrame, key: str, usual: float, weight: float = 20.0) -> DataFrame:
    """Log-odds of being late per ``key`` and fold, without the orders of the fold; fold -1 has all.

    ``weight`` orders with the ``usual`` rate are added to each, so rare keys stay near it.
    """
    parts = learned.where(F.col(key).isNotNull()).groupBy(key, "fold").agg(F.count("*").alias("n"), F.sum("late").alias("late"))
    whole = parts.groupBy(key).agg(F.lit(-1).cast("long").alias("fold"), F.sum("n").alias("n"), F.sum("late").alias("late"))
    every = Window.partitionBy(key)
    others = parts.select(key, "fold", (F.sum("n").over(every) - F.col("n")).alias("n"), (F.sum("late").over(every) - F.col("late")).alias("late"))
    return others.union(whole).select(key, "fold", _log_odds((F.col("late") + weight * usual) / (F.col("n") + weight)).alias(f"{key}_odds"))


def late_delivery_risk(orders: DataFrame, lines: DataFrame, buyers: DataFrame, sellers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``order_id`` and ``late_probability`` of each order purchased at or after ``cutoff``.

    An order is late if it is received on a later day than promised. With no earlier
    deliveries to learn from, or all of them alike, every order gets the same probability.
    """
    known = materialize(purchases(orders, lines, buyers, sellers, cutoff))
    learned = known.where("late is not null")
    n, late = learned.agg(F.count("*"), F.sum("late")).first()
    if not late or late == n:
        return known.where("recent").select("order_id", F.lit((late or 0) / n if n else 0.5).cast("double").alias("late_probability"))
    usual = late / n
    rows = known.where("recent or late is not null")
    for key in HISTORIES:
        rows = rows.join(late_rates(learned, key, usual), [key, "fold"], "left")
    rows = rows.fillna(math.log(usual / (1 - usual)), [f"{h}_odds" for h in HISTORIES])
    rows = materialize(VectorAssembler(inputCols=list(MEASURES), outputCol="features").transform(rows).select("order_id", "recent", "late", "features"))
    model = LogisticRegression(labelCol="late", regParam=1e-4, maxIter=50).fit(rows.where("late is not null"))
    return model.transform(rows.where("recent")).select("order_id", vector_to_array("probability")[1].alias("late_probability"))


def _days_with(intervals: DataFrame, name: str) -> DataFrame:
    """By how much the number of different orders changes on each ``day``, as ``name``.

    ``intervals`` has ``order_id``, ``first`` and ``last`` day. Each row only adds the days that
    no earlier row of its order covers, so an order counts once a day without listing its days.
    """
    earlier = Window.partitionBy("order_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = intervals.where("first <= last").distinct().withColumn("covered", F.max("last").over(earlier))
    fresh = fresh.withColumn("first", F.greatest("first", F.date_add("covered", 1))).where("first <= last")
    changes = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("change")), F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change")))
    return fresh.select(F.inline(changes)).groupBy("day").agg(F.sum("change").alias(name))


def orders_on_the_way(orders: DataFrame, ref_date: dt.date) -> DataFrame:
    """Per day up to ``ref_date``: how many orders were between carrier and buyer, and how many of them overdue."""
    sent, there, promised = (timestamp_of(orders, f"order_{c}").cast("date") for c in ("delivered_carrier_date", "delivered_customer_date", "estimated_delivery_date"))
    today = F.lit(ref_date)
    last = F.when(there.isNotNull(), F.least(F.date_sub(there, 1), today)).when(F.col("order_status") == "shipped", today)
    rows = orders.select("order_id", sent.alias("first"), last.alias("last"), promised.alias("promised")).where("first is not null")
    late = rows.where("promised is not null").select("order_id", F.greatest("first", F.date_add("promised", 1)).alias("first"), "last")
    changes = materialize(_days_with(rows.drop("promised"), "on_the_way").join(_days_with(late, "overdue"), "day", "full"))
    days = changes.agg(F.min("day").alias("first")).where("first is not null").select(F.explode(F.sequence("first", today)).alias("day"))
    so_far = Window.orderBy("day")  # one row per day
    total = lambda name: F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name)
    return days.join(changes, "day", "left").select("day", total("on_the_way"), total("overdue"))
