"""How many units of each product category will be ordered in the coming weeks.

The number of all units follows a straight line through the weekly totals of the last year.
Each category gets its share of it, in which recent weeks weigh more. Single categories
sell too few units a week for trends of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.values import timestamp_of
from lakeshore.session import materialize

WEEKS = 12
TREND_WEEKS = 52
#: After so many weeks a unit counts half in its category's share.
HALF_LIFE = 26


def weekly_units(orders: DataFrame, lines: DataFrame, products: DataFrame, cutoff: dt.date) -> DataFrame:
    """Units ordered before ``cutoff`` per category and ``age``, the whole weeks between.

    An order of any status counts by its earliest purchase time. A product listed under
    several categories counts for each. Lines are added up by product and week before they
    meet the catalogue, so a product in a tenth of all lines is a few rows there.
    """
    bought = orders.groupBy("order_id").agg(F.min(timestamp_of(orders, "order_purchase_timestamp")).cast("date").alias("day"))
    age = F.floor((F.datediff(F.lit(cutoff), "day") - 1) / 7).cast("int")
    dated = bought.where(F.col("day") < F.lit(cutoff)).select("order_id", age.alias("age"))
    sold = lines.select("order_id", "product_id").join(dated, "order_id").groupBy("product_id", "age").agg(F.count("*").alias("units"))
    categories = products.select("product_id", "product_category_name").distinct()
    return sold.join(categories, "product_id", "left").groupBy("product_category_name", "age").agg(F.sum("units").alias("units"))


def category_demand_forecast(orders: DataFrame, lines: DataFrame, products: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected ``units`` of each category in each of the twelve weeks from ``cutoff``, learned from those before.

    Without any earlier units there are no rows. Weeks without units count as zero; with a
    single week to learn from, it is taken to repeat.
    """
    history = materialize(weekly_units(orders, lines, products, cutoff))
    weight = F.sum(F.col("units") * F.pow(F.lit(0.5), F.col("age") / HALF_LIFE))
    oldest, all_weight = history.agg(F.max("age"), weight).first()
    spark = history.sparkSession
    weeks = spark.range(min(TREND_WEEKS, (oldest or 0) + 1)).select(F.col("id").cast("int").alias("age"))
    totals = weeks.join(history.groupBy("age").agg(F.sum("units").alias("units")), "age", "left").select(-F.col("age"), F.coalesce("units", F.lit(0))).toDF("week", "units")
    slope, level = totals.agg(F.regr_slope("units", "week"), F.regr_intercept("units", "week")).first()
    if slope is None:
        slope, level = 0.0, totals.agg(F.avg("units")).first()[0]
    ahead = F.array(*[F.struct(F.lit(cutoff + dt.timedelta(weeks=w)).alias("week_start"), F.lit(float(max(0.0, level + slope * (w + 1)))).alias("total")) for w in range(WEEKS)])
    shares = history.groupBy("product_category_name").agg((weight / F.lit(all_weight)).alias("share"))
    return shares.select("product_category_name", "share", F.inline(ahead)).select("product_category_name", "week_start", (F.col("share") * F.col("total")).alias("units"))
