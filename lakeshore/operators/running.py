"""Running totals over whole tables without a window that gathers all rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import materialize


def with_running_total(rows: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """``rows`` with ``before``, the sum of ``value`` over all earlier rows, and ``total``, that over all rows.

    The rows, whose ``order`` must be strict, are sorted into ranges. Each range adds up on its
    own and then adds the sums of the ranges before it, which are one number each.
    """
    ranges = materialize(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sums = ranges.groupBy("range").agg(F.sum(value).alias("sum"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    whole = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sums.select("range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset"), F.sum("sum").over(whole).alias("total"))
    inside = F.sum(value).over(Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    summed = ranges.withColumn("inside", F.coalesce(inside, F.lit(0))).join(F.broadcast(offsets), "range")
    return summed.select(*rows.columns, (F.col("offset") + F.col("inside")).alias("before"), "total")
