"""Exact and approximate quantile cut points.

The approximate cuts use Spark's quantile sketch (``percentile_approx``): each
cut is an observed value whose rank is within ``n / accuracy`` of the target.

The exact cut at probability ``p`` is the value at ascending rank
``ceil(p * n)``. Finding it must not gather all values into one task, so it is
found in three distributed steps (per group, or once over the whole input):

1. a sketch with a small rank error brackets the target between two observed
   values ``lo`` and ``hi``;
2. one aggregation counts the values below ``lo`` exactly and collapses the
   values inside ``[lo, hi]`` to (value, count) pairs;
3. only those pairs (a bounded number, about ``6 n / accuracy`` distinct
   values per cut) are ranked by a running count.

If the sketch ever failed to bracket the target the query raises rather than
return a wrong cut.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.joins import join_null_safe

BRACKET_ACCURACY = 100_000


def target_rank(p: float, n: int) -> int:
    """``ceil(p * n)`` in exact decimal arithmetic (0.33 * 300 is 99, not 100)."""
    return max(1, math.ceil(Decimal(str(p)) * n))


def approx_cuts(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), accuracy: int = 100) -> DataFrame:
    """One row per group: ``n`` and one ``q{i}`` column per probability."""
    vals = df.where(F.col(value).isNotNull())
    agg = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(probs), accuracy).alias("_q")
    )
    return agg.select(*by, "n", *[F.col("_q")[i].alias(f"q{i + 1}") for i in range(len(probs))])


def approx_cut_values(df: DataFrame, value: str, probs: Sequence[float], relative_error: float = 0.01) -> tuple[int, list]:
    """``(n, [cut per probability])`` from Spark's quantile sketch: each cut is
    an observed value whose rank is within ``relative_error * n`` of the
    target (``DataFrame.approxQuantile``, one Spark job)."""
    vals = df.where(F.col(value).isNotNull()).select(value)
    row = vals.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(probs), round(1 / relative_error)).alias("q")).first()
    if row["n"] == 0:
        return 0, [None] * len(probs)
    return row["n"], list(row["q"])


def exact_cut_values(
    df: DataFrame, value: str, probs: Sequence[float], accuracy: int = BRACKET_ACCURACY
) -> tuple[int, list]:
    """``(n, [cut per probability])`` over the whole of ``df``, exactly.

    Like ``DataFrame.approxQuantile`` this runs Spark jobs and returns plain
    values: one aggregation for the count and the sketch brackets, one for
    the counts below and inside the brackets (only the k cut values come
    back). Checkpoint ``df`` first when it is expensive to recompute.
    """
    probs = list(probs)
    margin = 3.0 / accuracy
    brackets = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).alias("_v"))
    first = vals.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", brackets, accuracy).alias("b")).first()
    n, b = first["n"], first["b"]
    if n == 0:
        return 0, [None] * len(probs)
    k = len(probs)
    targets = [target_rank(p, n) for p in probs]
    per_cut = F.array(
        *[
            F.struct(F.lit(i).alias("i"), F.lit(targets[i]).alias("t"), F.lit(b[i]).alias("lo"), F.lit(b[k + i]).alias("hi"))
            for i in range(k)
        ]
    )
    paired = vals.select("_v", F.inline(per_cut))
    hits = _bracket_hits(paired, []).collect()
    found = {r["i"]: r["_v"] for r in hits}
    if len(found) != k:
        raise RuntimeError("quantile bracket missed its target rank")
    return n, [found[i] for i in range(k)]


def _bracket_hits(paired: DataFrame, by: Sequence[str]) -> DataFrame:
    """From (value, cut, target, lo, hi) rows, the value at each target rank.

    One aggregation: values below the bracket collapse into a single row with
    a NULL value (sorted first), values inside keep one row each; a running
    count over the bracket finds the target.
    """
    counted = (
        paired.where(F.col("_v") <= F.col("hi"))
        .withColumn("_v", F.when(F.col("_v") >= F.col("lo"), F.col("_v")))
        .groupBy(*by, "i", "t", "_v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy(*by, "i").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counted.withColumn("_cum", F.sum("c").over(w))
    return ranked.where(
        F.col("_v").isNotNull() & (F.col("_cum") >= F.col("t")) & (F.col("_cum") - F.col("c") < F.col("t"))
    ).select(*by, "i", "_v")


def exact_cuts(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str], accuracy: int = BRACKET_ACCURACY
) -> DataFrame:
    """One row per group of ``by``: ``n`` and the exact value at rank
    ``ceil(p * n)`` per probability (lazy; groups meet their bounds by an
    equi-join on the group key). Equal values take consecutive ranks; a
    group without values has NULL cuts.
    """
    if not by:
        raise ValueError("exact_cuts needs group columns; use exact_cut_values for one global cut set")
    probs = list(probs)
    margin = 3.0 / accuracy
    brackets = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"))

    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", brackets, accuracy).alias("_b")
    )
    k = len(probs)
    targets = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.ceil(F.lit(Decimal(str(p))) * F.col("n")).cast("bigint").alias("t"),
                F.col("_b")[i].alias("lo"),
                F.col("_b")[k + i].alias("hi"),
            )
            for i, p in enumerate(probs)
        ]
    )
    bounds = stats.select(*by, "n", F.inline(targets))

    paired = join_null_safe(vals, bounds.drop("n"), by)

    hits = _bracket_hits(paired, by)
    picks = [F.max(F.when(F.col("i") == i, F.col("_v"))).alias(f"q{i + 1}") for i in range(k)]
    wide = hits.groupBy(*by).agg(*picks)
    result = join_null_safe(stats.select(*by, "n"), wide, by, "left")
    missing = F.lit(False)
    for i in range(k):
        missing = missing | F.col(f"q{i + 1}").isNull()
    return result.withColumn(
        "n",
        F.when(
            (F.col("n") > 0) & missing,
            F.raise_error(F.lit("quantile bracket missed its target rank")).cast("bigint"),
        ).otherwise(F.col("n")),
    )

