"""Equi-joins whose keys may be NULL and must still match (NULL is a group)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the keys appear once.

    ``<=>`` keys are still hash-partitioned equi-join keys, so the join plans as
    a sort-merge or hash join, never a nested loop.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("full", "outer", "full_outer"):
        joined = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"__r_{c}")) for c in keys})
    elif how in ("right", "right_outer"):
        joined = joined.withColumns({c: F.col(f"__r_{c}") for c in keys})
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    return joined.drop(*[f"__r_{c}" for c in keys])
