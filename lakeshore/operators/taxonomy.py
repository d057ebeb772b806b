"""Views over the flattened activity taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshore.operators.history import pick_first_row
from lakeshore.operators.nested import flatten

FLAT_COLUMNS = (
    "id",
    "descricao",
    "observacoes",
    "grupo_id",
    "grupo_descricao",
    "grupo_observacoes",
    "divisao_id",
    "divisao_descricao",
    "divisao_observacoes",
    "secao_id",
    "secao_descricao",
    "secao_observacoes",
)

FLAT_SCHEMA = StructType([StructField(c, StringType()) for c in FLAT_COLUMNS])

# Levels from the class upwards, with the id column of each.
LEVELS = (("classe", "id"), ("grupo", "grupo_id"), ("divisao", "divisao_id"), ("secao", "secao_id"))


def taxonomy_current(classes: DataFrame) -> DataFrame:
    """Latest version of every class id.

    ``classes`` holds nested class rows with ``requested_at`` and
    ``request_id``. The latest response per id is found by aggregation, so a
    class repeated in many responses never gathers all its copies in a window.
    """
    flat = flatten(classes, keep=("requested_at", "request_id"))
    flat = flat.where(F.col("id").isNotNull())
    latest = flat.groupBy("id").agg(F.max(F.struct("requested_at", "request_id")).alias("_latest"))
    on_latest = flat.join(latest, "id").where(
        (F.col("requested_at") == F.col("_latest.requested_at")) & (F.col("request_id") == F.col("_latest.request_id"))
    )
    picked = pick_first_row(on_latest, "id", FLAT_COLUMNS)
    return picked.select(*FLAT_COLUMNS, F.col("requested_at").alias("last_seen"))


def section_counts(flat: DataFrame) -> DataFrame:
    """Distinct divisions, groups and classes per section id (NULL a section)."""
    return flat.groupBy("secao_id").agg(
        F.countDistinct("divisao_id").alias("divisions"),
        F.countDistinct("grupo_id").alias("groups"),
        F.countDistinct("id").alias("classes"),
    )


def ancestor_pairs(flat: DataFrame) -> DataFrame:
    """Distinct (descendant, ancestor) pairs over the four levels with their distance."""
    pairs = []
    for i, (low, low_col) in enumerate(LEVELS):
        for j in range(i + 1, len(LEVELS)):
            high, high_col = LEVELS[j]
            pairs.append(
                F.struct(
                    F.lit(low).alias("descendant_level"),
                    F.col(low_col).alias("descendant_id"),
                    F.lit(high).alias("ancestor_level"),
                    F.col(high_col).alias("ancestor_id"),
                    F.lit(j - i).alias("distance"),
                )
            )
    exploded = flat.select(F.inline(F.array(*pairs)))
    return (
        exploded.where(F.col("descendant_id").isNotNull() & F.col("ancestor_id").isNotNull())
        .distinct()
        .select("descendant_level", "descendant_id", "ancestor_level", "ancestor_id", F.col("distance").cast("int"))
    )
