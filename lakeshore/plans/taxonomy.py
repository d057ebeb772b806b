"""Views over every good response of the activity-classification service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators import taxonomy
from lakeshore.operators.nested import flatten
from lakeshore.sources import feed
from lakeshore.sources.tables import RESPONSES, Sources


def _flat_classes(spark: SparkSession, source_root: str) -> DataFrame:
    rows = feed.class_rows(Sources(spark, source_root)[RESPONSES])
    return flatten(rows).select(*taxonomy.FLAT_COLUMNS)


def taxonomy_current(spark: SparkSession, source_root: str) -> DataFrame:
    """The latest known version of every class id, flattened."""
    rows = feed.class_rows(Sources(spark, source_root)[RESPONSES], keep=("requested_at", "request_id"))
    return taxonomy.taxonomy_current(rows)


def taxonomy_section_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct divisions, groups and classes per taxonomy section."""
    return taxonomy.section_counts(_flat_classes(spark, source_root))


def taxonomy_ancestors(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct ancestor-descendant id pairs of the taxonomy with their distance."""
    return taxonomy.ancestor_pairs(_flat_classes(spark, source_root))


def feed_quarantine(spark: SparkSession, source_root: str) -> DataFrame:
    """Responses that yield no class rows: bad status, not JSON, or not an array of objects."""
    return feed.quarantine(Sources(spark, source_root)[RESPONSES])
