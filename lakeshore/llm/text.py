"""Column expressions that several text operators share."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column, separator: str = BLANKS) -> Column:
    """The runs of ``text`` between separators; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def lower_ascii(text: Column) -> Column:
    """Only A-Z in lower case. Costs more than ``lower``, so apply it to short texts."""
    return F.translate(text, UPPER, UPPER.lower())


def identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and text of each row, as ``id`` and ``text``, so that no other column can clash."""
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))


def use_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder where the caller found it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
