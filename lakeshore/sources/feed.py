"""The activity-classification feed: service responses -> typed class rows.

A good response has status 200 and a body that is a JSON array of class
objects. Each class carries ``id``, ``descricao`` and ``observacoes`` and its
ancestors nested as ``grupo`` -> ``divisao`` -> ``secao``. Every leaf is text:
a number, list or object found in a leaf is kept as its compact JSON text.
Bodies are parsed on the executors; a response that yields no rows because of
its status or body goes to a quarantine with the reason, never silently away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

LEAVES = ("id", "descricao", "observacoes")


def _level(child: tuple[str, StructType] | None = None) -> StructType:
    fields = [StructField(n, StringType()) for n in LEAVES]
    if child:
        fields.append(StructField(child[0], child[1]))
    return StructType(fields)


SECAO = _level()
DIVISAO = _level(("secao", SECAO))
GRUPO = _level(("divisao", DIVISAO))
CLASS_SCHEMA = _level(("grupo", GRUPO))
BODY_SCHEMA = ArrayType(CLASS_SCHEMA)

OK_STATUS = 200


def _wrapped(body: Column) -> Column:
    """The body as the only element of an array, so that text after it is no longer ignored."""
    return F.concat(F.lit("["), body, F.lit("]"))


def _parsed(body: Column) -> Column:
    """The class objects of a body that is one JSON array and nothing else, or NULL."""
    whole = F.from_json(_wrapped(body), ArrayType(BODY_SCHEMA), {"allowSingleQuotes": "false"})
    return F.when(F.size(whole) == 1, F.get(whole, F.lit(0)))


def _failure_reason(status: Column, body: Column, parsed: Column) -> Column:
    """Why a response yields no rows, or NULL when it is good.

    The body is parsed once with the class schema. Only bodies that fail that
    parse (or are not an array) are parsed again to tell text that is not
    JSON at all from JSON of the wrong shape.
    """
    is_array = body.rlike(r"^\s*\[")
    ok = is_array & parsed.isNotNull() & F.forall(parsed, lambda x: x.isNotNull())
    return (
        F.when(status != OK_STATUS, F.lit("status"))
        .when(F.coalesce(ok, F.lit(False)), F.lit(None).cast("string"))
        .when(F.try_parse_json(body).isNull() | F.try_parse_json(_wrapped(body)).isNull(), F.lit("not_json"))
        .otherwise(F.lit("not_array"))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``_classes`` (the parsed body) and ``reason``: NULL when
    good, else why they fail. Responses that already have both are left as they are."""
    if {"_classes", "reason"} <= set(responses.columns):
        return responses
    parsed = responses.withColumn("_classes", F.when(F.col("status_code") == OK_STATUS, _parsed(F.col("body"))))
    return parsed.withColumn("reason", _failure_reason(F.col("status_code"), F.col("body"), F.col("_classes")))


def quarantine(responses: DataFrame) -> DataFrame:
    """Responses that yield no class rows, with ``status``, ``not_json`` or ``not_array``."""
    failed = F.array(F.struct("request_id", "requested_at", "status_code", "reason"))
    # a filter would be pushed below the parsed body and parse it again for each use
    return classify_responses(responses).select(F.inline(F.when(F.col("reason").isNotNull(), failed)))


def class_rows(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per class object of every good response (``[]`` gives none)."""
    good = F.when(F.col("reason").isNull(), F.col("_classes"))  # not a filter, as in ``quarantine``
    return classify_responses(responses).select(*keep, F.inline(good))
