"""Dealing documents into shards that are alike in bytes, tokens and rows.

Vector bin packing: each group of equal texts is placed where the dot product of its
weights with the room left is highest. Only a group of noticeable weight is placed by
itself; the others are first gathered into a fixed number of bundles by hash, so what is
placed one after another has a bounded length however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.text import identified, words

WEIGHTS = ("size", "tokens", "n")


def _place(shares: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``shares``, each weight as a part of its total, heaviest first."""
    room = np.full((shards, shares.shape[1]), 1 / shards)
    chosen = np.zeros(len(shares), np.int64)
    for i in np.argsort(-shares.max(axis=1), kind="stable"):
        chosen[i] = np.argmax(room @ shares[i])
        room[chosen[i]] -= shares[i]
    return chosen


def balanced_shards(docs: DataFrame, shards: int = 16, bundles: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``size`` (UTF-8 bytes and 1), ``checksum`` (crc32 of the text), ``shard`` and ``slot`` of each row.

    Equal texts share a shard unless they exceed what one shard holds. ``bundles`` is the
    number of parts that a shard is filled with, so shards differ by less than one part.
    Slots number the rows of a shard from 0. A null text is an empty one.
    """
    spark, parts = docs.sparkSession, shards * bundles
    text = F.coalesce("text", F.lit(""))
    rows = identified(docs, id_col, text_col).select(
        "id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.size(words(F.col("text"))).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("checksum"),
        F.xxhash64(text).alias("group"),
    )
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n")]
    groups = rows.groupBy("group").agg(*sums)
    total = np.array([max(x or 0, 1) for x in groups.agg(*[F.sum(c) for c in WEIGHTS]).first()], float)

    def share() -> Column:
        return F.greatest(*[F.col(c) / F.lit(float(t)) for c, t in zip(WEIGHTS, total)])

    # no more than 3 * parts groups can weigh over one part in one of three ways
    heavy = groups.select("group", F.ceil(share() * parts).cast("int").alias("pieces")).where("pieces > 1")
    heavy = spark.createDataFrame(heavy.collect(), "group long, pieces int")
    piece = F.pmod(F.xxhash64("id", "checksum"), F.col("pieces")).cast("int")
    celled = rows.join(F.broadcast(heavy), "group", "left").select(
        "id",
        "size",
        "tokens",
        "checksum",
        F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(parts))).otherwise(F.col("group")).alias("cell"),
        F.coalesce(piece, F.lit(-1)).alias("piece"),
    )
    cells = celled.groupBy("cell", "piece").agg(*sums).orderBy("cell", "piece").toPandas()
    shares = cells[list(WEIGHTS)].to_numpy(float) / total
    owner = np.where(cells["piece"] < 0, -1 - np.arange(len(cells)), cells["cell"])  # pieces of a group move together
    _, unit = np.unique(np.stack([owner, cells["piece"] < 0], axis=1), axis=0, return_inverse=True)
    weight = np.zeros((len(cells), len(WEIGHTS)))
    np.add.at(weight, unit.ravel(), shares)
    alone = weight[unit.ravel()].max(axis=1) > 1 / shards
    unit = np.where(alone, len(cells) + np.arange(len(cells)), unit.ravel())
    _, unit = np.unique(unit, return_inverse=True)
    weight = np.zeros((unit.max(initial=-1) + 1, len(WEIGHTS)))
    np.add.at(weight, unit, shares)
    cells["shard"] = _place(weight, shards)[unit].astype("int32")
    cells["first"] = cells.groupby("shard")["n"].cumsum() - cells["n"]
    places = spark.createDataFrame(
        [tuple(map(int, r)) for r in cells[["cell", "piece", "shard", "first"]].itertuples(index=False)],
        "cell long, piece int, shard int, first long",
    )
    order = Window.partitionBy("cell", "piece").orderBy("id", "checksum")
    numbered = celled.withColumn("number", F.row_number().over(order) - 1)
    return numbered.join(F.broadcast(places), ["cell", "piece"]).select("id", "size", "checksum", "shard", (F.col("first") + F.col("number")).alias("slot"))
