"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most r of 64 bits agree in one of any r + 1 groups of
bits. So they are dealt into shards by the value of each group; a shard that is still
large is dealt again by groups of its remaining bits, which keeps every tree small and
loses no link. A tree's children are keyed by their distance to the parent, and a
search follows only the edges that can lead to a fingerprint within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.components import components
from lakeshore.llm.text import identified, use_package
from lakeshore.session import materialize

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority vote over the bits of the hashes of all word shingles; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 60_000 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def _narrower(mask: int, groups: int) -> list[int]:
    """``mask`` with each of ``groups`` equal shares of its unset bits added."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    parts = [p for p in np.array_split(free, groups) if len(p)]
    return [mask | sum(1 << int(b) for b in p) for p in parts]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def tree_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the values within ``radius`` bits of each other, directly or by way of others."""
    root, children, leader = values[0], {values[0]: {}}, {values[0]: values[0]}

    def lead(v: int) -> int:
        while leader[v] != v:
            leader[v] = v = leader[leader[v]]
        return v

    for v in values[1:]:
        if v in children:
            continue
        leader[v] = v
        visit = [root]
        while visit:
            node = visit.pop()
            away = ((node ^ v) & 0xFFFFFFFFFFFFFFFF).bit_count()
            if away <= radius and (one := lead(node)) != (other := lead(v)):
                leader[other] = one
                yield node, v
            visit += [child for edge, child in children[node].items() if away - radius <= edge <= away + radius]
        node = root
        while (away := ((node ^ v) & 0xFFFFFFFFFFFFFFFF).bit_count()) in children[node]:
            node = children[node][away]
        children[node][away], children[v] = v, {}


def _search(radius: int):
    """Searches shards that arrive in order, each whole within the partition."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rest.empty:
                continue
            keys = rest[["mask", "shard"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            yield _links(rest["fp"].to_numpy(), starts, radius)
            rest = rest.iloc[starts[-1] :]
        if rest is not None and len(rest):
            yield _links(rest["fp"].to_numpy(), np.array([0, len(rest)]), radius)

    return search


def _links(values: np.ndarray, starts: np.ndarray, radius: int) -> pd.DataFrame:
    found = [link for i, j in zip(starts[:-1], starts[1:]) for link in tree_links(values[i:j].tolist(), radius)]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def linked(prints: DataFrame, radius: int, tree_size: int = 4000) -> DataFrame:
    """Links (a, b) between different fingerprints (column fp) that connect all within ``radius`` bits.

    No tree holds more than ``tree_size`` fingerprints; beyond that a shard is dealt again.
    """
    spark = prints.sparkSession
    masks = _narrower(0, radius + 1)
    rows = prints.select("fp", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    ready = None
    while True:
        rows = rows.withColumn("shard", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "shard").agg(F.count("*").alias("n")).where("n > 1")
        rows = materialize(rows.join(sizes, ["mask", "shard"]))
        fit = rows.where(F.col("n") <= tree_size).drop("n")
        ready = fit if ready is None else ready.unionByName(fit)
        rows = rows.where(F.col("n") > tree_size)
        if rows.isEmpty():
            break
        narrower = [(_signed(m), _signed(x)) for m in masks for x in _narrower(m, radius + 1)]
        rows = rows.join(F.broadcast(spark.createDataFrame(narrower, "mask long, next long")), "mask").select("fp", F.col("next").alias("mask")).distinct()  # masks can lead to the same one
        masks = list({x & (1 << BITS) - 1 for _, x in narrower})
    ordered = ready.repartition("mask", "shard").sortWithinPartitions("mask", "shard")
    return ordered.mapInPandas(_search(radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fp`` and ``component`` of each row: its fingerprint and the least id reachable from it.

    Two rows are linked if their fingerprints differ in at most ``radius`` bits. A null
    text is an empty one; texts without words have fingerprint zero and link like any
    other. Rows without an id take part but can't be the least.
    """
    use_package(docs.sparkSession)
    prints = materialize(identified(docs, id_col, text_col).select("id", fingerprints(F.col("text"), shingle).alias("fp")))
    texts = materialize(prints.groupBy("fp").agg(F.min("id").alias("low")))
    roots = components(linked(texts.select("fp"), radius)).withColumnRenamed("node", "fp")
    rooted = texts.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("low").alias("component"))
    return prints.join(rooted.join(least, "root").select("fp", "component"), "fp").select("id", "fp", "component")
