"""Finding benchmark items in documents: a prefix-filtered join on rare word shingles.

A window of an item occurs in a document only if all its shingles do, so one of
them is enough to find every candidate place: the one that the documents hold
least often. The place of that shingle within the window gives the place of the
window in the document, which must have room for it; then the words are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import identified, lower_ascii, words
from lakeshore.session import materialize

#: Everything in ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE = 3


def item_windows(items: DataFrame, window: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each different window of the items with the ids of the items that hold it.

    A window is ``window`` consecutive words, or all words of a shorter item. Items
    without words have none.
    """
    found = identified(items, id_col, text_col).select("id", words(lower_ascii(F.col("text")), SEPARATORS).alias("words"))
    last = F.greatest(F.size("words") - window, F.lit(0))
    placed = found.where(F.size("words") > 0).select("id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return placed.groupBy(F.slice("words", F.col("at") + 1, window).alias("window")).agg(F.collect_set(F.col("id").cast("string")).alias("items"))


def _shingle(array: str, at: Column, length: int) -> Column:
    """Hash of ``length`` words in any case; equal words have equal hashes, and the reverse is checked later."""
    return F.xxhash64(*[F.lower(F.get(array, at + k)) for k in range(length)])


def _rarest(placed: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """For each window its shingle that the documents hold least often, and where in the window it stands."""
    offsets = F.sequence(F.lit(0), F.size("window") - length)
    own = windows.select("window", "items", F.explode(offsets).alias("offset")).withColumn("shingle", _shingle("window", F.col("offset"), length))
    counts = (
        placed.select(_shingle("words", F.col("at"), length).alias("shingle"))
        .join(F.broadcast(own.select("shingle").distinct()), "shingle")
        .groupBy("shingle")
        .agg(F.count("*").alias("n"))
    )
    rarity = F.struct(F.coalesce("n", F.lit(0)), "shingle", "offset")
    return (
        own.join(counts, "shingle", "left")
        .groupBy("window")
        .agg(F.min(rarity).alias("least"), F.first("items").alias("items"))
        .select("least.shingle", "least.offset", "items", F.size("window").alias("length"), F.array_join("window", " ").alias("wanted"))
    )


def find_items(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    windows_at_once: int = 100_000,
) -> DataFrame:
    """Per document: ``id``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` holds the word positions [start, end) where a window of an item occurs,
    ``n_hit`` the number of words inside any of them and ``items`` the ids of the items,
    sorted as text. Only A-Z are compared without regard to case.

    Windows are sent to all tasks, ``windows_at_once`` at most; more of them are taken in
    blocks, each a pass over the documents. A null text has no words. Rows that repeat both
    id and text are one document. An item without an id counts in ``n_hit`` only.
    """
    windows = materialize(item_windows(items, window, item_id_col, item_text_col))
    kinds = windows.groupBy(F.least(F.size("window"), F.lit(SHINGLE)).alias("length")).agg(F.count("*").alias("n")).collect()
    texts = identified(docs, id_col, text_col).select("id", F.xxhash64("text").alias("digest"), words(F.col("text"), SEPARATORS).alias("words"))
    placed = texts.select("id", "digest", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))).alias("at"))

    def matches(block: DataFrame, length: int) -> DataFrame:
        start = F.col("at") - F.col("offset")
        there = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length"))
        fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
        same = F.when(fits, lower_ascii(F.array_join(there, " ")) == F.col("wanted"))
        hit = F.when(same, F.struct(start.alias("start"), (start + F.col("length")).alias("end")))
        return (
            placed.withColumn("shingle", _shingle("words", F.col("at"), length))
            .join(F.broadcast(_rarest(placed, block, length)), "shingle", "left")
            .select("id", "digest", F.size("words").alias("n_words"), "at", hit.alias("hit"), "items")
            # the first place of each document stays, so that documents without a match do
            .where(F.col("hit").isNotNull() | (F.col("at") == 0))
            .select("id", "digest", "n_words", "hit", F.when(F.col("hit").isNotNull(), F.col("items")).alias("items"))
        )

    parts = []
    for kind in kinds:
        of_kind = windows.where(F.least(F.size("window"), F.lit(SHINGLE)) == kind.length)
        blocks = -(-kind.n // windows_at_once)
        for b in range(blocks):
            block = of_kind if blocks == 1 else of_kind.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == b)
            parts.append(matches(block, kind.length))
    if not parts:
        none = F.lit(None).cast("struct<start:int,end:int>")
        parts = [texts.select("id", "digest", F.size("words").alias("n_words"), none.alias("hit"), F.lit(None).cast("array<string>").alias("items"))]
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct((s.n + F.greatest(x.end - F.greatest(s.end, x.start), F.lit(0))).alias("n"), F.greatest(s.end, x.end).alias("end")),
        lambda s: s.n.cast("long"),
    )
    return (
        reduce(DataFrame.union, parts)
        .groupBy("id", "digest", F.col("n_words").cast("long").alias("n_words"))
        .agg(F.sort_array(F.collect_set("hit")).alias("spans"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select("id", "n_words", covered.alias("n_hit"), "spans", "items")
    )
