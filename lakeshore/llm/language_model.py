"""A word bigram model with Katz backoff, trained and applied block by block.

A pair of words that was seen has its Good-Turing discounted share of its history. What
the discounts leave over goes to the unseen successors in proportion to the unigram model,
which counts half an occurrence more for each word and for the class of unknown words. So
the probabilities after each history add up to one.

Texts are read once, into blocks of about a million tokens. A block sends each different
word, and later each different pair, to the bucket that counts it, and gets the totals back.
So what is shuffled are packed arrays of distinct entries, not tokens, and a common word or
pair costs one entry for each block. The totals are stored as tables of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import identified, use_package
from lakeshore.session import fresh_folder

#: Counts above this are trusted but for ``REST``, which leaves every history something for the unseen.
TRUSTED = 5
REST = 0.01
BLOCK_TOKENS = 1_000_000
LEAST_BUCKETS = 256
#: The end of a text, which is also what stands before the first word.
END = np.uint64(xxhash.xxh64_intdigest(b""))

BLOCKS = "block long, ids array<long>, training array<boolean>, lengths array<long>, keys binary, tokens binary"
ASKED = "bucket long, block long, a binary, b binary, c binary, d binary"
TOTALS = "bucket long, block long, a binary, b binary, sums array<long>, common array<array<long>>"


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers with their lowest bytes first, then the next ones, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def discounts(counts: np.ndarray) -> np.ndarray:
    """What share of its count each count from 1 to ``TRUSTED`` keeps; ``counts[r - 1]`` pairs have count r."""
    n = np.r_[0, counts].astype(float)
    tail = (TRUSTED + 1) * n[TRUSTED + 1] / max(n[1], 1)
    keep = []
    for r in range(1, TRUSTED + 1):
        turing = (r + 1) * n[r + 1] / (r * max(n[r], 1))
        share = (turing - tail) / (1 - tail) if tail < 1 else 0
        keep.append(share if 0 < share < 1 else 1 - 0.5 / r)  # too few counts to tell
    return np.array(keep)


def _tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of whole texts; ``tokens`` are places in ``keys``, the sorted hashes of the block's words."""
    block, held, size = TaskContext.get().partitionId() << 32, [], 0

    def row() -> pd.DataFrame:
        ids, training, hashes = zip(*held)
        keys, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        return pd.DataFrame([(block, ids, training, [len(h) for h in hashes], pack(keys), pack(tokens))], columns=_names(BLOCKS))

    for batch in batches:
        for name, training, text in zip(batch["id"].astype("object"), batch["training"], batch["text"]):
            words = [*(text or "").encode().lower().split(), b""]
            held.append((None if pd.isna(name) else int(name), training, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))))
            size += len(words)
            if size >= BLOCK_TOKENS:
                yield row()
                block, held, size = block + 1, [], 0
    if held:
        yield row()


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


class Block(NamedTuple):
    """A block's words and tokens, and how its entries are dealt to buckets."""

    number: int
    keys: np.ndarray
    tokens: np.ndarray
    taught: np.ndarray

    @classmethod
    def of(cls, row) -> Block:
        return cls(row.block, unpack(row.keys).view(np.uint64), unpack(row.tokens), np.repeat(np.asarray(row.training, bool), row.lengths))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """History and word of each different pair, and the pair of each token."""
        before = np.r_[np.searchsorted(self.keys, END), self.tokens[:-1]]
        codes, at = np.unique(before * len(self.keys) + self.tokens, return_inverse=True)
        return *np.divmod(codes, len(self.keys)), at

    def count(self, entries: np.ndarray, n: int) -> np.ndarray:
        """How often training texts hold each of ``n`` entries, given the entry of each token."""
        return np.bincount(entries[self.taught], minlength=n)

    def ask(self, bucket: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
        """A row for each bucket with its part of the columns."""
        order, names, starts = _dealt(bucket)
        parts = [[pack(p) for p in np.split(c[order], starts[1:])] for c in columns]
        empty = [[b""] * len(names)] * (4 - len(parts))
        return pd.DataFrame(dict(zip(_names(ASKED), [names, [self.number] * len(names), *parts, *empty])))


def _dealt(bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries in order of their buckets, the buckets, and where each begins."""
    order = np.argsort(bucket, kind="stable")
    return order, *np.unique(bucket[order], return_index=True)


def _joined(packed: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the rows, and where each row but the first begins."""
    parts = [unpack(p) for p in packed]
    return np.concatenate(parts), np.cumsum([len(p) for p in parts])[:-1]


def _returned(bucket: np.ndarray, packed: pd.Series) -> np.ndarray:
    """Totals that the buckets sent back (in order of buckets), each at the place of its entry."""
    out = np.empty(len(bucket), np.int64)
    out[np.argsort(bucket, kind="stable")] = _joined(packed)[0]
    return out


class Model(NamedTuple):
    """The few numbers that all tasks need."""

    buckets: int
    common_share: float
    total: int = 0
    distinct: int = 0
    keep: np.ndarray | None = None
    common: dict[int, list[int]] = {}

    def word_bucket(self, block: Block) -> np.ndarray:
        return (block.keys % np.uint64(self.buckets)).astype(np.int64)

    def pair_bucket(self, history: np.ndarray, word: np.ndarray, n_history: np.ndarray) -> np.ndarray:
        """Common histories have buckets of their own, numbered after the others."""
        return np.where(n_history > self.common_share * self.total, self.buckets + (history + word) % self.buckets, history % self.buckets)

    def unigram(self, n: np.ndarray) -> np.ndarray:
        """Probability of a word by its count; all unknown words are one class."""
        return (n + 0.5) / (self.total + 0.5 * (self.distinct + 1))

    def backoff(self, n_history: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Weight of the unigram model after each history, from the sums that ``count_pairs`` describes."""
        low, above, n_words = sums[:, :TRUSTED], sums[:, TRUSTED], sums[:, -1]
        lost = low @ (np.arange(1, TRUSTED + 1) * (1 - self.keep)) + REST * above
        seen = (n_words + 0.5 * (low.sum(axis=1) + above)) / (self.total + 0.5 * (self.distinct + 1))
        return np.where(n_history > 0, lost / np.maximum(n_history, 1) / (1 - seen), 1.0)

    def log_probability(self, n_pair: np.ndarray, n_history: np.ndarray, n_word: np.ndarray, backoff: np.ndarray) -> np.ndarray:
        """Log10 probability of a word after its history; unseen pairs fall back to the word alone."""
        kept = np.where(n_pair > TRUSTED, n_pair - REST, n_pair * self.keep[np.clip(n_pair, 1, TRUSTED) - 1])
        return np.log10(np.where(n_pair > 0, kept / np.maximum(n_history, 1), backoff * self.unigram(n_word)))


def _count_words(model: Model):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Number (``a``) and total (``b``) of each word; sums are all tokens and all words seen."""
        (keys, ends), (counts, _) = _joined(rows["a"]), _joined(rows["b"])
        distinct, at = np.unique(keys, return_inverse=True)
        totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
        numbers = np.empty(len(distinct), np.int64)
        numbers[np.argsort(-totals, kind="stable")] = np.arange(len(distinct)) * model.buckets + rows["bucket"].iloc[0]
        sums = [[int(totals.sum()), int((totals > 0).sum())]] + [None] * (len(rows) - 1)
        back = [[pack(p) for p in np.split(c[at], ends)] for c in (numbers, totals)]
        return pd.DataFrame(dict(zip(_names(TOTALS), [rows["bucket"], rows["block"], *back, sums, [None] * len(rows)])))

    return count


def _count_pairs(model: Model):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Total of each pair (``a``) and, for each history in order, sums over its seen pairs (``b``).

        These are how many have each count up to ``TRUSTED``, how many have a higher one, and
        the counts of their words. Those of common histories are in ``common``, to be added
        up over buckets; ``sums`` tells how many pairs have each low count.
        """
        (history, ends), (word, _), (n_word, _), (counts, _) = (_joined(rows[c]) for c in "abcd")
        histories, h = np.unique(history, return_inverse=True)
        words, w = np.unique(word, return_inverse=True)
        codes, first, at = np.unique(h * len(words) + w, return_index=True, return_inverse=True)
        totals = np.bincount(at, counts, len(codes)).astype(np.int64)
        seen = totals > 0
        owner, level = h[first][seen], np.minimum(totals[seen], TRUSTED + 1) - 1
        sums = np.zeros((len(histories), TRUSTED + 2), np.int64)
        np.add.at(sums, (owner, level), 1)
        np.add.at(sums[:, -1], owner, n_word[first][seen])
        split = rows["bucket"].iloc[0] >= model.buckets
        common = [[int(x), *map(int, y)] for x, y in zip(histories, sums)] if split else None
        low = [int((totals == r).sum()) for r in range(1, TRUSTED + 2)]
        back = [b"" if split else pack(sums[np.unique(p)].ravel()) for p in np.split(h, ends)]
        rest = [None] * (len(rows) - 1)
        return pd.DataFrame(
            dict(zip(_names(TOTALS), [rows["bucket"], rows["block"], [pack(p) for p in np.split(totals[at], ends)], back, [low, *rest], [common, *rest]]))
        )

    return count


def _ask_pairs(model: Model):
    def ask(block: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        """Each different pair with the total of its word and its count in the block."""
        block, words = Block.of(next(block.itertuples())), words.sort_values("bucket")
        numbers, totals = (_returned(model.word_bucket(block), words[c]) for c in "ab")
        history, word, at = block.pairs()
        bucket = model.pair_bucket(numbers[history], numbers[word], totals[history])
        return block.ask(bucket, numbers[history], numbers[word], totals[word], block.count(at, len(word)))

    return ask


def _score(model: Model):
    def score(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        row, totals = next(rows.itertuples()), totals.sort_values("bucket")
        block, words, pairs = Block.of(row), totals[~totals["of_pairs"]], totals[totals["of_pairs"]]
        numbers, n_word = (_returned(model.word_bucket(block), words[c]) for c in "ab")
        history, word, at = block.pairs()
        bucket = model.pair_bucket(numbers[history], numbers[word], n_word[history])
        n_pair = _returned(bucket, pairs["a"])

        sums = np.zeros((len(numbers), TRUSTED + 2), np.int64)
        own = np.unique(history[bucket < model.buckets])
        own = own[np.lexsort((numbers[own], numbers[own] % model.buckets))]
        if len(own):
            sums[own] = _joined(pairs["b"][pairs["bucket"] < model.buckets])[0].reshape(-1, TRUSTED + 2)
        for h in np.unique(history[bucket >= model.buckets]):
            sums[h] = model.common[int(numbers[h])]

        p = model.log_probability(n_pair, n_word[history], n_word[word], model.backoff(n_word, sums)[history])
        starts = np.cumsum(row.lengths) - row.lengths
        per_text = lambda values: np.add.reduceat(values, starts)
        return pd.DataFrame(
            {
                "id": pd.array(list(row.ids), "Int64"),
                "training": row.training,
                "n_tokens": row.lengths,
                "n_known": per_text((n_word > 0).astype(np.int64)[block.tokens]),
                "base_score": per_text(np.log10(model.unigram(n_word))[block.tokens]),
                "score": per_text(p[at]),
            }
        )

    return score


def score(docs: DataFrame, training: Column, common_share: float = 1e-3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all texts by a model of those for which ``training``, a condition on ``id``, holds.

    Returns ``id``, ``training``, ``n_tokens`` (words and the end), ``n_known`` (seen in
    training), ``base_score`` (unigrams) and ``score``, both log10 probabilities, and
    ``train_tokens``. A null text is an empty one. Each row is scored by itself.

    The pairs of a history with more than ``common_share`` of all tokens are dealt over many
    buckets, so that no task has them all.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "bigrams")
    use_package(spark)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def ask_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in map(Block.of, batch.itertuples()):
                yield block.ask(model.word_bucket(block), block.keys.view(np.int64), block.count(block.tokens, len(block.keys)))

    rows = identified(docs, id_col, text_col).select("id", F.coalesce(training, F.lit(False)).alias("training"), "text")
    blocks = stored(rows.mapInPandas(_tokenise, BLOCKS), "blocks")
    tokens = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    model = Model(max(LEAST_BUCKETS, tokens // BLOCK_TOKENS), common_share)

    words = stored(blocks.mapInPandas(ask_words, ASKED).groupBy("bucket").applyInPandas(_count_words(model), TOTALS), "words")
    total, distinct = words.agg(*[F.coalesce(F.sum(F.col("sums")[k]), F.lit(0)) for k in range(2)]).first()
    model = model._replace(total=total, distinct=distinct)

    asked = blocks.groupBy("block").cogroup(words.groupBy("block")).applyInPandas(_ask_pairs(model), ASKED)
    pairs = stored(asked.groupBy("bucket").applyInPandas(_count_pairs(model), TOTALS), "pairs")
    low = pairs.agg(*[F.coalesce(F.sum(F.col("sums")[k]), F.lit(0)) for k in range(TRUSTED + 1)]).first()
    # at most 1 / common_share histories
    common = pairs.select(F.explode("common").alias("c")).groupBy(F.col("c")[0]).agg(*[F.sum(F.col("c")[k + 1]) for k in range(TRUSTED + 2)])
    model = model._replace(keep=discounts(np.array(low)), common={h: sums for h, *sums in common.collect()})

    totals = words.select("bucket", "block", "a", "b", F.lit(False).alias("of_pairs")).union(pairs.select("bucket", "block", "a", "b", F.lit(True)))
    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(
        _score(model), "id long, training boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))
