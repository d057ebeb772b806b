"""Runs of words that repeat with a period, such as a phrase said over and over.

A diagonal is a lag between a word and an earlier one. Going through a text, each word that
equals the one ``lag`` words before makes the match on this diagonal longer; once a diagonal
ends, it is a run if it was long enough. Frequent words would touch very many diagonals, so
only those are kept that a run can have: a run of period q matches on its diagonal for at
least 3q words, so there every window of as many words as the power of two in q, times
three, occurs q words earlier, and nowhere nearer. Windows of each such length are compared
for all texts of a batch at once, and a text of n words touches at most n diagonals for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeshore.llm.text import identified, use_package
from lakeshore.llm.tokens import in_groups

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbered(keys: np.ndarray) -> np.ndarray:
    """A small number for each key that occurs more than once, and -1 for others."""
    _, number, times = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(times[number] > 1, number, -1)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each pair that occurs more than once; -1 where a part is missing."""
    out = np.full(len(first), -1)
    there = np.flatnonzero((first[: len(second)] >= 0) & (second >= 0))
    if len(there):
        out[there] = _numbered(first[there] * (second.max() + 1) + second[there])
    return out


def touched_diagonals(words: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window length: the length, the windows' places, and how far back each occurred last.

    ``words`` are numbers, ``texts`` the number of the text that each word is in.
    """
    one = _numbered(texts * (words.max(initial=0) + 1) + words)
    window = _joined(_joined(one, one[1:]), one[2:])
    size = 3
    while (places := np.flatnonzero(window >= 0)).size:
        order = places[np.argsort(window[places], kind="stable")]
        back = np.diff(order)
        seen = (window[order[1:]] == window[order[:-1]]) & (back >= size // 3) & (back < size // 3 * 2)
        at, back = order[1:][seen], back[seen]
        order = np.argsort(at)
        yield size, at[order], back[order]
        window = _joined(window, window[size:])
        size *= 2


def runs(words: np.ndarray, texts: np.ndarray, least: int = 6, periods: int = 4) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs of at least ``least`` words and ``periods`` periods, by start and period."""
    found = []
    for size, places, lags in touched_diagonals(words, texts):
        first = last = lag = -1
        for place, back in zip(places.tolist() + [-1], lags.tolist() + [0]):
            if back == lag and place == last + 1:  # the match on this diagonal grows
                last = place
                continue
            length = last + size - first + lag
            if lag > 0 and length >= max(least, periods * lag):
                found.append((first - lag, length, lag))
            first = last = place
            lag = back
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6) -> DataFrame:
    """``id``, ``n_words``, ``runs`` and ``collapsed`` of each text.

    ``runs`` are all stretches of words (start, length, period) that repeat their smallest
    period four times or more, have ``least`` words or more and can't be extended. Words are
    separated by ASCII blanks. ``collapsed`` is the text with one space between words and only
    the first period of each run. A null text is an empty one, with no words or runs; each of
    several equal rows gets its result. A text of any length is compared as a whole.
    """
    use_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_groups(batches):
            texts = [text.split() for text in batch["text"].fill_null("").cast(pa.binary()).to_pylist()]
            sizes = np.array([len(t) for t in texts])
            starts = np.cumsum(sizes) - sizes
            words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
            found = [[] for _ in texts]
            for start, length, period in runs(words.astype(np.int64), np.repeat(np.arange(len(texts)), sizes), least):
                doc = int(np.searchsorted(starts, start, side="right")) - 1
                found[doc].append((start - int(starts[doc]), length, period))
            for doc in (d for d, some in enumerate(found) if some):
                kept = np.ones(len(texts[doc]), bool)
                for start, length, period in found[doc]:
                    kept[start + period : start + length] = False
                texts[doc] = [texts[doc][k] for k in np.flatnonzero(kept)]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_words": pa.array(sizes),
                    "runs": pa.array([[dict(zip(("start", "length", "period"), r)) for r in some] for some in found], pa.list_(RUN)),
                    "collapsed": pc.cast(pa.array([b" ".join(t) for t in texts], pa.binary()), pa.string()),
                }
            )

    rows = identified(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
