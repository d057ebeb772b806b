"""Packing documents into sequences of a fixed number of tokens.

Only the number of pieces of each length matters, so the plan is made for this histogram:
a linear program over configurations (sets of lengths that fit one sequence), solved by
multiplicative weights. Each round a knapsack finds the dearest configuration with each
length, and lengths that those hold too rarely become dearer. The mean of the rounds is
rounded to whole sequences; what is left is solved again, and the last rest packed best-fit.
The number of rounds is fixed, so planning takes seconds for any histogram. Spark then
numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.text import identified, use_package
from lakeshore.llm.tokens import as_binary, encoder, in_groups
from lakeshore.session import fresh_folder

Configurations = list[tuple[dict[int, int], int]]


def _dearest(lengths: np.ndarray, prices: np.ndarray, size: int, within: float) -> tuple[np.ndarray, np.ndarray, float]:
    """The dearest configuration (row) with each length, where it costs at most a share ``within`` less than the dearest of all.

    Returns those lengths' places, the configurations, and the highest price.
    """
    best, choice, least = np.zeros(size + 1), np.full(size + 1, -1), int(lengths[0])
    fits = np.searchsorted(lengths, np.arange(size + 1), side="right")
    if least < 24:
        for room in range(least, size + 1):
            worth = prices[: fits[room]] + best[room - lengths[: fits[room]]]
            choice[room] = pick = worth.argmax()
            best[room] = worth[pick]
    else:  # rooms up to the least length apart don't depend on each other
        for low in range(least, size + 1, least):
            rooms = np.arange(low, min(low + least, size + 1))
            after = rooms[:, None] - lengths[: fits[rooms[-1]]]
            worth = np.where(after >= 0, prices[: after.shape[1]] + best[after], 0)
            choice[rooms] = pick = worth.argmax(axis=1)
            best[rooms] = worth[np.arange(len(rooms)), pick]
    worth = prices + best[size - lengths]
    near = np.flatnonzero(worth >= worth.max() * (1 - within))
    shapes, room, k = np.zeros((len(near), len(lengths)), np.int16), size - lengths[near], np.arange(len(near))
    shapes[k, near] = 1
    while len(k := k[room[k] >= least]):
        taken = choice[room[k]]
        shapes[k, taken] += 1
        room[k] -= lengths[taken]
    return near, shapes, float(worth.max())


def best_fit(left: dict[int, int], size: int) -> Configurations:
    """Pack all pieces, longest first, each into the fullest sequence that has room for it."""
    bins: dict[int, Counter] = defaultdict(Counter)  # room left -> configurations
    for length in sorted((x for x in left if left[x]), reverse=True):
        todo = left[length]
        for room in range(length, size + 1):
            for shape, n in list(bins[room].items()) if room in bins else []:
                each = min(room // length, todo // n) if n <= todo else 1
                n = min(n, todo)
                if not n or not each:
                    break
                bins[room][shape] -= n
                if not bins[room][shape]:
                    del bins[room][shape]
                bins[room - each * length][tuple(sorted((Counter(dict(shape)) + Counter({length: each})).items()))] += n
                todo -= n * each
        each = size // length
        if todo >= each:
            bins[size - each * length][((length, each),)] += todo // each
        if todo % each:
            bins[size - todo % each * length][((length, todo % each),)] += 1
    return [(dict(shape), n) for shapes in bins.values() for shape, n in shapes.items()]


def fractional_plan(lengths: np.ndarray, counts: np.ndarray, size: int, rounds: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Configurations, and how often to use each to place about all pieces, in fractions.

    A configuration has a row for each length it holds, the longest first: the length's place
    and how many. The uses add up to the number of sequences that every plan needs, as far as
    the prices tell: all pieces at their prices, divided by the highest price of a configuration.
    """
    prices, least = lengths / size, counts @ lengths / size
    uses: dict[bytes, float] = defaultdict(float)
    for turn in range(1, rounds + 1):
        near, shapes, highest = _dearest(lengths, prices, size, within=0.01)
        least = max(least, counts @ prices / highest)
        use = counts[near] / shapes[np.arange(len(near)), near]
        use *= least / use.sum()
        row, place = np.nonzero(shapes[:, ::-1])
        place = len(lengths) - 1 - place
        held = np.stack([place, shapes[row, place]], axis=1).astype(">i2")
        for shape, n in zip(np.split(held, np.flatnonzero(np.diff(row)) + 1), use):
            uses[shape.tobytes()] += n * turn**3  # later prices are better
        step = 0.3 * 0.0033 ** (turn / rounds)
        prices = prices * np.exp(-step * np.clip(use @ shapes / counts - 1, -2, 2))
    mean = np.array([uses[shape] for shape in sorted(uses)])
    return [np.frombuffer(shape, ">i2").reshape(-1, 2).astype(int) for shape in sorted(uses)], mean * (least / mean.sum())


def configurations(histogram: dict[int, int], size: int, rounds: int = 60, passes: int = 4) -> Configurations:
    """Configurations and how often to use each, so that every piece of the histogram is placed once.

    Each of the ``passes`` solves the program for the pieces that are left and rounds the uses
    so that configurations with the same longest pieces keep their total. The rest is packed
    best-fit after the pass where that takes the fewest sequences.
    """
    lengths = np.array(sorted(x for x, n in histogram.items() if n), int)
    counts = np.array([histogram[x] for x in lengths.tolist()], int)
    plan, found, total = [], [], lambda plan: sum(n for _, n in plan)
    for _ in range(passes):
        lengths, counts = lengths[counts > 0], counts[counts > 0]
        if not len(lengths):
            break
        shapes, uses = fractional_plan(lengths, counts, size, rounds)
        times = np.diff(np.floor(np.cumsum(uses) + 0.5).astype(int), prepend=0)
        for k in np.argsort(-times, kind="stable")[: np.count_nonzero(times)]:
            place, each = shapes[k].T
            if n := min(times[k], (counts[place] // each).min()):
                counts[place] -= n * each
                plan.append((dict(zip(lengths[place].tolist(), each.tolist())), int(n)))
        found.append(plan + best_fit(dict(zip(lengths.tolist(), counts.tolist())), size))
    return min(found, key=total, default=[])


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids`` of each piece of each text.

    A text's ids end with ``end_id``; only texts of more than ``size`` ids are cut. ``ids``
    are little-endian unsigned 32-bit numbers. A null text is an empty one.
    """
    use_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_groups(batches):
            ids, ends = encoder(tokenizer).encode(batch["text"], end_id)
            lengths = np.diff(ends)
            pieces = -(-lengths // size)
            doc = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * size
            length = np.minimum(lengths[doc] - start, size)
            columns = [batch["id"].take(pa.array(doc)), pa.array(piece.astype("i4")), pa.array(start), pa.array(length), as_binary(ids, np.append(0, np.cumsum(length)))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    rows = identified(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    return rows.mapInArrow(cut, "id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, size: int = 2048, buckets: int = 64) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``size`` tokens as can be found.

    Needs the columns id, piece and length; others are passed through. The pieces of a
    length are numbered in ``buckets`` parts, so that a common length is no single task.
    """
    spark = pieces.sparkSession
    pieces.write.option("compression", "zstd").parquet(stored := fresh_folder(spark, "pieces"))
    rows = spark.read.schema(pieces.schema).parquet(stored).withColumn("bucket", F.pmod(F.xxhash64("id", "piece"), F.lit(buckets)))
    counts = rows.groupBy("length", "bucket").agg(F.count("*").alias("n")).toPandas().sort_values(["length", "bucket"])
    histogram = {int(k): int(n) for k, n in counts.groupby("length")["n"].sum().items()}

    places, sequences, used = [], 0, Counter()
    for shape, times in configurations(histogram, size):
        offset = 0
        for length, each in shape.items():
            places.append((length, used[length], each, sequences, offset))
            used[length] += each * times
            offset += length * each
        sequences += times
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    counts["first"] = counts.groupby("length")["n"].cumsum() - counts["n"]
    firsts = spark.createDataFrame([tuple(map(int, r)) for r in counts[["length", "bucket", "first"]].itertuples(index=False)], "length long, bucket long, first long")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths, numbers = length.to_numpy(), number.to_numpy()
        at = np.zeros(len(lengths), int)
        for x in np.unique(lengths):
            low, high = np.searchsorted(table[:, 0], [x, x + 1])
            mine = lengths == x
            at[mine] = low + np.searchsorted(table[low:high, 1], numbers[mine], side="right") - 1
        _, first, each, sequence, offset = table[at].T
        return pd.DataFrame({"sequence_id": sequence + (numbers - first) // each, "offset": offset + (numbers - first) % each * lengths})

    order = Window.partitionBy("length", "bucket").orderBy("id", "piece")
    numbered = rows.withColumn("number", F.row_number().over(order) - 1).join(F.broadcast(firsts), ["length", "bucket"])
    placed = numbered.withColumn("place", place("length", F.col("first") + F.col("number")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")
