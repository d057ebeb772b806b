"""Token ids in files of bit-packed blocks.

A file row is a block of whole documents: their ids and lengths, how many token ids come
before the block in its part, and the token ids themselves at the fewest bits that hold
the vocabulary, lowest bit first. So a document lies at a known bit of a known block, and
a block is unpacked by a few array operations. The container is Parquet, whose writer
commits whole tasks and reaches any store that Spark does.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.text import identified, use_package
from lakeshore.llm.tokens import as_binary, encoder, id_bits, in_groups

BLOCK_IDS = 1 << 16
SCHEMA = "part int, block int, first long, n_ids long, bits int, docs array<long>, lengths array<long>, payload binary"
TYPES = {"int": pa.int32(), "long": pa.int64(), "array<long>": pa.list_(pa.int64()), "binary": pa.binary()}


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each id, one after another."""
    if bits % 8 == 0:
        return np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)[:, : bits // 8].tobytes()
    loose = np.unpackbits(np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(loose, bitorder="little").tobytes()


def unpack_bits(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids numbered ``start`` to ``stop`` of a packed block, reading only their bytes."""
    low = start * bits // 8
    out = np.zeros((stop - start, 4), np.uint8)
    raw = np.frombuffer(payload, np.uint8)[low : -(-stop * bits // 8)]
    if bits % 8 == 0:
        out[:, : bits // 8] = raw.reshape(-1, bits // 8)
        return out.view("<u4").ravel()
    skip = start * bits - 8 * low
    loose = np.unpackbits(raw, bitorder="little")[skip : skip + (stop - start) * bits].reshape(-1, bits)
    tight = np.packbits(loose, axis=1, bitorder="little")
    out[:, : tight.shape[1]] = tight
    return out.view("<u4").ravel()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, in rising order of document ids.

    ``tokenizer`` is a tokenizer file that all machines have. A null text is an empty one;
    rows without an id come first, and rows with the same id follow in the order of their texts.
    """
    use_package(docs.sparkSession)
    bits = max(id_bits(tokenizer), end_id.bit_length())
    layout = {name: TYPES[kind] for name, kind in map(str.split, SCHEMA.split(", "))}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, block = TaskContext.get().partitionId(), 0, 0
        for batch in in_groups(batches):
            ids, ends = encoder(tokenizer).encode(batch["text"], end_id)
            names, a = batch["id"].to_pylist(), 0
            rows = []
            while a < len(names):  # whole documents of BLOCK_IDS ids at most, or one longer one
                b = max(a + 1, int(np.searchsorted(ends, ends[a] + BLOCK_IDS, side="right")) - 1)
                held = int(ends[b] - ends[a])
                rows.append((part, block, first, held, bits, names[a:b], np.diff(ends[a : b + 1]).tolist(), pack_bits(ids[ends[a] : ends[b]], bits)))
                a, first, block = b, first + held, block + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), layout.values())], list(layout))

    ordered = identified(docs, id_col, text_col).withColumn("id", F.col("id").cast("long")).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(blocks, SCHEMA).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, ``start`` (token ids of all documents before it), ``n_tokens`` and ``ids`` of each document.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    use_package(spark)
    files = spark.read.parquet(folder)
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = accumulate((r.n for r in sizes[:-1]), initial=0)
    firsts = spark.createDataFrame([(r.part, n) for r, n in zip(sizes, before)], "part int, ahead long")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                lengths = np.array(r["lengths"])
                ends = np.append(0, np.cumsum(lengths))
                ids = unpack_bits(r["payload"], r["bits"], 0, int(ends[-1]))
                columns = [pa.array(r["docs"], pa.int64()), pa.array(r["ahead"] + r["first"] + ends[:-1]), pa.array(lengths), as_binary(ids, ends)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids"])

    return files.join(F.broadcast(firsts), "part").mapInArrow(documents, "id long, start long, n_tokens long, ids binary")
