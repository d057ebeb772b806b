"""Dropping lines that many documents share, batch by batch.

The lines kept so far are remembered in sorted runs of (key, keeper). A batch is
anti-joined with the runs and what is new in it becomes a run of its own; once a level
holds several runs, they are merged into one of the next level. Batches come in falling
order of ids, so the first document to bring a line is the one that keeps it. Runs stay in
their folder, so that documents which arrive later can be compared with them.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.text import use_package
from lakeshore.session import fresh_folder, materialize

RUN = "key long, keeper long"
COMMON_SHARE = 1e-3
BLANKS = b" \t\n\r\x0b\x0c"


def line_key(line: bytes, least_chars: int) -> int | None:
    """Hash of the line without outer blanks and with A-Z in lower case; none if it is short."""
    line = line.strip(BLANKS).lower()
    if len(line) < least_chars or len(line) < 4 * least_chars and len(line.decode()) < least_chars:
        return None
    return xxhash.xxh64_intdigest(line) - (1 << 63)


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode().split(b"\n")


class LineRuns:
    """Levels of sorted runs in a folder; ``fan`` runs of one level make one of the next.

    A run is named after the batches it covers, so a merged run takes the place of its parts
    as soon as it is complete, and opening the folder again finds all that was added.
    """

    def __init__(self, spark: SparkSession, folder: str, fan: int = 2):
        self.spark, self.folder, self.fan = spark, folder, fan

    def _covered(self) -> list[tuple[int, int]]:
        """First and last batch of each complete run that no other one covers, in order."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/run-*/_SUCCESS")
        done = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        spans = [tuple(map(int, s.getPath().getParent().getName().split("-")[1:3])) for s in done]
        return sorted(s for s in spans if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in spans))

    def _read(self, span: tuple[int, int]) -> DataFrame:
        names = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/run-{span[0]}-{span[1]}-*/_SUCCESS")
        found = names.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(names)
        return self.spark.read.schema(RUN).parquet(found[0].getPath().getParent().toString())

    def runs(self) -> list[DataFrame]:
        return [self._read(span) for span in self._covered()]

    def unseen(self, batch: DataFrame) -> DataFrame:
        """The rows of ``batch`` whose key no run holds."""
        return reduce(lambda rest, run: rest.join(run, "key", "left_anti"), self.runs(), batch)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        # a name of its own, so that what a stopped writer left is never in the way
        path = f"{self.folder}/run-{first}-{last}-{uuid.uuid4().hex[:8]}"
        rows.select("key", F.col("keeper").cast("long").alias("keeper")).repartition("key").sortWithinPartitions("key").write.parquet(path)

    def add(self, rows: DataFrame) -> None:
        """Write ``rows`` (key, keeper) as a run, then merge levels that are full."""
        number = max((last + 1 for _, last in self._covered()), default=0)
        self._write(rows, number, number)
        while True:
            spans = self._covered()
            width = spans[-1][1] - spans[-1][0] + 1
            full = [s for s in spans if s[1] - s[0] + 1 == width]
            if len(full) < self.fan:
                return
            self._write(reduce(DataFrame.union, map(self._read, full)), full[0][0], full[-1][1])


def with_keys(rows: DataFrame, table: DataFrame, common: DataFrame) -> DataFrame:
    """Inner join on ``key`` in which the few ``common`` keys don't meet in one task each.

    Rows with these keys stay where they are and are looked up in a broadcast table.
    """
    few = F.broadcast(table.join(F.broadcast(common), "key", "left_semi"))
    return rows.join(few, "key").unionByName(rows.join(F.broadcast(common), "key", "left_anti").join(table, "key"))


def drop_shared_lines(
    docs: DataFrame,
    least_docs: int = 3,
    least_chars: int = 20,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    stored: str | None = None,
) -> DataFrame:
    """Each row with its lines that ``least_docs`` rows share dropped, except in the row with the largest id.

    Returns ``row`` (all input columns), ``text`` (the remaining lines), ``n_lines`` and
    ``n_dropped``. Lines are equal if they differ only in outer blanks and the case of A-Z;
    those of fewer than ``least_chars`` characters always stay. A null text is one empty
    line. A row without an id counts but loses no lines; rows with the same id count
    separately and keep or lose a line together. A text of any length is split as a whole,
    and an empty table gives no rows.

    ``stored`` is a folder that keeps the shared lines for later calls: documents that
    arrive later lose every line that an earlier call left in one document, and the lines they
    newly share are added. Ids must then be whole numbers that don't come twice.
    """
    use_package(docs.sparkSession)

    @F.pandas_udf("array<long>")
    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series([list({k for line in _lines(t) if (k := line_key(line, least_chars)) is not None}) for t in texts])

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, drops):
            lines = kept = _lines(text)
            if drop is not None:
                gone = set(drop.tolist())
                kept = [line for line in lines if line_key(line, least_chars) not in gone]
            out.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    held = rows.select("id", F.explode(keys("text")).alias("key"))
    counts = materialize(held.groupBy("key").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    # at most one key for each thousandth of all lines
    common = counts.where((F.col("n") > COMMON_SHARE * total) & (F.col("n") > 1)).select("key")
    runs = LineRuns(docs.sparkSession, stored or fresh_folder(docs.sparkSession, "line-runs"))
    shared = counts.where(F.col("n") >= least_docs).select("key")
    if known := runs.runs():
        shared = shared.union(reduce(DataFrame.union, known).select("key")).distinct()
    held = materialize(with_keys(held, shared, common).where("id is not null"))

    cuts = sorted({float("-inf"), *held.approxQuantile("id", [k / batches for k in range(1, batches)], 0.01)}, reverse=True)
    above = float("inf")
    for cut in cuts:
        batch = held.where((F.col("id") > cut) & (F.col("id") <= above)).groupBy("key").agg(F.max("id").alias("keeper"))
        runs.add(runs.unseen(batch))
        above = cut
    keepers = reduce(DataFrame.union, runs.runs())
    drops = with_keys(held, keepers, common).where("id <> keeper").groupBy("id").agg(F.collect_set("key").alias("drops"))
    cleaned = rows.join(drops, "id", "left").select("row", without("text", "drops").alias("new"))
    return cleaned.select("row", "new.text", "new.n_lines", "new.n_dropped")
