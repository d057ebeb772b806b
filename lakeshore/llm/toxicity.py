"""Toxicity of texts by how well they compress with dictionaries of toxic and of ordinary text.

Two Zstandard dictionaries are made from labelled texts: an ordinary one, trained on
passages of ordinary texts, and a toxic one, which puts before it the words that toxic texts
use in many different surroundings and ordinary ones hardly at all. A passage that gets
shorter with the toxic dictionary than with the ordinary one repeats toxic language, in
any spelling that shares its letters. How much the passages of a text gain is turned into
a probability by a logistic curve fitted to the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import identified, use_package
from lakeshore.session import fresh_folder

WINDOW = 16
MEASURES = "mean double, highest double, telling double"


@dataclass(frozen=True)
class Model:
    """Dictionaries and the weights of a passage's gain, its highest and its share of telling passages."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def measures(self, texts: pd.Series) -> pd.DataFrame:
        """How much shorter the passages of each text get with the toxic dictionary."""
        pack = [_compressor(d) for d in (self.ordinary, self.toxic)]
        rows = []
        for text in texts:
            gains = np.array([len(pack[0](p)) - len(pack[1](p)) for p in passages(text)] or [0])
            rows.append((gains.mean(), gains.max(), (gains > 2).mean()))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")], dtype=float)

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """The probability that a text with these measures is toxic."""
        return 1 / (1 + np.exp(-np.clip(_inputs(measures) @ np.array(self.weights), -30, 30)))


def _inputs(measures: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(measures)), np.sign(measures) * np.sqrt(np.abs(measures))])


def passages(text: str | None) -> list[bytes]:
    """The text in lower case, in passages of ``WINDOW`` words."""
    words = (text or "").lower().encode().split()
    return [b" ".join(words[k : k + WINDOW]) for k in range(0, len(words), WINDOW)]


def _compressor(content: bytes):
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=5, dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False).compress


def toxic_words(texts: DataFrame, times: float = 10, most: int = 5000) -> list[str]:
    """Words that toxic texts use between several different pairs of neighbours, rarest first.

    It takes three pairs and one more for each 200 toxic texts. Relative to all words they are ``times`` as frequent there as in ordinary texts. Copies of
    a text repeat a word's neighbours, so they don't make its words telling.
    """
    split = texts.select("toxic", F.split(F.trim(F.regexp_replace(F.lower("text"), r"[\x20\x09-\x0D]+", " ")), " ").alias("w"))
    place = F.posexplode(F.transform("w", lambda w, i: F.struct(w.alias("word"), F.xxhash64(F.get("w", i - 1), F.get("w", i + 1)).alias("near"))))
    each = split.select("toxic", place.alias("i", "at")).select("toxic", "at.*")
    counts = each.groupBy("word").agg(F.count_distinct(F.when(F.col("toxic"), F.col("near"))).alias("a"), F.count(F.when(~F.col("toxic"), 1)).alias("b"))
    surroundings = 3 + texts.where("toxic").count() // 200
    totals = each.agg(F.count(F.when(F.col("toxic"), 1)), F.count(F.when(~F.col("toxic"), 1))).first()
    telling = counts.where((F.col("a") >= surroundings) & (F.col("a") * (totals[1] + 1) >= times * (F.col("b") + 0.5) * (totals[0] + 1)) & (F.col("word") != ""))
    return [r.word for r in telling.orderBy(F.desc("a"), "word").limit(most).collect()][::-1]


def _fit(inputs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, slightly drawn to zero."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - toxic) + 0.01 * weights
        step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(len(weights)), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, examples: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Learn from at most ``examples`` labelled texts, chosen by a hash of their ids.

    ``labels`` has a row with 1 (toxic) or 0 for some ids; if rows disagree, the text is toxic.
    Ids without a text, labels without a value and repeated texts don't count.
    """
    spark = docs.sparkSession
    use_package(spark)
    chosen = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg((F.max(label_col) > 0).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(examples)
    rows = identified(docs, id_col, text_col).where("text is not null").join(F.broadcast(chosen), "id").select("toxic", "text")
    rows.write.option("compression", "zstd").parquet(stored := fresh_folder(spark, "labelled-texts"))
    texts = spark.read.schema("toxic boolean, text string").parquet(stored).groupBy("text").agg(F.max("toxic").alias("toxic"))

    some = F.udf(lambda text: passages(text)[:20], "array<binary>")
    ordinary = texts.where("not toxic").orderBy(F.xxhash64("text"), "text").limit(2000).select(F.explode(some("text")).alias("p"))
    samples = [bytes(r.p) for r in ordinary.collect()]
    try:
        plain = zstandard.train_dictionary(1 << 14, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from
        plain = b" ".join(samples)[: 1 << 14] or b" "
    model = Model(plain, f" {' '.join(toxic_words(texts))} ".encode() + plain, ())
    measured = texts.select(F.col("toxic").cast("double").alias("toxic"), F.pandas_udf(model.measures, MEASURES)("text").alias("m")).select("toxic", "m.*").toPandas().to_numpy()
    return Model(model.ordinary, model.toxic, tuple(_fit(_inputs(measured[:, 1:]), measured[:, 0]).tolist()))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, the probability that the text is toxic) of each row.

    Whole texts are measured, whatever their length. A null text is an empty one, which has
    the score of a text without toxic language; equal texts have equal scores.
    """
    use_package(docs.sparkSession)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(model.measures(texts).to_numpy()))

    return identified(docs, id_col, text_col).select("id", F.pandas_udf(judge, "double")("text").alias("score"))
