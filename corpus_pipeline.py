"""From raw documents to packed training sequences, in five stages.

Each stage works on the documents that the one before it kept. ``run`` writes the result
of each stage and reads it again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import decontamination, line_dedup, near_duplicates, packing, quality
from lakeshore.llm.tokens import tokenizer_path
from lakeshore.session import fresh_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    judged = quality.judge(docs.select(F.struct("*").alias("row"), "text"), id_col="row")
    # a filter would be pushed below the measures and compute them again for each use
    return judged.select(F.explode(F.when(F.col("kept"), F.array("id"))).alias("row")).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that three or more documents share from all but one of them."""
    left = line_dedup.drop_shared_lines(docs)
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("text")), "n_chars": F.length("text").cast("long")}
    return left.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates, and any without an id."""
    groups = near_duplicates.near_duplicates(docs, shingle=3, radius=2)
    return docs.join(groups.where("id <> component").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    pieces = packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=0, size=2048)
    return packing.pack(pieces, size=2048).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(path := fresh_folder(spark, name.replace(" ", "-")))
        docs = spark.read.parquet(path)
    return docs
