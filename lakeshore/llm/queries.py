"""The operators applied to a folder of tables, with digests of their results.

Each function takes a session and the folder that holds ``documents`` (doc_id, text
and more) and ``benchmark`` (item_id, text) as Parquet, works on all rows with whole
texts, and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import decontamination, language_model, line_dedup, near_duplicates, packing, personal_data, quality, secrets, sharding, token_files, toxicity, whitening
from lakeshore.llm.spans import listed
from lakeshore.llm.tokens import tokenizer_path
from lakeshore.session import fresh_folder

TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items a document repeats in windows of ten words, and how many of its words."""
    found = decontamination.find_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each text and whether it passes the quality rules."""
    judged = quality.judge(_documents(spark, folder))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (F.col("kept") & ~failed).alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint over three-word shingles and the group within two bits of each document."""
    found = near_duplicates.near_duplicates(_documents(spark, folder), shingle=3, radius=2)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text once lines of three or more documents stay in only one."""
    left = line_dedup.drop_shared_lines(_documents(spark, folder))
    return left.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, with the checksum of each text."""
    placed = sharding.balanced_shards(_documents(spark, folder), shards=16)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        F.col("checksum").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all texts to files and describe each document as read back from them."""
    files = fresh_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), files, tokenizer_path(TOKENIZER), end_id=1)
    return token_files.read_token_files(spark, files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_documents(spark, folder), tokenizer_path(TOKENIZER), end_id=0, size=2048)
    pieces = pieces.select("id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, size=2048).withColumnRenamed("id", "doc_id")


def _span_digest(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Counts of the base kinds, a digest of their places, and the places of all spans."""
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each text holds addresses, card and telephone numbers, and terms that reveal them."""
    return _span_digest(personal_data.find_personal_data(_documents(spark, folder)), personal_data.KINDS[:-1])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each text holds assigned secrets, access keys, hexadecimal strings and random ones."""
    return _span_digest(secrets.find_secrets(_documents(spark, folder)), secrets.KINDS[:-1])


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each text by a bigram model of four fifths of the documents."""
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 1
    scored = language_model.score(_documents(spark, folder), ~held_out)
    return scored.select(
        F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` along their four strongest components, each with variance one."""
    found = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), wanted=4)
    return found.withColumnRenamed("id", "vec_id")


def run_digest(found: DataFrame) -> DataFrame:
    """The longest run of words of each text, and digests of all its runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed_runs = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    best = found.withColumn("best", longest)
    return best.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.col2")).alias("start"),
        "best.length",
        (-F.col("best.col3")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.col3")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed_runs, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is toxic, learned from the ``labels`` of two thirds of the ids."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = lambda name: F.crc32(F.col(name).cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, labels.where(~held_out("doc_id")))
    return toxicity.score(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
