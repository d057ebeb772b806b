"""Secrets in texts: known forms, and strings that look random to a pair of Markov models.

One model learns which character follows which in random strings, the other in ordinary
identifiers. A long string is a secret if the first explains it better by a margin.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.spans import find_spans, merged
from lakeshore.llm.text import identified

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "random")
#: Strings long enough to judge by their characters.
LONG_STRING = r"[A-Za-z0-9+/_=-]{20,}+"
CODES = 128


def known_secrets(text: Column) -> list[Column]:
    """Spans of assigned values of 12 characters or more, access keys and hexadecimal strings."""
    assigned = find_spans(text, ASSIGNED, "assign", 0)
    return [
        F.filter(assigned, lambda s: F.length(F.regexp_extract(s["match"], ASSIGNED, 1)) >= 12),
        find_spans(text, "AKIA[A-Z0-9]{14,}+", "access", 1, text.contains("AKIA")),
        find_spans(text, "[0-9a-f]{16,}+", "hex", 2),
    ]


def labelled_strings(docs: DataFrame, sample_docs: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Samples to learn from: ``value`` and ``random``, from about ``sample_docs`` documents.

    Values of known secrets are random. Words of at least eight letters, digits and joining
    marks are ordinary, and so are the names that paths, programs and dated files form of them.
    """
    rows = identified(docs, id_col, text_col).where("text is not null")
    every = max(1, rows.count() // sample_docs)
    rows = rows.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0)
    secret = F.transform(F.concat(*known_secrets(F.col("text"))), lambda s: F.regexp_extract(s["match"], r"[A-Za-z0-9+/_.=-]+$", 0))
    plain = F.regexp_extract_all(F.regexp_replace("text", f"{ASSIGNED}|AKIA[A-Z0-9]+|[0-9a-f]{{16,}}", " "), F.lit(r"(?<![^\s])[A-Za-z][A-Za-z0-9_-]{7,}+"), F.lit(0))
    ordinary = rows.select(plain.alias("words")).select(F.posexplode("words").alias("i", "value"), F.element_at("words", -1).alias("last"))
    sample = lambda df, values, random: df.select(F.explode(values).alias("value"), F.lit(random).alias("random"))
    return sample(rows, secret, True).union(sample(ordinary, F.array("value", _name(F.col("value"), F.col("last"), F.col("i"))), False))


def _name(a: Column, b: Column, i: Column) -> Column:
    """A name made of two words, in turn as paths, classes, functions, constants and dated files have it."""
    day = F.date_add(F.lit("2000-01-01").cast("date"), i * 37 % 10_000)
    forms = [
        F.concat_ws("/", F.lit(""), a, b),
        F.concat(F.initcap(a), F.initcap(b)),
        F.concat(F.lower(a), F.initcap(b)),
        F.concat_ws("_", F.upper(a), F.upper(b)),
        F.concat_ws("/", a, F.date_format(day, "yyyy/MM"), b),
        F.concat_ws("-", a, day.cast("string"), b),
    ]
    turn, form = F.pmod(i, F.lit(len(forms))), forms[-1]
    for k, other in enumerate(forms[:-1]):
        form = F.when(turn == k, other).otherwise(form)
    return form


def train(samples: DataFrame) -> list[int]:
    """Thousandths of the log-likelihood ratio of each pair of ASCII characters, random over ordinary."""
    at = F.explode(F.sequence(F.lit(1), F.length("value") - 1))
    pairs = samples.where(F.length("value") > 1).select("value", "random", at.alias("i")).select("random", _pair(F.col("value"), F.col("i")).alias("pair"))
    counts = {(r.random, r.pair): r.n for r in pairs.where(F.col("pair") < CODES * CODES).groupBy("random", "pair").agg(F.count("*").alias("n")).collect()}
    after = {(k, a): sum(counts.get((k, a * CODES + b), 0) for b in range(CODES)) for k in (True, False) for a in range(CODES)}
    # half a count for each of the 67 characters that such strings hold
    chance = lambda k, a, b: log((counts.get((k, a * CODES + b), 0) + 0.5) / (after[k, a] + 0.5 * 67))
    return [round(1000 * (chance(True, a, b) - chance(False, a, b))) for a in range(CODES) for b in range(CODES)]


def _pair(value: Column, i: Column) -> Column:
    return F.ascii(F.substring(value, i, F.lit(1))) * CODES + F.ascii(F.substring(value, i + 1, F.lit(1)))


def ratio(value: Column, model: list[int]) -> Column:
    """Log-likelihood ratio of a string of ASCII characters, in thousandths."""
    table = F.split(F.lit(",".join(map(str, model))), ",").cast("array<int>")
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0), lambda total, i: total + F.get(table, _pair(value, i)))


def find_secrets(docs: DataFrame, model: list[int] | None = None, margin: float = 1.25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``spans`` of each row: known secrets and strings that look random.

    ``margin`` is the log-likelihood ratio for each pair of characters that a string without a
    known form must reach, so that long paths don't add up to a secret.
    Without a ``model`` one is trained on the documents. A null text is an empty one.
    """
    model = train(labelled_strings(docs, id_col=id_col, text_col=text_col)) if model is None else model
    rows = identified(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    text = F.col("text")
    rows = rows.select("id", "text", F.concat(*known_secrets(text)).alias("known"), find_spans(text, LONG_STRING, "random", 3).alias("long"))
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    random = F.filter("long", lambda s: apart(s) & (ratio(s["match"], model) >= int(1000 * margin) * (F.length(s["match"]) - 1)))
    return rows.select("id", "text", merged(F.col("known"), random).alias("spans"))
