"""Personal data in texts: known forms, and terms that give a protected value away.

A term in the same text as a protected value tells about it what their pointwise mutual information
says. If that comes close to all the information in the value itself, reading the term is
as good as reading the value, so the term is marked wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.spans import SPAN, find_spans, merged
from lakeshore.llm.text import identified, words
from lakeshore.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
#: A local part begins where no such character stands before it, or where the last match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SENT_TERMS = 200_000
#: What stands before the first blank.
UNBROKEN = r"^[^\x20\x09-\x0D]*"
#: Outer marks that are no part of a term.
MARKS = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled and reduced, and the others add up to a multiple of ten."""

    def value(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def known_personal_data(text: Column) -> Column:
    """Spans of addresses, numbers of payment cards and telephones."""
    card = lambda s: F.length(_digits(s["match"])).between(14, 19) & _luhn(_digits(s["match"]))
    return merged(
        find_spans(text, EMAIL, "email", 0, text.contains("@")),
        F.filter(find_spans(text, IP, "ip", 1), lambda s: s["match"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        F.filter(find_spans(text, CARD, "card", 2), card),
        F.filter(find_spans(text, PHONE, "phone", 3, text.contains("+")), lambda s: F.length(_digits(s["match"])).between(10, 15)),
    )


def _terms(text: Column) -> Column:
    """Different words without outer marks, in lower case."""
    return F.array_remove(F.array_distinct(F.transform(F.array_distinct(words(text)), lambda w: F.lower(F.regexp_replace(w, MARKS, "")))), "")


def _sent(terms: DataFrame) -> DataFrame:
    """``terms``, sent to all tasks if they are few enough; else Spark joins them by a shuffle."""
    return F.broadcast(terms) if terms.count() <= SENT_TERMS else terms


def _different(found: DataFrame) -> tuple[DataFrame, int]:
    """``found`` with the ``share`` of each row in its text, and the number of different texts.

    The shares of a text's copies add up to one, so their sum over any rows counts texts.
    """
    digest = F.xxhash64("text")
    copies = materialize(found.groupBy(digest.alias("digest")).agg(F.count("*").alias("n")).groupBy("n", F.when(F.col("n") > 1, F.col("digest")).alias("digest")).agg(F.count("*").alias("texts")))
    total = copies.agg(F.sum("texts")).first()[0] or 0
    repeated = _sent(copies.where("n > 1").select("digest", "n"))
    return found.withColumn("digest", digest).join(repeated, "digest", "left").withColumn("share", 1 / F.coalesce("n", F.lit(1))).drop("digest", "n"), total


def revealing_terms(found: DataFrame, threshold: float = 0.8, least: int = 3) -> DataFrame:
    """Terms that reveal a protected value to a share of ``threshold`` or more of its information.

    ``found`` has the columns text and known. A term must stand anywhere in ``least``
    different texts that hold the value. Values, terms and both together are counted in
    different texts, so that copies of a text prove nothing.
    """
    texts, total = _different(found)
    number = F.round(F.sum("share")).cast("long")
    held = texts.where(F.size("known") > 0).select("share", "text", F.array_distinct("known.match").alias("values"))
    values = held.select("share", F.explode("values").alias("value")).groupBy("value").agg(number.alias("n_value"))
    values = materialize(values.where(F.col("n_value") >= least))
    if values.isEmpty():
        return values.select(F.col("value").alias("term"))
    pairs = held.select("share", _terms(F.col("text")).alias("terms"), F.explode("values").alias("value")).join(_sent(values), "value")
    pairs = pairs.select("share", "value", "n_value", F.explode("terms").alias("term"))
    together = pairs.groupBy("value", "n_value", "term").agg(number.alias("n_both")).where(F.col("n_both") >= least)
    reveals = lambda n: F.log(F.col("n_both") * float(total) / (F.col("n_value") * F.col(n))) >= threshold * F.log(total / F.col("n_value"))
    # a term stands in at least as many texts as it shares with any one value, which rules out most terms before they are counted
    likely = materialize(together.withColumn("n_least", F.max("n_both").over(Window.partitionBy("term"))).where(reveals("n_least")))
    wanted, terms = likely.select("term").distinct(), texts.select("share", F.explode(_terms(F.col("text"))).alias("term"))
    if wanted.count() <= SENT_TERMS:
        terms = terms.join(F.broadcast(wanted), "term", "left_semi")
    counts = terms.groupBy("term").agg(number.alias("n_term")).where(F.col("n_term") >= least)
    return likely.join(counts, "term").where(reveals("n_term")).select("term").distinct()


def _string_around(text: Column, span: Column) -> Column:
    """The string between blanks that holds ``span``, with its ``start``."""
    before = F.length(F.regexp_extract(F.reverse(F.substring(text, F.lit(1), span["start"])), UNBROKEN, 0))
    after = F.length(F.regexp_extract(F.substring(text, span["end"] + 1, F.length(text)), UNBROKEN, 0))
    start = span["start"] - before
    return F.struct(start.alias("start"), F.substring(text, start + 1, span["end"] + after - start).alias("text"))


def _same_text() -> Column:
    return F.col("id").eqNullSafe(F.col("i")) & (F.col("digest") == F.col("d"))


def _marked(keyed: DataFrame, terms: DataFrame) -> DataFrame:
    """Where ``terms`` stand in the texts that have them as words, by id ``i`` and digest ``d`` of the text.

    A term has no blanks, so each match lies in one string between blanks. Only the strings
    with a match are sent on, not the texts, unless the terms are too many to be sent to all tasks.
    """
    quoted = F.concat(F.lit(r"\Q"), "term", F.lit(r"\E"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.sort_array(F.collect_set(quoted), False), "|"), F.lit(r")(?![\p{L}\p{N}])")).alias("pattern")
    key, found = [F.col("id").alias("i"), F.col("digest").alias("d")], F.explode(_terms(F.col("text"))).alias("term")
    if terms.count() > SENT_TERMS:
        patterns = keyed.select("id", "digest", found).join(terms, "term").groupBy(*key).agg(pattern)
        marked = keyed.join(patterns, _same_text()).dropDuplicates(["i", "d"])
        return marked.select("i", "d", find_spans(F.col("text"), F.col("pattern"), "term", 4, F.lit(True)).alias("terms"))
    held = keyed.select("id", "digest", "text", found).join(F.broadcast(terms), "term")
    # looking behind only where the term stands is several times faster
    alone = F.concat(F.lit("(?iu)"), quoted, F.lit(r"(?![\p{L}\p{N}])(?<![\p{L}\p{N}]"), quoted, F.lit(")"))
    around = F.transform(find_spans(F.col("text"), alone, "term", 4, F.lit(True)), lambda s: _string_around(F.col("text"), s))
    strings = held.select("id", "digest", "term", F.explode_outer(around).alias("string"))
    strings = strings.groupBy("id", "digest").agg(pattern, F.collect_set("string").alias("strings")).withColumn("string", F.explode("strings"))
    matches = F.explode(find_spans(F.col("string.text"), F.col("pattern"), "term", 4, F.lit(True)))
    spans = strings.select("id", "digest", F.col("string.start").alias("at"), matches.alias("s"))
    moved = F.struct((F.col("at") + F.col("s.start")).alias("start"), "s.rank", "s.kind", (F.col("at") + F.col("s.end")).alias("end"), "s.match")
    return spans.groupBy(*key).agg(F.collect_list(moved).alias("terms"))


def find_personal_data(docs: DataFrame, threshold: float = 0.8, least: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``spans`` of each row: known forms, and terms that reveal such a value.

    ``spans.redacted`` replaces them by their kinds. A null text is an empty one. Rows that
    repeat both id and text get the same spans.
    """
    rows = identified(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    found = rows.withColumn("known", known_personal_data(F.col("text")))
    terms = materialize(revealing_terms(found, threshold, least))
    if terms.isEmpty():
        return found.select("id", "text", F.col("known").alias("spans"))
    keyed = found.withColumn("digest", F.xxhash64("text"))
    marked = _marked(keyed.select("id", "digest", "text"), terms)
    joined = keyed.join(marked, _same_text(), "left")
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    none = F.array().cast(SPAN)
    return joined.select("id", "text", merged(F.col("known"), F.coalesce(F.filter("terms", apart), none)).alias("spans"))
