"""Rule-based quality filter: a table of thresholds compiled into one projection.

All measures are built-in column expressions of a document's own text, so the
filter is a single scan without a shuffle or user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text import identified, words

#: The commonest function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from he in is it of on or that the this to was with "
    "au avec ce dans des du elle en est et la le les ou par pas pour que qui sur un une "
    "als auch auf das dem den der die ein eine er ist mit nicht sie und von wie zu "
    "al como con de del el es esta las los mas no o para pero por se su una y"
).split()


class Rule(NamedTuple):
    """A measure that must lie between two bounds, either of which may be None."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 20, None),
    Rule("repeat_ratio", None, 0.3),
    Rule("mean_word_length", 2, 16),
    Rule("symbol_ratio", None, 0.2),
    Rule("stop_word_ratio", 0.02, None),
    Rule("duplicate_line_ratio", None, 0.4),
)


def _window_hashes(word_array: str, size: int) -> list[tuple[str, Column]]:
    """Steps that turn word hashes into hashes of ``size``-word windows, doubling the width each time.

    ``size`` is a power of two. Entry i of the result stands for the words i to i + size - 1;
    the last ``size - 1`` entries cover less and are cut off.
    """
    if size < 2 or size & (size - 1):
        raise ValueError("a repeat window needs a power of two words")
    steps = [("hashes", F.transform(word_array, lambda w: F.xxhash64(w)))]
    width = 1
    while width < size:
        ahead = F.slice("hashes", width + 1, F.greatest(F.size("hashes"), F.lit(1)))
        steps.append(("hashes", F.zip_with("hashes", ahead, lambda a, b: F.xxhash64(a, b))))
        width *= 2
    steps.append(("hashes", F.slice("hashes", 1, F.greatest(F.size("hashes") - (size - 1), F.lit(0)))))
    return steps


def _words_in_repeats(hashes: Column, size: int) -> Column:
    """Number of words inside windows whose hash occurs at least twice."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(ordered: Column) -> Column:
        same = lambda x, k: x["h"].eqNullSafe(F.get(ordered, k)["h"])
        twice = F.filter(ordered, lambda x, k: same(x, k + 1) | same(x, k - 1))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    # a one-element transform names the sorted array, so that it is built once
    begun = F.flatten(F.transform(F.array(placed), starts))
    covered = F.transform(
        F.array(begun),
        lambda s: F.aggregate(
            F.zip_with(s, F.slice(s, 2, F.greatest(F.size(s), F.lit(1))), lambda a, b: F.coalesce(F.least(b - a, F.lit(size)), F.lit(size))),
            F.lit(0),
            lambda total, n: total + n,
        ),
    )
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.get(covered, F.lit(0))).otherwise(0)


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repeat_window: int = 8) -> DataFrame:
    """The id of each row with the measures of its text.

    Counts are ``n_words``, ``word_chars`` (characters within words), ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an earlier one)
    and ``n_repeat_words`` (words in windows of ``repeat_window`` words that the text
    holds twice or more). A null or empty text measures zero; ratios of it are null.
    """
    df = identified(docs, id_col, text_col).select(
        "id",
        F.coalesce("text", F.lit("")).alias("text"),
        words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    df = df.select(
        "id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
    )
    counts = [c for c in df.columns if c != "words"]
    for name, step in _window_hashes("words", repeat_window):
        df = df.select(*counts, step.alias(name))
    df = df.select(*counts, _words_in_repeats(F.col("hashes"), repeat_window).cast("long").alias("n_repeat_words"))
    per_word = lambda c: F.try_divide(F.col(c), F.col("n_words"))
    return df.select(
        "*",
        per_word("n_repeat_words").alias("repeat_ratio"),
        per_word("word_chars").alias("mean_word_length"),
        per_word("n_symbols").alias("symbol_ratio"),
        per_word("n_stop_words").alias("stop_word_ratio"),
        F.try_divide("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
    )


def verdict(rules: Sequence[Rule] = RULES) -> Column:
    """True where every rule holds. A measure that is null, as of an empty text, breaks its rule."""
    held = F.lit(True)
    for rule in rules:
        value = F.col(rule.measure)
        if rule.least is not None:
            held &= F.coalesce(value >= rule.least, F.lit(False))
        if rule.most is not None:
            held &= F.coalesce(value <= rule.most, F.lit(False))
    return held


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures of each row and ``kept``, the verdict of the rules."""
    return measures(docs, id_col, text_col).withColumn("kept", verdict(rules))
