"""Operators for training corpora against plain Python versions, on small texts made up for the tests."""

import re
import time
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshore.llm import (
    components,
    decontamination,
    language_model,
    line_dedup,
    near_duplicates,
    packing,
    periodic_runs,
    personal_data,
    quality,
    secrets,
    sharding,
    token_files,
    toxicity,
    whitening,
)
from lakeshore.llm.spans import listed, redacted
from lakeshore.llm.tokens import tokenizer_path
from lakeshore.session import fresh_folder

WORDS = "The quick brown fox jumps over a lazy dog and the cat sits on that mat while rain falls softly in Évora today".split()
PASSAGE = " ".join(f"w{k}" for k in range(14))
LINE = "This line stands in several of the documents."
TEXTS = [
    " ".join(WORDS * 3),
    " ".join(WORDS) + " " + PASSAGE + " tail",
    " ".join(WORDS) + " " + PASSAGE + " tail",
    None,
    "",
    " \t\n ",
    f"{LINE}\nfirst\n{LINE.upper()}",
    f"  {LINE}\nsecond",
    f"third\n{LINE}\t\nthird\nthird",
    "x" * 3000 + " " + " ".join(f"word{k % 700}" for k in range(5000)),
    "W3 w4",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns that operators might use themselves, a repeated row and a row without an id."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(1, TEXTS[1], "x", 1), (None, LINE, "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, n int")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def by_id(df):
    return {r.id: r for r in df.collect()}


def test_benchmark_items_are_found_in_windows_of_their_words(spark, docs, none):
    items = spark.createDataFrame([(1, PASSAGE.upper() + "!"), (2, "w3, w4"), (3, None), (4, "..."), (None, "softly")], "item_id long, text string")
    found = by_id(decontamination.find_items(docs, items))
    assert len(found) == len(TEXTS) + 1
    assert (found[1].n_words, found[1].n_hit, found[1]["items"]) == (len(WORDS) + 15, 15, ["1", "2"])
    assert (found[10].n_hit, found[10]["items"]) == (2, ["2"])
    assert (found[0].n_hit, found[0]["items"]) == (3, [])
    assert (found[3].n_words, found[3].n_hit) == (0, 0)
    assert decontamination.find_items(none, items).count() == 0
    assert {r.n_hit for r in decontamination.find_items(docs, items.where("false")).collect()} == {0}
    blocks = by_id(decontamination.find_items(docs, items, windows_at_once=2))
    assert {k: tuple(v) for k, v in blocks.items()} == {k: tuple(v) for k, v in found.items()}


def test_shards_hold_every_row_once_and_are_alike(spark, docs, none):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy of a text").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    rows = sharding.balanced_shards(many, shards=4).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert len(rows) == 3000 and max(sizes.values()) < 1.01 * min(sizes.values())
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len(sharding.balanced_shards(docs, shards=2).collect()) == len(TEXTS) + 2
    assert sharding.balanced_shards(none).count() == 0


def test_groups_are_connected_fingerprints(spark, docs, none):
    rng = np.random.default_rng(5)
    values = rng.integers(-(2**63), 2**63 - 1, 30).tolist()
    values += [v ^ 1 << int(b) for v in values[:20] for b in rng.integers(0, 62, 4)]
    values = sorted(set(values))
    lead = {v: v for v in values}

    def top(v):
        return v if lead[v] == v else top(lead[v])

    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                lead[max(top(a), top(b))] = min(top(a), top(b))
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    for tree_size in (4000, 3):  # shards over the limit are dealt again and lose no link
        roots = {r.node: r.root for r in components.components(near_duplicates.linked(prints, 2, tree_size)).collect()}
        assert all(roots.get(v, v) == top(v) for v in values)
    groups = by_id(near_duplicates.near_duplicates(docs, shingle=3, radius=2))
    assert groups[2].component == 1 and groups[4].component == groups[5].component == 3 and groups[0].component == 0
    assert near_duplicates.near_duplicates(none, 3, 2).count() == 0


def test_a_repeated_fingerprint_leaves_its_tree_whole():
    values = [0, 0b1111, 0b11110000, 0b1111, 0b111110000]
    assert list(near_duplicates.tree_links(values, 1)) == [(0b11110000, 0b111110000)]


def test_shared_lines_stay_in_the_last_document_only(docs, none):
    left = {r.row.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert [left[i].text for i in (6, 7, 8)] == ["first", "second", TEXTS[8]]
    assert (left[6].n_lines, left[6].n_dropped) == (3, 2) and left[3].text == "" and left[None].text == LINE
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_later_documents_are_compared_with_stored_lines(spark):
    text = lambda k: "\n".join(f"a line that {d} documents share, number {k % d}" for d in (2, 3, 5, 7)) + f"\nown {k}"
    batch = lambda a, b: spark.createDataFrame([(k, text(k)) for k in range(a, b)], "doc_id long, text string")
    stored, seen = fresh_folder(spark, "stored-lines"), set()
    for a, b in ((0, 60), (60, 61), (61, 100), (100, 100), (100, 130)):
        left = {r.row.doc_id: r.text.split("\n") for r in line_dedup.drop_shared_lines(batch(a, b), stored=stored).collect()}
        times = Counter(line for k in range(a, b) for line in text(k).split("\n"))
        keepers = {line: k for k in range(a, b) for line in text(k).split("\n")}
        drop = lambda line, k: line in seen or times[line] >= 3 and keepers[line] != k
        assert left == {k: [line for line in text(k).split("\n") if not drop(line, k)] for k in range(a, b)}
        seen |= {line for line, n in times.items() if n >= 3}
    runs = line_dedup.LineRuns(spark, stored)
    assert reduce(DataFrame.union, runs.runs()).count() == len(seen) and len(runs.runs()) < 8


def test_lines_with_a_common_key_give_the_same_result(spark, docs, monkeypatch):
    results = []
    for share in (1e-3, 2):
        monkeypatch.setattr(line_dedup, "COMMON_SHARE", share)
        results.append(sorted(map(str, line_dedup.drop_shared_lines(docs).collect())))
    assert results[0] == results[1]


def test_measures_count_repeats_and_the_rules_decide(docs, none):
    judged = by_id(quality.judge(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 200 else None
        assert (judged[i].n_words, judged[i].word_chars) == (len(words), sum(map(len, words)))
        assert twice is None or judged[i].n_repeat_words == len(twice)
    assert judged[8].n_dup_lines == 2 and judged[1].kept and not judged[0].kept and not judged[3].kept
    assert quality.judge(none).count() == 0


def test_token_files_give_back_all_ids(spark, docs, none):
    path = tokenizer_path("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    odd = docs.union(spark.createDataFrame([(50, "Don't STOP,now… ÀÉî ǅ İ ß \x1cq <|endoftext|> a.,b 12.5 é x", "", 0)], docs.schema))
    token_files.write_token_files(odd, folder := fresh_folder(spark, "tokens"), path, 1)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    texts = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in odd.collect()), key=lambda r: r[0])
    assert [r.id for r in rows][1:] == [i for i, _ in texts][1:]
    start = 0
    for r, (_, text) in zip(rows[1:], texts[1:]):
        start = r.start if start == 0 else start
        ids = plain.encode(text, add_special_tokens=False).ids + [1]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    token_files.write_token_files(none, folder := fresh_folder(spark, "tokens"), path, 1)
    assert token_files.read_token_files(spark, folder).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_bits_are_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000).astype("<u4")
    packed = token_files.pack_bits(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    for a, b in ((0, 1000), (13, 14), (501, 777)):
        assert (token_files.unpack_bits(packed, bits, a, b) == ids[a:b]).all()


def test_configurations_use_each_piece_once_and_few_sequences():
    rng = np.random.default_rng(1)
    histogram = {int(k): int(v) for k, v in zip(rng.choice(np.arange(1, 257), 90, replace=False), rng.integers(1, 400, 90))}
    plan, placed = packing.configurations(histogram, 256), Counter()
    for shape, times in plan:
        assert sum(k * v for k, v in shape.items()) <= 256
        placed.update({k: v * times for k, v in shape.items()})
    assert placed == Counter(histogram)
    assert sum(n for _, n in plan) <= sum(n for _, n in packing.best_fit(histogram, 256)) + 1


def test_configurations_may_leave_room_where_no_lengths_fill_a_sequence():
    histogram = {1034: 600, 532: 600, 522: 600, 491: 1200}
    assert sum(n for _, n in packing.best_fit(histogram, 2048)) == 1100
    assert sum(n for _, n in packing.configurations(histogram, 2048)) == 900


def test_planning_takes_seconds_for_any_lengths():
    rng = np.random.default_rng(4)
    for lengths in (np.exp(rng.normal(6, 1, 10_000)).clip(1, 2048).astype(int), rng.integers(500, 800, 3000), rng.integers(400, 1100, 772)):
        histogram, start = Counter(lengths.tolist()), time.monotonic()
        used = sum(n for _, n in packing.configurations(histogram, 2048))
        assert time.monotonic() - start < 60
        assert used <= sum(n for _, n in packing.best_fit(histogram, 2048)) + 1
    assert packing.configurations({}, 2048) == []


def test_pieces_fill_sequences_without_gaps(docs, none):
    pieces = packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), 0, size=64)
    rows = sorted(packing.pack(pieces, size=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    used = Counter()
    for r in rows:
        assert r.offset == used[r.sequence_id] and len(r.ids) == 4 * r.length
        used[r.sequence_id] += r.length
    assert len(rows) == pieces.count() and max(used.values()) <= 64
    assert packing.pack(packing.token_pieces(none, tokenizer_path("word_bpe_49k.json"), 0)).count() == 0


def test_personal_data_and_what_reveals_it(spark, none):
    # addresses and numbers are made up
    texts = ["é a@b.co_c@d.org, +1 (555) 010-9999 or 10.0.0.255 not 1.2.3.256", "card 4111 1111 1111 1111 0000 and 4539 1488 0343 6467.", None]
    texts += [f"case {k} agent Zorro writes from zz@x.org number {k * 7}" for k in range(4)] + [f"plain {k}" for k in range(30)] + ["Zorro was seen"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(rows).withColumn("places", listed(F.col("spans"))).withColumn("clean", redacted(F.col("text"), F.col("spans"))))
    assert found[0].clean == "é <email><email>, <phone> or <ip> not 1.2.3.256"
    assert found[1].clean.endswith("and <card>.") and found[2].places == ""
    assert found[len(texts) - 1].clean == "<term> was seen" and found[10].places == ""
    assert personal_data.find_personal_data(none).count() == 0


def test_what_reveals_a_value_is_counted_in_different_texts(spark):
    # names and addresses are made up
    passage = " ".join(["same"] * 20) + " Quill q@x.org " + " ".join(["same"] * 20)
    texts = [f"first{k} {passage} last{k}" for k in range(5)] + [f"plain {k}" for k in range(400)]
    texts += [f"Zorro zz@x.org {k}" for k in range(4)] + ["Zorro zz@x.org 0"] * 300 + ["Mirela m@x.org"] * 50
    texts += [f"Report by Oduya\n{f'filler{k} ' * 40}\nsend to o@x.org" for k in range(4)]
    rows = spark.createDataFrame([*enumerate([*texts, "Quill, Zorro and Mirela", "Oduya"])], "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(rows))
    assert [s.match for s in found[len(texts)].spans] == ["Quill", "Zorro"]
    # in the first line, far from the address
    assert [s.match for s in found[len(texts) + 1].spans] == ["Oduya"]


def _odd_terms(spark):
    """Made-up names and addresses; terms within words, beside marks, overlapping, in other cases, and repeated rows."""
    texts = [f"Zorro zo-ro ro-zo ÉVA zz@x.org {k}" for k in range(5)] + [f"plain {k}" for k in range(60)]
    texts += ["(zorro) pre-ZORRO-post xzorro zorro1 'Zorro'\tzorro/zorro\nZorro", "zo-ro-zo-ro zo-ro ro-zo éva, Éva", "zz@x.org Zorro@x.org zorro", "pre-zorro", "", None]
    rows = [*enumerate(texts), (65, texts[65]), (65, "another zorro"), (None, "Zorro 𝒳 zorro"), (None, "Zorro 𝒳 zorro")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_terms_are_marked_wherever_they_stand(spark, monkeypatch):
    found = lambda: sorted(str((r.id, r.text, r.places)) for r in personal_data.find_personal_data(_odd_terms(spark)).select("id", "text", listed(F.col("spans")).alias("places")).collect())
    few = found()
    assert len(few) == _odd_terms(spark).count()
    # "zorro" as a word of the text is marked within others too, but not where a letter or digit stands beside it
    assert any("term:1:6,term:12:17,term:38:43,term:45:50,term:51:56,term:57:62" in r for r in few)
    assert few.count(str((None, "Zorro 𝒳 zorro", "term:0:5,term:8:13"))) == 2
    assert str((68, "pre-zorro", "")) in few
    monkeypatch.setattr(personal_data, "SENT_TERMS", 0)
    assert found() == few


def test_texts_are_not_shuffled_to_find_their_terms(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        places = personal_data.find_personal_data(_odd_terms(spark)).select("id", listed(F.col("spans")))
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plan = places._jdf.queryExecution().explainString(mode)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = re.findall(r"\(\d+\) Exchange\nInput[^:]*: \[(.*)\]", plan)
    assert shuffled and not any(re.search(r"\btext#", columns) for columns in shuffled)


def test_secrets_by_form_and_by_their_characters(spark, none):
    # keys are made up
    rng = np.random.default_rng(3)
    key = lambda: "".join(rng.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"), 32))
    texts = [f'the ordinary configuration of understanding Token = "{key()}" remains' for _ in range(200)]
    texts += ["token=short: abcdefghijklmnop", f"see {key()} there", "internationalisation_understanding", None, "AKIA" + "Q7" * 8]
    parts = "con figur ation under stand ing Http Server Index Value read Write next 2 10 _ get Set LIST MAX".split()
    samples = [(key(), True) for _ in range(1500)] + [("".join(rng.choice(parts, 5)), False) for _ in range(3000)]
    model = secrets.train(spark.createDataFrame(samples, "value string, random boolean"))
    found = by_id(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model))
    kinds = [[s.kind for s in found[i].spans] for i in range(199, 205)]
    assert kinds == [["assign"], [], ["random"], [], [], ["access"]]
    assert secrets.find_secrets(none).count() == 0


def test_random_strings_are_told_from_names_and_paths(spark):
    # words, keys and paths are made up
    rng = np.random.default_rng(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda n: "".join(rng.choice(list(letters), n))
    words = """application directory settings configuration controller generation understanding reference transaction background
    production installation repository service account language document template collection processing interface parameter
    structure management analytics monthly reports summer holiday gallery images uploads content header footer""".split()
    text = lambda: " ".join(rng.choice(words, 60)) + f" token={key(40)}"
    model = secrets.train(secrets.labelled_strings(spark.createDataFrame([(i, text()) for i in range(200)], "doc_id long, text string")))
    names = [
        "/service/account/application/settings/production",
        "TransactionConfigurationControllerService",
        "MAX_DOCUMENT_GENERATION_REFERENCE",
        "content/uploads/2019/11/header-background",
        "reports/analytics-2024-05-21-production",
        "/language/structure/" * 50,
    ]
    keys = [key(n) for n in (20, 32, 40) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate([*names, *keys])), "doc_id long, text string")
    found = by_id(secrets.find_secrets(docs, model))
    assert [names[i] for i in range(len(names)) if found[i].spans] == []
    assert sum(bool(found[len(names) + i].spans) for i in range(len(keys))) >= 0.95 * len(keys)


def katz(texts, taught):
    """Total tokens, and the probability of a word after a history by plain counting."""
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "</s>"]
    tokens = [split(t) for t, k in zip(texts, taught) if k]
    words = Counter(w for t in tokens for w in t)
    pairs = Counter(p for t in tokens for p in zip(["</s>", *t], t))
    total, after = sum(words.values()), {}
    for (h, w), n in pairs.items():
        after.setdefault(h, {})[w] = n
    keep = language_model.discounts(np.array([sum(n == r for n in pairs.values()) for r in range(1, 7)]))
    kept = lambda n: n * keep[n - 1] if n <= 5 else n - language_model.REST
    alone = lambda w: (words[w] + 0.5) / (total + 0.5 * (len(words) + 1))

    def p(h, w):
        seen = after.get(h, {})
        if w in seen:
            return kept(seen[w]) / words[h]
        return alone(w) * ((1 - sum(map(kept, seen.values())) / words[h]) / (1 - sum(map(alone, seen))) if seen else 1)

    return split, words, total, alone, p


@pytest.mark.parametrize("common", [0, 0.02, 2])
def test_scores_are_those_of_a_bigram_model_that_adds_up_to_one(spark, docs, common):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"V{k}" for k in rng.zipf(1.5, 60) % 40) for _ in range(60)] + TEXTS[:9] + ["never seen before"]
    taught = [k % 3 != 1 for k in range(len(texts))]
    split, words, total, alone, p = katz(texts, taught)
    for h in [*words, "unknown"]:
        assert abs(sum(p(h, w) for w in [*words, "unknown"]) - 1) < 1e-9
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    scored = by_id(language_model.score(rows, F.col("id") % 3 != 1, common))
    assert len(scored) == len(texts)
    for i, text in enumerate(texts):
        tokens = split(text)
        assert (scored[i].n_tokens, scored[i].n_known, scored[i].train_tokens) == (len(tokens), sum(words[w] > 0 for w in tokens), total)
        assert scored[i].base_score == pytest.approx(sum(np.log10(alone(w)) for w in tokens))
        assert scored[i].score == pytest.approx(sum(np.log10(p(h, w)) for h, w in zip(["</s>", *tokens], tokens)))


def test_rows_are_scored_one_by_one(docs, none):
    assert language_model.score(docs, F.col("id") % 2 == 0).count() == len(TEXTS) + 2
    assert language_model.score(docs, F.lit(False)).where("n_known = 0 and score = 0").count() == len(TEXTS) + 2
    assert language_model.score(none, F.lit(True)).count() == 0


def plain_runs(words, least=6):
    """All runs, by comparing the words of each lag one by one."""
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        k = lag
        while k < len(words):
            first = k
            while k < len(words) and words[k] == words[k - lag]:
                k += 1
            if k - first + lag >= max(least, 4 * lag):
                found.setdefault((first - lag, k - first + lag), lag)
            k += k == first
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_are_those_found_by_comparing_all_lags(docs, none):
    rng = np.random.default_rng(6)
    for _ in range(800):
        parts = [np.tile(rng.integers(0, 3, rng.integers(1, 9)), rng.integers(1, 8)) for _ in range(rng.integers(0, 6))]
        words = np.concatenate([np.zeros(0, int), *parts])
        assert periodic_runs.runs(words, np.zeros(len(words), int)) == plain_runs(words.tolist())
    found = periodic_runs.find_runs(docs.union(docs.sparkSession.createDataFrame([(90, " a  b\na b a b a b a c " + "x " * 9, "", 0)], docs.schema)))
    rows = by_id(found)
    assert found.count() == len(TEXTS) + 3
    assert [tuple(r) for r in rows[90].runs] == [(0, 9, 2), (10, 9, 1)] and rows[90].collapsed == "a b c x"
    assert (rows[3].n_words, rows[3].runs, rows[3].collapsed) == (0, [], "")
    assert periodic_runs.find_runs(none).count() == 0


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((300, 5)) * [3, 2, 1, 0.5, 0]).tolist()
    rows = list(enumerate([*vectors, vectors[0], None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5]))
    schema = "vec_id long, embedding array<double>"
    found = whitening.whiten(spark.createDataFrame(rows, schema), wanted=5).toPandas()
    x = np.floor(256 * np.array(vectors)).astype(int)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 301 * 4 and found.identity_error.max() < 1e-9 and set(found.n) == {300}
    for k in range(4):  # the fifth has no variance
        mine = found[found.component == k + 1].sort_values("id")
        other = (x - x.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert min(np.abs(mine.whitened[:300] - s * other).max() for s in (1, -1)) < 1e-9
        assert mine.explained.iloc[0] == pytest.approx(values[-1 - k] / values.sum())
        assert mine.deviation.tolist()[:300] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    for few in ([], [(1, [1.0, 2.0])], [(1, [])]):
        assert whitening.whiten(spark.createDataFrame(few, schema)).count() == 0


@pytest.mark.parametrize("values", [[3, 2, 1], [1, 1, 1], [5, 1, 1, 1], [1, 1e-3, 1e-6, 1e-9], [0, 0]])
def test_components_are_eigenvectors(values):
    q, _ = np.linalg.qr(np.random.default_rng(8).standard_normal((len(values),) * 2))
    matrix = (q * values) @ q.T
    axes = whitening.components((matrix + matrix.T) / 2, len(values))
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-13
    assert np.abs(axes.T @ matrix @ axes - np.diag(values)).max() < 1e-13


def test_toxic_texts_are_told_apart_on_texts_kept_back(spark):
    # insults are made up
    rng = np.random.default_rng(9)
    part = ["ta", "ri", "mo", "len", "sku", "ve", "do", "pra"]
    text = lambda insults: " ".join("".join(rng.choice(part, 3)) if rng.random() > insults else rng.choice(["grumbok", "Zwackel", "fnurdig"]) for _ in range(60))
    texts = [(i, text(0.08 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(1200)]
    rows = spark.createDataFrame([*texts, (2000, None, 0), (2001, "", None), (2001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(rows.drop("toxic"), rows.where("doc_id % 3 <> 1").select("doc_id", "toxic"))
    scores = [(r.id, r.score) for r in toxicity.score(rows.drop("toxic"), model).collect()]
    kept_back = [(s >= 0.7) == (i % 4 == 0) for i, s in scores if i % 3 == 1 and i < 1200]
    assert len(scores) == 1203 and np.mean(kept_back) > 0.95 and max(s for i, s in scores if i >= 2000) < 0.5
    unknown = toxicity.train(rows.drop("toxic"), rows.where("false").select("doc_id", "toxic"))
    assert {r.score for r in toxicity.score(rows.drop("toxic"), unknown).collect()} == {0.5}
