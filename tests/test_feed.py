"""Parsing, quarantine and flattening of service responses (bodies made up for the tests)."""

import datetime as dt

from lakeshore.operators import taxonomy
from lakeshore.operators.nested import flatten
from lakeshore.sources import feed

SCHEMA = "request_id bigint, requested_at timestamp_ntz, endpoint string, status_code int, body string"
T0 = dt.datetime(2025, 5, 22, 8)

GOOD = (
    '[{"id": "01.11-3", "descricao": "Cultivo de arroz", "observacoes": ["a", "b c"], "extra": 1,'
    ' "grupo": {"id": "01.1", "descricao": "Lavouras", "observacoes": null,'
    ' "divisao": {"id": "01", "descricao": "Agricultura", "observacoes": "x",'
    ' "secao": {"id": "A", "descricao": "Agropecu\\u00e1ria", "observacoes": {"k": [1, 2]}}}}},'
    ' {"id": 7, "grupo": null}]'
)
PRETTY = '[\n  {\n    "id": "02.10-1",\n    "descricao": "Agropecuária",\n    "grupo": {"id": "02.1", "divisao": null}\n  }\n]'


def _responses(spark):
    rows = [
        (1, T0, "p=1", 200, GOOD),
        (2, T0, "p=2", 200, PRETTY),
        (3, T0, "p=3", 200, "[]"),
        (4, T0, "p=4", 200, '[{"id": "1"'),
        (5, T0, "p=5", 503, "<html><body>busy</body></html>"),
        (6, T0, "p=6", 200, "<html>not found</html>"),
        (7, T0, "p=7", 200, '{"id": "1"}'),
        (8, T0, "p=8", 200, "[1, 2]"),
        (9, T0, "p=9", 200, '[{"id": "1"}, null]'),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_quarantine_reasons(spark):
    got = {r.request_id: r.reason for r in feed.quarantine(_responses(spark)).collect()}
    assert got == {4: "not_json", 5: "status", 6: "not_json", 7: "not_array", 8: "not_array", 9: "not_array"}


def test_class_rows_keep_text_and_json_leaves(spark):
    rows = feed.class_rows(_responses(spark)).collect()
    assert len(rows) == 3
    first = next(r for r in rows if r.id == "01.11-3")
    assert first.observacoes == '["a","b c"]'
    assert first.grupo.divisao.secao.descricao == "Agropecuária"
    assert first.grupo.divisao.secao.observacoes == '{"k":[1,2]}'
    assert "extra" not in first.asDict()
    numeric = next(r for r in rows if r.id == "7")
    assert numeric.grupo is None


def test_flatten_names_leaves_by_parent_and_keeps_null_branches(spark):
    flat = flatten(feed.class_rows(_responses(spark)))
    assert flat.columns == list(taxonomy.FLAT_COLUMNS)
    rows = {r.id: r for r in flat.collect()}
    assert rows["01.11-3"].secao_id == "A" and rows["01.11-3"].divisao_observacoes == "x"
    assert all(rows["7"][c] is None for c in taxonomy.FLAT_COLUMNS[3:])
    pretty = rows["02.10-1"]
    assert pretty.grupo_id == "02.1" and pretty.divisao_id is None and pretty.secao_id is None


def test_ancestors_and_section_counts(spark):
    flat = flatten(feed.class_rows(_responses(spark)))
    pairs = {tuple(r) for r in taxonomy.ancestor_pairs(flat).collect()}
    assert ("classe", "01.11-3", "secao", "A", 3) in pairs
    assert ("grupo", "01.1", "divisao", "01", 1) in pairs
    assert ("classe", "02.10-1", "grupo", "02.1", 1) in pairs
    assert not any(p[1] == "7" for p in pairs)
    counts = {r.secao_id: (r.divisions, r.groups, r.classes) for r in taxonomy.section_counts(flat).collect()}
    assert counts == {"A": (1, 1, 1), None: (0, 1, 2)}


def test_current_version_prefers_latest_response_then_smallest_row(spark):
    rows = [
        (1, T0, "p", 200, '[{"id": "c1", "descricao": "old"}]'),
        (2, T0 + dt.timedelta(hours=1), "p", 200, '[{"id": "c1", "descricao": "new b"}, {"id": "c1", "descricao": "new a"}]'),
        (3, T0 + dt.timedelta(hours=1), "p", 200, '[{"id": "c2", "descricao": "x"}]'),
        (0, T0 + dt.timedelta(hours=1), "p", 200, '[{"id": "c2", "descricao": "y"}, {"id": null}]'),
    ]
    responses = spark.createDataFrame(rows, SCHEMA)
    current = taxonomy.taxonomy_current(feed.class_rows(responses, keep=("requested_at", "request_id")))
    got = {r.id: (r.descricao, r.last_seen) for r in current.collect()}
    assert got == {"c1": ("new a", T0 + dt.timedelta(hours=1)), "c2": ("x", T0 + dt.timedelta(hours=1))}


def test_damaged_bodies_are_set_aside_whole(spark):
    # bodies made up for the test: text after the array, two arrays, single quotes, and a good one
    bodies = ['[{"id":"1"}] x <html>', '[{"id":"x"}][{"id":"y"}]', "[{'id': '1'}]", ' [{"id":"2"}]\n']
    rows = [(i, None, 200, b) for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "request_id long, requested_at timestamp_ntz, status_code int, body string")
    assert {(r.request_id, r.reason) for r in feed.quarantine(responses).collect()} == {(0, "not_json"), (1, "not_json"), (2, "not_json")}
    assert [r.id for r in feed.class_rows(responses).collect()] == ["2"]
