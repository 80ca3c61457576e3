"""Rows that are easy to get wrong: anchors, line breaks, bin edges, escapes and repeated keys."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldwork.functions import patterns
from fieldwork.operators.html import html_nodes
from fieldwork.plans import corpus, effects, experiment, web


def test_anchor_and_paired_tags_with_line_breaks(spark):
    rows = spark.createDataFrame([("edu",), ("edu\n",), ("edu$",), (None,)], "t string")
    assert [r[0] for r in rows.select(patterns.detect("t", "edu$")).collect()] == [True, False, False, None]
    assert [r[0] for r in rows.select(patterns.detect("t", r"edu\$")).collect()] == [False, False, True, None]
    html = spark.createDataFrame([("<b>one\ntwo</b>",)], "t string")
    assert html.select(patterns.replace_paired_tags("t")).first()[0] == "[one\ntwo]"


def test_genre_mappings_with_escapes_and_many_pairs(spark):
    long = "{" + ", ".join(f'"/g/{i}": "n{i}"' for i in range(20000)) + "}"
    texts = ['{"a": "Action \\"A\\"", "b": "caf\\u00e9"}', "{'a': 'It\\\\'s \"x\"'}".replace("\\\\", "\\"), "{}", '{"a": "cut', long, None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "wikipedia_movie_id bigint, genres_raw string")
    found = {r.wikipedia_movie_id: r.genres for r in corpus.parse_map_values(rows).collect()}
    assert found[0] == ['Action "A"', "caf\u00e9"] and found[1] == ['It\'s "x"']
    assert found[2] == [] and found[3] is None and found[5] is None
    assert found[4] == [f"n{i}" for i in range(20000)]


def test_values_on_bin_edges_belong_to_the_bin_above(spark):
    table = spark.createDataFrame([(1, x) for x in range(47)], "treat int, post_clicks int")
    bins = {r.bin: r["count"] for r in effects.histogram_bins(table).collect()}
    want = {}
    for x in range(47):
        want[min(x * 60 // 46 + 1, 60)] = want.get(min(x * 60 // 46 + 1, 60), 0) + 1
    assert {b: n for b, n in bins.items() if n} == want


def test_a_user_with_two_different_assignments_fails_the_join(spark):
    days = spark.createDataFrame([(1, 1, 0, dt.datetime(2026, 4, 16))], "user_id bigint, day int, clicks int, ingested_at timestamp")
    schema = "user_id bigint, treat int, block int, received int"
    copies = spark.createDataFrame([(1, 1, 2, 0), (1, 1, 2, 0)], schema)
    assert experiment.join_many_to_one(days, copies).count() == 1
    with pytest.raises(experiment.ContractViolation):
        experiment.join_many_to_one(days, copies.union(spark.createDataFrame([(1, 1, 2, 1)], schema)))


def test_inline_markup_and_empty_links(spark):
    html = '<body><h2>H<sub>2</sub>O</h2><a href="">here</a><a href="#top">top</a></body>'
    nodes = html_nodes(spark.createDataFrame([(1, "https://a.org/x", html)], "page_id bigint, url string, html string"))
    assert web.tag_text(nodes, "H2").first().text == "H2O"
    assert [(r.link, r.n) for r in web.page_links(nodes).collect()] == [("https://a.org/x", 1)]
