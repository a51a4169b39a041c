"""Test that joins on hot keys (a dominant source, host, passage or duplicate group) are split across tasks."""

import pytest

from tests.support import small, get_skew_join_keys
from wordtide.llm import jaccard, language, mixing, passages
from wordtide.llm.components import components

pytestmark = pytest.mark.usefixtures("as_if_large")

SHARED_TEXT = " ".join(f"w{i}" for i in range(60))


def numbered(spark, texts):
    return small(spark, "doc_id long, text string", list(enumerate(texts)))


def test_mixing_uses_skew_join_for_dominant_source(spark, monkeypatch):
    rows = [(i, "a b", "web" if i % 10 else f"s{i % 70}") for i in range(2_000)]
    docs = small(spark, "doc_id long, text string, source string", rows)
    assert "source" in get_skew_join_keys(
        monkeypatch, lambda: mixing.plan_mix(docs, {"web": 1.0})
    )


def test_language_identification_uses_skew_joins_for_dominant_host_and_domain(
    spark, monkeypatch
):
    examples = small(
        spark,
        "doc_id long, text string, lang string",
        [(1, "the house", "en"), (2, "das Haus", "de")],
    )
    model = language.fit_text_model(examples)
    rows = [
        (i, f"https://h{0 if i % 4 else i}.example.org/", "<p>the house</p>")
        for i in range(4_000)
    ]
    pages = small(spark, "page_id long, url string, html string", rows)
    assert {"host", "domain", "suffix"} <= get_skew_join_keys(
        monkeypatch, lambda: language.identify_language(pages, model)
    )


def test_passage_deduplication_uses_skew_join_for_shared_passage(spark, monkeypatch):
    docs = numbered(spark, [f"before{i} {SHARED_TEXT} after{i}" for i in range(2_000)])
    assert "origin start n_windows" in get_skew_join_keys(
        monkeypatch, lambda: passages.remove_duplicate_passages(docs)
    )


def test_jaccard_uses_skew_joins_for_exact_and_near_duplicates(spark, monkeypatch):
    docs = numbered(
        spark, [SHARED_TEXT] * 3_000 + [f"{SHARED_TEXT} own{i}" for i in range(600)]
    )
    skew_join_keys = get_skew_join_keys(
        monkeypatch, lambda: jaccard.classes(jaccard.build_index(docs))
    )
    assert {"digest n_shingles", "token", "a", "component_id"} <= skew_join_keys


def test_connected_components_uses_skew_join_for_high_degree_node(spark, monkeypatch):
    edges = small(
        spark, "a long, b long", [(0, i) for i in range(1, 5_000)] + [(-1, 0)]
    )
    assert "low" in get_skew_join_keys(monkeypatch, lambda: components(edges))
