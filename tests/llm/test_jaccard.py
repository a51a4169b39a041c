"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_data_dir
from wordtide.llm import jaccard, jobs


def apply_random_edits(words: list[str], rng: random.Random, n_edits: int) -> list[str]:
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 2)] = rng.choices("pqrs", k=rng.randint(0, 1))
    return edited


def families() -> dict[int, str | None]:
    """Generate near-duplicates on both sides of the threshold, an edit chain, shared boilerplate and edge cases."""
    rng = random.Random(5)
    texts = [
        " ".join(apply_random_edits(generate_prose(seed, 70).split(), rng, n % 4))
        for seed in range(3)
        for n in range(25)
    ]
    chain_words = generate_prose(3, 90).split()
    texts += [
        " ".join(chain_words := apply_random_edits(chain_words, rng, 2))
        for _ in range(15)
    ]
    texts += [
        f"{generate_prose(4, 40)} {generate_prose(10 + n, n)}" for n in range(0, 24, 2)
    ]
    texts += [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "a " * 9,
        "a a a a",
    ]
    texts += [
        generate_prose(5, 30_000),
        generate_prose(5, 29_000),
        generate_prose(6, 19),
        generate_prose(6, 24),
        generate_prose(7, 18),
        generate_prose(7, 23),
    ]
    return dict(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))


TEXTS = families()


@pytest.fixture(scope="module")
def index(spark):
    return jaccard.build_index(with_conflicting_columns(documents(spark, TEXTS)))


def expected_classes(texts, **options):
    component_ids = brute_force.label_connected_components(
        texts, brute_force.links(texts, **options)
    )
    width = options.get("width", 5)
    return [
        (
            doc_id,
            len(brute_force.shingle_set(texts[doc_id], width)),
            component_ids[doc_id],
        )
        for doc_id in sorted(texts)
    ]


def test_classes_match_brute_force_connected_components(index):
    assert collect_sorted_rows(jaccard.classes(index)) == expected_classes(TEXTS)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(index):
    representatives = {
        representative for *_, representative in collect_sorted_rows(index.members)
    }
    pairs = collect_sorted_rows(jaccard.find_similar_pairs(index))
    assert [pair[:2] for pair in pairs] == sorted(
        link for link in brute_force.links(TEXTS) if representatives >= set(link)
    )
    assert min(similarity for *_, similarity in pairs) == 0.75


def test_link_counts_include_exact_duplicates(index):
    expected = Counter(doc_id for link in brute_force.links(TEXTS) for doc_id in link)
    assert collect_sorted_rows(jaccard.count_links(index)) == [
        (doc_id, expected[doc_id]) for doc_id in sorted(TEXTS)
    ]


def test_classes_are_exact_with_hot_shingle_tiling_and_custom_settings(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 3)
    index = jaccard.build_index(
        documents(spark, TEXTS), width=3, min_percent=88, hot_documents=6
    )
    assert collect_sorted_rows(jaccard.classes(index)) == expected_classes(
        TEXTS, width=3, min_percent=88
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_prose(1, 60)
    other_text = generate_prose(2, 60)
    rows = [
        (4, text),
        (4, text),
        (9, f"{text} more"),
        (5, "a"),
        (5, f"z {other_text}"),
        (6, other_text),
        (7, None),
        (8, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, text), (None, text)])
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df["doc_id", "text"]) == [
        (None, text),
        (4, text),
        (5, f"z {other_text}"),
        (7, None),
        (8, None),
    ]


def test_classes_match_brute_force_on_sample_data(spark):
    assert collect_sorted_rows(
        jobs.near_duplicate_classes(spark, sample_data_dir("sf0.01"))
    ) == expected_classes(load_sample_texts())
