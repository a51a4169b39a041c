"""Tests that automaton-based passage deduplication matches a brute-force sliding-window reference."""

import random
import re

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    generate_prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_data_dir
from wordtide.llm import jobs, passages


def expected(texts, width):
    retained_words = brute_force.remove_repeated_passages(texts, width)
    n_words = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    return [
        (doc_id, n, n - len(retained_words[doc_id]), " ".join(retained_words[doc_id]))
        for doc_id, n in sorted(n_words.items())
    ]


def run_remove_repeats(docs, *args):
    return collect_sorted_rows(
        passages.remove_duplicate_passages(docs, *args).drop("removed")
    )


@pytest.mark.parametrize(
    ("width", "automaton_letters"), [(1, 10_000), (6, 40), (9, 10_000)]
)
def test_overlapping_passages_from_small_vocabulary_match_brute_force(
    spark, width, automaton_letters
):
    rng = random.Random(width)
    vocabulary = ["a", "a", "a", "b", "ab", "é"]
    texts = {
        doc_id: "".join(
            rng.choice(vocabulary) + rng.choice([" ", "\n", " \t"])
            for _ in range(rng.randrange(80))
        )
        for doc_id in rng.sample(range(-40, 200), 70)
    }
    assert run_remove_repeats(
        documents(spark, texts), width, automaton_letters
    ) == expected(texts, width)


def test_handles_long_texts_long_words_and_boundary_length_passages(spark):
    passage = generate_prose(1, 50)
    long_word = "x" * 300_000
    texts = {
        1: f"{passage} {generate_prose(2, 30)} {passage}",
        2: f"{generate_prose(3, 10)} {passage} {generate_prose(4, 10)} {passage}",
        3: passage.rpartition(" ")[0],
        4: f"x{passage}",
        5: generate_prose(5, 20_000),
        6: f"first {generate_prose(5, 20_000)} last",
        7: f"{long_word} {generate_prose(6, 49)}",
        8: f"{long_word} {generate_prose(6, 49)} more",
        9: f"{long_word}y {generate_prose(6, 49)}",
        10: "same " * 3_000,
        11: "same " * 4_000,
        12: None,
        13: " ",
    }
    assert run_remove_repeats(
        with_conflicting_columns(documents(spark, texts))
    ) == expected(texts, 50)


def test_duplicate_ids_are_deduplicated_and_null_id_rows_are_unchanged(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "0"), (2, "x a b y a b c")]
    assert collect_sorted_rows(
        passages.remove_duplicate_passages(documents(spark, rows), 2)
    ) == [
        (None, 3, 0, [], "a b c"),
        (1, 3, 0, [], "a b c"),
        (2, 7, 5, [{"start": 1, "end": 3}, {"start": 4, "end": 7}], "x y"),
    ]


def test_preserves_schema_and_whitespace_of_unaffected_rows(spark):
    rows = [
        (None, "a b", "w"),
        (1, "a  b\n", "x"),
        (2, "c\na b d", None),
        (2, "c\na b d", None),
        (3, None, "z"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (4, "a b", "z")]))
    deduplicated_df = passages.with_deduplicated_text(docs, 2)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df["doc_id", "text", "source"]) == [
        *rows[:2],
        *[(2, "c d", None)] * 2,
        rows[4],
        (4, "", "z"),
    ]


def test_digests_match_brute_force_on_sample_data(spark):
    digests = [
        (*row[:3], brute_force.sha256(row[3]))
        for row in expected(load_sample_texts(), 50)
    ]
    assert (
        collect_sorted_rows(
            jobs.repeated_passage_removal(spark, sample_data_dir("sf0.01"))
        )
        == digests
    )


def test_text_shuffle_is_reused_across_both_joins(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    digests_df = jobs.repeated_passage_removal(session, sample_data_dir("sf0.001"))
    digests_df.collect()
    assert re.search(
        r"ReusedExchange \[doc_id#\d+L, text#",
        digests_df._jdf.queryExecution().executedPlan().toString(),
    )
