"""Tests that lookups return the same rows whether the lookup table is broadcast or joined."""

import pytest

from tests.support import physical_plan, collect_sorted_rows, small
from wordtide.operators.lookup import (
    SMALL_LIST_MAX_BYTES,
    join_lookup_table,
    remove_listed_words,
)

TEXTS = [
    (1, ["z", "the", "b", "z"]),
    (1, ["z", "the", "b", "z"]),
    (2, ["the", ""]),
    (3, []),
    (4, None),
    (None, ["x"]),
]


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(None, 3, "none"), ("a", 1, "first")]),
        ("left", [(None, 3, "none"), ("a", 1, "first"), ("b", 2, None)]),
        ("left_semi", [(None, 3), ("a", 1)]),
    ],
)
def test_join_is_null_safe_and_does_not_duplicate_key_columns(spark, how, expected):
    df = small(spark, "key string, n long", [("a", 1), ("b", 2), (None, 3)])
    lookup_df = small(
        spark, "key string, label string", [("a", "first"), (None, "none")]
    )
    assert (
        collect_sorted_rows(join_lookup_table(df, lookup_df, ["key"], how)) == expected
    )


@pytest.mark.parametrize("n_further", [0, SMALL_LIST_MAX_BYTES])
def test_large_word_list_falls_back_to_join_with_same_result(spark, n_further):
    words = ["the", "the", "", None, "B", *(f"unused{i}" for i in range(n_further))]
    word_list_df = small(spark, "word string", [(word,) for word in words])
    filtered_df = remove_listed_words(
        small(spark, "id long, words array<string>", TEXTS), "words", word_list_df
    )
    assert ("collect_set" in physical_plan(filtered_df)) == (n_further == 0)
    assert collect_sorted_rows(filtered_df) == [
        (None, ["x"]),
        (1, ["z", "b"]),
        (1, ["z", "b"]),
        (2, []),
        (3, []),
        (4, None),
    ]


def test_empty_word_list_only_removes_duplicates(spark):
    df = small(spark, "id long, words array<string>", TEXTS[:1])
    assert collect_sorted_rows(
        remove_listed_words(df, "words", small(spark, "word string", []))
    ) == [(1, ["z", "the", "b"])]
