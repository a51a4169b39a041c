"""Tests for text, time and byte column expressions against plain Python equivalents."""

import itertools
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import T0, evaluate_column_function
from wordtide.functions import cell_bytes, clock, numbers, text


def test_split_words_drops_only_trailing_empty_tokens(spark):
    expected = {
        "a b a": ["a", "b", "a"],
        "": [""],
        "   ": None,
        None: None,
        " a": ["", "a"],
        "a ": ["a"],
        "a  b": ["a", "", "b"],
        "  a  ": ["", "", "a"],
        "a\tb": ["a\tb"],
        "a\nb": ["a\nb"],
        "a \n": ["a", "\n"],
        "a ": ["a "],
        "OK ok OK,": ["OK", "ok", "OK,"],
    }
    assert evaluate_column_function(
        spark, text.split_words, expected, "string"
    ) == list(expected.values())
    assert evaluate_column_function(spark, text.word_total, expected, "string") == [
        len(words or []) for words in expected.values()
    ]


def test_split_words_matches_python_on_all_short_lines(spark):
    def split(line):
        tokens = line.split(" ")
        while line and tokens and not tokens[-1]:
            tokens.pop()
        return tokens or None

    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product("a \n\u00a0", repeat=length)
    ]
    assert evaluate_column_function(spark, text.split_words, lines, "string") == [
        split(line) for line in lines
    ]


def test_decode_text_replaces_malformed_utf8_like_python(spark):
    # Synthetic inputs, most of them intentionally malformed: all short sequences of UTF-8 boundary bytes.
    boundary_bytes = bytes.fromhex(
        "20 61 80 8f 90 9f a0 bd bf c0 c2 e0 e2 ed ef f0 f4 f5 ff"
    )
    raw_values = [
        bytes(sequence)
        for length in range(4)
        for sequence in itertools.product(boundary_bytes, repeat=length)
    ]
    decoded = [raw.decode(errors="replace") for raw in raw_values]
    assert evaluate_column_function(
        spark, text.decode_text, [*raw_values, None], "binary"
    ) == [*decoded, None]
    malformed_flags = [
        line.encode() != raw for line, raw in zip(decoded, raw_values, strict=True)
    ]
    assert evaluate_column_function(
        spark, text.is_malformed, [*raw_values, None], "binary"
    ) == [*malformed_flags, False]


def test_terms_use_full_case_mapping_without_unicode_normalization(spark):
    line = "ΟΔΟΣ, İz\tÉ É x_9 ½ 😀"
    assert evaluate_column_function(spark, text.reading_terms, [line], "string") == [
        ["οδος", "i̇z", "é", "é", "x", "9", "½"]
    ]


def test_split_lines_ignores_final_newline(spark):
    expected = {
        None: None,
        "": None,
        "\n": [""],
        "a\n\n": ["a", ""],
        "a\r\nb": ["a\r", "b"],
    }
    assert evaluate_column_function(
        spark, text.split_lines, expected, "string"
    ) == list(expected.values())


def test_batch_time_is_interval_end_including_before_epoch(spark):
    expected = {
        T0: T0 + 2000,
        T0 + 1999: T0 + 2000,
        T0 + 2000: T0 + 4000,
        -1: 0,
        -2000: 0,
        -2001: -2000,
    }
    actual = evaluate_column_function(
        spark, lambda ms: clock.batch_time(F.timestamp_millis(ms)), expected, "long"
    )
    assert actual == list(expected.values())


def test_counts_are_encoded_as_big_endian_int32(spark):
    counts = [1, 256, 2**31 - 1]
    assert evaluate_column_function(spark, cell_bytes.encode_count, counts, "long") == [
        n.to_bytes(4, "big") for n in counts
    ]
    expected = {
        b"\0\0\1\0": 256,
        b"\xff" * 4: -1,
        b"\x80\0\0\0": -(2**31),
        b"": None,
        b"\xff" * 9: None,
    }
    assert evaluate_column_function(
        spark, cell_bytes.decode_count, expected, "binary"
    ) == list(expected.values())


def test_encode_count_raises_on_overflow(spark):
    with pytest.raises(PySparkException, match="does not fit"):
        evaluate_column_function(spark, cell_bytes.encode_count, [2**31], "long")


def test_exact_ratio_sort_key_orders_beyond_double_precision(spark):
    base = 10**17
    fractions = [
        (base + 1, base),
        (base + 2, base + 1),
        (base, base),
        (base - 1, base),
        (7, 2),
        (1, base),
    ]
    sorted_df = spark.createDataFrame(fractions, "a long, b long").orderBy(
        numbers.exact_ratio_sort_key(F.col("a"), F.col("b"))
    )
    assert [tuple(row) for row in sorted_df.collect()] == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )
