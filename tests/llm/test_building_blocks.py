"""Test fingerprints, bucketing, prefix sums and connected components against plain Python equivalents."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import collect_sorted_rows, small
from wordtide.llm import arrays, postings
from wordtide.llm.components import components
from wordtide.llm.prefix_sums import with_prefix_sums

WORDS = [
    b"a",
    b"a\0",
    b"A",
    b"\x1c",
    b"\xc2\xa0",
    *(b"x" * n + suffix for n in (7, 8, 15, 16) for suffix in (b"", b"y")),
]
TEXTS = st.lists(
    st.sampled_from(
        [*WORDS, *(bytes([whitespace]) for whitespace in b"   \t\n\v\f\r")]
    ),
    max_size=30,
).map(b"".join)


@settings(database=None, deadline=None)
@given(st.lists(TEXTS, max_size=5), st.integers(1, 7))
def test_fingerprints_match_iff_ngrams_match(texts, width):
    hashes, offsets = arrays.word_hashes(texts)
    assert [stop - start for start, stop in pairwise(offsets)] == [
        len(text.split()) for text in texts
    ]
    ngrams = brute_force.word_ngrams(
        [word for text in texts for word in text.split()], width
    )
    fingerprints = arrays.rolling_hashes(hashes, width).tolist()
    assert (
        len(set(zip(ngrams, fingerprints, strict=True)))
        == len(set(ngrams))
        == len(set(fingerprints))
    )


def test_chunks_contain_each_row_once_and_have_bounded_size():
    texts = ["", "a" * 5_000, *["b" * 100] * 50]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in arrays.iter_chunks([pa.record_batch({"text": texts})], 1_000)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(map(len, chunk[1:])) <= 1_000 for chunk in chunks)


@pytest.mark.parametrize("fan_out", [postings.FAN_OUT, 3])
def test_equal_keys_are_colocated_regardless_of_bucket_count(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(postings, "FAN_OUT", fan_out)
    monkeypatch.setattr(postings, "BUCKET_POSTINGS", 30)
    n_buckets = postings.compute_bucket_count(spark, 1_000, bucket_postings=30)

    def emit_postings(batches):
        return (
            postings.pack_postings(n_buckets, batch["id"].to_numpy() % 300)
            for batch in batches
        )

    def count_keys(keys):
        return pa.record_batch([*np.unique(keys, return_counts=True)], ["key", "n"])

    packed = spark.range(0, 1_000, numPartitions=3).mapInArrow(
        emit_postings, "bucket int, keys array<long>"
    )
    assert n_buckets >= 1_000 / 30
    key_counts = postings.reduce_by_bucket(
        packed, n_buckets, count_keys, "key long, n long"
    )
    assert collect_sorted_rows(key_counts) == sorted(
        Counter(i % 300 for i in range(1_000)).items()
    )


def test_packs_many_postings_per_row_with_millions_of_buckets():
    keys = np.arange(postings.CHUNK_BYTES // 7)
    assert len(keys) / len(postings.pack_postings(10_000_000, keys)) > 100


def test_prefix_sums_with_skewed_key(spark):
    rows = [("hot" if i % 5 else None, i, i % 7) for i in range(400)]
    result = with_prefix_sums(
        small(spark, "key string, at long, n long", rows),
        ["key"],
        ["at"],
        total=F.col("n"),
    )
    actual = collect_sorted_rows(result)
    for key in (None, "hot"):
        assert [row[-1] for row in actual if row[0] == key] == list(
            accumulate(n for row_key, _, n in rows if row_key == key)
        )


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(-30, 30), 60)
    edges = [
        *pairwise(chain),
        *((leaf, 500) for leaf in range(100, 200)),
        (7_000, 7_000),
        (500, 100),
    ]
    labels = brute_force.label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, component) for node, component in labels.items() if node != component
    )
    assert (
        collect_sorted_rows(components(small(spark, "a long, b long", edges)))
        == expected
    )
