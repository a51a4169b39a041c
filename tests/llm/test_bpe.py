"""Test that BPE encoding and decoding match the tokenizers library on prose and edge-case text."""

import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    generate_prose,
    records,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_data_dir, small
from wordtide.llm import bpe, jobs
from wordtide.llm.vocabulary import load_vocabulary

END_OF_TEXT_TOKEN = "<|endoftext|>"
TEXT_FRAGMENTS = [
    *"'''strevmld  \n\t1.<|a",
    "'ll",
    "'re",
    END_OF_TEXT_TOKEN,
    END_OF_TEXT_TOKEN[:-1],
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "é",
    "²",
    "中",
    "😀",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return load_vocabulary(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def encode_with_reference(tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_with_bpe(vocabulary, texts) -> list[list[int]]:
    ids, offsets = bpe._encode_chunk(pa.array(texts, pa.string()), vocabulary)
    return [ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))]


def test_job_matches_reference_digests_without_shuffle(spark, library):
    texts = dict(sorted(load_sample_texts().items()))
    result = jobs.token_round_trip(spark, sample_data_dir("sf0.01"))
    assert collect_sorted_rows(result) == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            brute_force.sha256(text),
        )
        for (doc_id, text), ids in zip(
            texts.items(), encode_with_reference(library, texts.values()), strict=True
        )
    ]
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
    )
)
def test_texts_in_same_chunk_are_encoded_independently(vocabulary, library, texts):
    assert encode_with_bpe(vocabulary, texts) == encode_with_reference(library, texts)


def test_character_classes_match_reference_across_unicode_planes(vocabulary, library):
    chars = [
        chr(code_point)
        for code_point in [
            *range(0x3100),
            *range(0x3100, 0xD800, 31),
            *range(0xE000, 0x40000, 31),
        ]
    ]
    texts = [f"{char}'s 1{char}  {char}a" for char in chars]
    assert encode_with_bpe(vocabulary, texts) == encode_with_reference(library, texts)


def test_fragments_without_boundaries_match_reference_at_all_lengths(
    vocabulary, library
):
    rng = random.Random(1)
    lengths = [*range(1, bpe.SHORT_FRAGMENT_BYTES + 20), 20_000]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ("a", "=", "-=", "etaoin", "0123")
        for n in lengths
    ]
    assert encode_with_bpe(vocabulary, texts) == encode_with_reference(library, texts)


def test_splits_words_at_byte_pairs_absent_from_vocabulary(vocabulary, monkeypatch):
    merge_calls = []
    original_merge = bpe._merge_fragments
    monkeypatch.setattr(
        bpe,
        "_merge_fragments",
        lambda *args: merge_calls.append(args[:2]) or original_merge(*args),
    )
    encode_with_bpe(vocabulary, ["Iraqzone", "zone"])
    assert not any(b"qz" in token for token in vocabulary.tokens.to_pylist())
    assert bpe._to_binary_array(*merge_calls[0]).to_pylist() == [b"Iraq", b"zone"]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_preserves_edge_case_rows_and_columns(
    spark, vocabulary, library, packed
):
    rows = [
        (1, None),
        (2, ""),
        (3, f"a{END_OF_TEXT_TOKEN}\0 b "),
        (3, f"a{END_OF_TEXT_TOKEN}\0 b "),
        (None, "x"),
        (4, generate_prose(1, 100) * 4_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumns(
        {"ids": F.lit("replaced"), "_0": F.lit(7)}
    )
    decoded = bpe.decode(bpe.encode(docs, vocabulary, packed=packed), vocabulary)
    assert sorted(decoded.columns) == sorted(docs.columns)
    actual = records(decoded)
    assert sorted((row["text"], row["doc_id"]) for row in actual) == sorted(
        (text or "", doc_id) for doc_id, text in rows
    )
    for row, ids in zip(
        actual,
        encode_with_reference(library, [row["text"] for row in actual]),
        strict=True,
    ):
        assert row["ids"] == (struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        assert (row["a.b"], row["_0"], row["tags"]) == ("a.b", 7, [("k", 1)])


def test_encodes_special_tokens_as_text_when_disabled_and_replaces_invalid_utf8(
    spark, vocabulary, path
):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Synthetic text containing an invalid UTF-8 byte.
    docs = small(
        spark, "raw binary", [(b"a\xff " + END_OF_TEXT_TOKEN.encode(),)]
    ).select(F.col("raw").cast("string").alias("text"))
    assert collect_sorted_rows(bpe.encode(docs, vocabulary, specials=False)) == [
        (*encode_with_reference(tokenizer, [f"a\ufffd {END_OF_TEXT_TOKEN}"]),)
    ]


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(256), *range(50_250, 50_260)], k=length)
        for length in range(60)
    ]
    rows = [*enumerate(sequences), (60, None), (61, [64, None, -1, 65])]
    decoded = bpe.decode(small(spark, "number int, ids array<int>", rows), vocabulary)
    expected = [*library.decode_batch(sequences, skip_special_tokens=False), "", "ab"]
    assert collect_sorted_rows(decoded.drop("ids")) == list(enumerate(expected))
    malformed_ids = small(
        spark, "ids binary", [(None,), (struct.pack("<2I", 64, 2**32 - 1) + b"A",)]
    )
    assert collect_sorted_rows(
        bpe.decode(malformed_ids, vocabulary).select("text")
    ) == [("",), ("a",)]


def test_rejects_tokenizer_file_with_unsupported_normalizer(path, tmp_path):
    unsupported_config = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="normalizer"):
        load_vocabulary(str(tmp_path / "lower.json"))
