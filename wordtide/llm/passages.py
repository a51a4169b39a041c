"""Deduplicate passages across documents with sharded Aho-Corasick automata.

1. Fingerprint every sliding window to find duplicate passages and their locations in earlier documents.
2. Extract those passages from the earlier texts and route them to the tasks whose documents may contain them.
3. In each task, compile the passages into size-bounded automata and scan the task's documents
   with them. Only exact matches are removed.

Broadcasting every automaton to every task would be quadratic in corpus size. A 64-bit fingerprint
collision can leave a duplicate in place, but never causes other text to be removed.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import integer_divide
from wordtide.llm import postings
from wordtide.llm.arrays import (
    iter_chunks,
    ranges,
    rolling_hashes,
    run_lengths,
    run_starts,
    mix64,
    word_hashes,
)
from wordtide.llm.corpus import (
    pack_non_text_columns,
    deduplicate_by_id,
    settle,
    restore_columns,
)

WINDOW_WORDS = 50
# Limit on total passage characters per automaton. Each character uses about 50 bytes.
MAX_AUTOMATON_CHARS = 1 << 19
# To limit automaton depth, split long passages into overlapping segments and replace long words with their digest.
WINDOWS_PER_SEGMENT = 512
_LONG_WORD_RE = re.compile(rb"(?<= )[^ ]{65,}")
_BYTES_PER_WORD = 5

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, text binary"

Passages = dict[bytes, int]


def remove_duplicate_passages(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Remove every window of `window_size` words that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_words`, `n_removed`, the `removed` word ranges (zero-based, end-exclusive), and
    the remaining words joined by spaces as `text`. Windows are matched against the original input, so the
    first document containing a passage keeps all its occurrences. Null or blank text has no words, and
    texts are never truncated. Rows are deduplicated by `doc_id`, keeping the maximum text; rows with a
    null id are not compared with any other. Other columns are ignored. Empty input produces an empty
    result.
    """
    if window_size < 1:
        raise ValueError("width must be positive")
    texts = deduplicate_by_id(docs)
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    duplicate_runs = settle(
        _find_duplicate_runs(texts_with_id, window_size), "recurrences"
    )

    passage_key = ["origin", "start", "n_windows"]
    origin_spans = (
        duplicate_runs.select(*passage_key)
        .distinct()
        .groupBy(F.col("origin").alias("doc_id"))
    )
    origin_spans = origin_spans.agg(
        F.collect_list(F.struct("start", "n_windows")).alias("places")
    )
    passages = texts_with_id.join(origin_spans, "doc_id").mapInArrow(
        lambda batches: _extract_passages(batches, window_size),
        "origin long, start int, n_windows long, passage binary",
    )
    passages_by_doc = duplicate_runs.join(passages, passage_key).groupBy("doc_id")
    passages_by_doc = passages_by_doc.agg(
        F.collect_list(F.struct("passage", "origin")).alias("passages")
    )

    texts_without_id = texts.filter(F.col("doc_id").isNull())
    texts_to_scan = texts_with_id.join(passages_by_doc, "doc_id", "left").unionByName(
        texts_without_id, allowMissingColumns=True
    )
    cleaned = texts_to_scan.mapInArrow(
        lambda batches: _remove_passages_from_batches(batches, max_automaton_chars),
        _RESULT_SCHEMA,
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def with_deduplicated_text(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Apply `remove_duplicate_passages`, keeping all rows and columns. Texts with no words removed are unchanged."""
    updates = (
        remove_duplicate_passages(docs, window_size)
        .filter(F.col("n_removed") > 0)
        .select("doc_id", F.col("text").alias("kept"))
    )
    joined = docs.select(pack_non_text_columns(docs), "doc_id", "text").join(
        settle(updates, "shortened"), "doc_id", "left"
    )
    return restore_columns(joined.withColumn("text", F.coalesce("kept", "text")), docs)


def _find_duplicate_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """For each `doc_id`, find runs of `n_windows` windows that also occur at `start` in the earlier document `origin`."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = postings.compute_bucket_count(
        texts.sparkSession, n_bytes // _BYTES_PER_WORD
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, postings.CHUNK_BYTES):
            keys, doc_ids, marks = _build_window_postings(chunk, window_size)
            yield postings.pack_postings(n_buckets, keys, doc_ids=doc_ids, marks=marks)

    packed = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_postings,
        "bucket int, keys array<long>, doc_ids array<long>, marks array<int>",
    )
    matches = postings.reduce_by_bucket(
        packed,
        n_buckets,
        _match_earlier_windows,
        "doc_id long, mark int, origin long, start int",
    )

    window_spec = Window.partitionBy("doc_id").orderBy("mark")
    alignment = F.struct(integer_divide(F.col("mark"), 2) - F.col("start"), "origin")
    continues_run = (F.col("mark") % 2 == 1) & (
        F.lag(alignment).over(window_spec) == alignment
    )
    continues_run &= (F.lag("start").over(window_spec) + 1 == F.col("start")) & (
        F.col("start") % WINDOWS_PER_SEGMENT != 0
    )
    with_run_starts = matches.withColumn(
        "run", F.when(continues_run, None).otherwise(F.col("mark"))
    )
    runs = with_run_starts.withColumn(
        "run", F.max("run").over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = runs.groupBy("doc_id", "run", "origin").agg(
        F.min("start").alias("start"), F.count("*").alias("n_windows")
    )
    return runs.drop("run").distinct()


def _build_window_postings(
    chunk: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return keys, document ids and marks for each text's distinct windows. The chunk must be sorted by id.

    A mark is `2 * first_position + flag`. The flag is 1 if the window and its predecessor are adjacent wherever
    either occurs in the text. Only such windows may be merged into a passage, so it matches every occurrence.

    A window shared by several texts in the chunk is emitted under its unsalted key only for the first text.
    The others are matched to that text on a salted key, which prevents key skew from heavily duplicated windows.
    """
    hashes, doc_offsets = word_hashes(chunk["text"].to_pylist())
    window_counts = np.maximum(np.diff(doc_offsets) - window_size + 1, 0)
    window_starts = ranges(doc_offsets[:-1], window_counts)
    keys = rolling_hashes(hashes, window_size)[window_starts]
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), window_counts)
    positions = window_starts - np.repeat(doc_offsets[:-1], window_counts)

    duplicate_idx = postings.find_duplicate_key_indices(keys)
    duplicate_idx = duplicate_idx[np.lexsort((duplicate_idx, keys[duplicate_idx]))]
    group_starts = run_starts(keys[duplicate_idx], doc_ids[duplicate_idx])
    first_in_doc = duplicate_idx[group_starts]
    distances = duplicate_idx - np.repeat(
        first_in_doc, run_lengths(group_starts, len(duplicate_idx))
    )
    repeat_signatures = np.zeros(len(keys), np.uint64)
    repeat_signatures[first_in_doc] = np.add.reduceat(
        np.where(distances > 0, mix64(distances), np.uint64(0)), group_starts
    )
    marks = (
        2 * positions + (repeat_signatures == np.roll(repeat_signatures, 1))
    ).astype(np.int32)

    group_starts = run_starts(keys[first_in_doc])
    doc_counts = run_lengths(group_starts, len(first_in_doc))
    first_in_chunk = np.repeat(first_in_doc[group_starts], doc_counts)
    is_shared = np.repeat(doc_counts > 1, doc_counts)
    salted_keys = mix64(keys[first_in_doc] ^ mix64(doc_ids[first_in_chunk]))[is_shared]
    unsalted_mask = np.ones(len(keys), bool)
    unsalted_mask[duplicate_idx] = False
    unsalted_mask[first_in_chunk] = True
    posting_idx = np.concatenate(
        [np.flatnonzero(unsalted_mask), first_in_doc[is_shared]]
    )
    return (
        np.concatenate([keys[unsalted_mask], salted_keys]),
        doc_ids[posting_idx],
        marks[posting_idx],
    )


def _match_earlier_windows(
    keys: np.ndarray, doc_ids: np.ndarray, marks: np.ndarray
) -> pa.RecordBatch:
    duplicate_idx = postings.find_duplicate_key_indices(keys)
    duplicate_idx = duplicate_idx[
        np.lexsort((doc_ids[duplicate_idx], keys[duplicate_idx]))
    ]
    group_starts = run_starts(keys[duplicate_idx])
    origin_idx = np.repeat(
        duplicate_idx[group_starts], run_lengths(group_starts, len(duplicate_idx))
    )
    later_idx = np.flatnonzero(doc_ids[duplicate_idx] > doc_ids[origin_idx])
    later_idx = later_idx[np.argsort(duplicate_idx[later_idx])]
    duplicate_idx = duplicate_idx[later_idx]
    origin_idx = origin_idx[later_idx]
    return pa.record_batch(
        {
            "doc_id": doc_ids[duplicate_idx],
            "mark": marks[duplicate_idx],
            "origin": doc_ids[origin_idx],
            "start": marks[origin_idx] // 2,
        }
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for origin, text, locations in zip(
            batch["doc_id"].to_pylist(), batch["text"], batch["places"], strict=True
        ):
            words = text.as_py().split()
            for offset in range(0, len(locations), WINDOWS_PER_SEGMENT):
                starts, counts = locations.values.slice(
                    offset, WINDOWS_PER_SEGMENT
                ).flatten()
                spans = zip(starts.to_pylist(), counts.to_pylist(), strict=True)
                passages = [
                    _join_with_padding(words[start : start + count + window_size - 1])
                    for start, count in spans
                ]
                origins = np.full(len(passages), origin)
                yield pa.record_batch(
                    {
                        "origin": origins,
                        "start": starts,
                        "n_windows": counts,
                        "passage": passages,
                    }
                )


def _join_with_padding(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that matches align with word boundaries."""
    padded = b" ".join([b"", *words, b""])
    if max(map(len, words), default=0) <= 64:
        return padded
    return _LONG_WORD_RE.sub(
        lambda match: b"\t" + hashlib.sha256(match[0]).hexdigest().encode(), padded
    )


def _remove_passages_from_batches(
    batches: Iterator[pa.RecordBatch], max_automaton_chars: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        doc_ids = chunk["doc_id"].to_pylist()
        words = [text.split() for text in chunk["text"].to_pylist()]
        texts = [_join_with_padding(doc_words).decode("latin-1") for doc_words in words]
        matched_spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for row_indices, passages in _shard_passages(
            chunk["passages"], max_automaton_chars
        ):
            automaton = _build_automaton(passages)
            for row_idx in row_indices:
                if (doc_id := doc_ids[row_idx]) is not None:
                    matches = automaton.iter(texts[row_idx])
                    matched_spans[row_idx] += _merge_spans(
                        (end - size + 1, end)
                        for end, (size, origin) in matches
                        if origin < doc_id
                    )
        removed = [
            _spans_to_word_ranges(text, _merge_spans(spans))
            for text, spans in zip(texts, matched_spans, strict=True)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": pa.array(map(len, words), pa.int64()),
                "n_removed": pa.array(
                    [sum(end - start for start, end in spans) for spans in removed],
                    pa.int64(),
                ),
                "removed": pa.array(removed, pa.list_(_SPAN_TYPE)),
                "text": pa.array(map(_remove_word_ranges, words, removed), pa.binary()),
            }
        )


def _shard_passages(
    passages_by_row: pa.ListArray, max_automaton_chars: int
) -> Iterator[tuple[range, Passages]]:
    """Yield size-bounded shards of passages, each with the range of rows to scan with its automaton."""
    start_idx, passages, n_chars = 0, {}, 0
    for row_idx, entries in enumerate(passages_by_row):
        for entry in entries.as_py() or ():
            passage = entry["passage"]
            origin = entry["origin"]
            if passage not in passages:
                if passages and n_chars + len(passage) > max_automaton_chars:
                    yield range(start_idx, row_idx + 1), passages
                    start_idx, passages, n_chars = row_idx, {}, 0
                n_chars += len(passage)
            passages[passage] = min(origin, passages.get(passage, origin))
    if passages:
        yield range(start_idx, len(passages_by_row)), passages


def _build_automaton(passages: Passages) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for passage, origin in passages.items():
        automaton.add_word(passage.decode("latin-1"), (len(passage), origin))
    automaton.make_automaton()
    return automaton


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or touching spans. Each span starts and ends on a space."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _spans_to_word_ranges(
    text: str, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    word_ranges, char_offset, word_offset = [], 0, 0
    for start, end in spans:
        start_word = word_offset + text.count(" ", char_offset, start)
        char_offset = end
        word_offset = start_word + text.count(" ", start, end)
        word_ranges.append((start_word, word_offset))
    return word_ranges


def _remove_word_ranges(words: list[bytes], removed: list[tuple[int, int]]) -> bytes:
    retained_words, position = [], 0
    for start, end in removed:
        retained_words += words[position:start]
        position = end
    return b" ".join(retained_words + words[position:])
