"""Byte-level BPE encoding and decoding that splits texts at guaranteed token boundaries.

Every merge produces a vocabulary token, so no merge can span a byte pair that does not occur in any token.
Texts are split at all such pairs and at the pre-tokenizer's word boundaries. The resulting fragments are short,
highly repetitive and independent, so each distinct fragment is encoded once per chunk, and a text's token ids
are the concatenated ids of its fragments. No shuffle is required.
"""

import heapq
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from wordtide.llm.arrays import iter_chunks, to_list_array, ranges
from wordtide.llm.corpus import quoted_col, to_valid_text
from wordtide.llm.vocabulary import BLANK, ID_MASK, NO_MERGE, Vocabulary

# Larger chunks deduplicate more fragments but use more memory.
CHUNK_BYTES = 2 << 20
# Fragments up to this length use vectorized merging, which is quadratic in length. Longer ones use a heap.
SHORT_FRAGMENT_BYTES = 48
# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    specials: bool = True,
) -> DataFrame:
    """Replace `text` with token `ids`: an array or, if `packed`, binary little-endian uint32 values.

    The ids match the tokenizers library, with no added tokens, truncation or padding. Special tokens in the text
    map to their ids; `specials=False` encodes them as ordinary text, which is safer for untrusted input.

    Null and empty texts produce no ids, and invalid UTF-8 is read as U+FFFD. There is no length limit, and ties
    between merges go to the leftmost. Rows are encoded independently and duplicates are preserved. Other columns
    pass through, except that an existing `ids` column is replaced. Empty input produces empty output.
    """

    def encode_texts(texts: pa.Array, vocab: Vocabulary) -> pa.Array:
        ids, bounds = _encode_chunk(
            texts, vocab if specials else vocab._replace(specials={})
        )
        return (
            _to_binary_array(ids.astype("<u4"), 4 * bounds)
            if packed
            else to_list_array(ids, np.diff(bounds))
        )

    ids_type = BinaryType() if packed else ArrayType(IntegerType())
    return _with_converted_column(
        docs, to_valid_text(), encode_texts, vocabulary, "ids", ids_type, dropped="text"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids`, in array or packed form, into a `text` column. Special tokens are included in the output.

    Null `ids` decode to an empty string. Null elements, unknown ids and the bytes of an incomplete packed id are
    skipped. Invalid UTF-8, e.g. from a truncated sequence, becomes U+FFFD. Other columns pass through, except
    that an existing `text` column is replaced.
    """

    def decode_ids(column: pa.Array, vocab: Vocabulary) -> pa.Array:
        ids, lengths = _flatten_ids(column)
        unknown_id = len(vocab.tokens) - 1
        tokens = vocab.tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        raw_texts = pc.binary_join(to_list_array(tokens, lengths), b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    is_packed = isinstance(encoded.schema["ids"].dataType, BinaryType)
    ids = F.coalesce("ids", F.lit(b"") if is_packed else F.array())
    return _with_converted_column(
        encoded, ids, decode_ids, vocabulary, "text", StringType()
    )


def _with_converted_column(
    df: DataFrame,
    source: Column,
    convert: Callable[[pa.Array, Vocabulary], pa.Array],
    vocabulary: Vocabulary,
    name: str,
    data_type: DataType,
    dropped: str | None = None,
) -> DataFrame:
    """Add column `name` by converting `source` in chunks. Other columns pass through under positional aliases."""
    other_cols = [
        column for column in df.columns if column.lower() not in (name, dropped)
    ]
    input_df = df.select(
        *[quoted_col(col).alias(f"_{i}") for i, col in enumerate(other_cols)],
        source.alias("text"),
    )
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(*broadcast_vocab.value)
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            yield chunk.set_column(len(other_cols), name, convert(chunk["text"], vocab))

    return input_df.mapInArrow(
        convert_batches,
        StructType([*input_df.schema[:-1], StructField(name, data_type)]),
    ).toDF(*other_cols, name)


def _encode_chunk(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts and return `(ids, bounds)`, where text i maps to `ids[bounds[i]:bounds[i + 1]]`."""
    data, text_bounds = _flatten_bytes(texts)
    special_starts, special_ends, special_ids = _find_special_tokens(
        data, text_bounds, vocabulary.specials
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[np.concatenate([text_bounds, special_starts, special_ends])] = True
    _mark_word_boundaries(data, is_boundary, vocabulary.classes)
    is_boundary[1:-1] |= ~vocabulary.joinable[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[ranges(special_starts + 1, special_ends - special_starts - 1)] = False

    fragment_bounds = np.flatnonzero(is_boundary)
    fragments = _to_binary_array(data, fragment_bounds).dictionary_encode()
    distinct_data, bounds = _flatten_bytes(fragments.dictionary)
    ids, n_ids = _merge_fragments(distinct_data, bounds, vocabulary)
    codes = fragments.indices.to_numpy()
    special_codes = codes[fragment_bounds.searchsorted(special_starts)]
    ids[bounds[special_codes]], n_ids[special_codes] = special_ids, 1

    counts = n_ids[codes]
    id_offsets = np.append(0, np.cumsum(counts))
    return (
        ids.astype(np.int32)[ranges(bounds[codes], counts)],
        id_offsets[fragment_bounds.searchsorted(text_bounds)],
    )


def _find_special_tokens(
    data: np.ndarray, text_bounds: np.ndarray, specials: dict[bytes, int]
) -> np.ndarray:
    """Return the start offsets, end offsets and ids of special tokens, using leftmost-longest matching."""
    matches = []
    if specials:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(specials, key=len, reverse=True)))
        )
        for bounds in pairwise(text_bounds.tolist()):
            matches += [
                (*match.span(), specials[match[0]])
                for match in pattern.finditer(data.data, *bounds)
            ]
    return np.array(matches, np.int64).reshape(-1, 3).T


def _mark_word_boundaries(
    data: np.ndarray, is_boundary: np.ndarray, classes: np.ndarray
) -> None:
    """Add word boundaries in place to `is_boundary`, which already marks the text boundaries.

    A word is a contraction, or a run of letters, numbers or other symbols with an optional leading space.
    A whitespace run is also a word, but its last character either stands alone or starts the next word.
    """
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    codepoints = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)
    char_classes = classes[codepoints]
    is_text_start = is_boundary[char_starts]
    is_word_start = is_text_start.copy()
    is_word_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        codepoints[:-1] != ord(" ")
    )
    is_word_start[:-1] |= (
        (char_classes[:-1] == BLANK) & (char_classes[1:] != BLANK) & ~is_text_start[1:]
    )

    apostrophes = np.flatnonzero(is_word_start & (codepoints == ord("'")))
    is_word_start = np.append(is_word_start, True)
    for suffix in CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(codepoints)]
        for offset, char in enumerate(suffix, start=1):
            matches = matches[
                (codepoints[matches + offset] == ord(char))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    is_boundary[char_starts] = is_word_start[:-1]


def _merge_fragments(
    data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return each fragment's token ids, stored at its start offset, and its token count.

    Short fragments with the same symbol count are batched as rows of one matrix. Each row either applies its
    highest-priority merge and moves to the next narrower batch, or is done because no merge applies.
    """
    ids = vocabulary.byte_ids[data]
    starts = bounds[:-1]
    lengths = np.diff(bounds)
    n_ids = lengths.copy()
    active_idx = np.empty(0, np.int64)
    symbols = merges = np.empty(
        (0, min(lengths.max(initial=0), SHORT_FRAGMENT_BYTES)), np.int64
    )
    for width in range(symbols.shape[1], 0, -1):
        new_idx = np.flatnonzero(lengths == width)
        new_symbols = ids[starts[new_idx, None] + np.arange(width)]
        new_merges = np.full(new_symbols.shape, NO_MERGE)
        new_merges[:, :-1] = vocabulary.merges_of(
            new_symbols[:, :-1], new_symbols[:, 1:]
        )
        active_idx = np.append(active_idx, new_idx)
        symbols = np.vstack([symbols, new_symbols])
        merges = np.vstack([merges, new_merges])

        done = (merges == NO_MERGE).all(axis=1)
        (
            ids[starts[active_idx[done], None] + np.arange(width)],
            n_ids[active_idx[done]],
        ) = (symbols[done], width)
        active_idx = active_idx[~done]
        symbols, merges = _merge_once(symbols[~done], merges[~done], vocabulary)

    long_idx = np.flatnonzero(lengths > SHORT_FRAGMENT_BYTES)
    merge_lookup = (
        dict(zip(vocabulary.pairs.tolist(), vocabulary.merges.tolist(), strict=True))
        if len(long_idx)
        else {}
    )
    for i in long_idx:
        merged = _merge_long_fragment(
            ids[bounds[i] : bounds[i + 1]].tolist(), merge_lookup
        )
        ids[starts[i] : starts[i] + len(merged)], n_ids[i] = merged, len(merged)
    return ids, n_ids


def _merge_once(
    symbols: np.ndarray, merges: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply each row's highest-priority merge. `merges` holds the merge of each symbol with its successor."""
    rows = np.arange(len(symbols))
    width = symbols.shape[1] - 1
    pos = merges.argmin(axis=1)
    merged = symbols[rows, pos] = merges[rows, pos] & ID_MASK
    keep_mask = np.arange(width + 1) != pos[:, None] + 1
    symbols = symbols[keep_mask].reshape(len(rows), width)
    merges = merges[keep_mask].reshape(len(rows), width)
    merges[rows, pos] = NO_MERGE
    with_prev = np.flatnonzero(pos > 0)
    with_next = np.flatnonzero(pos < width - 1)
    merges[with_prev, pos[with_prev] - 1] = vocabulary.merges_of(
        symbols[with_prev, pos[with_prev] - 1], merged[with_prev]
    )
    merges[with_next, pos[with_next]] = vocabulary.merges_of(
        merged[with_next], symbols[with_next, pos[with_next] + 1]
    )
    return symbols, merges


def _merge_long_fragment(ids: list[int], merges: dict[int, int]) -> list[int]:
    """Apply BPE merges to one fragment using a linked list of symbols and a min-heap of candidate merges."""
    # Marks deleted symbols and both ends of the list. Never part of a merge.
    sentinel = ID_MASK
    symbols = [sentinel, *ids, sentinel]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))

    def get_merge(pos: int) -> int | None:
        return merges.get(symbols[pos] << 32 | symbols[next_pos[pos]])

    heap = [
        (merge, pos)
        for pos in range(1, len(ids))
        if (merge := get_merge(pos)) is not None
    ]
    heapq.heapify(heap)
    while heap:
        merge, pos = heapq.heappop(heap)
        if merge == get_merge(pos):
            symbols[pos], symbols[next_pos[pos]] = merge & ID_MASK, sentinel
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (merge := get_merge(neighbour)) is not None:
                    heapq.heappush(heap, (merge, neighbour))
    return [symbol for symbol in symbols if symbol != sentinel]


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def _to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _flatten_ids(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids, with nulls replaced by -1, and the token count of each row."""
    if pa.types.is_list(ids.type):
        return ids.flatten().fill_null(-1).to_numpy(), ids.value_lengths().to_numpy()
    aligned_rows = [row[: len(row) // 4 * 4] for row in ids.to_pylist()]
    return np.frombuffer(b"".join(aligned_rows), "<u4"), np.array(
        [len(row) // 4 for row in aligned_rows]
    )
