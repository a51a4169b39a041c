"""NumPy building blocks for tasks: bounded chunks of text, words, and 64-bit fingerprints."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# What a row costs besides its text, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 64


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about `limit` bytes, or list items, in their column `text`, which holds no nulls."""
    for batch in batches:
        length = (
            pc.list_value_length
            if pa.types.is_list(batch["text"].type)
            else pc.binary_length
        )
        ends = np.cumsum(length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES)
        for start, stop in pairwise([*run_starts(ends // limit), len(batch)]):
            yield batch.slice(start, stop - start)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a new run of rows begins that are equal in all the columns."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(opens)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """The lengths of the runs that begin at `starts` among `total` rows."""
    return np.diff(starts, append=total)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range, one range after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive stretches of `values` as an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers, after SplitMix64."""
    mixed = values.view(np.uint64) + np.uint64(_HASH_MULTIPLIER)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint for every word of the texts, and bounds: text i has `hashes[bounds[i]:bounds[i + 1]]`."""
    joined = b" ".join([b"", *texts, b" " * 16])
    data = np.frombuffer(joined, np.uint8)
    blank = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    eights = np.ndarray(len(data) - 7, "<u8", joined, strides=1)
    first = eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first + lengths.view(np.uint64) * np.uint64(_HASH_MULTIPLIER))
    longer = np.flatnonzero(lengths > 8)
    second = (
        eights[starts[longer] + 8] & _LOW_BYTE_MASKS[np.minimum(lengths[longer] - 8, 8)]
    )
    hashes[longer] = mix64(hashes[longer] ^ second)
    longest = longer[lengths[longer] > 16]
    spans = zip(starts[longest].tolist(), lengths[longest].tolist(), strict=True)
    hashes[longest] = [
        xxhash.xxh3_64_intdigest(joined[start : start + length])
        for start, length in spans
    ]

    return hashes, np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial fingerprint of every `width` consecutive unsigned values, in their own type."""
    if width == 1 or len(values) < width:
        return values[: max(len(values) - width + 1, 0)]
    half = width // 2
    modulus = 1 << 8 * values.itemsize
    halves = rolling_hashes(values, half)
    hashes = (
        halves[:-half] * values.dtype.type(pow(_HASH_MULTIPLIER, half, modulus))
        + halves[half:]
    )
    return (
        hashes[:-1] * values.dtype.type(_HASH_MULTIPLIER % modulus)
        + values[width - 1 :]
        if width % 2
        else hashes
    )
