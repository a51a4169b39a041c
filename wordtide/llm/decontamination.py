"""Detect benchmark contamination with approximate string matching based on the q-gram lemma.

A piece of m characters that matches a text span with at most k edits shares at least m + 1 - q(k + 1)
q-grams with that span, on at most k + 1 adjacent diagonals. Shared q-grams are counted in overlapping
diagonal bands, and only candidate regions that reach this threshold are aligned (Rasmussen et al.,
2006). The filter has no false negatives, and the alignment step removes its false positives.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import integer_divide
from wordtide.llm.arrays import iter_chunks, ranges, rolling_hashes, run_starts
from wordtide.llm.corpus import packed, row_key, settle, to_valid_text
from wordtide.llm.prefix_sums import with_prefix_sums

# The benchmark is broadcast in blocks of this many characters, plus twice as many for their excerpts.
# Each block requires one corpus scan, and only one block is held in memory at a time.
BLOCK_CHARS = 1 << 20
# Per-task memory limits: the number of q-gram hits and of candidate regions processed at once.
SLAB_HITS = 1 << 20
REGIONS_PER_BATCH = 1 << 12
BAND_STRIDE = 16
# Items of at least this length must be allowed their full edit budget.
SHORT_CHARS = 40
# Shorter items occur by chance in long texts, so by default their matches are reported but do not flag a document.
MIN_CONTAMINATION_CHARS = 20

_SPACE = ord(" ")
# Separates concatenated texts. It is outside the Unicode range, so it never matches a character.
_SEPARATOR_CODE_POINT = 0x110000
_MATCHES_SCHEMA = "row_key string, doc_id long, item_id long, start long, end long, edits long, n_chars long"
_PIECES_ARROW_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "piece": pa.binary(), "excerpts": pa.list_(pa.binary())}
)


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate matching of benchmark items.

    Each item is split into equal pieces of between `piece_chars` and twice that length. A piece may match
    with one edit per `chars_per_edit` characters, so an item within that budget is always found. Excerpts,
    sliding windows of `excerpt_chars` with 50% overlap, are matched the same way. They detect any partial
    quotation of 1.5 times their length (about sixteen words), regardless of its offset in the item.

    For short items, the edit budget is capped so that at least one q-gram stays intact. An item under `q`
    characters is treated as a single q-gram and must match exactly. Items under `min_chars` are skipped.
    """

    chars_per_edit: int = 10
    q: int = 8
    piece_chars: int = 96
    min_chars: int = 1
    # One character below the length that allows another edit, where the q-gram filter is most selective.
    excerpt_chars: int = 69

    def __post_init__(self) -> None:
        if not 0 < self.q < self.chars_per_edit or self.min_chars < 1:
            raise ValueError(
                "the lemma needs 0 < q < chars_per_edit, and min_chars must be positive"
            )
        if not SHORT_CHARS <= self.excerpt_chars <= self.piece_chars:
            raise ValueError(
                f"excerpt_chars must lie from {SHORT_CHARS} to piece_chars"
            )
        lengths = np.arange(SHORT_CHARS, 2 * self.piece_chars)
        if (self.budget(lengths) < lengths // self.chars_per_edit).any():
            raise ValueError(
                f"pieces of {SHORT_CHARS} characters could occur without sharing a q-gram; lower q"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each piece length."""
        return np.minimum(
            lengths // self.chars_per_edit, np.maximum(lengths // self.q - 1, 0)
        )


class _QGramIndex(NamedTuple):
    """Inverted index from q-gram hash bucket to positions in a block's pieces and excerpts, for one `q`."""

    q: int
    item_ids: np.ndarray
    is_excerpt: np.ndarray
    letters: np.ndarray
    lengths: np.ndarray
    slot_starts: np.ndarray
    # Postings encoded as (piece << 32) - offset in piece. Adding a text position gives the packed piece and diagonal.
    places: np.ndarray


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per benchmark match, with `doc_id`, `item_id`, `start`, `end`, `edits` and `n_chars`.

    Matching is case-insensitive and collapses whitespace. Offsets are in code points of the original
    text, end exclusive. Adjacent parts of an item are merged into one match, whose `edits` is the sum over
    its pieces or, if no whole piece matched, that of its best excerpt. `n_chars` is the length of the longest
    matched part, which lets callers distinguish quotations from chance matches. Each diagonal band yields
    one alignment, chosen by fewest edits, then earliest end, then earliest start. Occurrences of a very
    short item that start in the same band are therefore reported once.

    Null and empty texts, on either side, never match. Texts and items are never truncated.
    Rows are searched independently, so duplicate rows produce duplicate matches, and null ids stay null.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(
        row_key(docs),
        F.col("doc_id").cast("long").alias("doc_id"),
        to_valid_text().alias("text"),
    )
    pieces = _split_benchmark(benchmark, tolerance, block_chars)
    last_block = pieces.agg(F.max("block")).first()[0]

    def search_block(block: int) -> DataFrame:
        block_table = (
            pieces.filter(F.col("block") == block).orderBy("item_id", "piece").toArrow()
        )
        indexes = spark.sparkContext.broadcast(
            [tuple(index) for index in _build_indexes(block_table, tolerance)]
        )
        try:
            return settle(
                texts.mapInArrow(
                    lambda batches: _search_batches(batches, indexes.value, tolerance),
                    _MATCHES_SCHEMA,
                ),
                "leaks",
            )
        finally:
            indexes.destroy()

    if last_block is None:
        return spark.createDataFrame([], _MATCHES_SCHEMA)
    return reduce(DataFrame.union, map(search_block, range(last_block + 1)))


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    telling_chars: int = MIN_CONTAMINATION_CHARS,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the distinct `leaks` from `find_leaks` for each input row.

    A row is contaminated if any of its matches has `n_chars >= telling_chars`.
    """
    match_struct = F.struct("start", "end", "item_id", "edits", "n_chars")
    leaks = find_leaks(docs, benchmark, tolerance).groupBy("row_key")
    leaks = leaks.agg(
        F.sort_array(F.collect_set(match_struct)).alias("leaks"),
        F.max("n_chars").alias("longest"),
    )
    joined = docs.select(row_key(docs), "doc_id").join(leaks, "row_key", "left")
    contaminated = F.coalesce(F.col("longest") >= telling_chars, F.lit(False)).alias(
        "contaminated"
    )
    return joined.select(
        "doc_id", contaminated, F.coalesce("leaks", F.array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    telling_chars: int = MIN_CONTAMINATION_CHARS,
) -> DataFrame:
    """Drop the rows of `docs` that `flag_leaks` would flag as contaminated, leaving all columns unchanged."""
    leaks = find_leaks(
        docs,
        benchmark,
        replace(tolerance, min_chars=max(tolerance.min_chars, telling_chars)),
    )
    contaminated_keys = settle(
        leaks.filter(F.col("n_chars") >= telling_chars).select("row_key").distinct(),
        "leaking",
    )
    return packed(docs).join(contaminated_keys, "row_key", "anti").select("row.*")


def _split_benchmark(
    benchmark: DataFrame, tolerance: MatchTolerance, block_chars: int
) -> DataFrame:
    """Split items into rows of `item_id`, `piece`, the `excerpts` starting in that piece, and broadcast `block`."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            rows = []
            for item_id, text in zip(
                chunk["item_id"].to_pylist(), chunk["text"].to_pylist(), strict=True
            ):
                chars = _normalize_texts([text.strip()], 0)[0]
                rows += [
                    dict(zip(_PIECES_ARROW_SCHEMA.names, (item_id, *part), strict=True))
                    for part in _split_item(chars, tolerance)
                ]
            yield pa.RecordBatch.from_pylist(rows, _PIECES_ARROW_SCHEMA)

    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), to_valid_text().alias("text")
    )
    pieces = settle(
        items.mapInArrow(
            split_batches, "item_id long, piece binary, excerpts array<binary>"
        ).distinct(),
        "pieces",
    )
    running_totals = with_prefix_sums(
        pieces, [], ["item_id", "piece"], n_bytes=F.octet_length("piece")
    )
    block = integer_divide(
        F.col("n_bytes") - 1, 4 * max(block_chars, 2 * tolerance.piece_chars)
    )
    return settle(
        running_totals.select(*_PIECES_ARROW_SCHEMA.names, block.alias("block")),
        "blocks",
    )


def _split_item(
    chars: np.ndarray, tolerance: MatchTolerance
) -> Iterator[tuple[bytes, list[bytes]]]:
    """Yield each piece of an item with the excerpts that start in it. The last excerpt ends at the item's end."""
    if len(chars) < tolerance.min_chars:
        return
    n_pieces = max(len(chars) // tolerance.piece_chars, 1)
    width = tolerance.excerpt_chars
    last_start = len(chars) - width
    starts = np.array(
        [*range(0, last_start, width // 2), last_start] if last_start > 0 else [], int
    )
    bounds = np.arange(n_pieces + 1) * len(chars) // n_pieces
    for (start, stop), excerpt_starts in zip(
        pairwise(bounds),
        np.split(starts, starts.searchsorted(bounds[1:-1])),
        strict=True,
    ):
        yield chars[start:stop].tobytes(), [
            chars[offset : offset + width].tobytes() for offset in excerpt_starts
        ]


def _normalize_texts(
    texts: list[str], padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Case-fold texts, collapse whitespace and concatenate them into one separator-padded code point array.

    Also returns each code point's offset and each text's start offset, both before whitespace was collapsed.
    """
    # U+0130 is the only character that grows when lowercased, and final sigma is context-dependent.
    folded = [text.replace("İ", "i").lower().replace("ς", "σ") for text in texts]
    chars = np.frombuffer(
        ("\0" * padding).join(["", *folded, ""]).encode("utf-32-le"), np.uint32
    ).copy()
    text_starts = np.cumsum([padding, *(len(text) + padding for text in folded)])
    chars[ranges(text_starts - padding, np.full(len(text_starts), padding))] = (
        _SEPARATOR_CODE_POINT
    )
    space_mask = (
        (chars == _SPACE) | (chars - np.uint32(0x09) <= 0x0D - 0x09) | (chars == 0xA0)
    )
    np.putmask(chars, space_mask, _SPACE)
    space_mask[1:] &= space_mask[:-1].copy()
    space_mask[:1] = False
    source_offsets = np.flatnonzero(~space_mask)
    return chars[source_offsets], source_offsets, text_starts


def _hash_qgrams(chars: np.ndarray, q: int, n_buckets: int) -> np.ndarray:
    """Return the hash bucket of each q-gram. Collisions only add candidate regions and never drop a match."""
    hashes = rolling_hashes(chars, q)
    return ((hashes ^ (hashes >> 15)) * np.uint32(0x2C1B3C6D)) >> np.uint32(
        33 - n_buckets.bit_length()
    )


def _build_indexes(block: pa.Table, tolerance: MatchTolerance) -> list[_QGramIndex]:
    """Build one index for pieces of at least `q` characters, and one for each shorter length."""
    rows_by_q = defaultdict(list)
    for row in block.to_pylist():
        rows_by_q[min(len(row["piece"]) // 4, tolerance.q)].append(row)
    return [_build_index(rows, q) for q, rows in rows_by_q.items()]


def _build_index(rows: list[dict], q: int) -> _QGramIndex:
    pieces = [
        np.frombuffer(part, np.uint32)
        for row in rows
        for part in (row["piece"], *row["excerpts"])
    ]
    n_parts = np.array([1 + len(row["excerpts"]) for row in rows])
    item_ids = np.repeat(np.array([row["item_id"] for row in rows], object), n_parts)
    is_excerpt = ranges(np.zeros_like(n_parts), n_parts) > 0
    lengths = np.array([len(piece) for piece in pieces])
    chars = np.zeros((len(pieces), lengths.max()), np.uint32)
    chars[np.arange(chars.shape[1]) < lengths[:, None]] = np.concatenate(pieces)

    n_qgrams = lengths - q + 1
    piece_ids = np.repeat(np.arange(len(pieces)), n_qgrams)
    positions = ranges(np.zeros_like(n_qgrams), n_qgrams)
    n_buckets = 1 << min(len(positions).bit_length() + 4, 23)
    buckets = _hash_qgrams(chars.ravel(), q, n_buckets)[
        piece_ids * chars.shape[1] + positions
    ]
    bucket_starts = np.append(
        0, np.cumsum(np.bincount(buckets, minlength=n_buckets))
    ).astype(np.int32)
    postings = ((piece_ids << 32) - positions)[np.argsort(buckets)]
    return _QGramIndex(q, item_ids, is_excerpt, chars, lengths, bucket_starts, postings)


def _search_batches(
    batches: Iterator[pa.RecordBatch],
    index_tuples: list[tuple],
    tolerance: MatchTolerance,
) -> Iterator[pa.RecordBatch]:
    indexes = [
        (index, np.diff(index.slot_starts) > 0)
        for index in map(_QGramIndex._make, index_tuples)
    ]
    max_gap = (
        max(index.letters.shape[1] for index, _ in indexes) // tolerance.chars_per_edit
        + 1
    )
    # Pad texts by a full band so that no match spans two texts and no band contains matches from two texts.
    padding = BAND_STRIDE + 2 * max_gap
    for chunk in iter_chunks(batches, 1 << 19):
        chars, source_offsets, text_starts = _normalize_texts(
            chunk["text"].to_pylist(), padding
        )
        for index, is_occupied in indexes:
            alignments = []
            for piece_id, start, end, edits in _iter_alignments(
                chars, index, is_occupied, tolerance
            ):
                offsets = source_offsets[start:end][
                    chars[start:end] != _SEPARATOR_CODE_POINT
                ]
                row = np.searchsorted(text_starts, offsets[0], "right") - 1
                alignments.append(
                    (
                        int(row),
                        piece_id,
                        int(offsets[0] - text_starts[row]),
                        int(offsets[-1] + 1 - text_starts[row]),
                        edits,
                    )
                )
            if matches := _merge_alignments(alignments, index, max_gap):
                rows, *columns = zip(*matches, strict=True)
                named_columns = zip(
                    ("item_id", "start", "end", "edits", "n_chars"),
                    columns,
                    strict=True,
                )
                key_columns = {
                    name: chunk[name].take(list(rows)) for name in ("row_key", "doc_id")
                }
                yield pa.record_batch(
                    key_columns
                    | {
                        name: pa.array(values, pa.int64())
                        for name, values in named_columns
                    }
                )


def _iter_alignments(
    chars: np.ndarray,
    index: _QGramIndex,
    is_occupied: np.ndarray,
    tolerance: MatchTolerance,
) -> Iterator[tuple]:
    regions = _find_candidate_regions(chars, index, is_occupied, tolerance)
    for batch_start in range(0, len(regions), REGIONS_PER_BATCH):
        yield from _align_regions(
            chars,
            regions[batch_start : batch_start + REGIONS_PER_BATCH],
            index,
            tolerance,
        )


def _find_candidate_regions(
    chars: np.ndarray,
    index: _QGramIndex,
    is_occupied: np.ndarray,
    tolerance: MatchTolerance,
) -> np.ndarray:
    """Return the piece and first diagonal, packed like `index.places`, of each stride where a band meets the hit threshold."""
    buckets = _hash_qgrams(chars, index.q, len(is_occupied))
    positions = np.flatnonzero(is_occupied[buckets])
    posting_starts = index.slot_starts[buckets[positions]]
    hit_counts = index.slot_starts[buckets[positions] + 1] - posting_starts
    cumulative_hits = np.append(0, np.cumsum(hit_counts))
    max_edits = tolerance.budget(index.lengths)
    min_hits = index.lengths + 1 - index.q * (max_edits + 1)
    max_length = index.letters.shape[1]

    regions, start = [np.empty(0, np.int64)], 0
    while start < len(positions):
        # Batches overlap by the maximum match length, so every match is fully contained in at least one.
        next_start = max(
            np.searchsorted(cumulative_hits, cumulative_hits[start] + SLAB_HITS),
            start + max_length,
        )
        batch = slice(start, next_start + max_length + max_edits.max())
        diagonals = index.places[ranges(posting_starts[batch], hit_counts[batch])]
        diagonals += np.repeat(positions[batch] + max_length, hit_counts[batch])
        diagonals.sort()
        piece_ids = diagonals >> 32
        # The band starting at a hit meets the threshold if it also contains the last of `min_hits` consecutive hits.
        last_hit = np.arange(len(diagonals)) + min_hits[piece_ids] - 1
        is_candidate = (last_hit < len(diagonals)) & (
            diagonals.take(last_hit, mode="clip") - diagonals <= max_edits[piece_ids]
        )
        regions.append(np.unique(diagonals[is_candidate] // BAND_STRIDE * BAND_STRIDE))
        start = next_start
    return np.unique(np.concatenate(regions))


def _align_regions(
    chars: np.ndarray,
    regions: np.ndarray,
    index: _QGramIndex,
    tolerance: MatchTolerance,
) -> Iterator[tuple[int, ...]]:
    """Yield (piece, start, end, edits) for each region's best banded alignment, if within the edit budget.

    The dynamic program is vectorized across regions and advances one piece character at a time. Each cell
    stores `edits * width + start_diagonal`, where `start_diagonal` is the alignment's starting offset in the band.
    """
    max_length = index.letters.shape[1]
    margin = max_length // tolerance.chars_per_edit
    width = BAND_STRIDE + 2 * margin
    piece_ids, starts = regions >> 32, (regions & 0xFFFFFFFF) - max_length - margin
    texts = chars.take(starts[:, None] + np.arange(width + max_length), mode="clip")
    lengths, diagonals = index.lengths[piece_ids], np.arange(width, dtype=np.int32)
    cells = np.tile(diagonals, (len(regions), 1))
    for prefix_len in range(1, max_length + 1):
        mismatches = (
            texts[:, prefix_len - 1 : prefix_len - 1 + width]
            != index.letters[piece_ids, prefix_len - 1, None]
        )
        deletion_costs = cells[:, 1:] + width
        cells = cells + mismatches * np.int32(width)
        np.minimum(cells[:, :-1], deletion_costs, out=cells[:, :-1])
        cells = (
            np.minimum.accumulate(cells - diagonals * width, axis=1) + diagonals * width
        )
        is_active = cells.min(axis=1) // width <= tolerance.budget(lengths)
        for i in np.flatnonzero(is_active & (lengths == prefix_len)):
            end_diagonal = cells[i].argmin()
            edits, start_diagonal = divmod(int(cells[i, end_diagonal]), width)
            yield int(piece_ids[i]), max(int(starts[i]) + start_diagonal, 0), int(
                starts[i] + end_diagonal + prefix_len
            ), edits
        is_active &= lengths > prefix_len
        if not is_active.all():
            piece_ids, starts, texts, lengths, cells = (
                values[is_active]
                for values in (piece_ids, starts, texts, lengths, cells)
            )
            if not len(piece_ids):
                return


def _merge_alignments(
    alignments: list[tuple[int, ...]], index: _QGramIndex, max_gap: int
) -> list[tuple]:
    """Keep the best of each piece's overlapping alignments, then merge adjacent alignments of the same item.

    Returns (row, item_id, start, end, edits, n_chars) tuples.
    """
    deduped: list[tuple[int, ...]] = []
    for alignment in sorted(alignments):
        row, piece_id, start, _, edits = alignment
        if (
            deduped
            and deduped[-1][:2] == (row, piece_id)
            and start < deduped[-1][2] + index.lengths[piece_id] // 2
        ):
            deduped[-1] = alignment if edits < deduped[-1][4] else deduped[-1]
        else:
            deduped.append(alignment)

    item_starts = run_starts(index.item_ids)
    keyed_by_item = [
        (row, np.searchsorted(item_starts, piece_id, "right"), *rest, piece_id)
        for row, piece_id, *rest in deduped
    ]
    matches: list[tuple] = []
    edits_by_piece: dict[int, int] = {}
    for row, _, start, end, edits, piece_id in sorted(keyed_by_item):
        item_id = index.item_ids[piece_id]
        if (
            matches
            and matches[-1][:2] == (row, item_id)
            and start <= matches[-1][3] + max_gap
            and piece_id not in edits_by_piece
        ):
            matches[-1] = (
                row,
                item_id,
                matches[-1][2],
                max(end, matches[-1][3]),
                edits_by_piece,
            )
        else:
            edits_by_piece = {}
            matches.append((row, item_id, start, end, edits_by_piece))
        edits_by_piece[piece_id] = edits
    return [
        (*match, _count_match_edits(parts, index), index.lengths[[*parts]].max())
        for *match, parts in matches
    ]


def _count_match_edits(edits_by_piece: dict[int, int], index: _QGramIndex) -> int:
    """Sum the edits of a match's pieces, falling back to its best excerpt if no whole piece matched.

    Excerpts overlap the pieces and each other, so summing their edits would double-count.
    """
    piece_edits = [
        edits
        for piece_id, edits in edits_by_piece.items()
        if not index.is_excerpt[piece_id]
    ]
    return sum(piece_edits) if piece_edits else min(edits_by_piece.values())
