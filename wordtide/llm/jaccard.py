"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

Two sets that meet the similarity threshold have overlapping prefixes under any global ordering.
Candidate pairs are generated from prefixes in ascending frequency order, filtered by prefix overlap
under two other orderings, and only then verified by computing their intersection (Rong et al., 2013).

Each document is represented by its distinct shingles of `width` words, with A-Z lowercased. A shorter
text yields one shingle; a null or blank text yields none and has no matches. Texts are never truncated.
Rows are deduplicated by `doc_id`, keeping the maximum text, and rows with a null id have no matches.
Other columns are ignored, and empty input produces an empty result. Shingles are compared by 64-bit
fingerprints.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import integer_divide
from wordtide.llm import postings
from wordtide.llm.arrays import (
    iter_chunks,
    to_list_array,
    rolling_hashes,
    run_lengths,
    run_starts,
    mix64,
    word_hashes,
)
from wordtide.llm.components import components
from wordtide.llm.corpus import (
    deduplicate_by_id,
    row_key,
    join_source_rows,
    settle,
    text_bytes,
)

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Shingles at or above this frequency skip bucketing. The hot shingle list is broadcast, so its size is capped.
HOT_DOCUMENT_FREQUENCY = postings.BUCKET_POSTINGS // 32
MAX_HOT_SHINGLES = 1 << 20
# Approximate maximum number of a token's documents that one task compares with that token's other documents.
TILE_DOCUMENTS = 1024

_TOKENS_SCHEMA = "doc_id long, token long, frequency long, weight long"


@dataclass(frozen=True)
class ShingleIndex:
    """A corpus indexed for the similarity join; see `build_index`."""

    # doc_id, n_shingles and `representative`, the minimum id with an identical shingle set
    members: DataFrame
    # Representatives with enough shared shingles to possibly match, along with their prefixes.
    sets: DataFrame
    min_percent: int


def build_index(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    hot_documents: int = HOT_DOCUMENT_FREQUENCY,
) -> ShingleIndex:
    """Compute corpus-wide shingle frequencies and the prefixes of each distinct shingle set.

    Two documents match if their intersection is at least `min_percent` percent of their union.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive and min_percent from 1 to 100")
    texts = deduplicate_by_id(docs)
    summary_schema = "doc_id long, n_shingles long, digest binary, repeats array<long>"
    summaries = settle(
        texts.mapInArrow(
            lambda batches: _summarize_shingle_sets(batches, width), summary_schema
        ),
        "shingle_sets",
    )
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    distinct_sets = (
        summaries.filter(is_matchable)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("representative"))
    )
    distinct_sets = settle(distinct_sets, "distinct_sets")

    singletons = summaries.filter(~is_matchable).select(
        "doc_id", "n_shingles", F.col("doc_id").alias("representative")
    )
    members = (
        summaries.filter(is_matchable)
        .join(distinct_sets, ["digest", "n_shingles"])
        .select(*singletons.columns)
        .union(singletons)
    )
    tokens = _build_shared_tokens(
        texts.filter(F.col("doc_id").isNotNull()), summaries, width, hot_documents
    )
    sizes = distinct_sets.select(
        F.col("representative").alias("doc_id"), F.col("n_shingles").alias("size")
    )
    return ShingleIndex(
        members,
        settle(_with_prefixes(tokens, sizes, min_percent), "prefixes"),
        min_percent,
    )


def find_similar_pairs(index: ShingleIndex) -> DataFrame:
    """Return all matching pairs of distinct sets: representatives `a` < `b`, `n_shared` shingles and `jaccard`.

    `index.members` maps documents to their representatives. The number of pairs is quadratic in the size
    of a near-duplicate cluster, so use `classes` if only cluster membership is needed.
    """
    return _verify_pairs(
        _cross_component_pairs(
            _explode_probes(index).withColumn("label", F.col("doc_id"))
        ),
        index,
    )


def count_links(index: ShingleIndex) -> DataFrame:
    """Return `doc_id` and `n_links`, the number of other documents it matches, including exact duplicates."""
    copy_counts = index.members.groupBy("representative").agg(
        F.count("*").alias("n_copies")
    )
    directed_edges = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    neighbours = (
        find_similar_pairs(index)
        .select(F.inline(directed_edges))
        .join(copy_counts, F.col("b") == F.col("representative"))
    )
    exact_counts = copy_counts.filter(F.col("representative").isNotNull()).select(
        "representative", F.col("n_copies") - 1
    )
    link_counts = (
        neighbours.select("a", "n_copies")
        .union(exact_counts)
        .toDF("representative", "n_links")
    )
    totals = link_counts.groupBy("representative").agg(
        F.sum("n_links").alias("n_links")
    )
    member_counts = index.members.join(totals, "representative", "left")
    return member_counts.select(
        "doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def classes(index: ShingleIndex) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id`, the minimum id in the document's connected component.

    The first pass compares each document with the most central document of each of its prefix tokens,
    which connects a near-duplicate cluster in linear time. The second pass verifies all candidate pairs
    that still span different components, so no match that would merge components is missed.
    """
    probes = _explode_probes(index)
    initial_labels = components(_verify_pairs(_pairs_with_centres(probes), index))
    labelled_probes = _relabel(
        probes.withColumn("label", F.col("doc_id")), "label", initial_labels
    )
    cross_edges = _verify_pairs(_cross_component_pairs(labelled_probes), index)
    final_labels = components(
        _relabel(_relabel(cross_edges, "a", initial_labels), "b", initial_labels)
    )
    members = index.members.withColumnRenamed("representative", "component_id")
    merged = _relabel(
        _relabel(members, "component_id", initial_labels), "component_id", final_labels
    )
    return merged.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row of `docs` with the minimum id in each connected component, with all columns unchanged.

    Rows with an id are deduplicated by id; rows with a null id are deduplicated by their full contents.
    """
    representatives = classes(build_index(docs, width, min_percent)).filter(
        F.col("doc_id") == F.col("component_id")
    )
    keyed_rows = docs.select(
        "doc_id", row_key(docs), F.xxhash64(text_bytes()).alias("text_hash")
    )
    if (
        not keyed_rows.groupBy("doc_id")
        .count()
        .filter((F.col("count") > 1) & F.col("doc_id").isNotNull())
        .isEmpty()
    ):
        indexed_hashes = deduplicate_by_id(docs).select(
            "doc_id", F.xxhash64("text").alias("text_hash")
        )
        keyed_rows = keyed_rows.filter(F.col("doc_id").isNull()).unionByName(
            keyed_rows.join(indexed_hashes, ["doc_id", "text_hash"], "semi")
        )
    keys_by_id = (
        keyed_rows.join(representatives, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("row_key").alias("row_key"))
    )
    retained_keys = keys_by_id.select("row_key").union(
        keyed_rows.filter(F.col("doc_id").isNull()).select("row_key").distinct()
    )
    return join_source_rows(settle(retained_keys, "kept"), docs).select("row.*")


def _compute_shingle_sets(chunk: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle fingerprints of each text."""
    words, offsets = word_hashes([text.lower() for text in chunk["text"].to_pylist()])
    shingles = rolling_hashes(words, width)
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start < width:
            shingle_sets.append(rolling_hashes(words[start:stop], max(stop - start, 1)))
        else:
            sorted_hashes = np.sort(shingles[start : stop - width + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and digest. A chunk's first row lists shingles repeated across its distinct sets in `repeats`."""
    for chunk in iter_chunks(batches, postings.CHUNK_BYTES):
        shingle_sets = _compute_shingle_sets(chunk, width)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        sorted_hashes = np.sort(
            np.concatenate(list(dict(zip(digests, shingle_sets, strict=True)).values()))
        )
        repeats = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]].view(
            np.int64
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "repeats": to_list_array(
                    repeats, np.array([len(repeats)] + [0] * (len(shingle_sets) - 1))
                ),
            }
        )


def _chunk_postings(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield shingle and document id arrays. Identical sets within a chunk are deduplicated, keeping the minimum id."""
    for chunk in iter_chunks(batches, postings.CHUNK_BYTES):
        chunk = chunk.take(pc.sort_indices(chunk["doc_id"]))
        first_by_digest = {}
        for doc_id, shingles in zip(
            chunk["doc_id"].to_pylist(),
            _compute_shingle_sets(chunk, width),
            strict=True,
        ):
            first_by_digest.setdefault(
                xxhash.xxh3_128_digest(shingles), (doc_id, shingles)
            )
        doc_ids, shingle_sets = zip(*first_by_digest.values(), strict=True)
        yield np.concatenate(shingle_sets).view(np.int64), np.repeat(
            doc_ids, [len(shingles) for shingles in shingle_sets]
        )


def _build_shared_tokens(
    texts: DataFrame, summaries: DataFrame, width: int, hot_documents: int
) -> DataFrame:
    """Return the shingles each document shares with others, as tokens with a `frequency` and a `weight`.

    Shingles with identical posting lists are merged into one token, weighted by the number of shingles.
    A passage shared by two documents therefore takes one row per document downstream, regardless of length.
    """
    spark = texts.sparkSession
    n_buckets = postings.compute_bucket_count(
        spark, summaries.agg(F.sum("n_shingles")).first()[0] or 0
    )
    repeat_counts = (
        summaries.select(F.explode("repeats").alias("token")).groupBy("token").count()
    )
    hot_shingles = (
        repeat_counts.filter(F.col("count") >= hot_documents)
        .orderBy(F.desc("count"), "token")
        .limit(MAX_HOT_SHINGLES)
    )
    hot_shingles = hot_shingles.toArrow().sort_by("token")
    hot_broadcast = spark.sparkContext.broadcast(
        (hot_shingles["token"].to_numpy(), hot_shingles["count"].to_numpy())
    )

    def pack_cold_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, doc_ids in _chunk_postings(batches, width):
            is_cold = _search_sorted(keys, hot_broadcast.value[0]) < 0
            yield postings.pack_postings(
                n_buckets, keys[is_cold], doc_ids=doc_ids[is_cold]
            )

    def emit_hot_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, doc_ids in _chunk_postings(batches, width):
            indices = _search_sorted(keys, hot_broadcast.value[0])
            is_hot = indices >= 0
            yield _build_token_batch(
                doc_ids[is_hot], keys[is_hot], hot_broadcast.value[1][indices[is_hot]]
            )

    # Sort so that a recomputed task produces the same chunks even if its input order changes.
    texts = texts.sortWithinPartitions("doc_id")
    packed_postings = texts.mapInArrow(
        pack_cold_postings, "bucket int, keys array<long>, doc_ids array<long>"
    )
    tokens = postings.reduce_by_bucket(
        packed_postings, n_buckets, _merge_shingles, _TOKENS_SCHEMA
    )
    return (
        tokens.union(texts.mapInArrow(emit_hot_tokens, _TOKENS_SCHEMA))
        if len(hot_shingles)
        else tokens
    )


def _search_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def _merge_shingles(keys: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
    shared_indices = postings.find_duplicate_key_indices(keys)
    doc_ids = doc_ids[shared_indices]
    starts = run_starts(keys[shared_indices])
    frequency = run_lengths(starts, len(shared_indices))
    tokens = np.add.reduceat(mix64(doc_ids), starts).view(np.int64)
    return _build_token_batch(
        doc_ids, np.repeat(tokens, frequency), np.repeat(frequency, frequency)
    )


def _build_token_batch(
    doc_ids: np.ndarray, tokens: np.ndarray, frequency: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort((tokens, doc_ids))
    starts = run_starts(doc_ids[order], tokens[order])
    first_indices = order[starts]
    weight = run_lengths(starts, len(order))
    return pa.record_batch(
        {
            "doc_id": doc_ids[first_indices],
            "token": tokens[first_indices],
            "frequency": frequency[first_indices],
            "weight": weight,
        }
    )


def _global_orders() -> list[list[Column]]:
    """Return sort keys: frequency, binned frequency with a hash tiebreaker, and hash. Unshared shingles always come first."""
    return [
        [F.col("frequency")],
        [F.floor(F.log(16.0, "frequency")), F.xxhash64("token", F.lit(1))],
        [F.xxhash64("token", F.lit(2))],
    ]


def _with_prefixes(tokens: DataFrame, sizes: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per set that could match, with its `weights`, `probes` and secondary `prefixes`.

    A token is in the prefix if its suffix weight (its own plus that of all later tokens) meets the threshold.
    A probe's `reach` is the largest set size it can match with that weight. `signatures` holds a bitmap of the
    tokens in each secondary prefix, so disjoint signatures imply disjoint prefixes.
    """
    size = F.col("size")
    doc_window = Window.partitionBy("doc_id")
    merged = tokens.repartition("doc_id").groupBy("doc_id", "token")
    merged = merged.agg(
        F.max("frequency").alias("frequency"), F.sum("weight").alias("weight")
    ).join(sizes, "doc_id")
    doc_tokens = merged.withColumn("shared", F.sum("weight").over(doc_window))
    doc_tokens = doc_tokens.filter(100 * F.col("shared") >= min_percent * size)

    desc_windows = [
        doc_window.orderBy(*map(F.desc, order), F.desc("token"))
        for order in _global_orders()
    ]
    suffix_weights = [
        F.sum("weight").over(window.rowsBetween(Window.unboundedPreceding, 0))
        for window in desc_windows
    ]
    doc_tokens = doc_tokens.select("*", F.array(*suffix_weights).alias("rest"))
    in_prefix = [
        100 * F.col("rest")[i] >= min_percent * size for i in range(len(suffix_weights))
    ]
    max_match_size = (
        integer_divide((100 + min_percent) * F.col("rest")[0], min_percent) - size
    )
    token_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("token", F.lit(64)).cast("int")
    )
    return doc_tokens.groupBy("doc_id", "size").agg(
        (F.sum(F.col("weight") * F.log("frequency")) / size).alias("centrality"),
        F.map_from_entries(F.collect_list(F.struct("token", "weight"))).alias(
            "weights"
        ),
        F.collect_list(
            F.when(in_prefix[0], F.struct("token", max_match_size.alias("reach")))
        ).alias("probes"),
        F.array(
            *[
                F.collect_list(F.when(condition, F.col("token")))
                for condition in in_prefix[1:]
            ]
        ).alias("prefixes"),
        F.array(
            *[F.bit_or(F.when(condition, token_bit)) for condition in in_prefix[1:]]
        ).alias("signatures"),
    )


def _explode_probes(index: ShingleIndex) -> DataFrame:
    return index.sets.select(
        "doc_id", "size", "centrality", "signatures", F.inline("probes")
    )


def _pairs_with_centres(probes: DataFrame) -> DataFrame:
    most_central = F.max(
        F.struct("centrality", "doc_id", "size", "reach", "signatures")
    )
    # Materialize first: Spark only splits a skewed join key if neither side comes directly from an aggregation.
    centres = settle(
        probes.groupBy("token").agg(most_central.alias("other")), "centres"
    )
    return _filter_candidate_pairs(probes.join(centres, "token"))


def _cross_component_pairs(probes: DataFrame) -> DataFrame:
    """Return candidate pairs that share a probe token and have different labels.

    Only documents whose label differs from that of the token's centre probe for matches, which avoids
    comparing pairs within a large cluster. High-frequency tokens are salted into tiles to limit skew.
    """
    token_stats = probes.groupBy("token").agg(
        F.max_by("label", F.struct("centrality", "doc_id")).alias("main_label"),
        (F.min("label") < F.max("label")).alias("mixed"),
        F.min("size").alias("least_size"),
        F.ceil(F.count("*") / TILE_DOCUMENTS).alias("n_tiles"),
    )
    mixed_label_probes = probes.join(
        settle(token_stats.filter("mixed"), "tokens"), "token"
    )
    mixed_label_probes = settle(
        mixed_label_probes.filter(F.col("reach") >= F.col("least_size")), "contested"
    )
    non_main_probes = mixed_label_probes.filter(F.col("label") != F.col("main_label"))
    non_main_probes = non_main_probes.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    salted_probes = mixed_label_probes.select(
        "token",
        F.pmod(F.xxhash64("doc_id"), "n_tiles").alias("tile"),
        F.struct("doc_id", "size", "reach", "signatures", "label").alias("other"),
    )
    is_canonical_pair = (F.col("other.label") == F.col("main_label")) | (
        F.col("other.label") < F.col("label")
    )
    return _filter_candidate_pairs(
        non_main_probes.join(salted_probes, ["token", "tile"]).filter(is_canonical_pair)
    )


def _filter_candidate_pairs(joined_probes: DataFrame) -> DataFrame:
    is_candidate = (F.col("size") <= F.col("other.reach")) & (
        F.col("other.size") <= F.col("reach")
    )
    for i in range(len(_global_orders()) - 1):
        is_candidate &= (
            F.col("signatures")[i].bitwiseAND(F.col("other.signatures")[i]) != 0
        )
    ids = F.col("doc_id"), F.col("other.doc_id")
    return (
        joined_probes.filter(is_candidate & (ids[0] != ids[1]))
        .select(F.least(*ids), F.greatest(*ids))
        .toDF("a", "b")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, index: ShingleIndex) -> DataFrame:
    """Return the candidate pairs that overlap in every secondary prefix and meet the Jaccard threshold."""
    prefixes_overlap = F.forall(
        F.zip_with(
            "set_a.prefixes", "set_b.prefixes", lambda x, y: F.arrays_overlap(x, y)
        ),
        lambda x: x,
    )
    candidates = _with_sets(
        _with_sets(pairs, index, "prefixes").filter(prefixes_overlap),
        index,
        "size",
        "weights",
    )
    shared_weights = F.map_zip_with(
        "set_a.weights", "set_b.weights", lambda _, x, y: F.when(x == y, x).otherwise(0)
    )
    n_shared = F.aggregate(
        F.map_values(shared_weights),
        F.lit(0).cast("long"),
        lambda total, weight: total + weight,
    )
    # Use a generator instead of a projection so that Spark does not re-evaluate the count inside the filter.
    overlaps = candidates.withColumn("n_shared", F.explode(F.array(n_shared)))
    n_union = F.col("set_a.size") + F.col("set_b.size") - F.col("n_shared")
    matches = overlaps.filter(100 * F.col("n_shared") >= index.min_percent * n_union)
    return matches.select(
        "a", "b", "n_shared", (F.col("n_shared") / n_union).alias("jaccard")
    )


def _with_sets(pairs: DataFrame, index: ShingleIndex, *columns: str) -> DataFrame:
    """Join `a` and `b` to the given columns of `index.sets`, as the structs `set_a` and `set_b`."""
    pairs = pairs.select("a", "b")
    for side in "ab":
        pairs = pairs.join(
            index.sets.select("doc_id", F.struct(*columns)).toDF(side, f"set_{side}"),
            side,
        )
    return pairs


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in `column` with their component ids, leaving unmatched ids unchanged."""
    joined = df.join(labels.toDF(column, "component"), column, "left")
    return joined.withColumn(column, F.coalesce("component", column)).drop("component")
