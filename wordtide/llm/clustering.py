"""k-means over embeddings in exact integer arithmetic, rescanning only vectors that may have changed cluster.

A vector's gap is its distance to the second-nearest centroid (a lower bound for all other centroids) minus its
distance to the assigned one (an upper bound). Per iteration, the gap shrinks by at most the cluster's drift: the
shift of its own centroid plus the largest shift of any other. Each cluster therefore keeps a min-heap of gaps,
offset by the cumulative drift at measurement time. Only entries whose key the drift has since reached are popped
and compared with all centroids (Hamerly and Drake, 2015). The result is identical to Lloyd's algorithm.

Vectors are packed into fixed-size blocks regardless of cluster, and each block holds its own shard of every
cluster's heap. Blocks are cached on the executors. An iteration shuffles and materializes only the heaps (eight
bytes per vector) and collects only the deltas of the cluster sums to the driver.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import to_list_array
from wordtide.llm.corpus import settle
from wordtide.store.workspace import cached

# Gaps and drifts are fixed-point values with this many steps per unit of distance, rounded conservatively.
GAP_STEPS = 16
# A heap entry is `(gap + drift) << ROW_BITS | row`, where `row` is the index within the block.
ROW_BITS = 14
# Vectors within this norm have squared distances that fit in 64 bits.
MAX_VECTOR_NORM = 1.5e9
COMPONENTS_PER_TASK = 1 << 25

# Components are stored in the narrowest integer type that fits all values in the block.
_BLOCKS_SCHEMA = "n_vectors int, vec_ids array<long>, components binary"
_STATE_SCHEMA = (
    "block long, entries binary, sizes binary, cells array<long>, changes array<long>"
)
_STATE_ARROW_SCHEMA = pa.schema(
    {"block": pa.int64(), "entries": pa.binary(), "sizes": pa.binary()}
    | dict.fromkeys(("cells", "changes"), pa.list_(pa.int64()))
)
_ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class KMeansConfig:
    """k-means parameters. A component x is quantized to floor(`scale` * x). `block_vectors` never affects results."""

    k: int = 8
    dimensions: int = 64
    rounds: int = 10
    seed: int = 3
    scale: int = 1024
    block_vectors: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.k, self.dimensions) < 1
            or not 0 < self.block_vectors <= 1 << ROW_BITS
        ):
            raise ValueError(
                f"k and dimensions must be positive, and a block hold 1 to {1 << ROW_BITS} vectors"
            )


class ClusteringResult(NamedTuple):
    # One row per valid vector: `vec_id`, `cluster` and the squared `distance` to its centroid.
    assignments: DataFrame
    # One row per cluster (at most k): `cluster`, `centroid`, `size` and `inertia` (sum of squared distances).
    clusters: DataFrame
    # Number of vectors compared with all centroids in each iteration.
    rescanned: list[int]


class _Block(NamedTuple):
    number: int
    vec_ids: pa.Array
    vectors: np.ndarray
    heaps: list[list[int]]


def cluster(
    embeddings: DataFrame, config: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Run k-means on the `embedding` column and assign each vector to its nearest final centroid.

    The initial centroids are the k vectors with the lowest SHA-256 of `<seed>:<vec_id>`. Each iteration assigns
    every vector, breaking ties by lowest cluster id, and updates each centroid to the floor of its cluster's mean.
    Empty clusters keep their centroid. Iteration stops early on convergence, which does not affect the result.

    Vectors that are null, have the wrong dimension or contain null or non-finite components are dropped.
    Duplicate rows are counted separately. During initialization, null ids sort last and equal ids sort by vector.
    Fewer than k vectors produce fewer clusters, and empty input produces none. Other columns are ignored. A
    `scale` at which a squared distance could overflow 64 bits raises an error.
    """
    spark = embeddings.sparkSession
    valid_df = _filter_valid_embeddings(embeddings, config.dimensions)
    centroids = _init_centroids(valid_df, config)
    drift = np.zeros(len(centroids), np.int64)
    # Per-cluster component sums, with the cluster size in the last column.
    totals = np.zeros((len(centroids), config.dimensions + 1), np.int64)
    rescan_counts = []
    with cached(_build_partitioned_blocks(valid_df, config)) as blocks:
        blocks_with_heaps = blocks
        for _ in range(config.rounds):
            state = settle(
                _reassign_clusters(blocks_with_heaps, centroids, drift), "heaps"
            )
            blocks_with_heaps = blocks.join(
                state.select("block", "entries", "sizes").hint("merge"), "block"
            )
            *deltas, n_rescanned = _summed_changes(state, totals.size + 1)
            rescan_counts.append(n_rescanned)
            totals += np.array(deltas, np.int64).reshape(totals.shape)
            sums, sizes = totals[:, :-1], totals[:, -1:]
            new_centroids = np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids)
            if np.array_equal(new_centroids, centroids):
                break
            centroids, drift = new_centroids, drift + _compute_drift(
                centroids, new_centroids
            )
        assignments = settle(
            _compute_assignments(blocks_with_heaps, centroids, drift), "assignments"
        )

    dims = np.full(len(centroids), config.dimensions)
    centroid_table = pa.table(
        {
            "cluster": np.arange(len(dims), dtype=np.int32),
            "centroid": to_list_array(centroids.ravel(), dims),
        }
    )
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    clusters = (
        spark.createDataFrame(centroid_table)
        .coalesce(1)
        .join(cluster_stats, "cluster", "left")
        .fillna(0)
    )
    return ClusteringResult(assignments, clusters, rescan_counts)


def _filter_valid_embeddings(embeddings: DataFrame, dimensions: int) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    valid_df = embeddings.filter((F.array_size(vector) == dimensions) & is_finite)
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("embedding"))


def _init_centroids(valid_df: DataFrame, config: KMeansConfig) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    seed_rows = (
        valid_df.withColumn("draw", sample_key)
        .orderBy(F.asc_nulls_last("draw"), "embedding")
        .take(config.k)
    )
    return _quantize(np.array([row.embedding for row in seed_rows]), config)


def _quantize(components: np.ndarray, config: KMeansConfig) -> np.ndarray:
    scaled = np.floor(components.reshape(-1, config.dimensions) * config.scale)
    if np.linalg.norm(scaled, axis=1).max(initial=0) > MAX_VECTOR_NORM:
        raise ValueError("squared distances could exceed 64 bits; lower the scale")
    return scaled.astype(np.int64)


def _build_partitioned_blocks(valid_df: DataFrame, config: KMeansConfig) -> DataFrame:
    """Pack vectors into blocks, partitioned and sorted so that the join with the heaps shuffles no vectors.

    Blocks are materialized first, so a block recovered after executor loss has the same rows its heaps reference.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), config.block_vectors):
                rows = batch.slice(start, config.block_vectors)
                vectors = _quantize(rows["embedding"].flatten().to_numpy(), config)
                downcast = vectors.astype(
                    np.min_scalar_type(-np.abs(vectors).max() - 1)
                )
                sizes = np.array([len(rows)], np.int32)
                vec_ids = to_list_array(rows["vec_id"], sizes)
                yield pa.record_batch(
                    {
                        "n_vectors": sizes,
                        "vec_ids": vec_ids,
                        "components": [downcast.tobytes()],
                    }
                )

    blocks = settle(
        valid_df.mapInArrow(pack_blocks, _BLOCKS_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        ),
        "blocks",
    )
    n_vectors = blocks.agg(F.sum("n_vectors")).first()[0] or 0
    min_partitions = min(
        math.ceil(n_vectors / config.block_vectors),
        valid_df.sparkSession.sparkContext.defaultParallelism,
    )
    n_partitions = max(
        min_partitions, n_vectors * config.dimensions // COMPONENTS_PER_TASK + 1
    )
    return blocks.repartition(n_partitions, "block").sortWithinPartitions("block")


def _reassign_clusters(
    blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray
) -> DataFrame:
    """Return each block's updated heaps, plus one row per partition with the deltas from its reassignments.

    The delta row is sparse: `cells` indexes the flattened cluster totals, with a final cell for the rescan count.
    """

    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deltas = np.zeros((len(centroids) + 1, centroids.shape[1] + 1), np.int64)
        n_rescanned = 0
        for block in _unpack_blocks(batches, *centroids.shape):
            rows, old_clusters, new_clusters = _reassign_expired(
                block, centroids, drift
            )
            has_moved = old_clusters != new_clusters
            contributions = np.column_stack(
                [block.vectors[rows[has_moved]], np.ones(has_moved.sum(), np.int64)]
            )
            np.add.at(deltas, new_clusters[has_moved], contributions)
            np.subtract.at(deltas, old_clusters[has_moved], contributions)
            n_rescanned += len(rows)
            entries = np.fromiter(chain(*block.heaps), np.int64)
            sizes = np.fromiter(map(len, block.heaps), np.int32)
            heap_row = {
                "block": block.number,
                "entries": entries.tobytes(),
                "sizes": sizes.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([heap_row], _STATE_ARROW_SCHEMA)
        flat = np.append(deltas[:-1], n_rescanned)
        yield pa.RecordBatch.from_pylist(
            [{"cells": np.flatnonzero(flat), "changes": flat[flat != 0]}],
            _STATE_ARROW_SCHEMA,
        )

    return blocks.withColumn("vec_ids", F.array().cast("array<long>")).mapInArrow(
        reassign_partition, _STATE_SCHEMA
    )


def _summed_changes(state: DataFrame, n_cells: int) -> list[int]:
    sums = dict(
        state.select(F.inline(F.arrays_zip("cells", "changes")))
        .groupBy("cells")
        .sum("changes")
        .collect()
    )
    return [sums.get(cell, 0) for cell in range(n_cells)]


def _compute_assignments(
    blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray
) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _unpack_blocks(batches, *centroids.shape):
            _reassign_expired(block, centroids, drift)
            clusters = np.empty(len(block.vectors), np.int32)
            for cluster_id, heap in enumerate(block.heaps):
                clusters[_decode_row_indices(heap)] = cluster_id
            distances = np.square(block.vectors - centroids[clusters]).sum(axis=1)
            yield pa.record_batch(
                {"vec_id": block.vec_ids, "cluster": clusters, "distance": distances}
            )

    return blocks.mapInArrow(assign_partition, _ASSIGNMENTS_SCHEMA)


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], k: int, dimensions: int
) -> Iterator[_Block]:
    """Deserialize blocks, each with k cluster heaps plus one heap for unassigned vectors, whose gaps are 0."""
    for batch in batches:
        for i, n_vectors in enumerate(batch["n_vectors"].to_pylist()):
            if "entries" in batch.schema.names:
                entries = np.frombuffer(batch["entries"][i].as_buffer(), np.int64)
                ends = np.cumsum(np.frombuffer(batch["sizes"][i].as_buffer(), np.int32))
                heaps = [heap.tolist() for heap in np.split(entries, ends[:-1])]
            else:
                heaps = [*([] for _ in range(k)), list(range(n_vectors))]
            components = batch["components"][i].as_buffer()
            vectors = np.frombuffer(
                components, f"i{len(components) // n_vectors // dimensions}"
            ).reshape(n_vectors, -1)
            yield _Block(
                batch["block"][i].as_py(), batch["vec_ids"][i].values, vectors, heaps
            )


def _reassign_expired(
    block: _Block, centroids: np.ndarray, drift: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reassign vectors with expired gaps in place, and return their row indices, old clusters and new clusters."""
    expired, old_clusters = [], []
    for cluster_id, (heap, cluster_drift) in enumerate(
        zip(block.heaps, [*drift.tolist(), 0], strict=True)
    ):
        while heap and heap[0] >> ROW_BITS <= cluster_drift:
            expired.append(heapq.heappop(heap))
            old_clusters.append(cluster_id)
    rows = _decode_row_indices(expired)
    nearest, gaps = _find_nearest_centroids(
        block.vectors[rows].astype(np.int64), centroids
    )
    for cluster_id, key, row in zip(
        nearest.tolist(), (gaps + drift[nearest]).tolist(), rows.tolist(), strict=True
    ):
        heapq.heappush(block.heaps[cluster_id], key << ROW_BITS | row)
    return rows, np.array(old_clusters, np.int64), nearest


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid and gap. Ties have gap 0, so they are rescanned every iteration."""
    sq_dists = (
        np.square(vectors).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + np.square(centroids).sum(axis=1)
    )
    # Pad with the maximum distance so that a second-nearest value exists even with a single centroid.
    padded = np.column_stack([sq_dists, np.full(len(vectors), np.iinfo(np.int64).max)])
    upper, lower = np.sqrt(np.partition(padded, 1, axis=1)[:, :2]).T
    return sq_dists.argmin(axis=1), np.maximum(
        np.floor((lower - upper) * GAP_STEPS) - 1, 0
    ).astype(np.int64)


def _compute_drift(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return a per-cluster upper bound on how much a centroid update can shrink the gaps."""
    shifts = (
        np.ceil(np.sqrt(np.square(after - before).sum(axis=1)) * GAP_STEPS).astype(
            np.int64
        )
        + 1
    )
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return shifts + np.where(shifts == largest, second_largest, largest)


def _decode_row_indices(entries: list[int]) -> np.ndarray:
    return np.array(entries, np.int64) & (1 << ROW_BITS) - 1
