"""Test that heap-based pruning skips most vectors while still matching brute-force k-means."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import load_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows, sample_data_dir, small
from wordtide.llm import clustering, jobs
from wordtide.llm.clustering import KMeansConfig


def embeddings(spark, rows):
    return small(spark, "vec_id long, embedding array<double>", rows).repartition(2)


def assert_matches_reference_kmeans(result, rows, config):
    assignments, centroids = brute_force.lloyd_kmeans(
        rows, config.k, config.dimensions, config.rounds, config.scale
    )
    assert Counter(collect_sorted_rows(result.assignments)) == Counter(assignments)
    distances = [
        [distance for _, label, distance in assignments if label == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    assert collect_sorted_rows(result.clusters) == [
        (cluster_id, centroid, len(distances[cluster_id]), sum(distances[cluster_id]))
        for cluster_id, centroid in enumerate(centroids)
    ]


def make_blobs(n_vectors: int) -> list[tuple]:
    rng = random.Random(5)
    centres = [[rng.uniform(-4, 4) for _ in range(3)] for _ in range(5)]
    return [
        (vec_id, [rng.gauss(x, 0.8) for x in rng.choice(centres)])
        for vec_id in range(n_vectors)
    ]


def test_job_matches_lloyds_algorithm_on_sample_data(spark):
    rows = [(row["vec_id"], row["embedding"]) for row in load_sample_rows("embeddings")]
    assignments, centroids = brute_force.lloyd_kmeans(
        rows, k=8, dimensions=64, rounds=10
    )
    inertias = [
        sum(distance for _, label, distance in assignments if label == cluster_id)
        for cluster_id in range(8)
    ]
    digests = [
        brute_force.sha256(",".join(map(str, centroid))) for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]])
        for row in sorted(assignments)
    ]
    assert (
        collect_sorted_rows(jobs.embedding_clusters(spark, sample_data_dir("sf0.01")))
        == expected
    )


def test_later_rounds_rescan_few_vectors_without_shuffling_vectors(spark, monkeypatch):
    plans, original_settle = [], clustering.settle

    def capture_plan(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_settle(df, name)

    monkeypatch.setattr(clustering, "settle", capture_plan)
    rows = make_blobs(2_000)
    config = KMeansConfig(k=5, dimensions=3, rounds=8, block_vectors=700)
    result = clustering.cluster(embeddings(spark, rows), config)
    assert_matches_reference_kmeans(result, rows, config)
    assert result.rescanned[0] == len(rows)
    assert result.rescanned[-1] < len(rows) / 5
    plan_above_scan, _, _ = plans[-1].partition("InMemoryTableScan")
    assert "SortMergeJoin" in plan_above_scan
    assert "Exchange" not in plan_above_scan


def test_blocks_evicted_between_rounds_are_recomputed_identically(spark, monkeypatch):
    original_summed_changes = clustering._summed_changes
    monkeypatch.setattr(
        clustering,
        "_summed_changes",
        lambda *args: spark.catalog.clearCache() or original_summed_changes(*args),
    )
    rows = make_blobs(200)
    config = KMeansConfig(k=5, dimensions=3, rounds=2, block_vectors=70)
    assert_matches_reference_kmeans(
        clustering.cluster(embeddings(spark, rows), config), rows, config
    )


def test_distance_ties_and_duplicate_centroids_resolve_to_lowest_cluster_id(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [float(rng.randint(-3, 3) * (vec_id % 2)) for _ in range(2)])
        for vec_id in range(300)
    ]
    config = KMeansConfig(k=9, dimensions=2, rounds=4, scale=1)
    _, initial_centroids = brute_force.lloyd_kmeans(
        rows, k=9, dimensions=2, rounds=0, scale=1
    )
    assert initial_centroids.count([0, 0]) > 1
    assert_matches_reference_kmeans(
        clustering.cluster(embeddings(spark, rows), config), rows, config
    )


@pytest.mark.parametrize("k", [1, 3, 20])
def test_handles_invalid_vectors_duplicates_null_ids_and_conflicting_columns(spark, k):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [0.5, -1e-9]),
        (1, [0.5, -1e-9]),
        (1, [-2.0, 0.0]),
        (None, [3.0, 3.0]),
        (2**63 - 1, [7e5, -7e5]),
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=10)]
    config = KMeansConfig(k=k, dimensions=2, rounds=2)
    df = with_conflicting_columns(embeddings(spark, rows)).withColumns(
        dict.fromkeys(["cluster", "draw"], F.lit("x"))
    )
    assert_matches_reference_kmeans(clustering.cluster(df, config), rows, config)


def test_rejects_scale_that_would_overflow(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        clustering.cluster(embeddings(spark, [(1, [1e30])]), KMeansConfig(dimensions=1))
