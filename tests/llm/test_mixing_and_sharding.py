"""Tests that source mixing meets its targets and sharding produces balanced shards."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    generate_prose,
    records,
    load_sample_rows,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_data_dir
from wordtide.llm import jobs, mixing, sharding


def totals(rows, key, value_fn=lambda row: 1) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row[key]] += value_fn(row)
    return sums


def test_mix_redistributes_excess_from_capped_sources_and_approximates_targets(spark):
    n_docs = {"hot": 300, "small": 4, "middle": 30, None: 40, "unlisted": 5}
    rows = [
        ("w " * (n % 17), source)
        for source, count in n_docs.items()
        for n in range(count)
    ] + [(None, "empty")]
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    weights = {"hot": 1, "small": 5, "middle": 2, None: 1, "empty": 3, "absent": 9}
    plan = records(mixing.plan_mix(docs, weights))

    targets = brute_force.compute_mix_targets(
        totals(plan, "source", lambda row: row["size"]), weights
    )
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    sampled_sizes = totals(plan, "source", lambda row: row["size"] * row["copies"])
    assert all(
        abs(sampled_sizes[source] - target) < 16 for source, target in targets.items()
    )
    for row in plan:
        assert abs(row["copies"] - row["target"] / max(row["source_size"], 1)) < 1
    assert {row["copies"] for row in plan if row["source"] in ("small", "middle")} == {
        3
    }

    repartitioned_plan = records(mixing.plan_mix(docs.repartition(7), weights))
    assert sorted(repartitioned_plan, key=lambda row: row["doc_id"]) == sorted(
        plan, key=lambda row: row["doc_id"]
    )


def test_mix_uses_systematic_sampling_ordered_by_size(spark):
    docs = documents(spark, [(n, "w " * n, "ab"[n % 2]) for n in range(1, 101)])
    plan = records(mixing.plan_mix(docs, {"a": 7, "b": 3}).orderBy("size"))
    for source in "ab":
        source_rows = [row for row in plan if row["source"] == source]
        expected = np.cumsum(
            [row["target"] / row["source_size"] for row in source_rows]
        )
        actual = np.cumsum([row["copies"] for row in source_rows])
        offset = max((actual - expected).max(), 0) + 1e-9
        assert offset < 1
        assert np.floor(expected + offset).tolist() == actual.tolist()


def test_mix_upsamples_full_rows_including_duplicates(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "b", "x"),
        (2, None, "x"),
        (3, generate_prose(1, 9_997), "y"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_df = mixing.mix(docs, {"x": 1}, max_copies=2)
    assert mixed_df.dtypes == docs.dtypes
    assert (
        collect_sorted_rows(mixed_df["doc_id", "text", "source"])
        == [rows[2]] * 2 + [rows[0]] * 4 + [rows[3]] * 2
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["", "B", "a", "ｚ", "😀", None]
    docs = documents(spark, [(n, "", source) for n, source in enumerate(sources * 2)])
    assert dict(
        collect_sorted_rows(mixing.assign_cyclic_weights(docs, (5, 2, 1, 7)))
    ) == dict(zip(sources, (5, 2, 1, 7, 5, 2)))


def test_mix_meets_targets_on_sample_data(spark):
    docs = {row["doc_id"]: row for row in load_sample_rows("documents")}
    plan = [
        row | docs[row["doc_id"]]
        for row in records(jobs.source_mix(spark, sample_data_dir("sf0.01")))
    ]
    assert [row["size"] for row in plan] == [
        len(brute_force.split_words(row["text"])) for row in plan
    ]
    sizes, sampled_sizes = (
        totals(plan, "source", lambda row, name=name: row[name])
        for name in ("size", "taken")
    )
    targets = brute_force.compute_mix_targets(
        sizes, {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    )
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) < max(
            row["size"] for row in plan if row["source"] == source
        )


def assert_slots_contiguous(plan):
    slots_by_shard = defaultdict(list)
    for row in plan:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def spread(plan, metric_fn=lambda row: 1) -> float:
    loads = totals(plan, "shard", metric_fn).values()
    return max(loads) / min(loads)


def test_group_is_placed_in_shard_with_best_matching_capacity():
    remaining_capacity = np.array([[0.5, 0.5, 0.1], [0.49, 0.5, 0.9]])
    assert sharding.place(np.array([[0.1, 0.1, 0.0]]), remaining_capacity).tolist() == [
        0
    ]
    assert sharding.place(
        np.array([[0.01, 0.01, 0.2]]), remaining_capacity
    ).tolist() == [1]


def test_parallel_packing_balances_all_metrics_and_splits_only_oversized_groups(spark):
    texts = (
        [generate_prose(n, 5 + n * n % 211) for n in range(1_500)]
        + [generate_prose(-1, 90)] * 800
        + [generate_prose(1, 700)] * 12
    )
    docs = documents(spark, list(enumerate(texts)))
    plan = records(sharding.plan_shards(docs, 5, lane_groups=300))
    assert_slots_contiguous(plan)
    assert spread(plan, lambda row: row["size"]) < 1.01
    assert spread(plan, lambda row: row["n_tokens"]) < 1.02
    assert spread(plan) < 1.05
    assert len({row["shard"] for row in plan if 1_500 <= row["doc_id"] < 2_300}) == 5
    assert len({row["shard"] for row in plan if row["doc_id"] >= 2_300}) == 1
    assert {row["doc_id"] for row in plan if row["is_split"]} == set(
        range(1_500, 2_300)
    )

    repartitioned_plan = records(
        sharding.plan_shards(docs.repartition(7), 5, lane_groups=300)
    )
    assert sorted(repartitioned_plan, key=lambda row: row["doc_id"]) == sorted(
        plan, key=lambda row: row["doc_id"]
    )


def test_heavily_duplicated_short_text_stays_in_one_shard_without_byte_skew(spark):
    texts = [generate_prose(n, 100 + n * n % 211) for n in range(2_000)] + [
        "Page not found"
    ] * 1_000
    plan = records(sharding.plan_shards(documents(spark, list(enumerate(texts)))))
    assert len({row["shard"] for row in plan if row["doc_id"] >= 2_000}) == 1
    assert not any(row["is_split"] for row in plan)
    assert spread(plan, lambda row: row["size"]) < 1.05


def test_unsplit_groups_match_sequential_greedy_bin_packing(spark):
    groups = {generate_prose(n, 30 + 3 * n): 1 + n % 3 for n in range(9)} | {
        generate_prose(9, 50): 20
    }
    texts = [text for text, n_rows in groups.items() for _ in range(n_rows)]
    metrics = {
        text: n_rows * np.array([len(text) + 16, len(text.split()), 1])
        for text, n_rows in groups.items()
    }
    demands = {
        text: 3 * group_metrics / sum(metrics.values())
        for text, group_metrics in metrics.items()
    }
    remaining_capacity = np.ones((3, 3))
    weights = list(sharding.BALANCE_WEIGHTS.values())
    expected = {}
    for text in sorted(groups, key=lambda text: -demands[text] @ weights):
        expected[text] = max(
            range(3),
            key=lambda shard, text=text: (remaining_capacity[shard] * demands[text])
            @ weights,
        )
        remaining_capacity[expected[text]] -= demands[text]
    plan = sharding.plan_shards(
        documents(spark, list(enumerate(texts))), 3, split_oversized=False
    )
    assert collect_sorted_rows(plan["doc_id", "shard"]) == [
        (doc_id, expected[text]) for doc_id, text in enumerate(texts)
    ]


def test_edge_case_rows_get_slots_and_round_trip_through_parquet(spark, tmp_path):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "b"),
        (None, "c"),
        (2, None),
        (3, ""),
        (4, generate_prose(1, 50_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sharded_df = sharding.shard(docs, 3, tokens=F.length("text"))
    assert sharded_df.columns == docs.columns
    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(stored_df["doc_id", "text"]) == collect_sorted_rows(
        docs["doc_id", "text"]
    )
    assert_slots_contiguous(records(stored_df))


def test_shard_assignment_on_sample_data(spark):
    plan = records(jobs.shard_assignment(spark, sample_data_dir("sf0.01")))
    texts = load_sample_texts()
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in plan} == {
        doc_id: (len(text) + 16, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
    assert {row["shard"] for row in plan} == set(range(40))
    assert len({(texts[row["doc_id"]], row["shard"]) for row in plan}) == len(
        set(texts.values())
    )
    assert spread(plan, lambda row: row["size"]) < 1.1
    assert_slots_contiguous(plan)
