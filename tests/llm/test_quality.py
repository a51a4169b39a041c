"""Tests for rule-based quality metrics and the pairwise model's ranking of held-out documents."""

import math
import random
import shutil
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    generate_prose,
    records,
    load_sample_rows,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import to_arrow_table, collect_sorted_rows, sample_data_dir, small
from wordtide.llm import jobs, quality_model, quality_rules
from wordtide.llm.corpus import DOCUMENTS, LABELS
from wordtide.llm.quality_rules import Rule

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def generate_lines(template: str, n_lines: int = 10) -> str:
    return "\n".join(
        template.format(generate_prose(seed, 9)) for seed in range(n_lines)
    )


def test_base_counts_match_brute_force_on_edge_case_texts(spark):
    rng = random.Random(2)
    fragments = ["a", "a", "b", "#<", "😀", " ", " ", " ", "\n", "\r\n", "\v"]
    texts = [
        None,
        "",
        "\n \n \n",
        "a " * 8,
        "a " * 9,
        "x\nx\r\nx\n\n",
        generate_prose(1, 40_000) * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    evaluated_df = quality_rules.evaluate_rules(
        with_conflicting_columns(documents(spark, list(enumerate(texts))))
    )
    assert collect_sorted_rows(evaluated_df["doc_id", *BASE_COUNT_COLUMNS]) == [
        (n, *brute_force.compute_base_counts(t)) for n, t in enumerate(texts)
    ]


def test_each_violation_fails_only_its_corresponding_rule(spark):
    repeated_ngram = generate_prose(9, 8)
    texts_by_failed_rule = {
        "": generate_prose(1, 20),
        "too_short": generate_prose(1, 19),
        "repeated_words": f"{repeated_ngram} {generate_prose(2, 37)} {repeated_ngram}",
        "word_length": generate_prose(1, 40) + "x" * 300,
        "symbols": generate_prose(1, 40) + "#|<>$",
        "capitals": generate_prose(1, 40).upper(),
        "stop_words": " ".join(f"word{n}" for n in range(40)),
        "repeated_lines": f"{generate_prose(1, 40)}\nagain\nagain\nagain",
        "bullet_lines": generate_lines(" - {}"),
        "ellipsis_lines": generate_lines("{}…"),
    }
    evaluated_df = quality_rules.evaluate_rules(
        documents(spark, list(enumerate(texts_by_failed_rule.values())))
    )
    assert [
        (",".join(failed_rules), is_kept)
        for _, failed_rules, is_kept in collect_sorted_rows(
            evaluated_df["doc_id", "failed", "kept"]
        )
    ] == [(name, not name) for name in texts_by_failed_rule]


def test_filter_preserves_rows_and_uses_inclusive_bounds(spark):
    rows = [(1, "a# b"), (1, "a# b"), (None, "a b"), (2, "a# b#"), (3, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = quality_rules.filter_by_rules(
        docs, [Rule("symbols", "n_symbols", "n_words", at_most=0.5)]
    )
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df["doc_id", "text"]) == [
        (None, "a b"),
        (1, "a# b"),
        (1, "a# b"),
        (3, None),
    ]
    with pytest.raises(ValueError, match="n_vowels"):
        quality_rules.evaluate_rules(docs, [Rule("vowels", "n_vowels", at_least=1)])


def test_rules_evaluate_sample_data_without_python_udfs_or_shuffle(spark):
    verdicts_df = jobs.quality_verdicts(spark, sample_data_dir("sf0.01"))
    texts = load_sample_texts()
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    high_quality_ids = {
        row["doc_id"] for row in load_sample_rows("labels") if row["quality"] == 1
    }
    for row in records(verdicts_df):
        n_words, *_, n_repeat_words = counts = brute_force.compute_base_counts(
            texts[row["doc_id"]]
        )
        assert tuple(row[name] for name in BASE_COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            n_words < 20 or 100 * n_repeat_words > 30 * n_words
        )
        assert (
            row["kept"] != row["base_failed"]
            if row["doc_id"] in high_quality_ids
            else not (row["kept"] and row["base_failed"])
        )


def test_model_has_high_auc_and_accuracy_on_held_out_documents(spark):
    scores = {
        row["doc_id"]: row
        for row in records(jobs.quality_scores(spark, sample_data_dir("sf0.1")))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scores.values()
    )
    labeled_rows = [
        (scores[row["doc_id"]], row["quality"])
        for row in load_sample_rows("labels", "sf0.1")
    ]
    held_out = [(row, quality) for row, quality in labeled_rows if row["held_out"]]
    positive_scores, negative_scores = (
        np.array([row["score"] for row, quality in held_out if quality == label])
        for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.97
    assert np.mean([row["predicted"] == quality for row, quality in held_out]) > 0.97


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    labels = load_sample_rows("labels", "sf0.01")
    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    pq.write_table(
        to_arrow_table(LABELS.schema, [tuple(row.values()) for row in labels]),
        LABELS.path(str(tmp_path)),
    )
    shutil.copyfile(
        DOCUMENTS.path(sample_data_dir("sf0.01")), DOCUMENTS.path(str(tmp_path))
    )
    baseline, flipped = (
        collect_sorted_rows(jobs.quality_scores(spark, data_dir))
        for data_dir in (sample_data_dir("sf0.01"), str(tmp_path))
    )
    assert flipped == baseline


def test_learns_ranking_from_preference_pairs_and_applies_quantile_cutoff(spark):
    texts = {n: generate_prose(n, 100) + "#" * n for n in range(40)}
    features_df = quality_model.extract_features(
        with_conflicting_columns(documents(spark, texts))
    )
    preference_pairs = [(n, n + 8) for n in range(0, 32, 2)] + [(None, 1), (0, 999)]
    ranker = quality_model.fit(
        features_df, small(spark, "better long, worse long", preference_pairs)
    )
    scored = collect_sorted_rows(
        quality_model.score(features_df, ranker, drop_share=0.25)[
            "doc_id", "strength", "kept"
        ]
    )
    assert all(scored[n][1] > scored[n + 20][1] for n in range(1, 20, 2))
    assert sorted(scored, key=lambda row: row[1]) == sorted(
        scored, key=lambda row: (row[2], row[1])
    )
    assert sum(is_kept for *_, is_kept in scored) == 30


def test_fit_matches_reference_gradient_descent(spark):
    rng = np.random.default_rng(5)
    n_features = len(quality_model.FEATURES)
    features = (
        (rng.standard_normal((40, n_features)) * np.arange(1, n_features + 1))
        .astype(np.float32)
        .astype(float)
    )
    pairs = [tuple(rng.choice(40, 2, replace=False).tolist()) for _ in range(120)]
    scale = features.std(axis=0)
    weights = np.zeros(n_features)
    for _ in range(600):
        gradient = quality_model.L2_PENALTY * weights
        for better, worse in pairs:
            difference = (features[better] - features[worse]) / scale
            gradient -= difference / (1 + math.exp(difference @ weights)) / len(pairs)
        weights -= gradient / 2
    features_df = small(
        spark, "doc_id long, features array<float>", list(enumerate(features.tolist()))
    )
    ranker = quality_model.fit(
        features_df, small(spark, "better long, worse long", pairs)
    )
    assert ranker.weights == pytest.approx((weights / scale).tolist(), abs=1e-6)


def test_edge_case_rows_rank_equally_with_single_class_labels(spark):
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "a"),
            (3, "a"),
            (None, "b"),
            (4, generate_prose(1, 50_000)),
        ],
    )
    labels_df = small(
        spark, "doc_id long, label int", [(1, 1), (3, 1), (3, None), (None, 0), (99, 0)]
    )
    scored = collect_sorted_rows(quality_model.rank_by_labels(docs, labels_df))
    assert [row[:2] for row in scored] == [
        (doc_id, 0) for doc_id in (None, 1, 2, 3, 3, 4)
    ]
    assert all(score > 0.9 and is_kept for *_, score, is_kept in scored)


def test_preference_pairs_are_distinct_and_capped_at_max_pairs(spark):
    labels_df = small(
        spark, "doc_id long, label int", [(n, int(n < 6)) for n in range(10)]
    )
    pairs = collect_sorted_rows(
        quality_model.build_preference_pairs(labels_df, max_pairs=20)
    )
    assert len(set(pairs)) == len(pairs) == 20
    assert all(better < 6 <= worse for better, worse in pairs)
