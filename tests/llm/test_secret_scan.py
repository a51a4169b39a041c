"""Tests for secret-scanning rules and the neural detector that catches what they miss. All credentials are synthetic."""

import random
import string

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    generate_prose,
    records,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, small
from wordtide.llm import char_network, secret_scan

FINDINGS_SCHEMA = "before string, candidate string, after string, is_secret boolean"


def finding(seed: int) -> tuple[str, str, str, bool]:
    """Generate a labeled example where the preceding key name or the value's prefix determines if it is a secret."""
    rng = random.Random(seed)
    value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    left_context, candidate = [
        ("auth: ", value),
        ("build: ", value),
        ("", f"key_{value}"),
        ("", f"img/{value}"),
    ][seed % 4]
    return (
        f"{generate_prose(seed, 6)} {left_context}",
        candidate,
        f" {generate_prose(-seed, 6)}",
        seed % 2 == 0,
    )


@pytest.fixture(scope="module")
def detector(spark):
    rows_with_nulls = [
        (None, "x" * 20, None, False),
        ("", None, "", True),
        ("", "y" * 20, "", None),
    ]
    return secret_scan.fit(
        small(spark, FINDINGS_SCHEMA, [*map(finding, range(1_200)), *rows_with_nulls]),
        steps=250,
    )


def test_rules_match_brute_force_on_edge_case_texts(spark):
    hex_digits = "0123456789abcdef"
    texts = [
        None,
        "",
        f'😀 Api_Key" : "{hex_digits}" AKIA{"X" * 14} AKIA{"X" * 13} {hex_digits[1:]} x{hex_digits}0',
        f"token=token={hex_digits[:11]} secret=a ſecret={hex_digits[:12]} password\n={hex_digits[:12]} PASSWD:'{hex_digits[:12]}",
        f"{generate_prose(1, 50_000)} token={hex_digits * 20_000}",
    ]
    rows = [*enumerate(texts), (None, texts[2]), (2, texts[2])]
    expected = []
    for doc_id, text in rows:
        matches = brute_force.find_rule_matches(text)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        counts = [
            sum(kind == name for kind, *_ in matches)
            for name in ("assign", "access", "hex")
        ]
        expected.append((doc_id, *counts, brute_force.sha256(spans), spans))
    summary_df = secret_scan.summarize(
        secret_scan.scan(with_conflicting_columns(documents(spark, rows)), None)
    )
    assert sorted(collect_sorted_rows(summary_df), key=str) == sorted(expected, key=str)


def test_whole_match_includes_key_name_and_min_length_applies_only_to_value(spark):
    docs = documents(
        spark, {1: '😀 Token = "0123456789abcdef"', 2: "password = 'elevenchars'"}
    )
    summary_df = secret_scan.summarize(secret_scan.scan(docs, None, whole_matches=True))
    spans = "assign:2:27,hex:11:27"
    assert collect_sorted_rows(summary_df) == [
        (1, 1, 0, 1, brute_force.sha256(spans), spans),
        (2, 0, 0, 0, brute_force.sha256(""), ""),
    ]


def test_detector_meets_min_recall_on_held_out_secrets(spark, detector):
    held_out = dict(enumerate(map(finding, range(5_000, 5_400))))
    docs = documents(
        spark, {doc_id: "".join(example[:3]) for doc_id, example in held_out.items()}
    )
    findings_by_id = {
        row["doc_id"]: row["findings"]
        for row in records(secret_scan.scan(docs, detector))
    }
    true_positive_ids = [
        doc_id
        for doc_id, example in held_out.items()
        if example[3] and findings_by_id[doc_id]
    ]
    assert len(true_positive_ids) >= secret_scan.MIN_RECALL * 200
    assert sum(map(bool, findings_by_id.values())) - len(true_positive_ids) <= 4
    for doc_id in true_positive_ids:
        before, candidate, *_ = held_out[doc_id]
        assert [(span["start"], span["end"]) for span in findings_by_id[doc_id]] == [
            (len(before), len(before + candidate))
        ]


def test_detector_does_not_duplicate_rule_matches(spark, detector):
    text = f"{generate_prose(1, 6)} token={finding(2)[1]} {generate_prose(2, 6)} {finding(6)[1]}. {generate_prose(3, 6)}"
    [row] = records(secret_scan.scan(documents(spark, {1: text}), detector))
    assert [
        (span["kind"], text[span["start"] : span["end"]]) for span in row["findings"]
    ] == [
        ("assign", finding(2)[1]),
        ("learned", finding(6)[1]),
    ]


def test_detector_handles_edge_case_rows(spark, detector):
    key = finding(2)[1]
    short_text = f"{generate_prose(1, 6)} {key} {generate_prose(2, 6)}"
    long_text = f"{generate_prose(3, 50_000)} {key} {generate_prose(2, 6)}"
    rows = [
        (None, short_text),
        (1, None),
        (2, ""),
        (3, short_text),
        (3, short_text),
        (4, long_text),
    ]
    summary_df = secret_scan.summarize(
        secret_scan.scan(with_conflicting_columns(documents(spark, rows)), detector)
    )
    assert collect_sorted_rows(summary_df["doc_id", "spans"]) == [
        (
            doc_id,
            f"learned:{text.index(key)}:{text.index(key) + len(key)}" if text else "",
        )
        for doc_id, text in rows
    ]
    assert secret_scan.scan(documents(spark, []), detector).collect() == []


def test_redaction_masks_overlapping_findings_once_and_preserves_other_columns(
    spark, detector
):
    template = f"{generate_prose(1, 6)} token={{}} {generate_prose(2, 6)} {{}}. {generate_prose(3, 20_000)} 😀"
    text_with_secrets = template.format("x0123456789abcdef0x", finding(6)[1])
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (None, None, "a"),
                (1, "", "b"),
                (2, text_with_secrets, "c"),
                (2, text_with_secrets, "c"),
            ],
        )
    )
    redacted_df = secret_scan.redact(docs, detector)
    assert redacted_df.dtypes == docs.dtypes
    masked_row = 2, template.format(secret_scan.MASK, secret_scan.MASK), "c"
    assert collect_sorted_rows(redacted_df["doc_id", "text", "source"]) == [
        (None, None, "a"),
        (1, "", "b"),
        masked_row,
        masked_row,
    ]


def test_noisy_labels_yield_calibrated_probabilities_and_lower_thresholds_for_recall(
    spark,
):
    rng = random.Random(1)
    noisy_examples = [
        (*finding(seed)[:3], rng.random() < (0.9 if seed % 2 == 0 else 0.2))
        for seed in range(4_000)
    ]
    noisy_detector = secret_scan.fit(
        small(spark, FINDINGS_SCHEMA, noisy_examples), steps=250
    )
    probabilities = noisy_detector.chances(
        [finding(seed)[:3] for seed in range(5_000, 5_400)]
    )
    assert (probabilities[::2].mean(), probabilities[1::2].mean()) == pytest.approx(
        (0.9, 0.2), abs=0.07
    )
    assert max(noisy_detector.thresholds) < 0.3


def test_fit_returns_none_for_single_class_labels(spark):
    assert (
        secret_scan.fit(
            small(spark, FINDINGS_SCHEMA, [finding(seed) for seed in range(0, 40, 2)])
        )
        is None
    )


def test_gradients_match_finite_differences():
    weights = {
        name: value.astype(float) + 0.01
        for name, value in char_network.init_weights(1).items()
    }
    examples = [finding(seed)[:3] for seed in range(3)] + [("", "é", "")]
    targets = np.array([1.0, 0, 1, 0])
    gradients = char_network.compute_gradients(weights, examples, targets)
    rng = np.random.default_rng(0)

    def compute_loss(name, delta):
        logits = char_network.compute_logits(
            weights | {name: weights[name] + delta}, examples
        )
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in gradients.items():
        step = 1e-7 * rng.standard_normal(gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_logits_match_naive_convolution():
    weights = {
        name: value + 0.01 for name, value in char_network.init_weights(2).items()
    }
    segments = ["\n" * 27 + "pwd: ", "aB3/é", " x" + "\n" * 30]
    embeddings = [np.zeros(char_network.EMBEDDING)] * 2
    segment_ids = []
    for segment_id, text in enumerate(segments):
        for char in text.replace("é", "\x7f"):
            char_class = [
                char.islower(),
                char.isupper(),
                char.isdigit(),
                char.isspace(),
                True,
            ].index(True)
            embeddings.append(
                weights["chars"][ord(char)]
                + weights["classes"][char_class]
                + weights["zones"][segment_id]
            )
            segment_ids.append(segment_id)
    windows = [
        np.concatenate((embeddings + embeddings[:2])[pos : pos + 5])
        for pos in range(len(segment_ids))
    ]
    activations = np.maximum(windows @ weights["kernel"] + weights["kernel_bias"], 0)
    before, candidate, after = (
        activations[np.equal(segment_ids, segment_id)] for segment_id in range(3)
    )
    pooled = np.hstack(
        [
            before.max(0),
            candidate.max(0),
            after.max(0),
            candidate.mean(0),
            np.log(5 / 32),
        ]
    )
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    expected = hidden @ weights["output"] + weights["output_bias"]
    assert char_network.compute_logits(
        weights, [("pwd: ", "aB3/é", " x")]
    ) == pytest.approx(expected, abs=1e-4)


def test_logits_are_independent_of_chunk_size_and_batching(monkeypatch):
    weights = char_network.init_weights(1)
    examples = [finding(0)[:3], ("", "Ab1/" * 500, ""), finding(1)[:3]]
    unbatched_logits = [
        char_network.compute_logits(weights, [example])[0] for example in examples
    ]
    monkeypatch.setattr(char_network, "SLAB_POSITIONS", 37)
    assert char_network.compute_logits(weights, examples) == pytest.approx(
        unbatched_logits, abs=1e-4
    )
