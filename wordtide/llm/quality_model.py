"""Learn a quality score from pairwise document preferences using the Bradley-Terry model.

A document's strength is a linear function of its text features, and the probability that one document
is preferred to another is the logistic function of their difference in strength. The weights are fitted
on a bounded number of pairs. All documents are then scored and thresholded at a strength quantile.

Null text is scored as empty text, and texts are never truncated. Duplicate rows and rows with a null id
are scored independently. Duplicate ids in the training data use their maximum features and label; null
ids and labels are excluded from training. Documents that tie with the threshold are kept. Other columns
are ignored. Without preferences all strengths are 0, and empty input produces an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.arrays import (
    iter_chunks,
    to_list_array,
    rolling_hashes,
    run_lengths,
    run_starts,
    word_hashes,
)
from wordtide.llm.corpus import settle, text_bytes
from wordtide.llm.logistic import fit_logistic_regression

# Limits on the training data collected to the driver: labelled documents per class, and pairs.
MAX_EXAMPLES = 10_000
MAX_PAIRS = 100_000
L2_PENALTY = 1e-3

_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,",
    "exclamations": b"!?",
    "bars": b"|<>\\/_=~^{}[]",
    "symbols": b"#*$%&@+",
    "newlines": b"\n",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "brevity",
    "word_length",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
)
# Strengths are rounded and clipped to limit the size of their exact histogram.
_DECIMALS, _MAX_STRENGTH = 3, 100.0


@dataclass(frozen=True)
class Ranker:
    """Feature weights and a linear calibration from strength to the log odds of a high-quality document."""

    weights: tuple[float, ...]
    bias: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0

    def strength(self, features: Column) -> Column:
        weighted_sum = sum(
            (weight * features[i] for i, weight in enumerate(self.weights)),
            F.lit(self.bias),
        )
        return F.round(
            F.least(
                F.greatest(weighted_sum, F.lit(-_MAX_STRENGTH)), F.lit(_MAX_STRENGTH)
            ),
            _DECIMALS,
        )


def extract_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and text `features`, materialized for reuse in fitting and scoring."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features = _compute_feature_matrix(chunk["text"].to_pylist())
            feature_vectors = to_list_array(
                features.ravel(), np.full(len(chunk), len(FEATURES))
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "features": feature_vectors}
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    return settle(
        texts.mapInArrow(featurize_batches, "doc_id long, features array<float>"),
        "features",
    )


def build_preference_pairs(
    labels: DataFrame, max_examples: int = MAX_EXAMPLES, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Build pairs of `better` and `worse` ids from deterministic samples of the rows with `label` 1 and 0."""
    positives, negatives = (
        _sample_examples(labels, label, max_examples) for label in (1, 0)
    )
    n_positives = positives.count()
    n_negatives = negatives.count()
    pair_id = F.col("id")
    # Offset the negative index after each full cycle to avoid duplicate pairs.
    offset = F.floor(pair_id / max(math.lcm(n_positives, n_negatives), 1))
    pairs = labels.sparkSession.range(min(n_positives * n_negatives, max_pairs))
    pairs = pairs.select(
        (pair_id % max(n_positives, 1)).alias("g"),
        ((pair_id + offset) % max(n_negatives, 1)).alias("b"),
    )
    return (
        pairs.join(positives.toDF("better", "g"), "g")
        .join(negatives.toDF("worse", "b"), "b")
        .select("better", "worse")
    )


def fit(
    doc_features: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Minimize the logistic loss on the feature differences of at most `max_pairs` preferences."""
    pairs = preferences.orderBy(F.xxhash64("better", "worse"), "better", "worse").limit(
        max_pairs
    )
    pairs = pairs.select("better", "worse").dropna().toArrow()
    id_columns = [column.to_numpy().astype(np.int64) for column in pairs.columns]
    doc_ids, features = _collect_features(
        doc_features, np.unique(np.concatenate(id_columns))
    )
    has_features = np.isin(id_columns[0], doc_ids) & np.isin(id_columns[1], doc_ids)
    if not has_features.any():
        return Ranker((0.0,) * len(FEATURES))
    scale = np.maximum(features.std(axis=0), 1e-3)
    better, worse = (
        features[np.searchsorted(doc_ids, ids[has_features])] for ids in id_columns
    )
    weights = (
        fit_logistic_regression(
            (better - worse) / scale, np.ones(len(better)), L2_PENALTY
        )
        / scale
    )
    return Ranker(tuple(weights.tolist()), -float(features.mean(axis=0) @ weights))


def calibrate(ranker: Ranker, doc_features: DataFrame, labels: DataFrame) -> Ranker:
    """Calibrate scores to the probability of `label` 1, using the label counts at each strength."""
    labelled = doc_features.join(_deduplicate_labels(labels), "doc_id")
    counts = labelled.groupBy(
        ranker.strength(F.col("features")).alias("strength"), "label"
    ).count()
    strength, label, count = (
        column.to_numpy()
        for column in counts.orderBy("strength", "label").toArrow().columns
    )
    if not len(count):
        return ranker
    slope, intercept = fit_logistic_regression(
        np.column_stack([strength, np.ones(len(count))]), label, L2_PENALTY, count
    )
    return Ranker(ranker.weights, ranker.bias, float(slope), float(intercept))


def score(doc_features: DataFrame, ranker: Ranker, drop_share: float) -> DataFrame:
    """Return `doc_id`, `strength`, `score` (0 to 1) and `kept` (false for at most the bottom `drop_share` by strength)."""
    strengths = doc_features.select(
        "doc_id", ranker.strength(F.col("features")).alias("strength")
    )
    histogram = strengths.groupBy("strength").count().orderBy("strength").toArrow()
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    threshold = math.inf
    if len(cumulative_counts) and drop_share < 1:
        threshold = histogram["strength"][
            int(
                np.searchsorted(
                    cumulative_counts, drop_share * cumulative_counts[-1], "right"
                )
            )
        ].as_py()
    log_odds = ranker.slope * F.col("strength") + ranker.intercept
    return strengths.select(
        "*",
        (1 / (1 + F.exp(-log_odds))).alias("score"),
        (F.col("strength") >= threshold).alias("kept"),
    )


def rank_by_labels(
    docs: DataFrame, labels: DataFrame, drop_share: float | None = None
) -> DataFrame:
    """Fit and calibrate a ranker, then `score` the documents. `drop_share` defaults to the fraction labelled 0."""
    doc_features = extract_features(docs)
    labels = settle(
        _deduplicate_labels(labels).join(doc_features, "doc_id", "semi"), "labels"
    )
    ranker = calibrate(
        fit(doc_features, build_preference_pairs(labels)), doc_features, labels
    )
    if drop_share is None:
        drop_share = labels.agg(F.avg(1 - F.col("label"))).first()[0] or 0.0
    return score(doc_features, ranker, drop_share)


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def _sample_examples(labels: DataFrame, label: int, limit: int) -> DataFrame:
    sort_keys = F.xxhash64("doc_id"), F.col("doc_id")
    sample = (
        _deduplicate_labels(labels)
        .filter(F.col("label") == label)
        .orderBy(*sort_keys)
        .limit(limit)
    )
    row_index = F.row_number().over(Window.orderBy(*sort_keys)) - 1
    return settle(sample.select("doc_id", row_index.alias("number")), "examples")


def _collect_features(
    doc_features: DataFrame, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the matching ids in ascending order, with their features. There are at most two ids per pair."""
    requested_ids = doc_features.sparkSession.createDataFrame(
        pa.table({"doc_id": doc_ids})
    )
    matched = (
        doc_features.join(F.broadcast(requested_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
    )
    matched = matched.toArrow().sort_by("doc_id")
    features = matched["features"].combine_chunks().flatten().to_numpy().astype(float)
    return matched["doc_id"].to_numpy(), features.reshape(-1, len(FEATURES))


def _compute_feature_matrix(texts: list[bytes]) -> np.ndarray:
    """Return one row of `FEATURES` per text. A square root spreads out character ratios, which are usually near 0."""
    words, offsets = word_hashes(texts)
    bigrams = rolling_hashes(words, 2)
    five_grams = rolling_hashes(words, 5)
    class_masks = np.array(
        [np.isin(np.arange(256), list(chars)) for chars in _CHARACTER_CLASSES.values()],
        float,
    )
    features = np.empty((len(texts), len(FEATURES)), np.float32)
    for row, text, start, stop in zip(
        features, texts, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
    ):
        n_words = max(stop - start, 1)
        n_bytes = max(len(text), 1)
        word_counts = run_lengths(run_starts(np.sort(words[start:stop])), stop - start)
        lines = [line for line in text.split(b"\n") if line.strip()]
        row[: len(class_masks)] = np.sqrt(
            class_masks
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        )
        row[len(class_masks) :] = (
            math.log(n_words),
            n_words**-0.5,
            math.log(n_bytes / n_words),
            (stop - start - len(word_counts)) / n_words,
            (word_counts.max(initial=1) - 1) / n_words,
            _duplicate_ratio(bigrams[start : max(stop - 1, start)]),
            _duplicate_ratio(five_grams[start : max(stop - 4, start)]),
            (len(lines) - len(set(lines))) / max(len(lines), 1),
        )
    return features


def _duplicate_ratio(hashes: np.ndarray) -> float:
    sorted_hashes = np.sort(hashes)
    return np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1]) / max(
        len(sorted_hashes), 1
    )
