"""Detect credentials in text, using regex rules for well-known formats and a neural network for the rest.

Every assigned value and every long string that is not a plain word is a candidate. A character-level
network classifies each candidate in context. It is trained on manually labelled findings, with a holdout
set used to calibrate its probabilities and to choose thresholds that meet a target recall.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm import char_network
from wordtide.llm.arrays import iter_chunks
from wordtide.llm.char_network import CONTEXT_CHARS, Example
from wordtide.llm.corpus import pack_non_text_columns, to_valid_text, restore_columns
from wordtide.llm.logistic import fit_logistic_regression, sigmoid

# Default limits on the training data collected to the driver: findings per label, and characters per finding.
MAX_FINDINGS = 10_000
MAX_FINDING_CHARS = 4_096
MIN_RECALL = 0.98
TRAINING_STEPS = 1_600

_VALUE_CHAR_CLASS = r"[A-Za-z0-9+/_.=-]"
# Maps each kind to a pattern whose last group captures the secret, and the secret's minimum length.
RULES = {
    "assign": (
        rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({_VALUE_CHAR_CLASS}+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
LEARNED_KIND = "learned"
MASK = "[secret]"
FINDING_KINDS = (*RULES, LEARNED_KIND)

_ASSIGNED_VALUE_PATTERN = r"""[:=]\x20*["']?([A-Za-z0-9+/_.!#$%&*?^~-]{8,}=*)"""
_BARE_TOKEN_PATTERN = r"([A-Za-z0-9+/_.-]{16,}=*)"
_PLAIN_WORD_RE = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+)\.*")
_TRAILING_ASSIGNMENT_RE = re.compile(r"""[:=]\x20*["']?\Z""")
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("chance", pa.float64()),
    ]
)
_RESULT_SCHEMA = (
    "doc_id long, findings array<struct<kind:string,start:long,end:long,chance:double>>"
)


class Detector(NamedTuple):
    """Network weights, a linear calibration to log odds, and thresholds for bare and assigned candidates."""

    weights: char_network.Weights
    slope: float
    intercept: float
    thresholds: tuple[float, float]

    def chances(self, examples: list[Example]) -> np.ndarray:
        return sigmoid(
            self.slope
            * char_network.compute_logits(self.weights, examples).astype(float)
            + self.intercept
        )


def fit(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    max_findings: int = MAX_FINDINGS,
    max_chars: int = MAX_FINDING_CHARS,
    steps: int = TRAINING_STEPS,
) -> Detector | None:
    """Train a detector on rows of `before`, `candidate`, `after` and `is_secret`.

    Uses a deterministic sample of at most `max_findings` distinct findings per label, holding out a quarter
    of the candidates for calibration. Returns None unless both splits contain both labels. To bound the
    sample size, only candidates of up to `max_chars` characters are used; `scan` has no such limit.
    Null context is treated as empty, and rows without a candidate or a label are skipped. Each threshold
    is 0.5, lowered as needed to reach an expected recall of `min_recall`.
    """
    valid_findings = findings.filter(
        F.length("candidate").between(1, max_chars)
    ).select(
        F.right(to_valid_text("before"), F.lit(CONTEXT_CHARS)).alias("before"),
        to_valid_text("candidate").alias("candidate"),
        F.left(to_valid_text("after"), F.lit(CONTEXT_CHARS)).alias("after"),
        F.col("is_secret").cast("boolean").alias("is_secret"),
        (F.crc32(F.col("candidate").cast("binary")) % 4 == 0).alias("held_back"),
    )
    shuffled = valid_findings.distinct().orderBy(
        F.xxhash64("before", "candidate", "after")
    )
    samples = [
        shuffled.filter(F.col("is_secret") == label).limit(max_findings)
        for label in (False, True)
    ]
    rows = [row for sample in samples for row in sample.collect()]
    train_rows, holdout_rows = (
        [row for row in rows if row.held_back == is_holdout]
        for is_holdout in (False, True)
    )
    if any(
        len({row.is_secret for row in split}) < 2
        for split in (train_rows, holdout_rows)
    ):
        return None
    targets = np.array([row.is_secret for row in train_rows], float)
    weights = char_network.train([row[:3] for row in train_rows], targets, steps)

    examples = [row[:3] for row in holdout_rows]
    is_secret = np.array([row.is_secret for row in holdout_rows])
    logits = char_network.compute_logits(weights, examples).astype(float)
    slope, intercept = fit_logistic_regression(
        np.column_stack([logits, np.ones(len(logits))]), is_secret.astype(float), 1e-4
    )
    probabilities = sigmoid(slope * logits + intercept)
    is_assigned = _are_assigned(examples)
    thresholds = [
        _threshold_for_recall(
            probabilities[is_secret & (is_assigned == flag)], min_recall
        )
        for flag in (False, True)
    ]
    return Detector(weights, float(slope), float(intercept), tuple(thresholds))


def scan(
    docs: DataFrame, detector: Detector | None, whole_matches: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and `findings`: `kind`, `start`, `end` and, for model findings, the probability `chance`.

    Offsets are in code points, end exclusive. Findings are sorted by start, then in `FINDING_KINDS` order.
    Each rule independently finds its leftmost non-overlapping matches; the model adds candidates that no
    rule finding covers. Without a detector only the rules apply. A rule finding spans just the secret or,
    with `whole_matches`, the full match, so that an assignment includes its name.

    Null or empty text has no findings. Texts and candidates are never truncated. Duplicate rows and rows with
    a null id are scanned independently. Other columns are ignored, and empty input produces an empty result.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            findings = _find_secrets(
                chunk, chunk["text"].to_pylist(), detector, whole_matches
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "findings": pa.array(findings, pa.list_(_SPAN_TYPE)),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_valid_text().alias("text")
    ).mapInArrow(scan_batches, _RESULT_SCHEMA)


def redact(docs: DataFrame, detector: Detector | None, mask: str = MASK) -> DataFrame:
    """Replace every secret that `scan` detects with `mask`, preserving all rows and columns of `docs`.

    Overlapping findings are merged into one mask, and null text stays null. No shuffle is required.
    """

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts = chunk["text"].to_pylist()
            texts_with_findings = zip(
                texts, _find_secrets(chunk, texts, detector), strict=True
            )
            yield chunk.set_column(
                0,
                "text",
                pa.array(
                    [_mask_findings(*row, mask) for row in texts_with_findings],
                    pa.string(),
                ),
            )

    packed = docs.select(
        to_valid_text().alias("text"),
        F.col("text").isNull().alias("is_null"),
        pack_non_text_columns(docs),
    )
    masked = packed.mapInArrow(redact_batches, packed.schema.toNullable())
    return restore_columns(
        masked.withColumn("text", F.when(~F.col("is_null"), F.col("text"))), docs
    )


def summarize(scan_results: DataFrame) -> DataFrame:
    """Return `doc_id`, a count per rule, a digest of the rule findings, and all `spans` as `kind:start:end`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scan_results.select(
        "doc_id",
        *[
            F.array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ],
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def _find_secrets(
    chunk: pa.RecordBatch,
    texts: list[str],
    detector: Detector | None,
    whole_matches: bool = False,
) -> list[list[tuple]]:
    findings: list[list[tuple]] = [[] for _ in texts]
    for kind, (pattern, min_length) in RULES.items():
        for row, match_start, start, end in _iter_matches(chunk, texts, pattern):
            if end - start >= min_length:
                findings[row].append(
                    (kind, match_start if whole_matches else start, end, None)
                )
    for row, *span in (
        _detect_with_model(chunk, texts, findings, detector) if detector else ()
    ):
        findings[row].append((LEARNED_KIND, *span))
    return [
        sorted(spans, key=lambda span: (span[1], FINDING_KINDS.index(span[0])))
        for spans in findings
    ]


def _mask_findings(text: str, findings: list[tuple], mask: str) -> str:
    parts, masked_end = [], 0
    for _, start, end, _ in findings:
        if start >= masked_end:
            parts += text[masked_end:start], mask
        masked_end = max(masked_end, end)
    return "".join([*parts, text[masked_end:]])


def _threshold_for_recall(probabilities: np.ndarray, min_recall: float) -> float:
    """Return the threshold for an expected recall of `min_recall`, capped at 0.5.

    A new secret scores below the k-th lowest of n holdout secrets with probability k / (n + 1).
    """
    if not len(probabilities):
        return 0.5
    return min(
        float(
            np.sort(probabilities)[
                max(math.floor((1 - min_recall) * (len(probabilities) + 1)) - 1, 0)
            ]
        ),
        0.5,
    )


def _extract_with_context(text: str, start: int, end: int) -> Example:
    return (
        text[max(start - CONTEXT_CHARS, 0) : start],
        text[start:end],
        text[end : end + CONTEXT_CHARS],
    )


def _are_assigned(examples: list[Example]) -> np.ndarray:
    return np.array(
        [
            _TRAILING_ASSIGNMENT_RE.search(before) is not None
            for before, _, _ in examples
        ],
        bool,
    )


def _iter_matches(
    chunk: pa.RecordBatch, texts: list[str], pattern: str
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (row, match start, last group start, last group end) per match. A faster Arrow prefilter skips most texts."""
    regex = re.compile(pattern, re.ASCII)
    for row in np.flatnonzero(
        pc.match_substring_regex(chunk["text"], pattern).to_numpy(zero_copy_only=False)
    ).tolist():
        for match in regex.finditer(texts[row]):
            yield row, match.start(), *match.span(regex.groups)


def _detect_with_model(
    chunk: pa.RecordBatch,
    texts: list[str],
    rule_findings: list[list[tuple]],
    detector: Detector,
) -> list[tuple]:
    """Return (row, start, end, probability) for candidates that meet their threshold and that no other finding covers."""
    candidates = {
        (row, start, start + len(texts[row][start:end].rstrip(".")))
        for pattern in (_ASSIGNED_VALUE_PATTERN, _BARE_TOKEN_PATTERN)
        for row, _, start, end in _iter_matches(chunk, texts, pattern)
        if pattern is _ASSIGNED_VALUE_PATTERN
        or not _PLAIN_WORD_RE.fullmatch(texts[row], start, end)
    }
    sorted_candidates = sorted(
        (span for span in candidates if span[2] > span[1]),
        key=lambda span: (*span[:2], -span[2]),
    )
    examples = [
        _extract_with_context(texts[row], start, end)
        for row, start, end in sorted_candidates
    ]
    probabilities = detector.chances(examples)
    meets_threshold = probabilities >= np.take(
        detector.thresholds, _are_assigned(examples)
    )

    rule_spans = [
        (row, start, -end, False, None)
        for row, spans in enumerate(rule_findings)
        for _, start, end, _ in spans
    ]
    model_spans = [
        (
            *sorted_candidates[i][:2],
            -sorted_candidates[i][2],
            True,
            float(probabilities[i]),
        )
        for i in np.flatnonzero(meets_threshold)
    ]
    model_findings, covered_until = [], (-1, 0)
    for row, start, negated_end, is_model_span, probability in sorted(
        rule_spans + model_spans, key=lambda span: span[:4]
    ):
        if is_model_span and (row, -negated_end) > covered_until:
            model_findings.append((row, start, -negated_end, probability))
        covered_until = max(covered_until, (row, -negated_end))
    return model_findings
