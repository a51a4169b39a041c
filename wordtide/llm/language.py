"""Identify the language of web pages by Bayesian fusion of four kinds of evidence.

A language's posterior is the product of the likelihood of the visible text, the likelihood of the
language declared in the markup, and a prior from other pages on the same host. The prior is smoothed
hierarchically: host towards domain, domain towards top-level domain (TLD), and TLD towards the whole
crawl. These priors and the reliability of declarations are estimated from the text of all pages.

An extra class covers languages outside the model. It is scored by how many of a text's trigrams are
rare in the best-matching language, and may be resolved to a language using the declaration or TLD.
"""

import html
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import iter_chunks, to_list_array
from wordtide.llm.corpus import settle, to_valid_text

# These two limits bound the size of the text model so that it can be broadcast.
GRAM_BITS = 16
MAX_LANGUAGES = 256
# Pseudo-count, in pages, of the prior that each level inherits from its parent.
SMOOTHING_PAGES = 5.0
# Prior probabilities that a declaration and a country-code TLD are correct, before updating on the crawl.
DECLARED_LANGUAGE_ACCURACY = 0.9
SUFFIX_LANGUAGE_ACCURACY = 0.8
# Lower bound on the expected fraction of rare trigrams, since web pages differ from the training texts.
MIN_RARE_FRACTION = 0.1
UNDETERMINED = "und"
# Country-code TLDs with one dominant language.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}

# As in a browser, an unclosed script, style or comment extends to the end. An unclosed nav, footer or aside does not.
_NON_CONTENT_PATTERN = (
    r"(?is)<(script|style)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    r"|<(nav|footer|aside)(?=[\s>])(?:[^<]++|<(?!/?\2[\s>]))*+</\2\s*>|<[^<>]*>"
)
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)|^[^.]*)$"


class TextModel(NamedTuple):
    """Per-language log-probabilities of hashed byte trigrams and the expected fraction of rare trigrams."""

    languages: tuple[str, ...]
    log_chances: np.ndarray
    rare_shares: np.ndarray


def fit_text_model(labelled_docs: DataFrame) -> TextModel:
    """Fit a trigram model on the rows that have a `text` and a `lang`, for at most `MAX_LANGUAGES` languages.

    Null and empty texts contribute no counts, texts are never truncated, and rows are not deduplicated.
    `lang` is case-insensitive and other columns are ignored. Empty input produces a model with no languages.
    """
    texts = labelled_docs.filter(F.col("lang").isNotNull()).select(
        F.lower("lang").alias("lang"), to_valid_text().alias("text")
    )
    languages = sorted(
        row.lang
        for row in texts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << GRAM_BITS), np.int64)
        for chunk in iter_chunks(batches):
            trigrams, lengths, _ = _hash_trigrams(chunk["text"].to_pylist())
            language_indices = np.repeat(
                [languages.index(lang) for lang in chunk["lang"].to_pylist()], lengths
            )
            np.add.at(counts.reshape(-1), language_indices << GRAM_BITS | trigrams, 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": counts.reshape(-1)[nonzero_indices]}
        )

    totals = (
        texts.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << GRAM_BITS))
    counts.reshape(-1)[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    n_trigrams = np.maximum(counts.sum(axis=1), 1)
    # Interpolate with a uniform distribution so that a trigram unseen in training is equally likely in every language.
    log_probs = np.log(
        0.99 * counts / n_trigrams[:, None] + 0.01 / counts.shape[1]
    ).astype(np.float32)
    # Good-Turing estimate: unseen trigrams have the same total probability as those seen exactly once.
    rare_fractions = (counts * (_is_rare(log_probs) | (counts == 1))).sum(
        axis=1
    ) / n_trigrams
    return TextModel(
        tuple(languages),
        log_probs,
        np.clip(rare_fractions, MIN_RARE_FRACTION, 1 - MIN_RARE_FRACTION),
    )


def identify_language(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return `page_id`, `language`, `confidence`, `text_language`, `declared` and `host` for each row.

    Missing or null evidence is skipped, so a page without text is classified from the remaining evidence.
    A page in a language outside the model falls back to its declared language, then its TLD's, provided that
    language is also outside the model. Otherwise it is `UNDETERMINED` with null confidence, as is a page with
    no evidence and no other pages on its host. Pages are never truncated. Duplicate rows and null ids are classified
    individually, and ties go to the first language. Other columns are ignored; empty input produces an empty result.
    """
    languages = (*model.languages, UNDETERMINED)
    evidence = settle(_extract_evidence(pages, model), "evidence")
    host_priors = _host_priors(evidence, languages)
    confusion_matrix = _declaration_likelihoods(evidence, languages)

    scored = evidence.join(host_priors, "host")
    prior = _smooth_votes(_subtract_votes("host_votes", "vote"), F.col("domain_prior"))
    declared_likelihoods = F.coalesce(
        F.get(F.lit(confusion_matrix.tolist()), _declared_index(languages)),
        F.lit([1.0] * len(languages)),
    )
    posterior = F.zip_with(
        F.zip_with(prior, declared_likelihoods, lambda a, b: a * b),
        "likelihoods",
        lambda a, b: a * b,
    )
    scored = scored.withColumn("posterior", F.explode(F.array(posterior)))

    has_text = _array_sum(F.col("vote")) > 0
    has_host_votes = (F.col("host") != "") & (_array_sum(F.col("host_votes")) > 0)
    hints = F.col("declared"), _suffix_language(F.col("suffix"))
    fallback_language = F.coalesce(
        *[F.when(~hint.isin(*languages), hint) for hint in hints]
    )
    predicted = F.coalesce(
        F.nullif(_most_likely_language("posterior", languages), F.lit(UNDETERMINED)),
        fallback_language,
    )
    scored = scored.withColumn(
        "language",
        F.when(has_text | has_host_votes | F.coalesce(*hints).isNotNull(), predicted),
    )
    confidence = F.round(F.array_max("posterior") / _array_sum(F.col("posterior")), 6)
    return scored.select(
        "page_id",
        F.coalesce("language", F.lit(UNDETERMINED)).alias("language"),
        F.when(F.col("language").isNotNull(), confidence).alias("confidence"),
        F.when(has_text, _most_likely_language("likelihoods", languages)).alias(
            "text_language"
        ),
        "declared",
        F.nullif("host", F.lit("")).alias("host"),
    )


def _hash_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated trigram hashes of the lowercased texts, the count per text, and each trigram's middle byte."""
    padded_texts = [
        b" ".join([b"", *text.lower().encode(errors="replace").split(), b""])
        for text in texts
    ]
    data = np.frombuffer(b"".join(padded_texts), np.uint8).astype(np.uint32)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - GRAM_BITS)
    lengths = np.array([len(text) for text in padded_texts])
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[np.cumsum(lengths) - 1] = is_valid_start[np.cumsum(lengths) - 2] = (
        False
    )
    return (
        trigrams[is_valid_start[:-2]],
        np.maximum(lengths - 2, 0),
        data[1:-1][is_valid_start[:-2]],
    )


def _is_rare(log_probs: np.ndarray) -> np.ndarray:
    """Return a mask of the trigrams that are less likely than under a uniform distribution."""
    return log_probs < -GRAM_BITS * np.log(2)


def _log_likelihoods(
    texts: list[str], model: TextModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log-likelihoods (one column per model language, then one for all others) and trigram count."""
    trigrams, lengths, middle_bytes = _hash_trigrams(texts)
    if not model.languages:
        return np.zeros((len(texts), 1)), lengths
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    scores = np.column_stack(
        [
            np.bincount(text_indices, log_probs[trigrams], len(texts))
            for log_probs in model.log_chances
        ]
    )
    best_language = scores.argmax(axis=1)
    # Assume other languages use the best match's common trigrams half as often. Digits and symbols are ignored.
    rare_log_ratio = np.log((1 + model.rare_shares) / (2 * model.rare_shares))[
        best_language
    ]
    is_letter = (middle_bytes >= 0x80) | (middle_bytes - ord("a") < 26)
    is_rare = _is_rare(model.log_chances[best_language[text_indices], trigrams])
    n_rare, n_common = (
        np.bincount(text_indices[is_letter & mask], minlength=len(texts))
        for mask in (is_rare, ~is_rare)
    )
    return (
        np.column_stack(
            [
                scores,
                scores.max(axis=1) + n_rare * rare_log_ratio - n_common * np.log(2),
            ]
        ),
        lengths,
    )


def _extract_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's host, declared language, text `likelihoods` and normalized `vote` (zeros if it has no text)."""
    model_broadcast = pages.sparkSession.sparkContext.broadcast(tuple(model))

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts = [html.unescape(text) for text in chunk["text"].to_pylist()]
            scores, lengths = _log_likelihoods(texts, TextModel(*model_broadcast.value))
            # Trigrams are highly correlated, so scale the log-likelihood to grow with the square root of their count.
            tempered = scores / np.sqrt(np.maximum(lengths, 1))[:, None]
            likelihoods = np.exp(tempered - tempered.max(axis=1, keepdims=True))
            votes = (
                likelihoods
                / likelihoods.sum(axis=1, keepdims=True)
                * (lengths > 0)[:, None]
            )
            list_sizes = np.full(len(chunk), scores.shape[1])
            scored = chunk.drop_columns("text").append_column(
                "likelihoods", to_list_array(likelihoods.ravel(), list_sizes)
            )
            yield scored.append_column("vote", to_list_array(votes.ravel(), list_sizes))

    markup = to_valid_text("html")
    declared = F.coalesce(
        *[
            F.nullif(F.regexp_extract(markup, pattern, 1), F.lit(""))
            for pattern in _DECLARATION_PATTERNS
        ]
    )
    parsed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_extract(F.lower(to_valid_text("url")), _HOST_PATTERN, 1).alias("host"),
        F.lower(declared).alias("declared"),
        F.regexp_replace(markup, _NON_CONTENT_PATTERN, " ").alias("text"),
    )
    schema = "page_id long, host string, declared string, likelihoods array<double>, vote array<double>"
    return parsed_pages.mapInArrow(score_texts, schema)


def _host_priors(evidence: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each host's `host_votes` and its `domain_prior`, estimated from the rest of the crawl.

    Each level excludes the pages of the level below it to avoid double counting.
    """
    hosts = evidence.groupBy("host").agg(
        _sum_votes("vote", languages).alias("host_votes")
    )
    domain = F.regexp_extract("host", _DOMAIN_PATTERN, 1)
    suffix = F.substring_index("host", ".", -1)
    hosts = settle(hosts.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    domains, suffixes = (
        settle(
            hosts.groupBy(level).agg(
                _sum_votes("host_votes", languages).alias(f"{level}_votes")
            ),
            level,
        )
        for level in ("domain", "suffix")
    )
    total_votes = [
        votes or 0.0
        for votes in hosts.agg(_sum_votes("host_votes", languages)).first()[0]
    ]

    crawl_prior = _smooth_votes(
        _subtract_votes(F.lit(total_votes), "suffix_votes"),
        F.lit([1 / len(languages)] * len(languages)),
    )
    suffix_language = _to_model_language(_suffix_language(F.col("suffix")), languages)
    suffix_weights = F.array(
        *[
            F.when(suffix_language == lang, SUFFIX_LANGUAGE_ACCURACY).otherwise(0.0)
            for lang in languages
        ]
    )
    blended_prior = F.zip_with(
        crawl_prior,
        suffix_weights,
        lambda prob, weight: (1 - SUFFIX_LANGUAGE_ACCURACY) * prob + weight,
    )
    base_prior = F.when(suffix_language.isin(*languages), blended_prior).otherwise(
        crawl_prior
    )
    hierarchy = (
        hosts.join(domains, "domain")
        .join(suffixes, "suffix")
        .withColumn("prior", base_prior)
    )
    hierarchy = hierarchy.withColumn(
        "prior",
        _smooth_votes(_subtract_votes("suffix_votes", "domain_votes"), F.col("prior")),
    )
    domain_prior = _smooth_votes(
        _subtract_votes("domain_votes", "host_votes"), F.col("prior")
    )
    return settle(
        hierarchy.select(
            "host", "suffix", "host_votes", domain_prior.alias("domain_prior")
        ),
        "host_priors",
    )


def _declaration_likelihoods(
    evidence: DataFrame, languages: Sequence[str]
) -> np.ndarray:
    """Estimate P(declared | true) as a matrix with declared languages as rows and true languages as columns."""
    declared_votes = evidence.groupBy(_declared_index(languages).alias("declared")).agg(
        _sum_votes("vote", languages)
    )
    counts = SMOOTHING_PAGES * (
        DECLARED_LANGUAGE_ACCURACY * np.eye(len(languages))
        + (1 - DECLARED_LANGUAGE_ACCURACY) / len(languages)
    )
    for index, votes in declared_votes.filter(F.col("declared").isNotNull()).collect():
        counts[index] += votes
    return counts / counts.sum(axis=0)


def _declared_index(languages: Sequence[str]) -> Column:
    return (
        F.array_position(
            F.lit(list(languages)), _to_model_language(F.col("declared"), languages)
        )
        - 1
    )


def _to_model_language(language: Column, languages: Sequence[str]) -> Column:
    return F.when(~language.isin(*languages), UNDETERMINED).otherwise(language)


def _suffix_language(suffix: Column) -> Column:
    return F.map_from_arrays(
        F.lit(list(SUFFIX_LANGUAGES)), F.lit(list(SUFFIX_LANGUAGES.values()))
    )[suffix]


def _sum_votes(votes: str, languages: Sequence[str]) -> Column:
    return F.array(*[F.sum(F.col(votes)[i]) for i in range(len(languages))])


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _subtract_votes(votes: Column | str, excluded_votes: Column | str) -> Column:
    return F.zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
    )


def _smooth_votes(votes: Column, prior: Column) -> Column:
    """Smooth `votes` towards `prior` and return the Dirichlet posterior mean."""
    counts = F.zip_with(votes, prior, lambda vote, prob: vote + SMOOTHING_PAGES * prob)
    return F.zip_with(
        counts,
        F.array_repeat(_array_sum(counts), F.array_size(prior)),
        lambda count, total: count / total,
    )


def _most_likely_language(scores: str, languages: Sequence[str]) -> Column:
    return F.lit(list(languages))[F.array_position(scores, F.array_max(scores)) - 1]
