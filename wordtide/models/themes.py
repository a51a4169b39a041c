"""Unsupervised theme discovery with a mixture of unigrams, fitted by expectation-maximization (EM).

Messages are short (about ten words), so each is assumed to come from a single theme (Nigam et
al., 2000). This fits short texts better than latent Dirichlet allocation and converges in a few
iterations.

The model is a table of any size with one row per term. Records are hash-partitioned once into cached
blocks. In each iteration a block receives only the model rows for its own terms and returns partial
sums for them, so even a term that occurs in every record costs just one row per block.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import arrival_minute
from wordtide.functions.text import reading_terms
from wordtide.operators.log import records
from wordtide.operators.lookup import remove_listed_words
from wordtide.operators.ordered import top_k_per_group
from wordtide.operators.words import lines
from wordtide.sources.tables import RECORD_KEY
from wordtide.store.workspace import IterationCheckpointer, cached, materialize

# Weight of the background distribution in every theme; it keeps common words from determining a theme.
BACKGROUND_WEIGHT = 0.3
# A term reaches half confidence when this many other records contain it. A term unique to one record is ignored.
HALF_CONFIDENCE_RECORDS = 4
# Themes start from the background distribution, with each term's likelihood randomly perturbed by up to this fraction.
INITIAL_SPREAD = 0.2
# Fitting stops when an iteration improves the mutual information by less than this fraction.
MIN_GAIN = 0.04
TERMS_PER_BLOCK = 2**20
# Once every core has a block, blocks grow by up to this factor, as larger ones need fewer model rows per term.
MAX_BLOCK_GROWTH = 6

# Maps a block's records and its model rows to partial sums.
BlockSums = Callable[[pa.Table, pa.Table], pa.Table]


def compute_theme_shares(
    messages: DataFrame,
    stop_words: DataFrame,
    n_themes: int = 12,
    n_top_words: int = 10,
    max_iterations: int = 25,
    terms_per_block: int = TERMS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return each `theme` with its `leading_words` and its `share` of every minute's `n_records`.

    All terms except stop words are used, and every non-null record has equal weight regardless of length.
    A record with no informative terms is split in proportion to the theme sizes. Each minute's shares sum to 1.
    """
    themes = [f"theme_{index}" for index in range(n_themes)]
    texts = _tokenize_records(messages, stop_words)
    vocabulary = _build_vocabulary(texts)
    n_terms = texts.agg(F.sum(F.array_size("words") + 1)).first()[0] or 1
    n_blocks = compute_block_count(
        n_terms, terms_per_block, messages.sparkSession.sparkContext.defaultParallelism
    )
    blocks = texts.select(
        F.pmod("draw", F.lit(n_blocks)).alias("block"),
        "minute_end_ms",
        F.transform("words", lambda word: F.xxhash64(word)).alias("terms"),
    )
    with cached(blocks.repartition("block")) as blocks:
        distinct_terms = blocks.select(
            "block", F.explode("terms").alias("term")
        ).distinct()
        block_terms = materialize(
            distinct_terms.join(vocabulary.select("term", "trust"), "term"), "needs"
        )

        def aggregate_blocks(model: DataFrame, func: BlockSums, key: str) -> DataFrame:
            schema = ", ".join(
                [f"{key} long", *(f"{theme} double" for theme in themes)]
            )
            cogrouped = blocks.groupBy("block").cogroup(
                model.select("block", "term", *themes).groupBy("block")
            )
            return (
                cogrouped.applyInArrow(func, schema)
                .groupBy(key)
                .agg(*[F.sum(name).alias(name) for name in themes])
            )

        noise = [
            F.xxhash64(F.lit(seed), F.lit(theme), "term") / 2.0**63 for theme in themes
        ]
        model = block_terms.withColumns(
            {
                theme: INITIAL_SPREAD * F.col("trust") * n
                for theme, n in zip(themes, noise)
            }
        )
        sizes, mi_history, checkpointer = (
            np.ones(n_themes),
            [],
            IterationCheckpointer("themes"),
        )
        for _ in range(max_iterations):
            counts = aggregate_blocks(
                model, _make_block_aggregator(themes, sizes, by_term=True), "term"
            )
            counts = checkpointer.store(
                counts.join(vocabulary.select("term", "trust"), "term")
            )
            sizes, mutual_info = _compute_sizes_and_mutual_information(counts, themes)
            model = (
                block_terms.drop("trust")
                .join(counts, "term")
                .withColumns(_log_likelihood_ratios(themes, sizes))
            )
            mi_history.append(mutual_info)
            # The initial noise decays before real themes emerge, so convergence requires a value above the first.
            if not mutual_info or mi_history[0] < mutual_info < mi_history[-2] * (
                1 + MIN_GAIN
            ):
                break
        minutes = materialize(
            aggregate_blocks(
                model,
                _make_block_aggregator(themes, sizes, by_term=False),
                "minute_end_ms",
            ),
            "minutes",
        )

    n_records = sum(map(F.col, themes))
    shares = minutes.select(
        "minute_end_ms",
        F.round(n_records).cast("long").alias("n_records"),
        F.posexplode(F.array(*[F.col(theme) / n_records for theme in themes])).alias(
            "theme", "share"
        ),
    )
    top_words = _get_top_theme_words(
        counts.join(vocabulary.select("term", "word"), "term"),
        themes,
        sizes,
        n_top_words,
    )
    leading_words = F.coalesce("leading_words", F.array()).alias("leading_words")
    return shares.join(top_words, "theme", "left").select(
        "theme", leading_words, "minute_end_ms", "share", "n_records"
    )


def compute_block_count(n_terms: int, terms_per_block: int, n_cores: int) -> int:
    """Return the fewest bounded-size blocks that keep all cores busy, as each iteration sends the model to every block."""
    n_base_blocks = math.ceil(n_terms / terms_per_block)
    return min(
        n_base_blocks, n_cores * math.ceil(n_base_blocks / (MAX_BLOCK_GROWTH * n_cores))
    )


def _tokenize_records(messages: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each record's `minute_end_ms`, distinct `words`, and `draw`, a hash used to partition records evenly."""
    deduplicated = records(messages, arrival_minute(), "msg_value").dropna(
        subset="msg_value"
    )
    texts = lines(deduplicated, "minute_end_ms", F.xxhash64(*RECORD_KEY).alias("draw"))
    tokenized = texts.select(
        "minute_end_ms", "draw", reading_terms(F.col("line")).alias("words")
    )
    return materialize(
        remove_listed_words(
            tokenized, "words", stop_words.select(F.lower("word").alias("word"))
        ),
        "texts",
    )


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each `term`, its `word` and its confidence weight `trust`. Zero-weight terms have no effect and are dropped."""
    doc_counts = (
        texts.select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg((F.count("*") - 1).alias("others"))
    )
    weight = (
        (1 - BACKGROUND_WEIGHT)
        * F.col("others")
        / (F.col("others") + HALF_CONFIDENCE_RECORDS)
    )
    vocabulary = doc_counts.select(
        F.xxhash64("word").alias("term"), "word", weight.alias("trust")
    ).filter(F.col("trust") > 0)
    return materialize(vocabulary, "vocabulary")


def _log_likelihood_ratios(themes: list[str], sizes: np.ndarray) -> dict[str, Column]:
    """Return, per theme, the smoothed log ratio of a term's likelihood in that theme to its overall likelihood."""
    overall = sum(map(F.col, themes))
    weight = F.col("trust")
    priors = (sizes / sizes.sum()).tolist()
    return {
        theme: F.log(weight * F.col(theme) / overall / prior + 1 - weight)
        for theme, prior in zip(themes, priors)
    }


def _compute_sizes_and_mutual_information(
    counts: DataFrame, themes: list[str]
) -> tuple[np.ndarray, float]:
    """Return the theme sizes and the mutual information of terms and themes, both weighted by `trust`."""
    overall = sum(map(F.col, themes))
    weight = F.col("trust")
    neg_entropy = sum(
        F.col(theme) * F.log(F.col(theme) / overall + 1e-300) for theme in themes
    )
    totals = counts.agg(
        F.sum(weight * neg_entropy), *[F.sum(weight * F.col(theme)) for theme in themes]
    ).first()
    if totals[0] is None:
        return np.ones(len(themes)), 0.0
    sizes = np.array(totals[1:]) + 1e-9
    return sizes, totals[0] - float(sizes @ np.log(sizes / sizes.sum()))


def _make_block_aggregator(
    themes: list[str], sizes: np.ndarray, by_term: bool
) -> BlockSums:
    """Build a function that sums records' theme posteriors by minute, or by term (split evenly over a record's terms).

    Like the other functions that run on executors, it does not need this package to be installed there.
    """

    def aggregate_block(block: pa.Table, model: pa.Table) -> pa.Table:
        model = model.sort_by("term")
        model_terms = model["term"].to_numpy()
        terms = block["terms"].combine_chunks()
        lengths = terms.value_lengths().to_numpy()
        flat_terms = terms.flatten().to_numpy()
        key_idx = np.searchsorted(model_terms, flat_terms)
        is_known = np.append(model_terms, 0)[key_idx] == flat_terms
        row_idx, key_idx = (
            np.repeat(np.arange(len(block)), lengths)[is_known],
            key_idx[is_known],
        )

        scores = np.array(
            [
                np.bincount(row_idx, model[theme].to_numpy()[key_idx], len(block))
                for theme in themes
            ],
            float,
        )
        scores += np.log(sizes)[:, None]
        odds = np.exp(scores - scores.max(axis=0))
        posteriors = odds / odds.sum(axis=0)
        if by_term:
            key_col, keys, weights = (
                "term",
                model_terms,
                (probs[row_idx] / lengths[row_idx] for probs in posteriors),
            )
        else:
            keys, key_idx = np.unique(
                block["minute_end_ms"].to_numpy(), return_inverse=True
            )
            key_col, weights = "minute_end_ms", posteriors
        sums = [
            np.bincount(key_idx, theme_weights, len(keys)).astype(float)
            for theme_weights in weights
        ]
        return pa.table([keys, *sums], names=[key_col, *themes])

    return aggregate_block


def _get_top_theme_words(
    counts: DataFrame, themes: list[str], sizes: np.ndarray, n_top_words: int
) -> DataFrame:
    """Return the top words of each `theme`, ranked by weighted count times log-likelihood ratio."""
    scores = [
        F.col(theme) * log_ratio
        for theme, log_ratio in _log_likelihood_ratios(themes, sizes).items()
    ]
    scored = counts.select(
        "word", F.posexplode(F.array(*scores)).alias("theme", "merit")
    )
    top_words = top_k_per_group(
        scored, ["theme"], [F.desc("merit"), "word"], n_top_words
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("pos", "word")))
    return top_words.groupBy("theme").agg(sorted_words["word"].alias("leading_words"))
