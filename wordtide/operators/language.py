"""Text analytics on messages: vocabularies, n-grams, collocations, keywords and word similarity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import arrival_minute
from wordtide.functions.numbers import to_decimal
from wordtide.functions.text import nonempty_words, word_windows
from wordtide.operators.ordered import top_k_per_group
from wordtide.operators.series import get_watched_words
from wordtide.operators.words import (
    count_words,
    lines,
    explode_occurrences_and_distinct_words,
)
from wordtide.store.workspace import (
    repartition_large_texts,
    materialize,
    materialize_with_scaled_partitions,
    estimate_text_partitions,
)

ALL_TOPICS = "*"
# A word with more co-occurrences than this may have too many contexts to process in a single task.
COMMON_MEETINGS = 2_000


def compute_topic_vocabulary(messages: DataFrame) -> DataFrame:
    """Count each word's occurrences, messages and exact distinct senders, per topic and across all topics."""
    texts = repartition_large_texts(messages.select("topic", "msg_key", "msg_value"))
    per_sender = (
        explode_occurrences_and_distinct_words(texts, "topic", "msg_key")
        .groupBy("topic", "word", "msg_key")
        .agg(
            F.count_if("is_occurrence").alias("n"),
            F.count_if(~F.col("is_occurrence")).alias("n_messages"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "n_messages")]
    per_topic = per_sender.groupBy("topic", "word").agg(
        *sum_exprs, F.count("msg_key").alias("n_senders")
    )
    overall = per_sender.groupBy("word").agg(
        *sum_exprs, F.count_distinct("msg_key").alias("n_senders")
    )
    vocabulary = per_topic.select(F.lit(False).alias("all_topics"), "*").unionByName(
        overall.withColumns({"all_topics": F.lit(True), "topic": F.lit(ALL_TOPICS)})
    )
    return materialize_with_scaled_partitions(vocabulary, "vocabulary")


def phrase_counts(messages: DataFrame, min_count: int = 3) -> DataFrame:
    """Count occurrences and topics for each bigram and trigram that appears at least `min_count` times."""
    bigram = F.concat("w0", F.lit(" "), "w1")
    trigram = F.concat("w0", F.lit(" "), "w1", F.lit(" "), "w2")
    phrases = _build_word_windows(messages, 3, "topic").select(
        "topic", F.posexplode(F.array(bigram, trigram)).alias("pos", "phrase")
    )
    frequent_phrases = (
        phrases.filter(F.col("phrase").isNotNull())
        .groupBy("phrase", (F.col("pos") + 2).alias("n_words"), "topic")
        .count()
        .groupBy("phrase", "n_words")
        .agg(F.sum("count").alias("n"), F.count("*").alias("n_topics"))
        .filter(F.col("n") >= min_count)
    )
    return materialize_with_scaled_partitions(frequent_phrases, "phrases")


def count_word_pairs(messages: DataFrame, reach: int) -> DataFrame:
    """Count co-occurrences of two different words at most `reach` positions apart, as `(word_a, word_b, n)`."""
    following_word = F.explode(
        F.array(*[f"w{distance}" for distance in range(1, reach + 1)])
    )
    cooccurrences = _build_word_windows(messages, reach + 1).select(
        "w0", following_word.alias("other")
    )
    return (
        cooccurrences.filter(F.col("w0") != F.col("other"))
        .groupBy(
            F.least("w0", "other").alias("word_a"),
            F.greatest("w0", "other").alias("word_b"),
        )
        .agg(F.count("*").alias("n"))
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as `word` and `other`, preserving the remaining columns."""
    forward = F.struct(F.col("word_a").alias("word"), F.col("word_b").alias("other"))
    backward = F.struct(F.col("word_b").alias("word"), F.col("word_a").alias("other"))
    return pairs.select("*", F.inline(F.array(forward, backward))).drop(
        "word_a", "word_b"
    )


def join_both_words(pairs: DataFrame, word_stats: DataFrame) -> DataFrame:
    """Join a table with one row per `word` to both words of each pair, suffixing its columns with `_a` and `_b`.

    `word_stats` should be materialized so that Spark can broadcast it if it is small, or otherwise split
    the skewed partitions of frequent words. Skew join handling does not apply to an unmaterialized aggregation.
    """
    for side in ("a", "b"):
        pairs = pairs.join(
            word_stats.toDF(*[f"{name}_{side}" for name in word_stats.columns]),
            f"word_{side}",
        )
    return pairs


def collocations(messages: DataFrame, reach: int = 3, min_count: int = 5) -> DataFrame:
    """Return frequently co-occurring word pairs with their lift."""
    pairs = materialize_with_scaled_partitions(
        count_word_pairs(messages, reach), "pairs"
    )
    frequent_pairs = join_both_words(
        pairs.filter(F.col("n") >= min_count), _count_cooccurrences(pairs, min_count)
    )
    return frequent_pairs.select("word_a", "word_b", "n", _lift(pairs).alias("lift"))


def extract_topic_keywords(messages: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` words that contribute most to each topic's KL divergence from the whole log."""
    counts = materialize(
        count_words(messages, "topic", split=nonempty_words), "topic_counts"
    )
    topic_totals = materialize(
        counts.groupBy("topic").agg(F.sum("n").alias("topic_total")), "topic_totals"
    )
    observed = to_decimal("n") * to_decimal(
        topic_totals.agg(F.sum("topic_total")).scalar()
    )
    expected = to_decimal("word_total") * to_decimal("topic_total")
    scored = (
        counts.withColumn("word_total", F.sum("n").over(Window.partitionBy("word")))
        .join(topic_totals, "topic")
        .filter(observed > expected)
        .withColumn(
            "score",
            F.col("n")
            * F.log1p((observed - expected).cast("double") / expected.cast("double")),
        )
    )
    ranked = top_k_per_group(scored, ["topic"], [F.round("score", 6).desc(), "word"], k)
    return ranked.select("topic", "pos", "word", "n", "score")


def dominant_senders(messages: DataFrame, min_count: int = 10) -> DataFrame:
    """Find the words in each minute for which a single sender accounts for more than half of the occurrences."""
    texts = repartition_large_texts(
        messages.select(arrival_minute(), "msg_key", "msg_value")
    )
    per_sender = count_words(texts, "minute_end_ms", "msg_key", split=nonempty_words)
    sender_word_count = F.when(F.col("msg_key").isNotNull(), F.col("n"))
    dominated_words = (
        per_sender.groupBy("minute_end_ms", "word")
        .agg(
            F.sum("n").alias("n"),
            F.hex(F.max_by("msg_key", sender_word_count)).alias("key_hex"),
            F.max(sender_word_count).alias("sender_n"),
            F.count("msg_key").alias("n_senders"),
        )
        .filter((F.col("n") >= min_count) & (2 * F.col("sender_n") > F.col("n")))
    )
    return materialize_with_scaled_partitions(dominated_words, "driven_words")


def find_similar_words(
    messages: DataFrame, rules: DataFrame, reach: int = 2, k: int = 10
) -> DataFrame:
    """Return the `k` words with the most similar contexts for each watched word.

    Each word is represented as a vector of positive pointwise mutual information (PPMI) with the words within
    `reach`, and vectors are compared by cosine similarity. No minimum frequency is applied.
    Only watched words are compared with the rest of the vocabulary, by joining on shared contexts.
    """
    pairs = materialize_with_scaled_partitions(
        count_word_pairs(messages, reach), "pairs"
    )
    # A single co-occurrence of two rare words has a high lift by chance, so discount low-count scores.
    weight = (F.log(_lift(pairs)) * F.col("n") / (F.col("n") + 1)).alias("weight")
    is_common_cols = [
        (F.col(f"meetings_{side}") > COMMON_MEETINGS).alias(f"is_common_{side}")
        for side in "ab"
    ]
    weighted_pairs = join_both_words(pairs, _count_cooccurrences(pairs, 1)).select(
        "word_a", "word_b", weight, *is_common_cols
    )
    ppmi_pairs = materialize_with_scaled_partitions(
        weighted_pairs.filter(F.col("weight") > 0), "weights"
    )
    contexts = ppmi_pairs.select(
        F.inline(F.array(_context_entry("a", "b"), _context_entry("b", "a"))), "weight"
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    norms = materialize_with_scaled_partitions(
        contexts.groupBy("word").agg(l2_norm.alias("length")), "lengths"
    )

    watched_norms = materialize(
        norms.join(get_watched_words(rules), "word", "left_semi"), "watched"
    )
    watched_entry = F.struct(
        F.col("word").alias("watched_word"),
        (F.col("weight") / F.col("length")).alias("unit"),
    )
    watched_by_context = (
        contexts.join(watched_norms, "word")
        .groupBy("other")
        .agg(F.collect_list(watched_entry).alias("watchers"))
    )
    shared_contexts = contexts.join(
        materialize(watched_by_context, "watchers"), "other"
    ).drop("other")
    # Rare words have fewer contexts than partial products, so repartition by word first to avoid shuffling the products.
    num_partitions = max(
        2 * estimate_text_partitions(ppmi_pairs),
        messages.sparkSession.sparkContext.defaultParallelism,
    )
    rare_contexts = (
        shared_contexts.filter(~F.col("is_common"))
        .repartition(num_partitions, "word")
        .join(norms, "word")
    )
    common_dot_products = _compute_dot_products(
        shared_contexts.filter("is_common")
    ).join(norms, "word")
    dot_products = _compute_dot_products(rare_contexts, "length").unionByName(
        common_dot_products
    )
    scored = dot_products.withColumn("similarity", F.col("product") / F.col("length"))
    ranked = top_k_per_group(
        scored, ["watched_word"], [F.round("similarity", 9).desc(), "word"], k
    )
    return ranked.select("watched_word", "pos", "word", "similarity", "shared_contexts")


def _context_entry(side: str, other_side: str) -> Column:
    """Build the `(word, other, is_common)` struct for one side of a pair."""
    word = F.col(f"word_{side}").alias("word")
    context_word = F.col(f"word_{other_side}").alias("other")
    return F.struct(word, context_word, F.col(f"is_common_{side}").alias("is_common"))


def _compute_dot_products(shared_contexts: DataFrame, *keep_cols: str) -> DataFrame:
    """Compute each word's dot product with each watched word's unit vector over their shared contexts."""
    return (
        shared_contexts.select("word", *keep_cols, "weight", F.inline("watchers"))
        .filter(F.col("word") != F.col("watched_word"))
        .groupBy("word", "watched_word", *keep_cols)
        .agg(
            F.sum(F.col("weight") * F.col("unit")).alias("product"),
            F.count("*").alias("shared_contexts"),
        )
    )


def _build_word_windows(messages: DataFrame, width: int, *keep_cols: str) -> DataFrame:
    """Return one row per non-empty word `w0`, with the words `w1`, `w2`, ... that follow it in its message."""
    tokenized = repartition_large_texts(lines(messages, *keep_cols)).select(
        *keep_cols, nonempty_words(F.col("line")).alias("words")
    )
    return tokenized.select(*keep_cols, F.inline(word_windows(F.col("words"), width)))


def _count_cooccurrences(pairs: DataFrame, min_count: int) -> DataFrame:
    """Sum each word's co-occurrences as `meetings`, keeping words with at least `min_count`."""
    totals = symmetrize_pairs(pairs).groupBy("word").agg(F.sum("n").alias("meetings"))
    return materialize(totals.filter(F.col("meetings") >= min_count), "meetings")


def _lift(pairs: DataFrame) -> Column:
    """Return the ratio of observed to expected co-occurrences, given the marginals `meetings_a` and `meetings_b`."""
    total_cooccurrences = pairs.agg(F.sum("n")).scalar()
    return (
        2.0
        * F.col("n")
        * total_cooccurrences
        / (F.col("meetings_a").cast("double") * F.col("meetings_b"))
    )
