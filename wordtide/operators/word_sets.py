"""Frequent itemset mining for words that co-occur in a message."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import integer_divide
from wordtide.functions.text import nonempty_words
from wordtide.operators.lookup import join_lookup_table, remove_listed_words
from wordtide.operators.words import lines
from wordtide.sources.tables import RECORD_KEY
from wordtide.store.workspace import materialize


def find_frequent_word_sets(
    messages: DataFrame,
    stop_words: DataFrame,
    min_support: int = 10,
    support_divisor: int = 1_000,
    max_size: int = 4,
) -> DataFrame:
    """Find sets of 2 to `max_size` words with support of at least `max(min_support, n_messages / support_divisor)`.

    Uses a level-wise Apriori search that extends only frequent itemsets. Spark's FPGrowth has no
    size limit and would enumerate every subset of a long, frequently repeated message.
    The number of frequent words is at most `support_divisor` times the mean message length, which
    bounds the work per message regardless of its length. Identical messages are processed once.
    """
    tokenized = lines(messages, *RECORD_KEY).select(
        *RECORD_KEY, nonempty_words(F.col("line")).alias("words")
    )
    tokens = remove_listed_words(tokenized, "words", stop_words).select(
        *RECORD_KEY, F.posexplode("words").alias("pos", "word")
    )
    word_supports = materialize(
        tokens.groupBy("word").agg(
            F.count("*").alias("support"), F.count_if(F.col("pos") == 0).alias("leads")
        ),
        "singles",
    )
    n_messages = word_supports.agg(F.sum("leads")).first()[0] or 0
    is_frequent = F.col("support") >= max(
        min_support, -(-n_messages // support_divisor)
    )
    baskets = _build_baskets(
        tokens,
        materialize(word_supports.filter(is_frequent).select("word"), "frequent_words"),
    )

    item_cols = [f"w{index}" for index in range(max_size)]
    candidates = _extend_itemsets(baskets.withColumn("pos", F.lit(-1)), item_cols[0])
    levels: list[DataFrame] = []
    for size in range(2, max_size + 1):
        key_cols = item_cols[:size]
        candidates = _extend_itemsets(candidates, key_cols[-1])
        if levels:
            # Apriori pruning: an itemset can only be frequent if the subset without its first word is frequent.
            candidates = join_lookup_table(
                candidates,
                levels[-1].toDF(*key_cols[1:], "support"),
                key_cols[1:],
                "left_semi",
            )
        supports = candidates.groupBy(*key_cols).agg(F.sum("weight").alias("support"))
        levels.append(materialize(supports.filter(is_frequent), f"sets_of_{size}"))
        candidates = candidates.join(levels[-1], key_cols, "left_semi")

    results = [
        level.select(
            F.concat_ws(" ", *item_cols[:size]).alias("word_set"),
            F.lit(size).alias("set_size"),
            "support",
        )
        for size, level in enumerate(levels, start=2)
    ]
    return reduce(DataFrame.unionByName, results)


def _build_baskets(tokens: DataFrame, frequent_words: DataFrame) -> DataFrame:
    """Build deduplicated baskets of sorted frequent words (`items`), each with its message count (`weight`)."""
    per_record = (
        tokens.join(frequent_words, "word", "left_semi")
        .groupBy(*RECORD_KEY)
        .agg(
            F.sort_array(F.collect_set("word")).alias("items"),
            F.count("*").alias("n_held"),
        )
    )
    n_deliveries = integer_divide(F.col("n_held"), F.array_size("items"))
    baskets = (
        per_record.filter(F.array_size("items") > 1)
        .groupBy("items")
        .agg(F.sum(n_deliveries).alias("weight"))
    )
    return materialize(baskets, "baskets")


def _extend_itemsets(itemsets: DataFrame, item_col: str) -> DataFrame:
    """Extend each itemset with each subsequent item in its basket; `pos` is the index of its last item."""
    remaining_items = F.slice("items", F.col("pos") + 2, F.array_size("items"))
    extended = itemsets.select(
        "*", F.posexplode(remaining_items).alias("step", item_col)
    )
    return extended.withColumn("pos", F.col("pos") + F.col("step") + 1).drop("step")
