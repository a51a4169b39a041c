"""Multinomial naive Bayes classifier that predicts a message's topic from its words."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import nonempty_words
from wordtide.operators.words import count_words, lines
from wordtide.sources.tables import RECORD_KEY
from wordtide.store.workspace import materialize

# Log probabilities are stored as fixed-point integers at this scale. Integer sums are independent of
# summation order, so identical messages get identical predictions regardless of partitioning.
UNITS_PER_NAT = 1e9

# A word is common if its frequency in some topic is at least 1 in this many. This also caps the common words per topic.
COMMON_WORD_INVERSE_FREQUENCY = 20_000

PRIORS_SCHEMA = "topic string, log_prior bigint"
WORDS_SCHEMA = "word string, log_likelihoods array<bigint>"


@dataclass(frozen=True)
class TopicClassifier:
    """Fitted model: `priors` has a row per topic; `words` has a row per word, with likelihoods in ascending topic order.

    The vocabulary stays distributed and is joined to the messages, so it needs no feature hashing or
    truncation to fit on one machine. Only the list of topics is collected to the driver.
    """

    priors: DataFrame
    words: DataFrame

    @classmethod
    def fit(cls, records: DataFrame) -> "TopicClassifier":
        """Train on `topic` and `msg_value`, with add-one smoothing and priors from record counts."""
        sizes = materialize(records.groupBy("topic").count(), "topic_sizes")
        prior = F.col("count") / sizes.agg(F.sum("count")).scalar()
        priors = sizes.select("topic", _to_fixed_point(F.log(prior)).alias("log_prior"))

        by_topic = F.map_from_entries(F.collect_list(F.struct("topic", "n"))).alias(
            "by_topic"
        )
        per_word = (
            count_words(records, "topic", split=nonempty_words)
            .groupBy("word")
            .agg(by_topic)
        )
        counts = materialize(per_word, "counts")
        topic_counts = [
            F.coalesce(F.try_element_at("by_topic", F.lit(row.topic)), F.lit(0))
            for row in _collect_sorted_by_topic(sizes)
        ]
        vocabulary_size, *totals = counts.agg(
            F.count("*"), *map(F.sum, topic_counts)
        ).first()
        likelihoods = [
            (n + 1) / ((total or 0) + vocabulary_size)
            for n, total in zip(topic_counts, totals, strict=True)
        ]
        log_likelihoods = F.array(
            *[_to_fixed_point(F.log(likelihood)) for likelihood in likelihoods]
        ).cast("array<bigint>")
        return cls(
            priors, counts.select("word", log_likelihoods.alias("log_likelihoods"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicClassifier":
        return cls(
            spark.read.schema(PRIORS_SCHEMA).parquet(f"{path}/priors"),
            spark.read.schema(WORDS_SCHEMA).parquet(f"{path}/words"),
        )

    def save(self, path: str) -> None:
        self.priors.write.parquet(f"{path}/priors")
        self.words.write.parquet(f"{path}/words")

    def predict(
        self,
        records: DataFrame,
        max_inverse_frequency: int = COMMON_WORD_INVERSE_FREQUENCY,
    ) -> DataFrame:
        """Return each record's `predicted_topic`. Unknown words are ignored; ties go to the topic that sorts first."""
        priors = _collect_sorted_by_topic(self.priors)
        if not priors:
            return records.select(
                *RECORD_KEY, F.lit(None).cast("string").alias("predicted_topic")
            )
        log_likelihoods = [
            F.coalesce(F.sum(F.col("log_likelihoods")[index]), F.lit(0))
            for index in range(len(priors))
        ]
        neg_log_posteriors = [
            F.struct(
                (-total - prior.log_prior).alias("surprise"),
                F.lit(prior.topic).alias("topic"),
            )
            for total, prior in zip(log_likelihoods, priors, strict=True)
        ]
        occurrences = lines(records, *RECORD_KEY).withColumn(
            "word", F.explode_outer(nonempty_words(F.col("line")))
        )
        return (
            self._with_likelihoods(occurrences, max_inverse_frequency)
            .groupBy(*RECORD_KEY)
            .agg(
                F.array_min(F.array(*neg_log_posteriors))["topic"].alias(
                    "predicted_topic"
                )
            )
        )

    def _with_likelihoods(
        self, occurrences: DataFrame, max_inverse_frequency: int
    ) -> DataFrame:
        """Return all occurrences, with `log_likelihoods` set in exactly one row per occurrence of a known word.

        Common words are few enough for Spark to broadcast and make up most of any text, so only
        rare words go through a shuffle join, and none of those is a hot key.
        """
        is_common = (
            F.array_max("log_likelihoods")
            >= -math.log(max_inverse_frequency) * UNITS_PER_NAT
        )
        joined = occurrences.join(
            materialize(self.words.filter(is_common), "common_words"), "word", "left"
        )
        unmatched = joined.filter(F.col("log_likelihoods").isNull()).drop(
            "log_likelihoods"
        )
        return joined.unionByName(unmatched.join(self.words, "word"))


def _to_fixed_point(log_prob: Column) -> Column:
    return F.rint(log_prob * UNITS_PER_NAT).cast("long")


def _collect_sorted_by_topic(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.topic)
