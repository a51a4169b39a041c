"""Text analysis jobs over message content."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.clock import arrival_minute
from wordtide.operators import language, word_graph, word_sets
from wordtide.operators.words import count_terms
from wordtide.sources.tables import MESSAGES, STOP_WORDS, WATCH_RULES


def topic_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-topic and overall vocabularies, with message and sender counts per word."""
    return language.compute_topic_vocabulary(MESSAGES.read(spark, data_dir))


def normalized_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normalized words per minute, ignoring case, punctuation and stop words."""
    return count_terms(
        MESSAGES.read(spark, data_dir),
        STOP_WORDS.read(spark, data_dir),
        arrival_minute(),
    )


def phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurring bigrams and trigrams."""
    return language.phrase_counts(MESSAGES.read(spark, data_dir))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of nearby words and score their co-occurrence relative to chance."""
    return language.collocations(MESSAGES.read(spark, data_dir))


def topic_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Extract the keywords that best distinguish each topic from the overall log."""
    return language.extract_topic_keywords(MESSAGES.read(spark, data_dir), k)


def dominant_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word counts dominated by a single sender, to distinguish flooding from real trends."""
    return language.dominant_senders(MESSAGES.read(spark, data_dir))


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four words that co-occur in a message, in any order."""
    return word_sets.find_frequent_word_sets(
        MESSAGES.read(spark, data_dir), STOP_WORDS.read(spark, data_dir)
    )


def word_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Suggest watch list additions based on context similarity to the watched words."""
    return language.find_similar_words(
        MESSAGES.read(spark, data_dir), WATCH_RULES.read(spark, data_dir), k=k
    )


def word_rank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Rank words by centrality in the co-occurrence graph, a keyword score that complements raw counts."""
    return word_graph.rank_words(MESSAGES.read(spark, data_dir), iterations)


def phrase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster words connected by fixed phrases, so that each story or template forms one cluster."""
    return word_graph.find_phrase_clusters(MESSAGES.read(spark, data_dir))
