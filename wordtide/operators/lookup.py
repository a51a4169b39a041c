"""Skew-tolerant lookups against tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.store.workspace import materialize

# Word lists up to this size are sent to every task and compared directly with each row.
SMALL_LIST_MAX_BYTES = 16 << 10

_ROW_COL = "_row"
_LISTED_COL = "_listed"


def join_lookup_table(
    df: DataFrame, lookup_table: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a materialized lookup table to rows that will next be grouped by `join_keys` or a superset.

    Spark broadcasts the table if it is small. Otherwise it splits skewed partitions, unless the aggregation
    reuses the join's partitioning, as it would after a plain equi-join. A null-safe join is partitioned by different
    expressions, so skew handling still applies and the aggregation shuffles only its partial results.
    """
    key_aliases = {key: f"_stored_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_table.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def remove_listed_words(
    df: DataFrame,
    column: str,
    word_list: DataFrame,
    small_list_max_bytes: int = SMALL_LIST_MAX_BYTES,
) -> DataFrame:
    """Deduplicate the array `column` and remove every `word` in `word_list`, preserving order.

    Null arrays stay null; null and duplicate list entries are ignored. A list larger than `small_list_max_bytes`
    gives the same result through a join, so each row is compared only with the listed words that it contains.
    """
    excluded_words = word_list.select("word").dropna()
    if (
        excluded_words.agg(F.sum(F.octet_length("word") + 1)).first()[0] or 0
    ) <= small_list_max_bytes:
        return df.withColumn(
            column,
            F.array_except(column, excluded_words.agg(F.collect_set("word")).scalar()),
        )
    with_row_ids = materialize(
        df.withColumn(_ROW_COL, F.monotonically_increasing_id()), "numbered"
    )
    row_words = with_row_ids.select(
        _ROW_COL, F.explode(F.array_distinct(column)).alias("word")
    )
    matched_words = row_words.join(
        materialize(excluded_words.distinct(), "listed"), "word", "left_semi"
    )
    joined = with_row_ids.join(
        matched_words.groupBy(_ROW_COL).agg(F.collect_list("word").alias(_LISTED_COL)),
        _ROW_COL,
        "left",
    )
    return joined.withColumn(
        column, F.array_except(column, F.coalesce(_LISTED_COL, F.array()))
    ).drop(_ROW_COL, _LISTED_COL)
