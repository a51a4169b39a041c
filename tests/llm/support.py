"""Helpers for building and loading small test corpora. All text is synthetic."""

import random
from collections.abc import Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_data_dir, small

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row row_key size shard slot group token label copies weight block score failed passages leaks a.b".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate English-like text that shares no word 5-gram with text from another seed."""
    rng = random.Random(seed)
    stop_words = "the of and to in".split()
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(n_words)
    ]
    return " ".join(
        rng.choice(stop_words) if i % 4 == 1 else word for i, word in enumerate(words)
    )


def documents(spark: SparkSession, rows: Mapping | list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of `doc_id`, `text` and `source` from a mapping or from 2- or 3-tuples."""
    tuples = rows.items() if isinstance(rows, Mapping) else rows
    return small(
        spark,
        "doc_id long, text string, source string",
        [(*row, None)[:3] for row in tuples],
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus a map column, which Spark cannot compare."""
    conflicting_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return docs.select(
        "*", *conflicting_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def load_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_data_dir(scale)}/{table}.parquet").to_pylist()


def load_sample_texts(scale: str = "sf0.01") -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in load_sample_rows("documents", scale)}


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
