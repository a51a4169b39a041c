"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage reads the output of the previous one. All stages preserve the input schema except the
last, which adds `shard` and `slot`. Handling of null text, duplicate rows and similar edge cases is
defined by the underlying operators; the stages add no rules of their own.
"""

from pyspark.sql import DataFrame, SparkSession

from wordtide.llm import decontamination, jaccard, mixing, quality_rules, sharding
from wordtide.llm.corpus import BENCHMARK, DOCUMENTS
from wordtide.llm.jobs import SOURCE_WEIGHTS
from wordtide.store.workspace import resolve_output_dir, write_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return quality_rules.filter_by_rules(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return decontamination.drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights."""
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (shard, slot) pair to every row, including duplicates."""
    return sharding.shard(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, writing each stage's result to a new table under `output`."""
    output_dir = resolve_output_dir(spark, output, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        docs = write_table(
            stage(spark, docs, sf_dir), f"{output_dir}/{stage_number}_{name}"
        )
    return docs
