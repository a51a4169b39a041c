"""Compute prefix sums over any ordering, even with heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.corpus import settle
from wordtide.operators.ordered import with_running_aggregates


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add an inclusive running sum of each value per key. Tied rows are accumulated one at a time.

    Range partitioning splits the rows into evenly sized blocks. These are materialized because
    recomputing them would pick different boundaries; the sums do not depend on the boundaries.
    """
    blocks = settle(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "block", F.spark_partition_id()
        ),
        "blocks",
    )
    aggregates = {name: (F.sum, value) for name, value in values.items()}
    return with_running_aggregates(
        blocks, keys, order_by, F.col("block"), **aggregates
    ).drop("block")
