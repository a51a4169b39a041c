"""Mix sources to target weights by systematic sampling.

All documents in a source have the same expected number of copies: the source's target divided by its
size. Expected counts are accumulated per source and shifted by one random offset, and a document is
emitted once for each integer its interval crosses. Documents are sorted by size, so each source's
deviation from its target is smaller than its largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.corpus import row_key, join_source_rows, settle, word_count
from wordtide.llm.prefix_sums import with_prefix_sums

MAX_COPIES = 3
# Decimal sums are exact, so the sample does not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(18,12)"
_WEIGHT_DECIMAL_TYPE = "decimal(24,12)"

Weights = Mapping[str | None, float] | DataFrame


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order, null last."""
    sources = settle(
        docs.select("source", F.col("source").isNull().alias("unnamed")).distinct(),
        "sources",
    )
    ranked = with_prefix_sums(sources, [], ["unnamed", "source"], rank=F.lit(1))
    weights = F.array(*[F.lit(float(weight)) for weight in pattern])
    return ranked.select(
        "source", weights[(F.col("rank") - 1) % len(pattern)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Return a per-row sampling plan: `doc_id`, `source`, `size` in words, `source_size`, `target` and `copies`.

    The word budget is `fraction` of the corpus, allocated to sources by weight. Each source's `target` is
    capped at `max_copies` times its size, and the excess is redistributed by weight. The plan is
    deterministic for the same rows and seed.

    Null is treated as a separate source. Sources with no positive weight or no words get no copies.
    Null or blank text has size 0. Duplicate rows and rows with null ids are sampled individually, and ties
    in size are broken by a seeded hash. Other columns are ignored. Empty input produces an empty plan.
    """
    doc_sizes = settle(
        docs.select(row_key(docs), "doc_id", "source", word_count().alias("size")),
        "sizes",
    )
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    targets = _compute_targets(doc_sizes, weights, fraction, max_copies)

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _DECIMAL_TYPE
    )
    joined = _join_on_source(doc_sizes, targets.withColumn("expected", expected_copies))
    joined = joined.withColumn("tie", F.xxhash64(F.lit(seed), "doc_id"))
    cumulative = with_prefix_sums(
        joined, ["source"], ["size", "tie", "row_key"], reached=F.col("expected")
    )

    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**12)) / 10**12
    ).cast(_DECIMAL_TYPE)
    interval_end = F.col("reached").cast("decimal(32,12)") + offset
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
        "long"
    )
    return cumulative.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "row_key",
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs`, emitting each row unchanged as many times as `plan_mix` specifies."""
    sampled = (
        plan_mix(docs, weights, fraction, max_copies, seed)
        .filter(F.col("copies") > 0)
        .select("row_key", "copies")
    )
    return (
        join_source_rows(sampled, docs)
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by water filling, returning `source`, `source_size` and `target`.

    Sources saturate in order of their ceiling-to-weight ratio. For each source, compute the remaining words
    per unit of weight assuming that exactly the preceding sources are saturated. This never overestimates
    the water level and is exact for one source, so the maximum is the true level.
    """
    weight = (
        F.greatest(F.max("weight"), F.lit(0)).cast(_WEIGHT_DECIMAL_TYPE).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _join_on_source(source_sizes, weights.groupBy("source").agg(weight))
    sources = settle(
        sources.withColumn("ceiling", max_copies * F.col("source_size")), "sources"
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    saturation_level = F.col("ceiling") / F.col("weight").cast("double")
    weighted = sources.filter(F.col("weight") > 0).withColumn(
        "fills_at", saturation_level
    )
    cumulative = with_prefix_sums(
        weighted,
        [],
        ["fills_at", "source"],
        full=F.col("ceiling"),
        spent=F.col("weight"),
    )
    remaining_words = fraction * (total_size or 0) - (F.col("full") - F.col("ceiling"))
    remaining_weight = (
        F.lit(total_weight or 0)
        - F.col("spent").cast("decimal(34,12)")
        + F.col("weight")
    )
    water_level = (
        cumulative.agg(
            F.max(remaining_words / remaining_weight.cast("double"))
        ).first()[0]
        or 0.0
    )

    target = F.least(
        F.col("ceiling").cast("double"),
        F.coalesce(water_level * F.col("weight"), F.lit(0.0)),
    )
    return sources.select("source", "source_size", target.alias("target"))


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    renamed = source_lookup.withColumnRenamed("source", "its_source")
    return df.join(
        renamed, F.col("source").eqNullSafe(F.col("its_source")), "left"
    ).drop("its_source")
