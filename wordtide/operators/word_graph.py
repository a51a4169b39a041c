"""PageRank and connected components on the word adjacency graph."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import integer_divide
from wordtide.functions.text import nonempty_words
from wordtide.operators.language import (
    symmetrize_pairs,
    join_both_words,
    count_word_pairs,
)
from wordtide.operators.words import count_words
from wordtide.store.workspace import (
    IterationCheckpointer,
    cached,
    materialize,
    materialize_with_scaled_partitions,
)

EDGES_PER_SLICE = 20_000
EDGES_PER_TASK = 8_000_000
CHECKPOINT_INTERVAL = 5


def rank_words(
    messages: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Compute weighted PageRank over edges between adjacent words, along with each word's `degree`.

    Edges are partitioned, sorted and cached once, so each iteration shuffles only scores. The most frequent
    words are adjacent to most of the vocabulary, so their edges are salted into slices to avoid skew, and
    the score is replicated to every slice. Each partition emits one partial sum per target word, so the
    partition count is kept as low as the core and edge counts allow.
    """
    pairs = materialize_with_scaled_partitions(
        count_word_pairs(messages, reach=1), "pairs"
    )
    strengths = (
        symmetrize_pairs(pairs)
        .groupBy("word")
        .agg(F.sum("n").alias("strength"), F.count("*").alias("degree"))
    )
    last_slice = integer_divide(F.col("degree"), links_per_slice).cast("int")
    nodes_with_ids = strengths.withColumns(
        {"id": F.monotonically_increasing_id(), "last_slice": last_slice}
    )
    nodes = materialize(nodes_with_ids, "nodes")
    n_nodes = max(nodes.count(), 1)

    id_pairs = join_both_words(pairs, nodes.drop("degree"))
    edges = materialize(
        id_pairs.select(
            F.inline(F.array(_directed_edge("a", "b"), _directed_edge("b", "a")))
        ),
        "links",
    )
    scores = nodes.select("id", "last_slice", F.lit(1 / n_nodes).alias("score"))
    exploded_slices = F.explode(F.sequence(F.lit(0), "last_slice")).alias("slice")
    checkpointer = IterationCheckpointer("scores")
    n_cores = messages.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * (edges.count() // (n_cores * EDGES_PER_TASK) + 1)
    with cached(
        edges.repartition(n_tasks, "source", "slice").sortWithinPartitions(
            "source", "slice"
        )
    ) as cached_edges:
        # Materialize the cache so that the planner knows its partitioning.
        cached_edges.count()
        for iteration in range(1, iterations + 1):
            source_scores = scores.select(
                F.col("id").alias("source"), exploded_slices, "score"
            )
            scores = (
                cached_edges.join(source_scores.hint("merge"), ["source", "slice"])
                .groupBy("id", "last_slice")
                .agg(
                    (
                        (1 - damping) / n_nodes
                        + damping * F.sum(F.col("score") * F.col("share"))
                    ).alias("score")
                )
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = checkpointer.store(scores)
    return nodes.join(scores, "id").select("word", "score", "degree")


def find_phrase_clusters(
    messages: DataFrame, min_count: int = 3, max_ratio: int = 10
) -> DataFrame:
    """Cluster words connected by collocations, labelling each with its cluster's minimum word and size.

    Two words share an edge if they are adjacent at least `min_count` times and neither word's count exceeds
    `max_ratio` times the pair's. An occurrence has at most two neighbours, so the degree is at most 2 * `max_ratio`.
    """
    candidates = count_words(messages, split=nonempty_words).filter(
        2 * F.col("n") >= min_count
    )
    word_counts = materialize(candidates, "occurrences")
    pairs = join_both_words(
        count_word_pairs(messages, reach=1).filter(F.col("n") >= min_count), word_counts
    )
    members = find_connected_components(
        pairs.filter(max_ratio * F.col("n") >= F.greatest("n_a", "n_b")).select(
            "word_a", "word_b"
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("word").alias("cluster_word"), F.count("*").alias("cluster_size")
    )
    labelled = members.join(materialize(clusters, "clusters"), "component")
    return labelled.join(word_counts, "word").select(
        "word", "cluster_word", "cluster_size", "n"
    )


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return the connected components of a `(word_a, word_b)` edge list as `(word, component)` rows.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the node with
    the smallest hash in its neighbourhood until no edges remain. Each iteration removes a constant
    fraction of the nodes, so even a long path converges in O(log n) iterations.
    """
    edges = materialize(pairs, "links")
    members = (
        symmetrize_pairs(edges)
        .select("word", F.col("word").alias("component"))
        .distinct()
    )
    checkpointer = IterationCheckpointer("links")
    for iteration in count():
        if edges.isEmpty():
            break
        min_node = F.least(
            _priority("word", iteration), F.min(_priority("other", iteration))
        )
        leaders = materialize(
            symmetrize_pairs(edges)
            .groupBy("word")
            .agg(min_node["name"].alias("leader")),
            "leaders",
        )
        with_leader = members.join(
            leaders.withColumnRenamed("word", "component"), "component", "left"
        )
        members = with_leader.select(
            "word", F.coalesce("leader", "component").alias("component")
        )
        contracted = join_both_words(edges, leaders).filter(
            F.col("leader_a") != F.col("leader_b")
        )
        endpoints = F.least("leader_a", "leader_b").alias("word_a"), F.greatest(
            "leader_a", "leader_b"
        ).alias("word_b")
        edges = checkpointer.store(contracted.select(*endpoints).distinct())
    return materialize(members, "members")


def _directed_edge(source: str, target: str) -> Column:
    """Build a directed edge from a word pair with node IDs; `share` is its normalised weight."""
    return F.struct(
        F.col(f"id_{source}").alias("source"),
        F.pmod(F.hash(f"id_{target}"), F.col(f"last_slice_{source}") + 1).alias(
            "slice"
        ),
        F.col(f"id_{target}").alias("id"),
        F.col(f"last_slice_{target}").alias("last_slice"),
        (F.col("n") / F.col(f"strength_{source}")).alias("share"),
    )


def _priority(node_col: str, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(iteration), node_col).alias("hash"),
        F.col(node_col).alias("name"),
    )
