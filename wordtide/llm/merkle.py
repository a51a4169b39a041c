"""Merkle manifest for a corpus: a root digest that commits to every row, plus a short inclusion proof per row.

Each row is a leaf. The leaves of a group (e.g. a language) form a tree ordered by id, and the group roots
(subroots) form a top-level tree whose root is the manifest root. While a level has multiple nodes, every
`fanout` siblings, including a partial last set, are hashed into a parent: the SHA-256 of their hex digests.

Trees are partitioned into superblocks: fixed-size subtrees whose roots are the nodes of the next tier.
In the bottom-up pass, tasks emit only those roots. In the top-down pass, each superblock is cogrouped with
its outer nodes (the proof from its root to the manifest root). One task rebuilds the subtree, prepends the
local siblings to the outer proof, and recomputes the root if requested. As a result, no task holds more
than one superblock and leaf proofs are never shuffled.

A proof is a list with one step per level: the sibling digests, with `NODE_PLACEHOLDER` at the node's position.
"""

import hashlib
import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.functions.clock import integer_divide
from wordtide.llm.corpus import quoted_col, settle
from wordtide.llm.prefix_sums import with_prefix_sums

NODE_PLACEHOLDER = "*"

_NODES_SCHEMA = "tree binary, position long, digest string"
_LEAVES_SCHEMA = f"{_NODES_SCHEMA}, doc_id long"
_PROOF_SCHEMA = "proof array<string>, subroot string, root string"
_OUTER_NODES_SCHEMA = f"tree binary, block long, {_PROOF_SCHEMA}"


@dataclass(frozen=True)
class Layout:
    """The hashed fields and tree structure of a manifest. `block_levels` does not affect any digest."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fanout: int = 2
    block_levels: int = 12

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs a fanout of at least 2, and a superblock at least one level"
            )

    @property
    def block_size(self) -> int:
        return self.fanout**self.block_levels


class Manifest(NamedTuple):
    """The ordered leaves, plus the `outer` nodes linking each leaf superblock to the root."""

    leaves: DataFrame
    outer: DataFrame
    layout: Layout

    def root(self) -> str | None:
        """Return the root digest to publish, or None for an empty corpus."""
        row = self.outer.select("root").first()
        return row and row.root


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row's fields, encoding each as `<byte length>:<text>`, or as `-` if null."""
    values = [quoted_col(field).cast("string") for field in fields]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    ]
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(docs: DataFrame, layout: Layout = Layout()) -> Manifest:
    """Build a manifest over all rows. Texts are read once, and only their digests are shuffled.

    Null and empty fields hash differently, and texts are never truncated. Groups are sorted in byte order,
    nulls first. Within a group, rows are sorted by id (nulls first) and then by digest, and each duplicate row
    gets its own leaf. Other columns are ignored. Empty input produces a manifest with no leaves or root.
    """
    tree = quoted_col(layout.group).cast("string").cast("binary")
    digest = leaf_digest(layout.fields)
    digests = docs.select(
        tree.alias("tree"), digest.alias("digest"), F.col("doc_id").cast("long")
    )
    leaves = _with_position(settle(digests, "digests"), ["doc_id", "digest"])
    *group_tiers, subroots = _build_upper_tiers(leaves, layout)

    groups = _with_position(
        subroots.select(
            F.lit(b"").alias("tree"), "digest", F.col("tree").alias("group")
        ),
        ["group"],
    )
    *upper_tiers, root_tier = _build_upper_tiers(groups, layout)

    empty_proof = F.array().cast("array<string>")
    first_block = F.lit(0).cast("long")
    root_outer = _select_outer_nodes(
        root_tier, "tree", first_block, empty_proof, "digest", "digest"
    )
    group_proofs = _with_proofs(
        groups, _propagate_outer_nodes(upper_tiers, root_outer, layout), layout
    )
    subroot_outer = _select_outer_nodes(
        group_proofs, "group", first_block, "proof", "digest", "root"
    )
    return Manifest(
        leaves,
        settle(_propagate_outer_nodes(group_tiers, subroot_outer, layout), "outer"),
        layout,
    )


def build_proofs(manifest: Manifest) -> DataFrame:
    """Return one row per leaf with `doc_id`, `leaf`, its group's `subroot`, the `root` and the inclusion `proof`."""
    return _build_leaf_proofs(manifest.leaves, manifest)


def audit_copy(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Verify a copy of the corpus, returning the `build_proofs` columns plus `folded_root` and `verified`.

    `folded_root` is recomputed from each leaf's proof and the copy's row with the same id: the unchanged row if
    present, otherwise the one with the smallest digest. `verified` is true if it equals the root. A leaf whose id
    is missing from the copy has a null `folded_root` and fails verification. Duplicate counts are not checked;
    use `unlisted` to find added rows.
    """
    copy_digests = settle(_compute_leaf_digests(copy, manifest.layout), "received")
    distinct_digests = copy_digests.select(
        "digest", F.col("digest").alias("unchanged")
    ).distinct()
    min_digest_by_id = copy_digests.groupBy(F.col("doc_id").alias("copy_id")).agg(
        F.min("digest").alias("least")
    )
    matched = manifest.leaves.join(distinct_digests, "digest", "left")
    matched = matched.join(
        min_digest_by_id, F.col("doc_id").eqNullSafe(F.col("copy_id")), "left"
    )
    leaves_to_verify = matched.select(
        *manifest.leaves.columns, F.coalesce("unchanged", "least").alias("folded_root")
    )
    recomputed = _build_leaf_proofs(leaves_to_verify, manifest, "folded_root")
    return recomputed.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def unlisted(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Return `doc_id` and `digest` for rows of `copy` that are not in the manifest (added or modified rows)."""
    return (
        _compute_leaf_digests(copy, manifest.layout)
        .join(manifest.leaves, "digest", "left_anti")
        .select("doc_id", "digest")
    )


def compute_root_from_proof(leaf: str, proof: Iterable[str]) -> str:
    """Compute the root from a leaf digest and its proof, so a row can be verified without the rest of the corpus."""
    for step in proof:
        leaf = _sha256_hex(step.replace(NODE_PLACEHOLDER, leaf))
    return leaf


def concat_sibling_digests(proof: Column | str) -> Column:
    """Concatenate a proof's sibling digests, level by level and left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(NODE_PLACEHOLDER))


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write a manifest to a new directory. The layout is written last, so a partial write cannot be read."""
    manifest.leaves.write.parquet(f"{path}/leaves")
    manifest.outer.write.parquet(f"{path}/outer")
    layout_json = F.lit(json.dumps(asdict(manifest.layout)))
    manifest.leaves.sparkSession.range(1, numPartitions=1).select(
        layout_json
    ).write.text(f"{path}/layout")


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest saved by `write_manifest`. Check its `root()` against the published root before trusting it."""
    layout = Layout(**json.loads(spark.read.text(f"{path}/layout").first().value))
    leaves = spark.read.schema(_LEAVES_SCHEMA).parquet(f"{path}/leaves")
    return Manifest(
        leaves, spark.read.schema(_OUTER_NODES_SCHEMA).parquet(f"{path}/outer"), layout
    )


def _compute_leaf_digests(docs: DataFrame, layout: Layout) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), leaf_digest(layout.fields).alias("digest")
    )


def _with_position(nodes: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add each node's zero-based `position` within its tree."""
    ranked = with_prefix_sums(nodes, ["tree"], order_cols, position=F.lit(1))
    return settle(ranked.withColumn("position", F.col("position") - 1), "nodes")


def _group_by_superblock(nodes: DataFrame, layout: Layout) -> GroupedData:
    return nodes.withColumn(
        "block", integer_divide(F.col("position"), layout.block_size)
    ).groupBy("tree", "block")


def _build_upper_tiers(nodes: DataFrame, layout: Layout) -> list[DataFrame]:
    """Reduce superblocks to their roots until every tree has one node, and return the tiers from lowest to highest."""

    def compute_block_root(key: tuple, superblock: pd.DataFrame) -> pd.DataFrame:
        tree, block = key
        levels = _build_superblock_levels(
            superblock.sort_values("position")["digest"].tolist(), block, layout
        )
        return pd.DataFrame({"tree": [tree], "position": [block], "digest": levels[-1]})

    max_position = nodes.agg(F.max("position")).first()[0] or 0
    tiers: list[DataFrame] = []
    while max_position or not tiers:
        nodes = settle(
            _group_by_superblock(nodes, layout).applyInPandas(
                compute_block_root, _NODES_SCHEMA
            ),
            "tier",
        )
        tiers.append(nodes)
        max_position //= layout.block_size
    return tiers


def _select_outer_nodes(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select(*columns).toDF(*StructType.fromDDL(_OUTER_NODES_SCHEMA).names)


def _propagate_outer_nodes(
    tiers: Sequence[DataFrame], outer: DataFrame, layout: Layout
) -> DataFrame:
    """Propagate outer nodes from the highest tier's superblocks down to the superblocks below the lowest tier."""
    for nodes in reversed(tiers):
        outer = _select_outer_nodes(
            _with_proofs(nodes, outer, layout),
            "tree",
            "position",
            "proof",
            "subroot",
            "root",
        )
    return outer


def _build_leaf_proofs(
    leaves: DataFrame, manifest: Manifest, *digest_cols: str
) -> DataFrame:
    # Pass ids as strings: pandas converts integer columns containing nulls to floats, losing precision.
    proofs = _with_proofs(
        leaves.withColumn("doc_id", F.col("doc_id").cast("string")),
        manifest.outer,
        manifest.layout,
        *digest_cols,
    )
    leaf = F.col("digest").alias("leaf")
    return proofs.select(
        F.col("doc_id").cast("long"), leaf, "subroot", "root", "proof", *digest_cols
    )


def _with_proofs(
    nodes: DataFrame, outer: DataFrame, layout: Layout, *digest_cols: str
) -> DataFrame:
    """Add each node's full `proof`, `subroot` and `root`.

    Each digest in `digest_cols` is replaced with the root computed from that digest and the node's proof.
    """

    def build_block_proofs(
        key: tuple, superblock: pd.DataFrame, block_outer: pd.DataFrame
    ) -> pd.DataFrame:
        block_nodes = superblock.sort_values("position").drop(columns="block")
        outer_path = block_outer.iloc[0]
        proofs = [list(outer_path["proof"])]
        for level in reversed(
            _build_superblock_levels(block_nodes["digest"].tolist(), key[1], layout)[
                :-1
            ]
        ):
            proofs = [
                [step, *proofs[i // layout.fanout]]
                for i, step in enumerate(_build_proof_steps(level, layout.fanout))
            ]
        roots = {
            name: [
                compute_root_from_proof(digest, proof) if pd.notna(digest) else None
                for digest, proof in zip(block_nodes[name], proofs)
            ]
            for name in digest_cols
        }
        return block_nodes.assign(
            proof=pd.Series(proofs, block_nodes.index),
            subroot=outer_path["subroot"],
            root=outer_path["root"],
            **roots,
        )

    schema = StructType([*nodes.schema, *StructType.fromDDL(_PROOF_SCHEMA)])
    return (
        _group_by_superblock(nodes, layout)
        .cogroup(outer.groupBy("tree", "block"))
        .applyInPandas(build_block_proofs, schema)
    )


def _build_superblock_levels(
    digests: list[str], block: int, layout: Layout
) -> list[list[str]]:
    """Build the levels of a superblock, from its input nodes up to its root.

    A partial first superblock is the entire tree, so hashing stops once a single node remains. Later
    superblocks have a neighbour at every level, so even a single node is hashed up to the full height.
    """
    levels = [digests]
    while len(levels) <= layout.block_levels and (block or len(levels[-1]) > 1):
        levels.append(
            [
                _sha256_hex("".join(siblings))
                for siblings in _group_siblings(levels[-1], layout.fanout)
            ]
        )
    return levels


def _build_proof_steps(level: list[str], fanout: int) -> list[str]:
    return [
        "".join([*siblings[:i], NODE_PLACEHOLDER, *siblings[i + 1 :]])
        for siblings in _group_siblings(level, fanout)
        for i in range(len(siblings))
    ]


def _group_siblings(level: list[str], fanout: int) -> list[list[str]]:
    return [level[start : start + fanout] for start in range(0, len(level), fanout)]


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
