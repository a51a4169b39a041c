"""Jobs that run each corpus operator on the tables in a data directory, using production settings."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm import (
    bpe,
    clustering,
    decontamination,
    jaccard,
    language,
    merkle,
    mixing,
    passages,
    pii,
    quality_model,
    quality_rules,
    sharding,
)
from wordtide.llm.corpus import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from wordtide.llm.vocabulary import load_vocabulary

# Weights assigned cyclically to the sources, sorted by code point.
SOURCE_WEIGHTS = (5, 2, 1)
# One in this many documents is held out from quality model training for evaluation.
HOLD_OUT_EVERY = 5
GOOD_FROM_SCORE = 0.3
# Default vocabulary file, relative to the directory in the TOKENIZER_DIR environment variable.
VOCABULARY_FILE = "byte_bpe_50k.json"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text", "source")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate cluster."""
    return jaccard.classes(jaccard.build_index(DOCUMENTS.read(spark, data_dir)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, excluding held-out labels from training."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT_EVERY == 0
    )
    train_labels = (
        LABELS.read(spark, data_dir)
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = quality_model.rank_by_labels(DOCUMENTS.read(spark, data_dir), train_labels)
    predicted = (F.col("score") >= GOOD_FROM_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "strength", "kept"
    )


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, key: str = ""
) -> DataFrame:
    """Replace PII in the documents with surrogate values. If no key is given, derive one from the texts."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return pii.pseudonymize(docs, key or pii.derive_corpus_key(docs))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on the documents' language labels."""
    return language.identify_language(
        PAGES.read(spark, data_dir),
        language.fit_text_model(DOCUMENTS.read(spark, data_dir)),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and return word counts and a digest of the remaining text."""
    cleaned = passages.remove_duplicate_passages(DOCUMENTS.read(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it fails a base rule, and whether it passes all prose rules."""
    rule_results = quality_rules.evaluate_rules(DOCUMENTS.read(spark, data_dir))
    base_failed = F.arrays_overlap(
        "failed", F.lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed", ",").alias("failed_rules")
    return rule_results.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept", failed_rules
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by byte size, so adding one requires repacking."""
    plan = sharding.plan_shards(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "n_tokens",
        "is_split",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report where it occurs."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return decontamination.flag_leaks(docs, BENCHMARK.read(spark, data_dir))


def copy_audit(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Verify `replica` against the Merkle manifest of `docs`, returning each document's entry, proof digest and result."""
    audited = merkle.audit_copy(merkle.build_manifest(docs), replica)
    proof_digest = F.sha2(merkle.concat_sibling_digests("proof"), 256).alias(
        "proof_sha256"
    )
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_path: str = ""
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = load_vocabulary(
        vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    encoded = bpe.encode(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text"),
        vocabulary,
        packed=True,
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and squared distance, with the cluster inertia, total inertia and centroid digest."""
    result = clustering.cluster(EMBEDDINGS.read(spark, data_dir))
    cluster_stats = result.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    assignments = result.assignments.join(F.broadcast(cluster_stats), "cluster")
    return assignments.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
