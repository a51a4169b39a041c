"""Corpus table schemas, text column helpers, and utilities for joining per-row results back to source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, VariantType

from wordtide.sources.tables import Table
from wordtide.store.workspace import materialize

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so that names containing dots resolve literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_valid_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def word_count(column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.regexp_count(to_valid_text(column), F.lit(WORD_PATTERN)).cast("long")


def settle(rows: DataFrame, name: str) -> DataFrame:
    """Materialize `rows` to shared storage and clean up the shuffle files used to compute them."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and binary `text`, deduplicated for operators that reference documents by id.

    Rows sharing an id collapse to one with the maximum `text`. All rows with a null id are kept.
    Only the ids are shuffled unless duplicates exist.
    """
    # A redundant cast would prevent Spark from reusing one shuffle of the texts across two joins.
    doc_id = (
        F.col("doc_id")
        if docs.select("doc_id").dtypes[0][1] == "bigint"
        else F.col("doc_id").cast("long")
    )
    texts = docs.select(doc_id, text_bytes().alias("text"))
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    if texts_with_id.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return texts
    deduplicated = texts_with_id.groupBy("doc_id").agg(F.max("text").alias("text"))
    return settle(deduplicated.union(texts.filter(F.col("doc_id").isNull())), "texts")


def row_key(docs: DataFrame) -> Column:
    """Build the `row_key` join key. Identical rows get the same key, even when `doc_id` is null."""
    hash_inputs = [
        column for field in docs.schema for column in _to_hashable_columns(field)
    ]
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64(*hash_inputs))).alias("row_key")


def packed(docs: DataFrame) -> DataFrame:
    """Select `row_key` and nest all input columns in a `row` struct to avoid column name collisions."""
    return docs.select(row_key(docs), F.struct("*").alias("row"))


def pack_non_text_columns(docs: DataFrame) -> Column:
    """Pack all columns except `text` into a `row` struct, to preserve them through a step that rewrites the text."""
    return F.struct(
        *[quoted_col(column) for column in docs.drop("text").columns]
    ).alias("row")


def restore_columns(rewritten: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of `docs`, in their original order, from the `row` struct and the rewritten `text`."""
    packed_cols = rewritten.schema["row"].dataType.names
    columns = [
        F.col("row")[column] if column in packed_cols else F.col("text")
        for column in docs.columns
    ]
    return rewritten.select(*columns).toDF(*docs.columns)


def join_source_rows(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each result to its source `row` on `row_key`. The texts are shuffled only once."""
    return packed(docs).dropDuplicates(["row_key"]).join(results, "row_key")


def _to_hashable_columns(field: StructField) -> tuple[Column, Column]:
    value = quoted_col(field.name)
    is_primitive = isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    )
    return value.isNull(), value if is_primitive else F.to_json(F.struct(value))
