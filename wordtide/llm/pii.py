"""Pseudonymize PII with keyed surrogates that preserve readability and referential integrity.

Names keep their gender and script; numbers and addresses keep their format. Each entity maps to one
surrogate across the corpus, regardless of spelling. Surrogates are unique and never collide with a real
entity in the corpus. Names and their kinds are resolved corpus-wide, so a person identified by a title in
one document is also recognized in the others. Tasks derive most surrogates directly from the key; only
names and the few other entities with collisions are joined back to the documents.
"""

import hmac
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtide.llm import entities
from wordtide.llm.arrays import iter_chunks
from wordtide.llm.corpus import (
    pack_non_text_columns,
    row_key,
    settle,
    to_valid_text,
    restore_columns,
)
from wordtide.llm.prefix_sums import with_prefix_sums

# A format with at most this many possible values per entity is too dense for random sampling.
DENSE_FORMAT_FACTOR = 4
ROWS_PER_BATCH = 1 << 14

_ENTITY_KEY = ["kind", "value"]
_FORMAT_KEY = ["kind", "form"]
_SURROGATE_KEY = ["space", "surrogate"]
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_REWRITTEN_SCHEMA = "text string, n_replaced long, replaced array<struct<kind:string,start:long,end:long>>"


def pseudonymize(
    docs: DataFrame, key: str, people: DataFrame | None = None
) -> DataFrame:
    """Replace PII in each row, returning `doc_id`, the new `text`, and the kind and offsets of each `replaced` span.

    Covers email and IP addresses; phone, card, account and social security numbers; and names, including
    initials. A name is recognized if, in any document, it follows a title, starts with a listed given name or
    matches one of the `name_cues`. Every full `name` in `people`, a lookup table of any size (e.g. a customer
    directory), is also recognized. Offsets are end-exclusive and count code points in the new text. A surrogate
    is longer than the original format only when that format's values are exhausted.

    Null texts stay null, texts without PII are unchanged, and texts are never truncated. Duplicate rows and
    rows with null ids are rewritten individually. When entities collide on a surrogate, the one that sorts
    first gets it. Other columns are ignored. Empty input produces an empty result.
    """
    return _pseudonymize_rows(
        docs, F.col("doc_id").cast("long").alias("doc_id"), key, people
    )


def with_pseudonymized_text(
    docs: DataFrame, key: str, people: DataFrame | None = None
) -> DataFrame:
    """Return `docs` with `text` rewritten as in `pseudonymize` and all other columns unchanged."""
    return restore_columns(
        _pseudonymize_rows(docs, pack_non_text_columns(docs), key, people), docs
    )


def derive_corpus_key(docs: DataFrame) -> str:
    """Derive a deterministic key from the corpus, for use when no managed key is available.

    Computing it requires all the texts. Adding or changing a document changes the key, and so all surrogates.
    """
    hash_sums = [
        F.sum(F.xxhash64(F.lit(salt), "text").cast("decimal(38,0)"))
        for salt in range(2)
    ]
    return ":".join(map(str, docs.agg(*hash_sums).first()))


def _pseudonymize_rows(
    docs: DataFrame, passthrough_col: Column, key: str, people: DataFrame | None
) -> DataFrame:
    if not key:
        raise ValueError("surrogates need a secret key")
    secret = key.encode()
    texts = docs.select(
        passthrough_col,
        row_key(docs),
        to_valid_text().alias("text"),
        F.col("text").isNull().alias("is_null"),
    )
    texts_to_scan = texts.select("row_key", "text")
    if people is not None:
        # Prefix directory entries with a title so they are detected as names. Their row key is null.
        texts_to_scan = texts_to_scan.union(
            people.select(
                F.lit(None), F.concat(F.lit("Dr "), F.initcap(to_valid_text("name")))
            )
        )
    evidence = settle(
        texts_to_scan.mapInArrow(
            _detect_entities, "row_key string, kind string, value string"
        ),
        "evidence",
    )
    detected = settle(
        _resolve_entities_by_row(evidence).where(F.col("row_key").isNotNull()), "found"
    )
    mappings = detected.join(
        _resolve_surrogate_collisions(detected.select(*_ENTITY_KEY).distinct(), secret),
        _ENTITY_KEY,
    ).groupBy("row_key")
    mappings = settle(
        mappings.agg(F.collect_set(F.struct(*_ENTITY_KEY, "surrogate")).alias("known")),
        "known",
    )
    schema = StructType([texts.schema[0], *StructType.fromDDL(_REWRITTEN_SCHEMA)])
    return (
        texts.join(mappings, "row_key", "left")
        .drop("row_key")
        .mapInArrow(lambda batches: _rewrite_batches(batches, secret), schema)
    )


def _resolve_entities_by_row(evidence: DataFrame) -> DataFrame:
    """Return `row_key`, `kind` and `value` for each detected entity.

    A name gets the kind that most documents assign to it, with gendered kinds taking precedence over "given".
    """
    kind = F.col("kind")
    known_pairs = settle(
        evidence.where(kind == entities.KNOWN_PAIR).select("value").distinct(), "pairs"
    )
    confirmed_pairs = evidence.where(kind == entities.POSSIBLE_PAIR).join(
        known_pairs, "value", "semi"
    )
    name_evidence = evidence.where(_is_name())
    names = name_evidence.select("row_key", "value").union(
        confirmed_pairs.select("row_key", F.explode(F.split("value", " ")))
    )
    kind_counts = name_evidence.groupBy(*_ENTITY_KEY).count()
    kinds = kind_counts.groupBy("value").agg(
        F.max_by("kind", F.struct(kind != "given", "count", "kind")).alias("kind")
    )
    pattern_matches = evidence.where(
        ~_is_name() & ~kind.isin(entities.KNOWN_PAIR, entities.POSSIBLE_PAIR)
    )
    return pattern_matches.unionByName(names.join(settle(kinds, "kinds"), "value"))


def _resolve_surrogate_collisions(real_entities: DataFrame, secret: bytes) -> DataFrame:
    """Return the `surrogate` for every name, and for every other entity that is not assigned its first candidate.

    In each iteration, unresolved entities generate their next candidate. A candidate is accepted unless it
    equals a real value, is already assigned, or is also proposed by an entity that sorts earlier.
    """

    def add_format_and_hash(kind: str, value: str) -> Iterator[tuple]:
        yield kind, value, *entities.get_format_range(kind, value), _keyed_hash(
            secret, value
        )

    def generate_candidate(kind: str, value: str, attempt: int) -> Iterator[tuple]:
        yield kind, value, attempt, entities.surrogate(secret, kind, value, attempt)

    entity_formats = settle(
        _flat_map_rows(
            real_entities,
            add_format_and_hash,
            "kind string, value string, form string, size long, draw binary",
        ),
        "forms",
    )
    reserved = entity_formats.select(
        _surrogate_namespace(), F.col("value").alias("surrogate")
    )
    dense_allocations = settle(
        _allocate_dense_surrogates(entity_formats, reserved, secret), "allotted"
    )
    resolved = dense_allocations.where(F.col("surrogate").isNotNull())
    first_attempt = (
        F.when(F.col("is_crowded"), entities.SAME_FORM_ATTEMPTS)
        .otherwise(0)
        .alias("attempt")
    )
    pending = entity_formats.join(
        dense_allocations.withColumn("is_crowded", F.lit(True)), _ENTITY_KEY, "left"
    )
    pending = pending.where(F.col("surrogate").isNull()).select(
        *_ENTITY_KEY, first_attempt
    )
    reserved = reserved.union(resolved.select(_surrogate_namespace(), "surrogate"))
    while True:
        candidates = _flat_map_rows(
            pending,
            generate_candidate,
            "kind string, value string, attempt int, surrogate string",
        )
        candidates = settle(candidates.select("*", _surrogate_namespace()), "claims")
        if candidates.isEmpty():
            return settle(resolved, "surrogates")
        candidate_groups = candidates.join(
            reserved.join(candidates, _SURROGATE_KEY, "semi"), _SURROGATE_KEY, "anti"
        ).groupBy(*_SURROGATE_KEY)
        best_candidates = candidate_groups.agg(
            F.min(F.struct(*_ENTITY_KEY, "attempt")).alias("best")
        )
        accepted = settle(best_candidates.select(*_SURROGATE_KEY, "best.*"), "won")
        reserved = reserved.union(accepted.select(*_SURROGATE_KEY))
        resolved = resolved.union(
            accepted.where(_is_name() | (F.col("attempt") > 0)).select(
                *_ENTITY_KEY, "surrogate"
            )
        )
        pending = candidates.join(accepted, _ENTITY_KEY, "anti").select(
            *_ENTITY_KEY, (F.col("attempt") + 1).alias("attempt")
        )


def _allocate_dense_surrogates(
    entity_formats: DataFrame, reserved: DataFrame, secret: bytes
) -> DataFrame:
    """Assign a `surrogate` to each entity in a dense format, or null once the format's values are exhausted.

    Available values are enumerated and joined to the entities by rank, with both sides ordered by keyed hash.
    """

    def enumerate_values(
        kind: str, form: str, size: int, start: int
    ) -> Iterator[tuple]:
        for i in range(start, min(start + ROWS_PER_BATCH, size)):
            value = entities.nth_value_in_format(kind, form, i)
            yield kind, form, value, _keyed_hash(secret, value)

    format_counts = entity_formats.groupBy(*_FORMAT_KEY, "size").count()
    dense_formats = settle(
        format_counts.where(F.col("size") <= DENSE_FORMAT_FACTOR * F.col("count")).drop(
            "count"
        ),
        "crowded",
    )
    dense_entities = entity_formats.join(dense_formats, _FORMAT_KEY, "semi")
    if dense_formats.isEmpty():
        return dense_entities.limit(0).select(
            *_ENTITY_KEY, F.lit("").alias("surrogate")
        )
    start = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(ROWS_PER_BATCH))
    ).alias("start")
    value_ranges = dense_formats.select("*", start).repartition(
        entity_formats.sparkSession.sparkContext.defaultParallelism
    )
    values = _flat_map_rows(
        value_ranges,
        enumerate_values,
        "kind string, form string, surrogate string, draw binary",
    )
    available = settle(
        values.select("*", _surrogate_namespace()).join(
            reserved, _SURROGATE_KEY, "anti"
        ),
        "free",
    )
    ranked_entities, ranked_values = (
        with_prefix_sums(df, _FORMAT_KEY, ["draw"], rank=F.lit(1))
        for df in (dense_entities, available)
    )
    return ranked_entities.join(ranked_values, [*_FORMAT_KEY, "rank"], "left").select(
        *_ENTITY_KEY, "surrogate"
    )


def _is_name() -> Column:
    return F.col("kind").isin(*entities.NAME_KINDS)


def _surrogate_namespace() -> Column:
    """Return the namespace within which a surrogate must be unique."""
    return F.when(_is_name(), "name").otherwise(F.col("kind")).alias("space")


def _keyed_hash(secret: bytes, value: str) -> bytes:
    return hmac.digest(secret, value.encode(), "sha256")[:16]


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map `func` over `df`, passing each row's columns as keyword arguments."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            output_row
            for batch in batches
            for row in batch.to_pylist()
            for output_row in func(**row)
        )
        while batch_rows := list(islice(output_rows, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows, strict=True)), arrow_schema)

    return df.mapInArrow(map_batches, schema_ddl)


def _detect_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        rows = zip(chunk["row_key"].to_pylist(), chunk["text"].to_pylist(), strict=True)
        detected = {
            (key, *entity) for key, text in rows for entity in entities.evidence(text)
        }
        if detected:
            columns = [
                pa.array(column, pa.string()) for column in zip(*detected, strict=True)
            ]
            yield pa.record_batch(columns, ["row_key", *_ENTITY_KEY])


def _rewrite_batches(
    batches: Iterator[pa.RecordBatch], secret: bytes
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts, spans = [], []
        for row in chunk.select(["text", "is_null", "known"]).to_pylist():
            surrogate_map = {
                (entity["kind"], entity["value"]): entity["surrogate"]
                for entity in row["known"] or ()
            }
            text, row_spans = _rewrite_text(row["text"], secret, surrogate_map)
            texts.append(None if row["is_null"] else text)
            spans.append(row_spans)
        yield pa.record_batch(
            {
                chunk.schema[0].name: chunk.column(0),
                "text": pa.array(texts, pa.string()),
                "n_replaced": pa.array(map(len, spans), pa.int64()),
                "replaced": pa.array(spans, pa.list_(_SPAN_TYPE)),
            }
        )


def _rewrite_text(
    text: str, secret: bytes, surrogate_map: dict[tuple[str, str], str]
) -> tuple[str, list[tuple]]:
    mentions = entities.find_mentions(
        text,
        {value: kind for kind, value in surrogate_map if kind in entities.NAME_KINDS},
    )
    replacements, spans, shift = [], [], 0
    for start, end, kind, value in mentions:
        surrogate = surrogate_map.get((kind, value)) or entities.surrogate(
            secret, kind, value, 0
        )
        replacements.append(
            entities.apply_original_format(text[start:end], kind, surrogate)
        )
        spans.append((kind, start + shift, start + shift + len(replacements[-1])))
        shift += len(replacements[-1]) - (end - start)
    return entities.replaced(text, mentions, replacements), spans
