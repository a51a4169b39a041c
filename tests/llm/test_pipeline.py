"""Tests that pipeline stages apply in order and that an empty corpus produces empty output."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    generate_prose,
    records,
    with_conflicting_columns,
)
from tests.support import to_arrow_table
from wordtide.llm import jobs, secret_scan
from wordtide.llm.corpus import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES


def write_corpus(data_dir: Path, **rows_by_table) -> str:
    for table in (BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES):
        pq.write_table(
            to_arrow_table(table.schema, rows_by_table.get(table.name, [])),
            table.path(str(data_dir)),
        )
    return str(data_dir)


def test_each_stage_filters_expected_rows_and_retains_clean_documents(spark, tmp_path):
    benchmark_text = generate_prose(1_000, 15)
    clean = {doc_id: generate_prose(doc_id, 60 + doc_id) for doc_id in range(60)}
    low_quality = {
        100: None,
        101: "",
        102: "buy now " * 50,
        103: generate_prose(103, 60).upper(),
    }
    duplicates = {200: clean[3], 201: f"{clean[50]} and more"}
    contaminated = {
        300: f"{generate_prose(300, 60)} {benchmark_text} {generate_prose(301, 60)}"
    }
    texts = clean | low_quality | duplicates | contaminated
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, rows[0]], benchmark=[(1, benchmark_text)]
    )

    sharded_rows = records(corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out"))
    *filtered, mixed, _ = (
        pq.read_table(path) for path in sorted(Path(tmp_path, "out").iterdir())
    )
    assert all(
        table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in (*filtered, mixed)
    )
    assert [sorted(table["doc_id"].to_pylist()) for table in filtered] == [
        [0, *clean, *duplicates, *contaminated],
        [*clean, *contaminated],
        [*clean],
    ]
    words_by_source = Counter()
    for row in mixed.to_pylist():
        words_by_source[row["source"]] += len(brute_force.split_words(row["text"]))
    n_words = sum(len(text.split()) for text in clean.values())
    assert words_by_source == pytest.approx(
        {"a": n_words * 5 / 8, "b": n_words * 2 / 8, None: n_words / 8}, abs=120
    )
    assert sorted(row["doc_id"] for row in sharded_rows) == sorted(
        mixed["doc_id"].to_pylist()
    )
    assert len({(row["shard"], row["slot"]) for row in sharded_rows}) == len(
        sharded_rows
    )
    assert all(row["text"] == clean[row["doc_id"]] for row in sharded_rows)


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [None, 3, 4, 4, 5]),
        ("jaccard_join", [None, 1, 2, 3, 4, 5]),
        ("decontamination", [None, 1, 2, 3, 4, 4]),
        ("mixing", [None, 1, 2, 3, 4, 4, 5]),
        ("sharding", [None, 1, 2, 3, 4, 4, 5]),
    ],
)
def test_stage_preserves_edge_case_rows_with_conflicting_columns(
    spark, tmp_path, name, kept_ids
):
    benchmark_text = generate_prose(1_000, 15)
    rows = [
        (None, generate_prose(0, 40)),
        (1, None),
        (2, ""),
        (3, generate_prose(3, 60_000)),
        *[(4, generate_prose(4, 40))] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, f"{generate_prose(5, 60_000)} {benchmark_text}")])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(tmp_path, benchmark=[(1, benchmark_text)])
    )
    added_columns = ["shard", "slot"] if name == "sharding" else []
    input_rows_by_id = {
        row["doc_id"]: row for row in records(docs.drop(*added_columns))
    }
    assert records(result_df.drop(*added_columns).orderBy("doc_id")) == [
        input_rows_by_id[doc_id] for doc_id in kept_ids
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mix,
        jobs.near_duplicate_classes,
        jobs.quality_scores,
        jobs.pseudonymized_documents,
        jobs.page_languages,
        jobs.repeated_passage_removal,
        jobs.quality_verdicts,
        jobs.shard_assignment,
        jobs.benchmark_leaks,
        jobs.token_round_trip,
        jobs.embedding_clusters,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_result(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_secret_scan_of_empty_table_returns_no_rows(spark):
    assert secret_scan.scan(documents(spark, []), None).collect() == []
