"""Test that q-gram filtering matches full alignment, with no false negatives or false positives."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    documents,
    generate_prose,
    records,
    load_sample_rows,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_data_dir, small
from wordtide.llm import decontamination, jobs
from wordtide.llm.decontamination import MatchTolerance

# Excerpt start offsets by item ID, for the items with 77, 130 and 191 characters.
EXCERPT_OFFSETS = {3: [0, 8], 4: [0, 34, 61], 5: [0, 34, 68, 102, 122]}


def benchmark(spark, items):
    return small(spark, "item_id long, text string", items)


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", text[pos] + "z"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("block_chars", [200, 10_000])
def test_finds_exactly_the_items_and_excerpts_within_edit_budget(
    spark, monkeypatch, block_chars
):
    monkeypatch.setattr(decontamination, "SLAB_HITS", 50)
    rng = random.Random(block_chars)

    def random_text(n):
        return "".join(rng.choices("abcé", k=n))

    items = dict(
        enumerate(random_text(length) for length in (40, 49, 50, 77, 130, 191))
    )
    texts = {
        doc_id: random_text(rng.randrange(30))
        + apply_random_edits(item, rng, len(item) // 10 + rng.randint(-2, 3))
        for doc_id, item in enumerate([*items.values()] * 12)
    }
    inputs = documents(spark, texts), benchmark(spark, items.items())
    leaks = decontamination.find_leaks(*inputs, block_chars=block_chars)
    distances = [
        (d, i, brute_force.min_substring_edit_distance(item, text))
        for d, text in texts.items()
        for i, item in items.items()
    ]
    expected = [
        (d, i, edits) for d, i, edits in distances if edits <= len(items[i]) // 10
    ]
    assert 20 < len(expected) < len(texts)
    actual = collect_sorted_rows(leaks["doc_id", "item_id", "edits"])
    full_match_pairs = {(d, i) for d, i, _ in expected}
    assert [match for match in actual if match[:2] in full_match_pairs] == expected

    excerpts = {
        i: [item[start : start + 69] for start in starts]
        for i, item in items.items()
        if (starts := EXCERPT_OFFSETS.get(i))
    }
    remaining_pairs = [
        (d, i) for d in texts for i in excerpts if (d, i) not in full_match_pairs
    ]
    min_distances = {
        (d, i): min(
            brute_force.min_substring_edit_distance(excerpt, texts[d])
            for excerpt in excerpts[i]
        )
        for d, i in remaining_pairs
    }
    partial_matches = {
        (d, i): edits
        for d, i, edits in sorted(actual, reverse=True)
        if (d, i) not in full_match_pairs
    }
    assert (
        partial_matches
        == {pair: edits for pair, edits in min_distances.items() if edits <= 6}
        != {}
    )


def test_finds_quotation_starting_at_any_item_offset(spark):
    item = generate_prose(1, 60)
    filler = "0123456789" * 10
    texts = {
        start: filler + item[start : start + 102] + filler
        for start in range(len(item) - 101)
    }
    too_short = {
        -1 - start: filler + item[start : start + 62] + filler
        for start in range(len(item))
    }
    matches = records(
        decontamination.find_leaks(
            documents(spark, texts | too_short), benchmark(spark, [(1, item)])
        )
    )
    assert sorted(match["doc_id"] for match in matches) == list(texts)
    # The filler shares no characters with the item, so a match extends into it by at most an excerpt's six allowed edits.
    assert all(
        100 - 6 <= match["start"] <= match["end"] - 69 <= 202 + 6 - 69
        for match in matches
    )


def test_match_offsets_refer_to_original_text_regardless_of_case_and_whitespace(spark):
    item = generate_prose(1, 12)
    long_item = generate_prose(2, 200)
    reformatted_item = item.upper().replace(" ", " \n\t")
    texts = {
        1: f"İ😀  {reformatted_item} and {item}",
        2: f"{generate_prose(3, 60_000)} {long_item}",
        3: long_item[300:600],
        4: item[:40],
    }
    items = benchmark(
        spark, [(7, f" {item}\n"), (None, long_item), (8, "the"), (9, None)]
    )
    leaks = decontamination.find_leaks(documents(spark, texts), items).drop(
        "row_key", "n_chars"
    )
    matches = collect_sorted_rows(leaks.filter("item_id IS DISTINCT FROM 8"))
    word_matches = collect_sorted_rows(leaks.filter("item_id = 8"))
    assert {
        (doc_id, texts[doc_id][start:end].lower())
        for doc_id, _, start, end, _ in word_matches
    } == {(doc_id, "the") for doc_id, text in texts.items() if "the" in text}
    assert [
        (doc_id, item_id, texts[doc_id][start:end])
        for doc_id, item_id, start, end, _ in matches[:3]
    ] == [
        (1, 7, reformatted_item),
        (1, 7, item),
        (2, None, long_item),
    ]
    assert [match[:2] for match in matches[3:]] == [(3, None)]


def test_finds_short_items_within_length_based_edit_budget(spark):
    rng = random.Random(3)
    items = {length: "".join(rng.choices("abcdé", k=length)) for length in range(1, 40)}
    edited_items = [
        apply_random_edits(item, rng, n_edits)
        for item in items.values()
        for n_edits in range(len(item) // 8 + 2)
    ]
    texts = {
        doc_id: f"{doc_id}{text}{doc_id}" for doc_id, text in enumerate(edited_items)
    }
    distances = [
        (d, n, brute_force.min_substring_edit_distance(item, text))
        for d, text in texts.items()
        for n, item in items.items()
    ]
    expected = [
        (d, n, edits)
        for d, n, edits in distances
        if edits <= (n >= 16) + (n >= 24) + (n >= 32)
    ]
    leaks = decontamination.find_leaks(
        documents(spark, texts), benchmark(spark, items.items())
    )
    assert (
        collect_sorted_rows(
            leaks.filter("n_chars = item_id").groupBy("doc_id", "item_id").min("edits")
        )
        == expected
    )


def test_short_question_flags_contamination_but_single_word_is_only_reported(spark):
    items = benchmark(
        spark, [(1, "What is the capital city of Australia?"), (2, "Canberra")]
    )
    docs = documents(
        spark,
        {
            1: "Quiz: what is the capital city of Australia? Guess.",
            2: "In Canberra.",
            3: "Other",
        },
    )
    flagged = records(decontamination.flag_leaks(docs, items).orderBy("doc_id"))
    actual = [
        (row["contaminated"], [leak["n_chars"] for leak in row["leaks"]])
        for row in flagged
    ]
    assert actual == [(True, [38]), (False, [8]), (False, [])]
    assert collect_sorted_rows(
        decontamination.drop_contaminated(docs, items).select("doc_id")
    ) == [(2,), (3,)]
    assert collect_sorted_rows(
        decontamination.drop_contaminated(docs, items, telling_chars=5).select("doc_id")
    ) == [(3,)]


def test_alignment_ties_resolve_to_earliest_end_offset(spark):
    item = generate_prose(1, 8)
    leaks = decontamination.find_leaks(
        documents(spark, {1: f"123{item[:-1]}456"}), benchmark(spark, [(1, item)])
    )
    assert collect_sorted_rows(leaks["start", "end", "edits"]) == [
        (3, len(item) + 2, 1)
    ]


def test_matches_do_not_span_document_boundaries(spark):
    item = generate_prose(1, 14)
    docs = (
        documents(spark, [(1, item[:45]), (2, item[45:])]).orderBy("doc_id").coalesce(1)
    )
    assert decontamination.find_leaks(docs, benchmark(spark, [(1, item)])).isEmpty()


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    item = generate_prose(1, 12)
    clean_rows = [(None, "b"), (1, "a"), (1, "a"), (2, None), (3, "")]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (1, item), (None, item)])
    )
    result = decontamination.drop_contaminated(
        docs, benchmark(spark, [(1, item), (1, item)])
    )
    assert result.dtypes == docs.dtypes
    assert collect_sorted_rows(result["doc_id", "text"]) == clean_rows
    assert decontamination.drop_contaminated(docs, benchmark(spark, [])).count() == 7


def test_rejects_settings_where_qgram_lemma_gives_no_bound():
    with pytest.raises(ValueError, match="q-gram"):
        MatchTolerance(q=9)
    with pytest.raises(ValueError, match="excerpt_chars"):
        MatchTolerance(excerpt_chars=20)


def test_job_flags_sample_documents_containing_benchmark_items(spark):
    items = [row["text"].upper() for row in load_sample_rows("benchmark")]
    expected_ids = {
        doc_id
        for doc_id, text in load_sample_texts().items()
        if any(item in text.upper() for item in items)
    }
    flagged = records(jobs.benchmark_leaks(spark, sample_data_dir("sf0.01")))
    assert len(flagged) == len(load_sample_texts())
    assert (
        {row["doc_id"] for row in flagged if row["contaminated"]}
        == expected_ids
        != set()
    )
