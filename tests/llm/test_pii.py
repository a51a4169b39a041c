"""Tests that PII surrogates are format-preserving, consistent and unique. All names and numbers are synthetic."""

import re
from itertools import product

import pytest

from tests.llm.support import (
    documents,
    generate_prose,
    records,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_data_dir, small
from wordtide.llm import entities, jobs, pii

TEST_KEY = "made-up key"


def replacements(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["replaced"]]


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("to Jo.Doe+x@mail.example.com.", [("email", "Jo.Doe+x@mail.example.com")]),
        (
            "+1 (202) 555-0143 192.0.2.7",
            [("phone", "(202) 555-0143"), ("ip", "192.0.2.7")],
        ),
        (
            "+442079460958 or 202.555.0143",
            [("phone", "2079460958"), ("phone", "202.555.0143")],
        ),
        (
            "4111 1111 1111 1111, 000-12-3456",
            [("card", "4111 1111 1111 1111"), ("ssn", "000-12-3456")],
        ),
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        (
            "Ask Anna Weber. WEBER knows.",
            [("female", "Anna"), ("family", "Weber"), ("family", "WEBER")],
        ),
        (
            "Mrs. Zuri Okoro met Dr Li",
            [("female", "Zuri"), ("family", "Okoro"), ("family", "Li")],
        ),
        (
            "John Fitzgerald Kenmore",
            [("male", "John"), ("given", "Fitzgerald"), ("family", "Kenmore")],
        ),
        (
            "Mr. J.R. van Dyk, Director",
            [("initial", "J"), ("initial", "R"), ("family", "Dyk")],
        ),
        ("Anna van der Berg", [("female", "Anna"), ("family", "Berg")]),
        ("Frau Dr. Ilka Roth", [("female", "Ilka"), ("family", "Roth")]),
        ("at 2001:DB8::8A2E:370 on 2024:03:01", [("ipv6", "2001:DB8::8A2E:370")]),
        ("Иван Петров", [("male", "Иван"), ("family", "Петров")]),
        ("Yesterday Tariq Okoro said no", [("given", "Tariq"), ("family", "Okoro")]),
        ("my sister Ilka van Roth", [("female", "Ilka"), ("family", "Roth")]),
        (
            "Kind Regards,\nNoor K. Aydin",
            [("given", "Noor"), ("initial", "K"), ("family", "Aydin")],
        ),
        ("we met Tariq Nguyen", [("given", "Tariq"), ("family", "Nguyen")]),
        (
            "Noor Aydin <naydin2@a.example>",
            [("given", "Noor"), ("family", "Aydin"), ("email", "naydin2@a.example")],
        ),
        (
            "The White House said that Acme Corp wrote from Los Angeles. Dear Support Team, Hello World",
            [],
        ),
        (
            "Version 2.0 at 1709254802001 on 2024-03-01, 999.1.1.1 or 1.2.3.4.5. The End. Anna went.",
            [],
        ),
    ],
)
def test_detects_pii_mentions(text, found):
    assert [
        (mention.kind, text[mention.start : mention.end])
        for mention in entities.find_mentions(text)
    ] == found


@pytest.mark.parametrize("kind", entities._ENTITY_PATTERNS)
def test_prefilter_has_no_false_negatives(kind):
    fragments = [
        "+1 202 555 0143",
        "+442079460958",
        "(202)555 0143",
        "202.555-0143",
        "GB82WEST12345698765432",
        "ab@c.de",
    ]
    fragments += [
        "1.22.133.4",
        "ABCD::E",
        "3782 822463 10005",
        "4111-1111-1111-1111",
        "٤" * 13,
        "000-12-3456",
        *" -.:1",
    ]
    texts = map("".join, product(fragments, repeat=3))
    matching_texts = list(filter(entities._ENTITY_PATTERNS[kind].search, texts))
    assert matching_texts
    assert all(map(entities._PREFILTER_PATTERNS[kind].search, matching_texts))


def test_surrogates_preserve_format_checksum_script_and_gender(spark):
    originals = [
        "Jo.Doe7@mail.example.com",
        "4111-1111-1111-1111",
        "192.0.2.77",
        "GB82WEST12345698765432",
    ]
    texts = [
        " ; ".join(originals),
        "٤١١١١١١١١١١١١١١١",
        "Anna Weber",
        "Ольга Петрова",
        "Νικόλαος Δήμας",
    ]
    rows = sorted(
        records(pii.pseudonymize(documents(spark, list(enumerate(texts))), TEST_KEY)),
        key=lambda r: r["doc_id"],
    )
    surrogates, (card,), latin, cyrillic, greek = map(replacements, rows)
    assert list(map(shape, surrogates)) == list(map(shape, originals))
    assert not set(surrogates) & set(originals)
    assert [mention.kind for mention in entities.find_mentions(rows[0]["text"])] == [
        "email",
        "card",
        "ip",
        "iban",
    ]
    assert (
        "".join(str(int(digit)) for digit in card)
        == surrogates[1].replace("-", "")
        != card
    )
    assert entities._luhn_remainder(card) == 0
    people = (
        (latin, "LATIN", "female"),
        (cyrillic, "CYRILLIC", "female"),
        (greek, "GREEK", "male"),
    )
    for names, script, gender in people:
        assert names[0].lower() in entities.SCRIPTS[script].given_names[gender].split()
        assert names[1].istitle()
        assert names[1].endswith(
            entities.SCRIPTS[script].family_endings.get(gender, "")
        )


def test_entity_variants_share_one_key_dependent_surrogate(spark):
    docs = documents(
        spark,
        {
            1: "jo@a.example +1 202 555 0143 Anna Weber",
            2: "JO@A.EXAMPLE (202) 555-0143 Ms. Weber",
        },
    )
    first, second = (
        replacements(row)
        for row in sorted(records(pii.pseudonymize(docs, TEST_KEY)), key=str)
    )
    assert (first[0].upper(), first[3]) == (second[0], second[2])
    assert re.sub(r"\D", "", first[1]) == re.sub(r"\D", "", second[1])
    assert not set(first) & {
        surrogate
        for row in records(pii.pseudonymize(docs, "another"))
        for surrogate in replacements(row)
    }


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_spaces(spark):
    names = [
        name.title()
        for name in entities.SCRIPTS["CYRILLIC"].given_names["female"].split()
    ]
    addresses = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 6)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    texts = [*addresses, *(f"{name} Иванова" for name in names)]
    rows = records(
        pii.pseudonymize(documents(spark, list(enumerate(texts * 2))), TEST_KEY)
    )
    mapping = {
        (texts[row["doc_id"] % len(texts)], replacements(row)[0]) for row in rows
    }
    assert len(mapping) == len({surrogate for _, surrogate in mapping}) == len(texts)
    assert not {surrogate for _, surrogate in mapping} & {*addresses, *names}


def test_person_detected_in_one_document_gets_same_surrogate_across_corpus(spark):
    people = [generate_prose(seed, 3).title().split()[::2] for seed in range(30)]
    templates = "Mrs. {} {}", "Dr {} {}", "We met {} {} there", "{1}, {0}"
    texts = [template.format(*person) for person in people for template in templates]
    unmatched_texts = [f"{people[0][1]} is a town", f"{people[0][0]} {people[1][1]}"]
    rows = records(
        pii.pseudonymize(
            documents(spark, list(enumerate(texts + unmatched_texts))), TEST_KEY
        ).orderBy("doc_id")
    )
    surrogates = [replacements(row) for row in rows[: len(texts) : len(templates)]]
    assert [row["text"] for row in rows] == [
        template.format(*person) for person in surrogates for template in templates
    ] + unmatched_texts
    assert len({name for person in people + surrogates for name in person}) == 4 * len(
        people
    )
    assert all(
        given_name.endswith("a")
        or entities._GIVEN_NAME_GENDERS[given_name.lower()] == "female"
        for given_name, _ in surrogates
    )


def test_detects_untitled_names_by_context_or_directory_and_preserves_other_columns(
    spark,
):
    contexts = (
        "Dear {},",
        "Then {} wrote back.",
        "(posted by {})",
        "{}, who is 43",
        "me llamo {}",
        "a stranger",
    )
    people = [
        " ".join(generate_prose(seed, 3).title().split()[::2])
        for seed in range(100, 160)
    ]
    templates = [
        f"{contexts[i % 6]}|We met {{}} there".replace("{}", "{0}")
        for i in range(len(people))
    ]
    texts = [
        text
        for template, person in zip(templates, people)
        for text in template.format(person).split("|")
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [(doc_id, text, "web") for doc_id, text in enumerate([*texts, None])]
        )
    )
    directory_df = small(
        spark,
        "name string",
        [(None,), ("Not Here",), *[(name.upper(),) for name in people[5::6]]],
    )
    pseudonymized_df = pii.with_pseudonymized_text(docs, TEST_KEY, directory_df)
    rows = records(pseudonymized_df.orderBy("doc_id"))
    assert pseudonymized_df.dtypes == docs.dtypes
    assert [row | {"text": 0} for row in rows] == [
        row | {"text": 0} for row in records(docs.orderBy("doc_id"))
    ]
    surrogates = [
        row["text"].removeprefix("We met ").removesuffix(" there") for row in rows[1::2]
    ]
    expected = [
        text
        for template, person in zip(templates, surrogates)
        for text in template.format(person).split("|")
    ]
    assert [row["text"] for row in rows] == [*expected, None]
    assert len(set(" ".join(people + surrogates).split())) == 4 * len(people)


def test_format_is_preserved_until_value_space_is_exhausted(spark):
    value_space = [f"{a}@{b}.example" for a in "aeiou" for b in "aeiou"]
    rows = records(
        pii.pseudonymize(documents(spark, list(enumerate(value_space[:15]))), TEST_KEY)
    )
    surrogates = {row["text"] for row in rows}
    assert len(surrogates) == 15
    assert surrogates & set(value_space) == set(value_space[15:])


def test_mapping_matches_sequential_collision_resolution(spark):
    addresses = sorted(f"{a}{b}@a.example" for a in "bcdfghklmn" for b in "0123456789")
    pending, used_values, expected = addresses, set(addresses), {}
    for attempt in range(entities.SAME_FORM_ATTEMPTS):
        for address in pending:
            if (
                candidate := entities.surrogate(
                    TEST_KEY.encode(), "email", address, attempt
                )
            ) not in used_values:
                expected[address] = candidate
                used_values.add(candidate)
        pending = [address for address in pending if address not in expected]
    actual = collect_sorted_rows(
        pii.pseudonymize(documents(spark, list(enumerate(addresses))), TEST_KEY)[
            "doc_id", "text"
        ]
    )
    assert {addresses[doc_id]: text for doc_id, text in actual} == expected


def test_surrogates_preserve_internationalized_email_and_ipv6_formats():
    chinese_email = entities.surrogate(b"k", "email", "用户@例子.中国", 0)
    assert re.fullmatch(r"[\u4e00-\u9fff]{2}@[\u4e00-\u9fff]{2}\.中国", chinese_email)
    [mention] = entities.find_mentions("2001:0db8:0:0:0:0:0:17")
    assert re.fullmatch(
        r"\w{4}:\w{3}::\w{2}", entities.surrogate(b"k", mention.kind, mention.value, 0)
    )


def test_pseudonymize_handles_edge_case_rows(spark):
    long_text = generate_prose(1, 50_000)
    rows = [
        (None, "no one"),
        (1, None),
        (2, ""),
        *[(3, "a@b.example")] * 2,
        (4, f"{long_text} a@b.example"),
    ]
    actual = collect_sorted_rows(
        pii.pseudonymize(with_conflicting_columns(documents(spark, rows)), TEST_KEY)[
            "doc_id", "text"
        ]
    )
    surrogate = actual[3][1]
    assert surrogate != "a@b.example"
    assert actual == [
        *rows[:3],
        (3, surrogate),
        (3, surrogate),
        (4, f"{long_text} {surrogate}"),
    ]


def test_replaces_only_pii_in_sample_data(spark):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\b\d{16}\b|(?:\d+\.){3}\d+|\(\d+\) \d+-\d+", re.I
    )
    texts = load_sample_texts()
    rows = records(jobs.pseudonymized_documents(spark, sample_data_dir("sf0.01")))
    assert sum(row["n_replaced"] for row in rows) > 0
    for row in rows:
        assert not any(
            original in row["text"]
            for original in pii_pattern.findall(texts[row["doc_id"]])
        )
        assert pii_pattern.sub("", row["text"]) == pii_pattern.sub(
            "", texts[row["doc_id"]]
        )
