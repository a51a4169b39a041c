"""Generate a small dataset covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately corrupted text. The data is skewed: one partition, sender,
word and cell each hold about a third of the rows. Timestamps tie and fall on every boundary, and offsets have
gaps and disagree with arrival order. Each table is shuffled across several files, so streams read it out of order.
"""

import random
from pathlib import Path

from tests.support import T0, cell_write, make_data_dir, make_message

MINUTE = 60_000
HOUR = 3_600_000

SAMPLE_WORDS = [
    *"ba ba ba ba ba ba ba ba ko ko ko mi mi tu ve lo Ba BA OK, é zebra 語 😀 ｚ".split(),
    *["", "", "é", "a\tb", "a\nb", "\n", "x y", "�", "0", "*"],
]
PHRASES = [
    "red green blue",
    "blue cyan",
    "one two three four five six",
    "ping pong ping pong",
]
INVALID_UTF8_BYTES = [
    b"\xff",
    b"\xe2\x82",
    b"\xf0\x9f\x98",
    b"\xc3",
    b"\x80\x80",
    b"\xed\xa0\x80",
]
PARTITIONS = [("chat", 0)] * 5 + [
    ("chat", 1),
    ("alerts", 0),
    ("search", 2**33),
    ("profiles", 0),
    ("profiles", 1),
    ("status", 0),
    ("un/listed topic=", 0),
    ("", 0),
]
KEYS = [b"relay"] * 4 + [None, None, b"", b"\xff", b"a", b"A", b"b", "é".encode()]

TOPICS = [
    ("chat", "delete", HOUR),
    ("alerts", "delete", -1),
    ("search", "delete", 0),
    ("profiles", "compact", 1),
    ("status", "Compact", None),
    ("retired", None, 5),
]
CONSUMER_GROUPS = [
    ("counter-main", "chat,alerts,search,profiles,chat", "SSL"),
    ("care/team 1", "alerts, chat,", None),
    ("", ",status,Chat", None),
    ("007", "profiles,un/listed topic=", None),
    ("idle", None, None),
]
RULES = [
    (1, "ba", None, 3),
    (2, "ba", None, 3),
    (3, "ba", "chat", 0),
    (4, "", None, 2),
    (5, "ko", "profiles", -1),
    (6, None, None, 1),
    (7, "mi", None, None),
    (8, "red green", None, 1),
    (9, "unheard", None, 1),
    (10, "blue", None, 1),
]
STOP_WORDS = [("ko",), ("ko",), ("MI",), ("tu ",), ("",), (None,)]
DOCUMENTS = list(
    enumerate(
        [
            None,
            "",
            "\n",
            "\n\n",
            "a b\n",
            " a  b \n\n   \nb\r\n",
            "a \n",
            "a \n ",
            "a b\n",
        ]
    )
)


def make_edge_case_data(data_dir: Path, seed: int = 7, n_files: int = 3) -> str:
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    tables = {
        "messages": messages,
        "cell_writes": _generate_cell_writes(rng),
        "offset_commits": _generate_commits(rng, messages),
        "scan_requests": _generate_requests(rng),
        "topics": TOPICS,
        "consumer_groups": CONSUMER_GROUPS,
        "watch_rules": RULES,
        "stop_words": STOP_WORDS,
        "documents": DOCUMENTS,
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return make_data_dir(
        data_dir,
        **{
            name: [rows[i::n_files] for i in range(n_files)]
            for name, rows in shuffled.items()
        },
    )


def _random_timestamp(rng: random.Random) -> int:
    """Return a timestamp biased toward a few busy periods, including an hour boundary and a group's stop and restart."""
    minute = rng.choice(
        [0, 1, 2, 9, 10, 11, 41, 42, 49, 50, 58, 59, 60, 61, 95, rng.randrange(120)]
    )
    return (
        T0
        + minute * MINUTE
        + rng.choice(
            [0, 0, 1, 1999, 2000, 30_000, 30_001, 59_999, rng.randrange(MINUTE)]
        )
    )


def _random_message_value(rng: random.Random) -> bytes | None:
    if rng.random() < 0.12:
        return rng.choice([None, None, b"", b" ", b"   "])
    parts = [word.encode() for word in rng.choices(SAMPLE_WORDS, k=rng.randrange(1, 7))]
    extras = [
        rng.choice(PHRASES).encode(),
        rng.choice(INVALID_UTF8_BYTES),
        rng.randbytes(3).hex().encode(),
    ]
    for probability, extra in zip((0.2, 0.1, 0.3), extras, strict=True):
        if rng.random() < probability:
            parts.insert(rng.randrange(len(parts) + 1), extra)
    return b" ".join(parts)


def _generate_messages(rng: random.Random) -> list[tuple]:
    next_offset = {
        topic_partition: rng.choice([0, 2**18 - 20, 2**32])
        for topic_partition in PARTITIONS
    }
    timestamps = sorted(_random_timestamp(rng) for _ in range(1_200))
    rows = []
    for ts in timestamps:
        topic, partition = topic_partition = rng.choice(PARTITIONS)
        delay = rng.choice(
            [
                0,
                5,
                MINUTE,
                MINUTE + 1,
                -MINUTE,
                -MINUTE - 1,
                ts,
                -(10**11),
                rng.randrange(5_000),
            ]
        )
        fields = {
            "key": rng.choice(KEYS),
            "record_time": None if rng.random() < 0.1 else ts - delay,
        }
        value = _random_message_value(rng)
        for attempt in range(rng.choice([1] * 9 + [3])):
            next_offset[topic_partition] += rng.choice([1] * 12 + [2, 7, 2**16, 2**20])
            arrival = _random_timestamp(rng) if attempt or rng.random() < 0.05 else ts
            rows.append(
                make_message(
                    value,
                    arrival,
                    topic=topic,
                    partition=partition,
                    offset=next_offset[topic_partition],
                    **fields,
                )
            )
    repeated_message = make_message(
        "flood ba  ba flood",
        T0 + 61 * MINUTE,
        offset=next_offset["chat", 0] + 1,
        key=b"relay",
    )
    return rows + rng.sample(rows, 60) + [repeated_message] * 500


def _generate_commits(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    rows = []
    for commit_id in rng.sample(range(10_000), 900):
        topic, partition, offset, *_, arrival = rng.choice(messages)
        committed_offset = rng.choice(
            [offset, offset + 1, offset + 1, offset + 3, offset - 30, None, 0, 2**40]
        )
        delay = rng.choice(
            [0, -1, 1, 2000, 5 * MINUTE, 5 * MINUTE + 1, rng.randrange(8 * MINUTE)]
        )
        group = rng.choice(
            [name for name, *_ in CONSUMER_GROUPS[:4]]
            + ["counter-main"] * 3
            + ["unlisted"]
        )
        rows.append(
            (
                commit_id,
                group,
                topic,
                rng.choice([partition] * 20 + [99]),
                committed_offset,
                arrival + delay,
            )
        )
    return rows


def _random_batch_time(rng: random.Random) -> int:
    """Return a batch time near one of three hour boundaries, the first of which is the change export start time."""
    boundary = rng.choice([T0 - 2 * HOUR, T0 - HOUR, T0])
    step = rng.choice(
        [rng.randrange(-6, 7), rng.randrange(-90, 90), rng.randrange(-700, 700)]
    )
    return boundary + 2000 * step + rng.choice([0] * 30 + [1, 1000])


def _generate_cell_writes(rng: random.Random) -> list[tuple]:
    malformed_keys = [
        "",
        "probe",
        "1709244002 ms",
        "1709244002000 ms\n",
        "1709244002000 MS",
        "١٧٠٩٢٤٤٠٠٢٠٠٠ ms",
        "ｚ",
        "😀",
    ]
    edge_case_values = [0, -1, -(2**31), 2**31 - 1, b"", b"\x01", bytes(8)]
    rows = []
    for write_id in rng.sample(range(-500, 9_000), 4_000):
        batch, word = (
            (T0, "ba")
            if rng.random() < 0.3
            else (_random_batch_time(rng), rng.choice(SAMPLE_WORDS))
        )
        rows.append(
            cell_write(
                write_id,
                rng.choice(INVALID_UTF8_BYTES) if rng.random() < 0.02 else word,
                (
                    rng.choice(edge_case_values)
                    if rng.random() < 0.04
                    else rng.choice([1, 1, 1, 2, 3, 9])
                ),
                batch=batch,
                at=batch
                + rng.choice([-50, 0, 0, 2000, 2001, rng.randrange(9_000), 10**11]),
                row_key=rng.choice(malformed_keys) if rng.random() < 0.03 else None,
                family=rng.choice(["word_counts"] * 40 + ["Word_Counts", ""]),
            )
        )
    # Write one word in every batch across two hour boundaries, so that a consecutive run spans a full hour.
    consecutive_batches = range(T0 - 2 * HOUR - 6000, T0 - HOUR + 6000, 2000)
    rows += [
        cell_write(10_000 + i, "tick", 1, batch=batch)
        for i, batch in enumerate(consecutive_batches)
    ]
    return rows + rng.sample(rows, 100)


def _generate_requests(rng: random.Random) -> list[tuple]:
    def random_scan_bound() -> str | None:
        key = f"{_random_batch_time(rng)} ms"
        return rng.choice(
            [key, key, key, key[:8], key[:13], None, None, "", "probe", "ｚ", "😀"]
        )

    query_words = [*SAMPLE_WORDS, None, None, None, None, "tick", "unheard"]
    limits = [None, None, 0, -1, 1, 2, 50, 2**31 - 1]
    return [
        (
            i,
            rng.choice(query_words),
            random_scan_bound(),
            random_scan_bound(),
            rng.choice(limits),
        )
        for i in range(400)
    ]
