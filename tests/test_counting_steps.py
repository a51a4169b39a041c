"""Tests for each step of the counting job against hand-computed results for five messages."""

import pytest

from tests.support import T0, make_data_dir, make_message, collect_sorted_rows
from wordtide.plans import counting

FIRST, SECOND = T0 + 2_000, T0 + 4_000
MESSAGES = [
    make_message("é a  a ", T0 + 1_999, key=b"ignored"),
    make_message("a", T0, topic="alerts"),
    make_message(None, T0, offset=1),
    # Synthetic value that ends in an invalid UTF-8 byte.
    make_message(b"A\xff", T0 + 2_000, offset=2),
    make_message("  ", T0 + 4_000, offset=3),
]
EXPECTED_COUNTS = [
    (FIRST, "", 1),
    (FIRST, "a", 3),
    (FIRST, "é", 1),
    (SECOND, "A\ufffd", 1),
]
EXPECTED_CELLS = [
    ("1709254802000 ms", "word_counts", "", "00000001"),
    ("1709254802000 ms", "word_counts", "61", "00000003"),
    ("1709254802000 ms", "word_counts", "C3A9", "00000001"),
    ("1709254804000 ms", "word_counts", "41EFBFBD", "00000001"),
]
EXPECTED_RESULTS = {
    "value_project": [(None,), ("  ",), ("A\ufffd",), ("a",), ("é a  a ",)],
    "pair_with_one": [("", 1), ("A\ufffd", 1), ("a", 1), ("a", 1), ("a", 1), ("é", 1)],
    "word_count": EXPECTED_COUNTS,
    "batch_row_key": [(f"{time} ms", word, n) for time, word, n in EXPECTED_COUNTS],
    "cell_encode": EXPECTED_CELLS,
    "cell_write": EXPECTED_CELLS,
    "skip_empty": [("1709254802000 ms",), ("1709254804000 ms",)],
    "batch_sink": EXPECTED_COUNTS,
}


@pytest.mark.parametrize("step", EXPECTED_RESULTS)
def test_step_matches_hand_computed_result(spark, tmp_path, step):
    assert (
        collect_sorted_rows(
            getattr(counting, step)(spark, make_data_dir(tmp_path, messages=[MESSAGES]))
        )
        == EXPECTED_RESULTS[step]
    )
