"""Decode message bytes and tokenize text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a sequence of Unicode letters, marks and numbers.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def decode_text(raw: Column) -> Column:
    """Decode UTF-8, replacing each invalid sequence with U+FFFD. Nulls are preserved."""
    return F.make_valid_utf8(raw.cast("string"))


def is_malformed(raw: Column) -> Column:
    """Check whether the bytes are invalid UTF-8. Return false for null."""
    return raw.isNotNull() & ~F.is_valid_utf8(raw.cast("string"))


def byte_length(raw: Column) -> Column:
    """Return the length in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(raw), F.lit(0)).cast("long")


def split_words(line: Column) -> Column:
    """Split a line into the words stored by the counting job, or return null if there are none.

    U+0020 is the only delimiter. Leading and interior empty tokens are kept and trailing ones are
    dropped, so an empty line yields one empty word and a line of only spaces yields none.
    """
    trimmed = F.rtrim(line)
    return F.when((line == "") | (trimmed != ""), F.split(trimmed, " "))


def word_total(line: Column) -> Column:
    """Count the words that `split_words` produces for a line. Return 0 for null."""
    return F.coalesce(F.array_size(split_words(line)), F.lit(0)).cast("long")


def nonempty_words(line: Column) -> Column:
    """Split a line on spaces and drop empty tokens, for use in language analysis."""
    return F.array_remove(F.split(line, " "), "")


def reading_terms(line: Column) -> Column:
    """Tokenize a line into lowercase terms made of Unicode letters, marks and numbers."""
    return F.regexp_extract_all(F.lower(line), F.lit(TERM_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split text on newlines, ignoring one trailing newline. Return null for empty or null text."""
    return F.when(text != "", F.split(F.regexp_replace(text, r"\n\z", ""), "\n"))


def word_windows(words: Column, window_size: int) -> Column:
    """Build a sliding window starting at each word, as a struct with fields `w0`, `w1`, ...

    Fields past the end of the array are null. Runtime is linear in the array length.
    """
    shifted_arrays = [
        F.slice(words, offset + 1, F.array_size(words)).alias(f"w{offset}")
        for offset in range(window_size)
    ]
    return F.arrays_zip(*shifted_arrays)
