"""Filter texts with threshold rules, compiled into a single projection of built-in Spark functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.corpus import WORD_PATTERN, to_valid_text

REPEAT_WINDOW_WORDS = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
# The most common function words in English, French, German and Spanish.
STOP_WORDS = tuple(
    "a and are as at be by for from have in is it of on that the this to was with "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "al con del el es las lo los no para por se su una y".split()
)
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """A text passes if `count`, or the ratio of `count` to `per`, is within the inclusive bounds.

    Bounds are rounded to six decimal places and compared exactly. A ratio of 0/0 passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


# Minimum requirements for usable text, regardless of language or genre.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repeated_words", "n_repeat_words", "n_words", at_most=0.3),
)
# Rules for prose, adapted from the filters in Rae et al., 2021.
PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("capitals", "n_capitals", "word_chars", at_most=0.4),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS`, the `failed` rule names and a `kept` flag for each row.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. Null text is treated
    as empty, with all counts 0. Texts are never truncated and take O(n log n) time. Other columns
    are ignored, and empty input produces an empty result.
    """
    result = _evaluate_once(
        _compute_text_counts(to_valid_text(), stop_words),
        lambda counts: F.struct(
            *[counts[name].alias(name) for name in COUNT_COLUMNS],
            _failed_rule_names(counts, rules).alias("failed"),
        ),
    )
    return docs.select("doc_id", F.inline(F.array(result))).withColumn(
        "kept", F.array_size("failed") == 0
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `evaluate_rules` marks as `kept`, with all columns unchanged."""
    return docs.filter(
        _evaluate_once(
            _compute_text_counts(to_valid_text(), stop_words),
            lambda counts: F.array_size(_failed_rule_names(counts, rules)) == 0,
        )
    )


def _failed_rule_names(counts: Column, rules: Sequence[Rule]) -> Column:
    names = [F.when(~_passes_rule(counts, rule), rule.name) for rule in rules]
    return F.array_compact(F.array(*names).cast("array<string>"))


def _passes_rule(counts: Column, rule: Rule) -> Column:
    unknown = {rule.count, rule.per or rule.count} - set(COUNT_COLUMNS)
    if unknown:
        raise ValueError(f"rule {rule.name} names no known count: {sorted(unknown)}")
    scaled_count = counts[rule.count] * 10**6
    denominator = counts[rule.per] if rule.per else F.lit(1).cast("long")
    passes = F.lit(True)
    if rule.at_least is not None:
        passes &= scaled_count >= denominator * round(rule.at_least * 10**6)
    if rule.at_most is not None:
        passes &= scaled_count <= denominator * round(rule.at_most * 10**6)
    return passes


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.array_size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.array_size(
                F.filter(
                    words, lambda word: word.isin(_expand_case_variants(stop_words))
                )
            ),
            "n_repeat_words": _evaluate_once(
                _hash_windows(words), _count_words_in_repeated_windows
            ),
            "n_lines": F.array_size(lines),
            "n_dup_lines": F.array_size(lines) - F.array_size(F.array_distinct(lines)),
            "n_bullet_lines": F.array_size(
                F.filter(lines, lambda line: F.ltrim(line).substr(1, 1).isin(*"-*•"))
            ),
            "n_ellipsis_lines": F.array_size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _evaluate_once(
        F.struct(all_words.alias("words"), non_blank_lines.alias("lines")), build_counts
    )


def _expand_case_variants(stop_words: Sequence[str]) -> list[str]:
    """Return the case variants of each stop word, which is cheaper than lowercasing every word in the corpus."""
    return sorted(
        {
            variant
            for word in stop_words
            for variant in (word.lower(), word.capitalize(), word.upper())
        }
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")


def _hash_windows(words: Column, width: int = REPEAT_WINDOW_WORDS) -> Column:
    """Compute a 64-bit hash of each `width`-word window from the hashes of its halves. `width` must be a power of two."""
    half_width = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        n_windows = F.greatest(F.array_size(half_hashes) - half_width, F.lit(0))
        left_hashes = F.slice(half_hashes, 1, n_windows)
        right_hashes = F.slice(half_hashes, half_width + 1, n_windows)
        return F.zip_with(
            left_hashes, right_hashes, lambda left, right: F.xxhash64(left, right)
        )

    return (
        _evaluate_once(_hash_windows(words, half_width), combine_halves)
        if half_width
        else words
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash = F.get(sorted_entries, i - 1)["window"]
            next_hash = F.get(sorted_entries, i + 1)["window"]
            return (prev_hash == entry["window"]) | (next_hash == entry["window"])

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        disjoint_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(disjoint_lengths, F.lit(0), lambda total, n: total + n)

    entries = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    has_duplicates = F.array_size(F.array_distinct(windows)) < F.array_size(windows)
    return F.when(
        has_duplicates,
        _evaluate_once(
            _evaluate_once(F.sort_array(entries), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once. Spark would otherwise recompute it at every reference in a lambda."""
    return F.transform(F.array(value), fn)[0]
