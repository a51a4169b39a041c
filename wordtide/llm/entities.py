"""Detect PII in a single text and generate format-preserving surrogates for it."""

import hmac
import ipaddress
import math
import random
import re
import string
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise, zip_longest
from typing import NamedTuple

from wordtide.llm.name_cues import detect_name_from_cues

# Surrogates get longer after this many attempts. The first limit is only reached when a format's values are exhausted.
SAME_FORM_ATTEMPTS = 64
SAME_LENGTH_NAME_ATTEMPTS = 6
# Number of attempts that sample a real given name before falling back to random syllables.
LISTED_NAME_ATTEMPTS = 2


class Script(NamedTuple):
    consonants: str
    vowels: str
    # Name suffixes, keyed by gender.
    given_endings: dict[str, str]
    family_endings: dict[str, str]
    given_names: dict[str, str]


# Common given names by script and gender, excluding any that are also ordinary words.
SCRIPTS = {
    "LATIN": Script(
        "bcdfghklmnprstv",
        "aeiou",
        {"female": "a", "male": "o"},
        {},
        {
            "female": "alice anna camille carmen claire elena elizabeth emily emma fatima hannah isabel jane "
            "jennifer julia katharina laura linda lucia maria marie mary patricia sarah sofia sophie susan ursula",
            "male": "ahmed andreas antonio carlos daniel david hans jacques james javier john jose juan klaus "
            "louis luis michael miguel paul peter pierre richard robert stefan thomas william wolfgang",
        },
    ),
    "CYRILLIC": Script(
        "бвгдзклмнпрст",
        "аеиоу",
        {"female": "а", "male": "ий"},
        {"female": "ова", "male": "ов"},
        {
            "female": "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            "male": "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        },
    ),
    "GREEK": Script(
        "βγδκλμνπρτ",
        "αειο",
        {"female": "α", "male": "ος"},
        {"female": "ου", "male": "ος"},
        {
            "female": "αικατερίνη άννα βασιλική γεωργία ελένη μαρία",
            "male": "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης",
        },
    ),
}
TITLES_BY_GENDER = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа Κυρία",
    "male": "Mr Herr Herrn Monsieur Señor Sr Господин Κύριος",
    "given": "Dr Prof",
}
# Particles within a name, which are never replaced.
NAME_PARTICLES = "al bin da de del della den der di du el ibn la le ten ter van von zu"

_GIVEN_NAME_GENDERS = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.split()
}
_TITLE_GENDERS = {
    title: gender
    for gender, titles in TITLES_BY_GENDER.items()
    for title in titles.split()
}
_CAPITAL = "[A-ZÀ-ÖØ-ÞΆΈ-ΫЀ-Я]"
_LETTERS = r"[^\W\d_]+(?:-[^\W\d_]+)?"
_NAME = _CAPITAL + _LETTERS
# Matches a name or initials. The lookbehind follows the capital so the regex engine can skip all other characters.
_NAME_PART = rf"{_CAPITAL}(?<![\w-].)(?:{_LETTERS}|\.(?:{_CAPITAL}\.){{0,2}})"
_AFTER_TITLE = "|".join(rf"(?<=\b{title}\.)" for title in _TITLE_GENDERS)
_PARTICLES_PATTERN = rf"(?:(?:{NAME_PARTICLES.replace(' ', '|')}) ){{0,2}}"
_NAME_RUN = re.compile(
    rf"{_NAME_PART}(?:(?:\.(?:{_AFTER_TITLE})|,)? {_PARTICLES_PATTERN}{_NAME_PART})+"
)
_NAME_WORD = re.compile(rf"(?<![\w-]){_NAME}")
_CLAUSE = re.compile("[^,]+")
_WITH_INITIALS = re.compile(
    rf"(?<![\w-])((?:{_CAPITAL}\. ?){{1,3}}{_PARTICLES_PATTERN})?({_NAME})"
)
# IPv4 octet ranges by digit count, capped below the multicast range.
_OCTET_RANGES_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
_DIGIT = re.compile(r"\d")
# In order of precedence. Group 1 captures the entity; phone country codes fall outside it and are preserved.
_ENTITY_PATTERNS = {
    "email": re.compile(r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@[\w-]++(?:\.[\w-]++)+)"),
    "iban": re.compile(
        r"(?<!\w)([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    ),
    "ip": re.compile(r"(?<!\w)(?<!\d\.)((?:[0-9]{1,3}\.){3}[0-9]{1,3})(?!\w|\.\d)"),
    "ipv6": re.compile(
        r"(?i)(?<![\w:])([0-9a-f]{4}(?::{1,2}[0-9a-f]{1,4}){1,7})(?!\w|:\w)"
    ),
    "card": re.compile(
        r"(?<![\w+])(\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}([ -])\d{6}\3\d{5})(?!\w)"
    ),
    "ssn": re.compile(r"(?<![\w+-])(\d{3}-\d{2}-\d{4})(?![\w-])"),
    "phone": re.compile(
        r"(?<!\w)(?:\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)[ .-]?|(?=\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}))"
        r"((?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11})(?!\d)"
    ),
}
# Cheap prefilters: any text that matches an entity pattern also matches its prefilter.
_PREFILTER_PATTERNS = {
    "email": re.compile("@"),
    "iban": re.compile("[A-Z][A-Z][0-9][0-9]"),
    "ip": re.compile(r"\.[0-9]{1,3}\.[0-9]"),
    "ipv6": re.compile(":[0-9a-fA-F]"),
    "card": re.compile(r"\d\d\d\d[ -]?\d{4}"),
    "ssn": re.compile(r"-\d\d-"),
    "phone": re.compile(r"[+\d](?:(?<=\+)\d|\d\d[ .-]\d{4})"),
}
NAME_KINDS = ("female", "male", "given", "family")
# Word bigrams: those from a confirmed name, and candidates that count as a name if any document confirms them.
KNOWN_PAIR = "known pair"
POSSIBLE_PAIR = "possible pair"


class Mention(NamedTuple):
    """An entity span in a text. `value` is the canonical form shared by all spellings of the entity."""

    start: int
    end: int
    kind: str
    value: str


def evidence(text: str) -> set[tuple[str, str]]:
    """Return (kind, value) for the entities detectable from this text alone, and its known and possible name pairs."""
    mentions, masked_text = _extract_pattern_mentions(text)
    return {(mention.kind, mention.value) for mention in mentions}.union(
        _find_name_evidence(masked_text, mentions)
    )


def find_mentions(
    text: str, name_kinds: Mapping[str, str] | None = None
) -> list[Mention]:
    """Return the non-overlapping PII mentions in a text, sorted by position.

    `name_kinds` maps each known name token to its kind. It defaults to the names detected in this text alone.
    """
    mentions, masked_text = _extract_pattern_mentions(text)
    if name_kinds is None:
        name_kinds = {
            value: kind
            for kind, value in _find_name_evidence(masked_text, mentions)
            if kind in NAME_KINDS
        }
    for match in _WITH_INITIALS.finditer(masked_text) if name_kinds else ():
        if (value := match[2].lower()) in name_kinds:
            initial_offsets = [
                i for i in range(*match.span(1)) if masked_text[i].isupper()
            ]
            mentions += [
                Mention(i, i + 1, "initial", masked_text[i].lower())
                for i in initial_offsets
            ]
            mentions.append(Mention(*match.span(2), name_kinds[value], value))
    return sorted(mentions)


def replaced(text: str, mentions: list[Mention], replacements: list[str]) -> str:
    """Return the text with each mention replaced. `mentions` must be sorted by position."""
    parts, position = [], 0
    for mention, replacement in zip(mentions, replacements, strict=True):
        parts += text[position : mention.start], replacement
        position = mention.end
    return "".join([*parts, text[position:]])


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate an entity's canonical surrogate. Without the key, it reveals only the format of the original."""
    rng = random.Random(
        hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256")
    )
    if kind in NAME_KINDS:
        return _generate_name(
            rng, kind, value, attempt, max(attempt - SAME_LENGTH_NAME_ATTEMPTS + 1, 0)
        )
    if kind == "initial":
        return rng.choice(_replacement_alphabet(value).replace(value, ""))
    if attempt >= SAME_FORM_ATTEMPTS:
        value = _expand_format(kind, value, attempt - SAME_FORM_ATTEMPTS + 1)
    return _with_checksum(
        kind,
        value,
        [rng.choice(choices) for choices in _choices_by_position(kind, value)],
    )


def get_format_range(kind: str, value: str) -> tuple[str | None, int | None]:
    """Return the first value and the cardinality of an entity's format.

    Returns (None, None) for names and for formats too large to exhaust.
    """
    sizes = list(map(len, _choices_by_position(kind, value)))
    if kind in NAME_KINDS or sum(map(math.log2, sizes)) > 60:
        return None, None
    return nth_value_in_format(kind, value, 0), math.prod(sizes)


def nth_value_in_format(kind: str, value: str, index: int) -> str:
    """Return the value at zero-based `index` among all values with the same format as `value`."""
    parts = []
    for choices in _choices_by_position(kind, value):
        index, choice_index = divmod(index, len(choices))
        parts.append(choices[choice_index])
    return _with_checksum(kind, value, parts)


def apply_original_format(original: str, kind: str, replacement: str) -> str:
    """Apply the original mention's case, digit script and separators to a canonical surrogate."""
    if kind in NAME_KINDS:
        return replacement.upper() if original.isupper() else replacement.title()
    if kind in ("ip", "ipv6"):
        return replacement.upper() if original.isupper() else replacement
    if kind == "email":
        pairs = zip_longest(replacement, original[: len(replacement)], fillvalue="")
        return "".join(new.upper() if old.isupper() else new for new, old in pairs)
    chars = iter(replacement.upper())
    return "".join(
        _match_digit_script(old, next(chars)) if old.isalnum() else old
        for old in original
    ) + "".join(chars)


def _extract_pattern_mentions(text: str) -> tuple[list[Mention], str]:
    """Return the mentions matched by the entity regexes, and the text with their spans masked."""
    mentions = []
    has_digits = _DIGIT.search(text) is not None
    for kind, pattern in _ENTITY_PATTERNS.items():
        if (has_digits or kind == "email") and _PREFILTER_PATTERNS[kind].search(text):
            candidates = [
                (match.span(1), _canonicalize(kind, match[1]))
                for match in pattern.finditer(text)
            ]
            valid = [
                Mention(*span, kind, value)
                for span, value in candidates
                if value and _is_plausible(kind, value)
            ]
            text = replaced(
                text, valid, ["\0" * (mention.end - mention.start) for mention in valid]
            )
            mentions += valid
    return mentions, text


def _canonicalize(kind: str, raw_value: str) -> str | None:
    if kind == "ipv6":
        try:
            return ipaddress.IPv6Address(raw_value).compressed
        except ValueError:
            return None
    if kind == "email":
        return raw_value.lower()
    if kind == "ip":
        return ".".join(str(int(octet)) for octet in raw_value.split("."))
    return "".join(
        str(unicodedata.decimal(char, char))
        for char in raw_value.lower()
        if char.isalnum()
    )


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet) < 256 for octet in value.split("."))
    if kind == "card":
        # Treat 16 digits as PII even if a typo fails the Luhn check; other lengths could be timestamps or counters.
        return len(value) == 16 or _luhn_remainder(value) == 0
    if kind == "iban":
        return _iban_remainder(value) == 1
    return kind != "phone" or len(value) >= 7


def _find_name_evidence(
    text: str, pattern_mentions: Sequence[Mention]
) -> Iterator[tuple[str, str]]:
    """Yield (kind, value) for the name tokens and pairs in runs of capitalized words.

    A name starts at a title or a listed given name, or is otherwise detected from context cues.
    """
    emails = [mention.value for mention in pattern_mentions if mention.kind == "email"]
    local_parts = {
        "".join(filter(str.isalpha, email.partition("@")[0])) for email in emails
    }
    for run in _NAME_RUN.finditer(text):
        clause_matches = [
            list(_NAME_WORD.finditer(text, *clause.span()))
            for clause in _CLAUSE.finditer(text, *run.span())
        ]
        clauses = [[match[0] for match in clause] for clause in clause_matches]
        # Handle names written as "Family, Given".
        pairs = [
            (right[0], left[-1]) for left, right in pairwise(clauses) if left and right
        ]
        for words, matches in zip(clauses, clause_matches, strict=True):
            pairs += pairwise(words)
            for gender, name in _parse_person_names(words) or filter(
                None, [detect_name_from_cues(matches, local_parts)]
            ):
                kinds = [gender, *["given"] * (len(name) - 2), "family"][-len(name) :]
                yield from (
                    (_GIVEN_NAME_GENDERS.get(word, kind), word)
                    for word, kind in zip(name, kinds, strict=True)
                )
                yield from ((KNOWN_PAIR, " ".join(pair)) for pair in pairwise(name))
        yield from ((POSSIBLE_PAIR, " ".join(pair).lower()) for pair in pairs)


def _parse_person_names(words: list[str]) -> list[tuple[str | None, list[str]]]:
    """Return (title gender, lowercase tokens) for each name. The gender is None if the name has no title."""
    persons: list[tuple[str | None, list[str]]] = []
    for word in words:
        if word in _TITLE_GENDERS:
            previous_gender = (
                persons.pop()[0] if persons and not persons[-1][1] else "given"
            )
            persons.append(
                (
                    (
                        _TITLE_GENDERS[word]
                        if previous_gender == "given"
                        else previous_gender
                    ),
                    [],
                )
            )
        elif persons:
            persons[-1][1].append(word.lower())
        elif word.lower() in _GIVEN_NAME_GENDERS:
            persons.append((None, [word.lower()]))
    return [(gender, name) for gender, name in persons if len(name) > (gender is None)]


def _generate_name(
    rng: random.Random, kind: str, value: str, attempt: int, extra_syllables: int
) -> str:
    script = _get_script(value[0])
    if (
        kind in script.given_names
        and attempt < LISTED_NAME_ATTEMPTS
        and "-" not in value
    ):
        return rng.choice(script.given_names[kind].split())
    if kind == "family":
        suffix = script.family_endings.get(
            "female" if value.endswith(("а", "я", "ου", "η")) else "male", ""
        )
    else:
        suffix = script.given_endings.get(kind, "")

    def generate_part(length: int) -> str:
        n_syllables = max((length - len(suffix)) // 2, 2) + extra_syllables
        syllables = [
            rng.choice(script.consonants) + rng.choice(script.vowels)
            for _ in range(n_syllables)
        ]
        return "".join(syllables) + rng.choice(script.consonants) + suffix

    return "-".join(generate_part(len(part)) for part in value.split("-"))


def _get_script(char: str) -> Script:
    return SCRIPTS.get(_get_script_and_category(char)[0], SCRIPTS["LATIN"])


def _choices_by_position(kind: str, value: str) -> list[Sequence]:
    """Return the allowed replacements for each position in a value's format."""
    if ":" in value:
        return [char if char in ":0" else string.hexdigits[1:16] for char in value]
    if kind == "ip":
        return [
            part if part == "." else _OCTET_RANGES_BY_LENGTH[len(part)]
            for part in re.split(r"(\.)", value)
        ]
    # Preserve the email TLD, IBAN country code and card network digit. Check digits are recomputed later.
    mutable = {
        "email": range(value.rfind(".")),
        "iban": range(4, len(value)),
        "card": range(1, len(value) - 1),
    }
    return [
        (
            _replacement_alphabet(char)
            if kind not in mutable or i in mutable[kind]
            else char
        )
        for i, char in enumerate(value)
    ]


def _with_checksum(kind: str, original: str, parts: Sequence) -> str:
    candidate = "".join(map(str, parts))
    if kind == "iban":
        return f"{candidate[:2]}{98 - _iban_remainder(candidate[:2] + '00' + candidate[4:]):02}{candidate[4:]}"
    if kind == "card":
        return candidate[:-1] + str(
            (_luhn_remainder(original) - _luhn_remainder(candidate[:-1] + "0")) % 10
        )
    return candidate


def _expand_format(kind: str, value: str, extra_chars: int) -> str:
    """Return a value in a larger format, by padding it or switching from IPv4 to IPv6."""
    if kind == "ip":
        return ":".join(["ffff"] * 8)
    return "a" * extra_chars + value if kind == "email" else value + "0" * extra_chars


def _replacement_alphabet(char: str) -> str:
    """Return a character's possible replacements: those of the same script and class (digit, vowel or consonant)."""
    if char.isdecimal():
        return "".join(_match_digit_script(char, digit) for digit in string.digits)
    if not char.isalpha():
        return char
    char_class = _get_script_and_category(char)
    if script := SCRIPTS.get(char_class[0]):
        return script.vowels if char in script.vowels else script.consonants
    # For other scripts, fall back to nearby code points with the same script and Unicode category.
    block_start = ord(char) // 256 * 256
    return "".join(
        other
        for other in map(chr, range(block_start, block_start + 256))
        if _get_script_and_category(other) == char_class
    )


def _get_script_and_category(char: str) -> tuple[str, str]:
    return unicodedata.name(char, "").partition(" ")[0], unicodedata.category(char)


def _match_digit_script(old: str, new: str) -> str:
    return (
        chr(ord(old) - int(old) + int(new))
        if old.isdecimal() and new.isdecimal()
        else new
    )


def _luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _iban_remainder(value: str) -> int:
    return int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97
