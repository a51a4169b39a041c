"""Detect person names in capitalized words from context cues, without needing to know the name in advance."""

import re
from collections.abc import Collection, Sequence

MAX_NAME_WORDS = 4

# Cues that directly precede a full name, keyed by the gender they imply; "given" means unknown gender.
PREFIX_CUES = {
    "female": "wife, mother, daughter, sister, aunt, niece, widow, spokeswoman, actress, liebe, chère, querida",
    "male": "husband, father, brother, uncle, nephew, his son, her son, spokesman, lieber, cher, querido",
    "given": "dear, hello, hi, hallo, bonjour, hola, regards, sincerely, cordialement, atentamente, "
    "my name is, his name is, her name is, ich heiße, je m'appelle, me llamo, "
    "written by, signed by, posted by, edited by, reviewed by, author, attn, "
    "colleague, friend, neighbour, neighbor, patient, applicant, witness, senator, president, professor, doctor",
}
# Cues that follow a full name.
SUFFIX_CUES = (
    "said, says, wrote, writes, told, asked, replied, recalled, was born, died, married, who, aged, "
    "sagte, schrieb, a dit, a écrit, dijo, escribió"
)
# The most common family names in several languages, excluding those that are also ordinary words.
FAMILY_NAMES = (
    "ali anderson chen davis dubois fernandez garcia garcía gonzalez gonzález hernandez huang ivanov jackson johnson "
    "jones khan kim kowalski kumar lefebvre liu lopez lópez martinez martínez meyer moreau müller nguyen novak patel "
    "perez pérez robinson rodriguez rodríguez rossi sanchez sánchez sato schmidt sharma silva singh smith suzuki "
    "tanaka taylor thompson wang williams wilson zhang иванов иванова кузнецов кузнецова смирнов смирнова"
)
# Words that are capitalized only because they start a sentence.
SENTENCE_STARTERS = (
    "after also and as at because before but by for from however if in later meanwhile now of on only since so that "
    "then to today when where while with yesterday"
)
# Words that indicate an organization or other non-person entity, and the articles that precede such names.
NON_PERSON_WORDS = (
    "agency airport association avenue bank college committee company corp corporation council court department "
    "foundation gmbh group hospital inc institute license llc ltd ministry news office police press road school "
    "service street support team times university"
)
ARTICLES = "an the"

_PREFIX_CUE_GENDERS = {
    cue: gender for gender, cues in PREFIX_CUES.items() for cue in cues.split(", ")
}
_PREFIX_CUE_PATTERN = re.compile(
    rf"\b({'|'.join(_PREFIX_CUE_GENDERS)})[:,]?\s{{1,3}}\Z"
)
_SUFFIX_CUE_PATTERN = re.compile(rf",? (?:{SUFFIX_CUES.replace(', ', '|')})\b")
_TRAILING_ARTICLE_RE = re.compile(rf"\b(?:{ARTICLES.replace(' ', '|')}) \Z")
_MAX_PREFIX_CHARS = max(map(len, _PREFIX_CUE_GENDERS)) + 5
_FAMILY_NAMES = frozenset(FAMILY_NAMES.split())
_IMPERSONAL = frozenset(NON_PERSON_WORDS.split())
_NON_NAME_WORDS = frozenset(
    [*SENTENCE_STARTERS.split(), *ARTICLES.split(), *_PREFIX_CUE_GENDERS]
)


def detect_name_from_cues(
    words: Sequence[re.Match], email_local_parts: Collection[str]
) -> tuple[str, list[str]] | None:
    """Return the gender and lowercase name parts if adjacent capitalized words name a person, otherwise None.

    The words count as a name if they follow a prefix cue, precede a suffix cue, end in a common family name, or
    match one of `email_local_parts` (the letters before the `@` of each email address in the text).
    """
    last_non_name_idx = max(
        (i for i, word in enumerate(words) if word[0].lower() in _NON_NAME_WORDS),
        default=-1,
    )
    words = words[last_non_name_idx + 1 :]
    name_parts = [word[0].lower() for word in words]
    if not 2 <= len(name_parts) <= MAX_NAME_WORDS or not _IMPERSONAL.isdisjoint(
        name_parts
    ):
        return None
    text, start = words[0].string, words[0].start()
    left_context = text[max(start - _MAX_PREFIX_CHARS, 0) : start].lower()
    if prefix_match := _PREFIX_CUE_PATTERN.search(left_context):
        return _PREFIX_CUE_GENDERS[prefix_match[1]], name_parts
    given = name_parts[0].replace("-", "")
    family = name_parts[-1].replace("-", "")
    matches_email = any(
        variant in email_local_parts
        for variant in (given + family, family + given, given[0] + family)
    )
    has_cue = (
        matches_email
        or family in _FAMILY_NAMES
        or _SUFFIX_CUE_PATTERN.match(text, words[-1].end())
    )
    return (
        ("given", name_parts)
        if has_cue and not _TRAILING_ARTICLE_RE.search(left_context)
        else None
    )
