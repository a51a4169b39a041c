"""A byte-level BPE vocabulary, read from a file of the tokenizers library into arrays that tasks can use."""

import json
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tokenizers

OTHER, LETTER, NUMBER, BLANK = range(4)
NO_MERGE = np.iinfo(np.int64).max
ID_MASK = (1 << 32) - 1

# The bytes that such a file spells as themselves. The others are spelt U+0100, U+0101 and so on.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + number: byte
    for number, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


class Vocabulary(NamedTuple):
    """Its size is that of the file and does not grow with a corpus, so it may be broadcast."""

    # The bytes of every id, and an empty last entry for ids that there are not.
    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    # Ascending `left id << 32 | right id`, and for each its `rank << 32 | merged id`. The last of both is NO_MERGE.
    pairs: np.ndarray
    merges: np.ndarray
    # By `first byte << 8 | second byte`: whether the two stand side by side in any token.
    joinable: np.ndarray
    # By code point: OTHER, LETTER, NUMBER or BLANK.
    classes: np.ndarray
    specials: dict[bytes, int]

    def merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair of ids, or NO_MERGE. The least is the one to make first."""
        wanted = left << 32 | right
        found = self.pairs.searchsorted(wanted)
        return np.where(self.pairs[found] == wanted, self.merges[found], NO_MERGE)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a file on the driver's machine. One whose settings would give other ids than ours is refused."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    if unsupported := _find_unsupported_settings(settings):
        raise ValueError(
            f"{path} is no plain byte-level BPE; it differs in {', '.join(unsupported)}"
        )
    ids = settings["model"]["vocab"]
    spelt = {
        number: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        for token, number in ids.items()
    }
    specials = {
        token["content"].encode(): token["id"] for token in settings["added_tokens"]
    }

    merges = {NO_MERGE: NO_MERGE}
    for rank, merge in enumerate(settings["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merges[ids[left] << 32 | ids[right]] = rank << 32 | ids[left + right]
    pairs = sorted(merges)

    joinable = np.zeros(1 << 16, bool)
    joinable[
        [
            first << 8 | second
            for token in spelt.values()
            for first, second in pairwise(token)
        ]
    ] = True
    byte_ids = {token[0]: number for number, token in spelt.items() if len(token) == 1}
    if len(byte_ids) < 256:
        raise ValueError(f"{path} lacks a token for some bytes")
    spelt |= {number: token for token, number in specials.items()}
    return Vocabulary(
        tokens=pa.array(
            [spelt.get(number, b"") for number in range(max(spelt) + 2)], pa.binary()
        ),
        byte_ids=np.array([byte_ids[byte] for byte in range(256)]),
        pairs=np.array(pairs),
        merges=np.array([merges[pair] for pair in pairs]),
        joinable=joinable,
        classes=_build_character_classes(),
        specials=specials,
    )


def _find_unsupported_settings(settings: dict) -> list[str]:
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    variants = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    stripping = "single_word", "lstrip", "rstrip"
    differs = {
        "model": model.get("type", "BPE") != "BPE" or any(map(model.get, variants)),
        "normalizer": settings["normalizer"],
        "pre_tokenizer": splitter.get("type") != "ByteLevel"
        or not splitter.get("use_regex", True),
        "add_prefix_space": splitter.get("add_prefix_space"),
        "added_tokens": any(
            token[option] for token in settings["added_tokens"] for option in stripping
        ),
    }
    return [name for name, is_different in differs.items() if is_different]


@cache
def _build_character_classes() -> np.ndarray:
    """What counts as a letter changes with the version of Unicode, so the tokenizers library is asked."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, all_others in ((LETTER, r"\P{L}+"), (NUMBER, r"\P{N}+"), (BLANK, r"\S+")):
        members = tokenizers.normalizers.Replace(
            tokenizers.Regex(all_others), ""
        ).normalize_str(everything)
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    return classes
