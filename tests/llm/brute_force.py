"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

Texts = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return set(word_ngrams(words, min(width, len(words)))) if words else set()


def links(texts: Texts, width: int = 5, min_percent: int = 75) -> set[tuple[int, int]]:
    """Return all document pairs that meet the Jaccard similarity threshold, with the lower ID first."""
    shingles_by_doc = {
        doc_id: shingle_set(text, width) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    return {
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n
        >= min_percent * (len(shingles_by_doc[a]) + len(shingles_by_doc[b]) - n)
    }


def label_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def remove_repeated_passages(texts: Texts, width: int = 50) -> dict[int, list[str]]:
    """Return each document's words, excluding those in an n-gram that occurs in a document with a lower ID."""
    seen_ngrams, remaining_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = word_ngrams(words, width)
        duplicate_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for n in range(width)
        }
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen_ngrams.update(ngrams)
    return remaining_words


def compute_base_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    ngram_counts = Counter(ngrams)
    duplicate_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )


def compute_mix_targets(
    sizes: Mapping, weights: Mapping, budget_fraction: float = 1, max_copies: int = 3
) -> dict:
    """Allocate the budget by weight, capping each source at `max_copies` times its size and redistributing the excess."""
    capped: dict = {}
    while True:
        uncapped = [
            source for source in sizes if source not in capped and weights.get(source)
        ]
        remaining = Fraction(budget_fraction) * sum(sizes.values()) - sum(
            capped.values()
        )
        targets = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        caps = {source: max_copies * sizes[source] for source in uncapped}
        newly_capped = {
            source: cap for source, cap in caps.items() if targets[source] > cap
        }
        if not newly_capped:
            return {
                source: float((capped | targets).get(source, 0)) for source in sizes
            }
        capped |= newly_capped


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def find_rule_matches(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text, group = text or "", 0 if whole_matches else 2
    findings = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(findings, key=lambda finding: finding[1])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_leaf(row: Mapping) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def merkle_tree(leaves: list[str], fanout: int) -> tuple[str, list[str]]:
    """Return the Merkle root and each leaf's proof as a string of concatenated sibling hashes."""
    nodes, positions, proofs = leaves, range(len(leaves)), [""] * len(leaves)
    while len(nodes) > 1:
        for leaf_index, position in enumerate(positions):
            start = position // fanout * fanout
            proofs[leaf_index] += "".join(
                nodes[start:position] + nodes[position + 1 : start + fanout]
            )
        nodes = [
            sha256("".join(nodes[start : start + fanout]))
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def merkle_manifest(rows: list[Mapping], fanout: int = 2) -> list[tuple]:
    """Return the document ID, leaf hash, language subtree root, root and full Merkle proof for each row."""
    languages = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [
        sorted(
            (row["doc_id"] is not None, row["doc_id"], merkle_leaf(row))
            for row in rows
            if row["lang"] == lang
        )
        for lang in languages
    ]
    subtrees = [merkle_tree([leaf for *_, leaf in group], fanout) for group in groups]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (doc_id, leaf, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for (_, doc_id, leaf), leaf_proof in zip(group, leaf_proofs, strict=True)
    ]


def lloyd_kmeans(
    rows: list[tuple], k: int, dimensions: int, rounds: int, scale: int = 1024
) -> tuple[list, list]:
    """Run k-means without pruning, returning (ID, cluster, squared distance) per valid vector and the centroids."""
    quantized_rows = [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hash_ordered = sorted(
        ("z" if vec_id is None else sha256(f"3:{vec_id}"), vector)
        for vec_id, vector in quantized_rows
    )
    centroids = [vector for _, vector in hash_ordered[:k]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid, strict=True))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        members = defaultdict(list)
        for _, vector in quantized_rows:
            members[find_nearest_centroid(vector)[0]].append(vector)
        for cluster_id, vectors in members.items():
            centroids[cluster_id] = [
                sum(column) // len(vectors) for column in zip(*vectors, strict=True)
            ]
    return [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in quantized_rows
    ], centroids
