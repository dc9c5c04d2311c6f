"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby

# (secret kind, regex, capture group, minimum length of that group)
SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def secret_spans(text: str | None) -> list[tuple]:
    """Return ``(start, end, kind)`` for each secret pattern match, sorted by start offset."""
    spans = [
        (*match.span(), kind)
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def deduplicate_substrings(
    rows: Sequence[tuple], min_length: int
) -> dict[tuple, tuple]:
    """Map each distinct ``(id, text)`` row to its removed spans and remaining bytes."""
    seen, expected = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        text = (row[1] or "").encode()
        removed_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (window := text[start : start + min_length]) in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(text, removed_mask) if not removed
        )
        expected[row] = tuple((run[0], run[-1] + 1) for run in runs), kept_bytes
    return expected


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter(
        {shingle: 1.5 * count / (count + 0.5) for shingle, count in counts.items()}
    )


def near_duplicate_clusters(texts: Sequence[str | None]) -> list[int]:
    """Label each text with the lowest index in its cluster, linking at weighted Jaccard >= 0.8."""
    bags = list(map(shingles, texts))
    inverted_index = defaultdict(list)
    overlaps = Counter()
    for index, bag in enumerate(bags):
        for shingle, weight in bag.items():
            inverted_index[shingle].append((index, weight))
    for postings in inverted_index.values():
        for (left, left_weight), (right, right_weight) in combinations(postings, 2):
            overlaps[left, right] += min(left_weight, right_weight)
    totals = [bag.total() for bag in bags]
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (totals[a] + totals[b] - n) >= 0.8
    ]
    return min_component_labels(len(texts), edges)


def min_component_labels(num_nodes: int, edges: Sequence[tuple[int, int]]) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest id in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
