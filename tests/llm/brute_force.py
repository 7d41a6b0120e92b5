"""Brute-force reference implementations of the corpus operators."""

import re
from collections.abc import Iterable, Mapping

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_SECRET_PATTERNS = (
    ("assign", _ASSIGNMENT_PATTERN, 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
)


def find_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint over three-word shingles."""
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def remove_duplicate_windows(
    texts: Mapping[int, str | None], size: int = 13
) -> dict[int, list[str]]:
    """Return each document's words, excluding windows that occur in a document with a lower ID."""
    seen_windows, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words = WORD_PATTERN.findall(texts[doc_id] or "")
        windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        duplicate_starts = [
            i for i, window in enumerate(windows) if window in seen_windows
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(size)
        }
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen_windows.update(windows)
    return remaining_words


def find_secret_spans(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each secret found by a trusted pattern, sorted by start.

    With ``whole_match``, each span covers the full regex match rather than just the secret.
    """
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in _SECRET_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
