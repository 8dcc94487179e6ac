"""Slow, straightforward reference implementations of the corpus operators."""

import itertools
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from kerbside.llm.vocabularies import vocabulary_path

_ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_SECRET_RULES = (
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def token_ids(text: str, name: str = "word_bpe_49k.json") -> list[int]:
    return _load_tokenizer(name).encode(text, add_special_tokens=False).ids


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def secrets(text: str) -> list[tuple[str, int, int]]:
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _SECRET_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sliding_windows(items, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def runs(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def find_contamination(
    texts: dict[int, str], items: list[tuple], width: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, contaminated spans and matching benchmark item IDs."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_MAP),
        )

    ids_by_window = {}
    for item_id, text in items:
        if tokens := tokenize(text):
            for window in sliding_windows(tokens, min(width, len(tokens))):
                ids_by_window.setdefault(window, set()).update(
                    [] if item_id is None else [str(item_id)]
                )
    widths, result = set(map(len, ids_by_window)), {}
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in widths:
            for start, window in enumerate(sliding_windows(tokens, size)):
                if window in ids_by_window:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids_by_window[window]
        result[doc_id] = (len(tokens), runs(matched_positions), sorted(matched_ids))
    return result


def shingles(text: str, width: int = 5) -> set[tuple]:
    tokens = words(text.translate(_ASCII_LOWERCASE_MAP))
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def similar_pairs(
    texts: dict[int, str], threshold_pct: int = 75
) -> tuple[list[tuple], list[tuple]]:
    """Return similar pairs after exact deduplication, and each document's shingle count and canonical ID."""
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    canonical_ids = {
        texts[doc_id]: doc_id for doc_id in sorted(texts, reverse=True) if sets[doc_id]
    }
    pairs = []
    for lower_id, higher_id in itertools.combinations(
        sorted(canonical_ids.values()), 2
    ):
        overlap = len(sets[lower_id] & sets[higher_id])
        union_size = len(sets[lower_id] | sets[higher_id])
        if 100 * overlap >= threshold_pct * union_size:
            pairs.append((higher_id, lower_id, overlap / union_size))
    return pairs, [
        (doc_id, len(sets[doc_id]), canonical_ids.get(text, doc_id))
        for doc_id, text in texts.items()
    ]


def near_duplicates(
    texts: dict[int, str], threshold_pct: int = 75, width: int = 5
) -> list[tuple[int, int, int]]:
    sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in texts.items()
    }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    edges = [
        pair
        for pair in itertools.combinations(sets, 2)
        if is_similar(sets[pair[0]], sets[pair[1]])
    ]
    return [
        (doc_id, len(sets[doc_id]), component_id)
        for doc_id, component_id in components(sets, edges).items()
    ]


def compute_text_stats(text: str) -> tuple[int, int, int, int, int]:
    """Count words, non-whitespace characters, symbols, duplicate lines and words in repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 8))
    repeated = {
        i + j
        for i, window in enumerate(sliding_windows(tokens, 8))
        if counts[window] > 1
        for j in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def remove_duplicate_spans(texts: dict[int, str], width: int = 50) -> dict[int, tuple]:
    """Return each document's original byte length, removed duplicate spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        start_ranges = runs({i for i, window in enumerate(windows) if window in seen})
        removed = {
            i for start, end in start_ranges for i in range(start, end + width - 1)
        }
        result[doc_id] = (
            len(data),
            runs(removed),
            bytes(byte for i, byte in enumerate(data) if i not in removed),
        )
        seen.update(windows)
    return result
