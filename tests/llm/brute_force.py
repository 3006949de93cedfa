"""Brute-force reference implementations of the text operators, on lists of ids and texts."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise, takewhile

from tokenizers import Tokenizer

from starsift.llm.tokenizing import TokenizerSpec

_SPLITMIX64_GAMMA = 0x9E3779B97F4A7C15


def words(text: str | None) -> tuple[bytes, ...]:
    return tuple(utf8(text).split())


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


@cache
def _tokenizer(spec: TokenizerSpec) -> Tokenizer:
    return Tokenizer.from_str(spec.definition)


def encode_text(spec: TokenizerSpec, text: str | None) -> list[int]:
    return [
        *_tokenizer(spec).encode(text or "", add_special_tokens=False).ids,
        spec.end_id,
    ]


def flag_duplicate_units(docs, split_units, window_size: int) -> dict[int, list[bool]]:
    """For each document, flag the units covered by a window that has already occurred."""
    seen, flags_by_doc = set(), {}
    for doc_id, text in sorted(dict(docs).items()):
        units = split_units(text)
        flags = flags_by_doc[doc_id] = [False] * len(units)
        for start in range(len(units) - window_size + 1):
            window = units[start : start + window_size]
            if window in seen:
                flags[start : start + window_size] = [True] * window_size
            seen.add(window)
    return flags_by_doc


def find_true_runs(flags: list[bool]) -> list[tuple[int, int]]:
    boundaries = [
        i for i, (a, b) in enumerate(zip([False, *flags], [*flags, False])) if a != b
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def _splitmix64(number: int) -> int:
    """Hash an integer with the SplitMix64 mixing function."""
    number = (number + _SPLITMIX64_GAMMA) % 2**64
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        number = (number ^ number >> shift) * multiplier % 2**64
    return number ^ number >> 31


def chunk_lines(
    lines: list[bytes], window: int = 2, radius: int = 1
) -> list[tuple[int, int]]:
    """Split lines after local minima of the rolling hash, and at fixed intervals where it ties."""

    def hash_line(line: bytes) -> int:
        offsets = range(0, len(line), 8)
        parts = (
            int.from_bytes(line[offset : offset + 8], "little")
            + offset * _SPLITMIX64_GAMMA
            for offset in offsets
        )
        return _splitmix64(sum(map(_splitmix64, parts)) + len(line))

    hashes = list(map(hash_line, lines))
    hash_windows = (
        hashes[max(0, end - window) : end] for end in range(1, len(lines) + 1)
    )
    rolling = [
        _splitmix64(sum(h * _SPLITMIX64_GAMMA**n for n, h in enumerate(hash_window)))
        for hash_window in hash_windows
    ]
    interior = range(radius, len(lines) - radius - 1)
    distances = range(1, radius + 1)
    local_minima = [
        i
        for i in interior
        if all(rolling[i - d] > rolling[i] < rolling[i + d] for d in distances)
    ]
    boundaries = []
    for low, high in pairwise([0, *(i + 1 for i in local_minima), len(lines)]):
        candidates = range(low + 2 * radius + 1, high - radius, 2 * radius + 1)
        boundaries += [
            low,
            *(
                i
                for i in candidates
                if rolling[i - 1] in rolling[i - 1 - radius : i - 1]
            ),
        ]
    return [
        (start, end)
        for start, end in pairwise([*boundaries, len(lines)])
        if end - start > 1
    ]


def remove_duplicate_chunks(docs) -> dict[int, tuple[int, int, str]]:
    """Return each document's line count, removed line count and deduplicated text."""
    first_occurrences, results = {}, {}
    for doc_id, text in sorted(dict(docs).items()):
        raw_lines = re.findall(rb"[^\r\n]+[\r\n]*", utf8(text))
        lines, removed, duplicates = (
            [raw_line.rstrip(b"\r\n") for raw_line in raw_lines],
            set(),
            [],
        )
        for start, end in chunk_lines(lines):
            content = b"".join(raw_lines[start:end]).rstrip(b"\r\n")
            if content in first_occurrences:
                duplicates.append((start, end, *first_occurrences[content]))
                removed.update(range(start, end))
            first_occurrences.setdefault(content, (lines, start))
        matched = removed.copy()
        for start, end, source_lines, source_start in duplicates:
            for scan_range in (range(end, len(lines)), range(start - 1, -1, -1)):
                unmatched = takewhile(lambda i: i not in matched, scan_range)
                in_bounds = (
                    i
                    for i in unmatched
                    if 0 <= i - start + source_start < len(source_lines)
                )
                removed.update(
                    takewhile(
                        lambda i: lines[i] == source_lines[i - start + source_start],
                        in_bounds,
                    )
                )
        remaining = b"".join(
            raw_line for i, raw_line in enumerate(raw_lines) if i not in removed
        )
        results[doc_id] = (
            len(lines),
            len(removed),
            re.match("[\r\n]*", text or "")[0] + remaining.decode(),
        )
    return results


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_near_duplicates(
    docs, threshold: float = 0.8, shingle_size: int = 5
) -> dict[int, tuple[int, int]]:
    """Return each document's class id and link count, using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: {
            units[i : i + shingle_size]
            for i in range(max(1, len(units) - shingle_size + 1))
        }
        for doc_id, text in docs
        if (units := words(text))
    }
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= threshold
    ]
    n_links = Counter(doc_id for link in links for doc_id in link)
    return {
        node: (root, n_links[node])
        for node, root in find_connected_components(dict(docs), links).items()
    }


class KneserNey:
    """Textbook recursive Kneser-Ney model. Texts are lists of token ids that end in 0."""

    def __init__(self, texts: list[list[int]], order: int, vocab_size: int):
        self.order, self.n_ids = order, vocab_size
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = self._discounts(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def _discounts(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text: list[int]) -> list[tuple[int, ...]]:
        padded = [0] * (self.order - 1) + text
        return [tuple(padded[i : i + self.order]) for i in range(len(text))]

    def probability(self, ngram: tuple[int, ...]) -> float:
        if not ngram:
            return 1 / self.n_ids
        lower_order_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return lower_order_prob
        discount = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        discounted_mass = sum(
            discount[min(follower_count, 3)] for follower_count in followers.values()
        )
        return (
            count - discount[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(followers.values())

    def log_probability(self, text: list[int]) -> float:
        return sum(math.log(self.probability(ngram)) for ngram in self.ngrams(text))
