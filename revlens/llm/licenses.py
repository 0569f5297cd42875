"""Licence notices in texts, found by patience alignment.

Words that stand in few notices and are long point at places where a notice may begin. There, text and
notice are aligned: words unique to both sides are anchors, the longest run of
anchors in equal order is kept, and the gaps between anchors are aligned in the
same way. The share of the notice's words that find a partner is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.llm.hashing import PUNCTUATION, block_words, text_blocks
from revlens.llm.license_texts import TEXTS

# Short forms in which licences are usually stated.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def align(text: list, notice: list) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, ascending on both sides."""
    pairs, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        in_text, in_notice = Counter(text[a:b]), Counter(notice[c:d])
        place = {word: i for i, word in enumerate(text[a:b], a) if in_text[word] == 1}
        anchors = [(place[word], j) for j, word in enumerate(notice[c:d], c) if in_notice[word] == 1 and word in place]
        chain = longest_increasing(anchors)
        pairs += chain
        if chain:
            edges = [(a - 1, c - 1), *chain, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def longest_increasing(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence with ascending first members."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for n, (value, _) in enumerate(points):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [value], [n]
    chain, n = [], piles[-1] if piles else -1
    while n >= 0:
        chain.append(points[n])
        n = before[n]
    return chain[::-1]


def _word_lists(column: pa.Array) -> list[np.ndarray]:
    out = []
    for _, raw, offsets in text_blocks(column):
        hashes, first = block_words(raw, offsets, PUNCTUATION)
        out += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
    return out


def find(words: np.ndarray, notices: list[list[int]], seeds: dict[int, list[tuple[int, int]]], known: np.ndarray,
         coverage: float) -> list[tuple[int, int, int, float]]:
    """The notices in a text: (notice, first word, end word, coverage), none overlapping one with more words."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    starts = {(n, int(i) - place) for i in np.flatnonzero(known[at] == words) for n, place in seeds[int(words[i])]}
    found = []
    for n, start in starts:
        notice = notices[n]
        slack = len(notice) // 4 + 1
        first = max(0, start - slack)
        pairs = align(words[first: start + len(notice) + slack].tolist(), notice)
        if len(pairs) >= coverage * len(notice):
            found.append((n, first + pairs[0][0], first + pairs[-1][0] + 1, len(pairs) / len(notice)))
    kept: list = []
    for match in sorted(found, key=lambda m: (-round(m[3] * len(notices[m[0]])), -m[3], m[2] - m[1], m)):
        if all(match[2] <= m[1] or match[1] >= m[2] for m in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: m[1])


def scan(text: Column, notices: dict[str, str] | None = None, coverage: float = 0.8) -> Column:
    """The licence notices of each text: an array of ``license``, ``first_word``, ``end_word``, ``coverage``.

    Words are runs of letters and digits, compared without regard to case. Null and empty texts hold none.
    Without ``notices``, the short forms, file headers and texts of common licences are searched for.
    """
    names, templates = zip(*(notices.items() if notices else [*NOTICES.items(), *TEXTS]))
    words = [w.tolist() for w in _word_lists(pa.array(templates))]
    texts = ["".join(c if c.isalnum() or ord(c) > 127 else " " for c in t).split() for t in templates]
    spread = Counter(word for notice in words for word in set(notice))
    seeds: dict[int, list[tuple[int, int]]] = {}
    for n, notice in enumerate(words):
        rare = sorted(range(len(notice)), key=lambda i: (spread[notice[i]], -len(texts[n][i]), i))
        # One seed more than a notice may lack words, so that one is always there.
        for i in rare[:sum(n_words >= coverage * len(notice) for n_words in range(len(notice) + 1))]:
            seeds.setdefault(notice[i], []).append((n, i))
    known = np.array(sorted(seeds), dtype=np.uint64)
    fields = ("license", "first_word", "end_word", "coverage")
    kind = pa.list_(pa.struct(list(zip(fields, (pa.string(), pa.int32(), pa.int32(), pa.float64())))))

    @F.arrow_udf("array<struct<license: string, first_word: int, end_word: int, coverage: double>>")
    def scanned(column: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(fields, (names[n], *rest))) for n, *rest in find(w, words, seeds, known, coverage)]
                         for w in _word_lists(column)], kind)

    return scanned(text)
