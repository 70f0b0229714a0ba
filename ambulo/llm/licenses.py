"""Scan for licence notices by winnowed fingerprints and banded alignment.

Word triples of the templates are hashed, and of each few neighbours the least
hash is kept in an inverted index. A text's own kept hashes look up candidate
templates and where they would begin; a banded alignment around that place
reports how much of the template is there, and its span. Phrases that tell a
licence from its relatives must be there word for word. What each licensor
words anew, such as a holder's name, parts a template: the alignment begins
afresh after it, however long it is there, and its words are not counted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from ambulo.llm.license_texts import EXACT, TEMPLATES
from ambulo.llm.rows import map_texts

WORDS_HASHED = 3
#: Of so many neighbouring hashes the least is kept; any shared run of their span of words is found.
WINDOW = 2
#: Words by which a copy may be shifted against its template.
BAND = 4
#: Most words in place of a part that each licensor words anew.
OWN_WORDS = 60
WORD = re.compile(r"[a-z0-9]+")
#: A part of a template that each licensor words anew; captured, so that splitting keeps it.
OWN_PART = re.compile(r"\[([^\]]*)\]")
MATCH = StructType(
    [
        StructField("template", StringType()),
        StructField("start", IntegerType()),
        StructField("end", IntegerType()),
        StructField("matched_words", IntegerType()),
        StructField("coverage", DoubleType()),
    ]
)


def winnowed(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes of word triples and where they begin."""
    size = len(ids) - WORDS_HASHED + 1
    if size < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(size, np.uint64)
    for i in range(WORDS_HASHED):
        hashes = (hashes ^ ids[i : i + size].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(WINDOW, size))
    kept = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return hashes[kept], kept


class LicenseScanner:
    """Finds templates in texts."""

    def __init__(self, templates: Mapping[str, str], least_coverage: float, exact: Mapping[str, Sequence[str]] = EXACT):
        self.least, self.names = least_coverage, list(templates)
        parted = [[WORD.findall(part) for part in OWN_PART.split(text.lower())] for text in templates.values()]
        words = [[w for part in parts for w in part] for parts in parted]
        phrases = [[p.lower().split("|") for p in exact.get(name, ())] for name in self.names]
        named = {w for ps in phrases for p in ps for either in p for w in WORD.findall(either)}
        self.numbers = {word: i for i, word in enumerate(sorted(named.union(*words)), 1)}
        self.phrases = [[[self.spelled(WORD.findall(either)) for either in p] for p in ps] for ps in phrases]
        self.templates = [np.array([self.numbers[w] for w in ws], np.int64) for ws in words]
        # Every other part is the licensor's own; of those only the usual length counts.
        self.parts = [[(np.array([self.numbers[w] for w in p], np.int64), k % 2 == 1) for k, p in enumerate(parts)] for parts in parted]
        self.sizes = [sum(len(part) for part, own in parts if not own) for parts in self.parts]
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, template in enumerate(self.templates):
            for key, at in zip(*winnowed(template)):
                self.index[int(key)].append((i, int(at)))
        self.keys = np.array(sorted(self.index), np.uint64)

    def spelled(self, words: Sequence[str]) -> str:
        """One character for each word, so that phrases are found as parts of a string."""
        return "".join(chr(self.numbers.get(word, 0)) for word in words)

    def named(self, i: int, part: str) -> bool:
        """Whether a part of a text, as spelled, has the exact phrases of template i."""
        return all(any(either in part for either in phrase) for phrase in self.phrases[i])

    def align(self, ids: np.ndarray, template: np.ndarray, begin: int) -> tuple[int, int, int]:
        """Most words matched in order within the band, and the first and last word's place in the text."""
        best: list[tuple[int, int, int]] = [(0, -1, -1)] * (2 * BAND + 2)
        for i, word in enumerate(template.tolist()):
            row = [(0, -1, -1)] * (2 * BAND + 2)
            for shift in range(2 * BAND + 1):
                at = begin + i + shift - BAND
                score = max(best[shift + 1], row[shift - 1] if shift else (0, -1, -1), key=lambda s: s[0])
                if 0 <= at < len(ids) and ids[at] == word and best[shift][0] + 1 > score[0]:
                    score = (best[shift][0] + 1, best[shift][1] if best[shift][0] else at, at)
                row[shift] = score
            best = row
        return max(best, key=lambda s: s[0])

    def align_parts(self, ids: np.ndarray, i: int, begin: int) -> tuple[int, int, int]:
        """As ``align``, for all parts of template i in turn."""
        matched, first, last, own_words = 0, -1, -1, False
        for part, own in self.parts[i]:
            if own:
                own_words, begin = True, begin + len(part)
                continue
            if own_words and last >= 0 and len(part):  # begins with the next place of its first two words
                near = ids[last + 1 : last + 2 + OWN_WORDS + 1]
                places = np.flatnonzero((near[:-1] == part[0]) & ((near[1:] == part[1]) if len(part) > 1 else True))
                begin = last + 1 + int(places[0]) if len(places) else begin
            found, low, high = self.align(ids, part, begin)
            if found:
                matched, first, last = matched + found, low if first < 0 else first, max(last, high)
            begin = (high + 1) if found else begin + len(part)
        return matched, first, last

    def scan(self, text: str) -> list[tuple]:
        """(template, start, end, matched words, coverage) of each notice, by start; ends are exclusive."""
        lowered = text.lower()
        words = WORD.findall(lowered)
        ids = np.array([self.numbers.get(word, 0) for word in words], np.int64)
        keys, places = winnowed(ids)
        hits = np.flatnonzero(np.isin(keys, self.keys))
        if not len(hits):
            return []
        begins = {(i, int(places[h]) - at) for h in hits for i, at in self.index[int(keys[h])]}
        spelled, found = self.spelled(words), []
        seen: dict[int, int] = {}
        for i, begin in sorted(begins):
            size, reach = self.sizes[i], len(self.templates[i]) + BAND + len(self.parts[i]) // 2 * OWN_WORDS
            if begin <= seen.get(i, -(10**9)) + BAND:
                continue  # the last alignment covered this place
            if not self.named(i, spelled[max(0, begin - BAND) : max(0, begin + reach)]):
                continue
            matched, first, last = self.align_parts(ids, i, begin)
            if matched >= self.least * size and self.named(i, spelled[first : last + 1]):
                seen[i] = begin
                found.append((matched, matched / size, -first, last, i))
        best: list[tuple] = []
        for match in sorted(found, reverse=True):
            if all(match[3] < -other[2] or -match[2] > other[3] for other in best):
                best.append(match)
        spans = [m.span() for m in WORD.finditer(lowered)] if best else []
        return sorted(
            ((self.names[i], spans[-first][0], spans[last][1], matched, share) for matched, share, first, last, i in best),
            key=lambda match: match[1:3],
        )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    least_coverage: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per notice found in the whole texts: ``doc_id``, ``template``, ``start``, ``end``,
    ``matched_words`` and ``coverage``.

    Offsets are characters of the text. Null, empty and notice-free texts have
    no row. Of templates that fit one place, the one with most matched words is
    reported, and of equals the one with the higher coverage.
    """

    def make() -> Callable[[list[str]], tuple]:
        scan = LicenseScanner(templates, least_coverage).scan
        return lambda texts: ([scan(text) for text in texts],)

    found = map_texts(docs, make, [StructField("found", ArrayType(MATCH))], id_column, text_column)
    return found.select("doc_id", F.explode("found").alias("match")).select("doc_id", "match.*")
