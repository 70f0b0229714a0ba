"""SentencePiece encoding and decoding with a merge-type (BPE) model.

A merge encoding is unique, and a sequence of pieces is that encoding exactly
when each two neighbours come out again as those two pieces if their joined
text is merged alone. So the encoder walks a text from left to right, takes the
longest piece that an Aho-Corasick scan found there, checks it against its left
neighbour by re-merging the pair, and falls back to shorter pieces. A position
from which nothing led on is marked and never tried again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ambulo.llm.rows import TEXTS_AT_ONCE, map_texts

SPACE = "▁"
#: Encoded chunks that a worker remembers.
REMEMBERED = 400_000
#: A worker's table of checked pairs has two to this power entries of 8 bytes.
TABLE_BITS = 22
#: Pieces and characters without a piece are numbered below two to this power.
CODE_BITS = 21

LETTERS = "A-Za-zÀ-ÖØ-öø-ʯḀ-ỿ"
LETTER_END = re.compile(rf"[{LETTERS}][^{LETTERS}]").search


class PieceEncoder:
    """Encodes texts with the vocabulary and scores of a merge-type model."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(library.vocab_size())
        if any(library.is_unused(i) for i in numbers):
            raise ValueError("models with unused pieces are not supported")
        self.normalize = library.normalize
        self.texts = [library.id_to_piece(i) for i in numbers]
        special = {i for i in numbers if library.is_byte(i) or library.is_control(i) or library.is_unknown(i)}
        self.ids = {text: i for i, text in enumerate(self.texts) if i not in special}
        self.rank = {text: -library.get_score(i) for text, i in self.ids.items()}
        self.byte_ids = {int(self.texts[i][3:5], 16): i for i in numbers if library.is_byte(i)}
        self.unknown = library.unk_id()
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            if len(text) > 1 and self.merged(text) == [text]:  # others never come out of merging
                self.automaton.add_word(text, (len(text) << CODE_BITS) | i)
        self.automaton.make_automaton()
        self.checked = np.zeros(1 << TABLE_BITS, np.uint64)
        self.known: dict[str, bytes] = {"\n": self.fallback("\n")}
        # Texts are cut where no piece reaches across: around line ends, before space marks, after a run of letters.
        if any(SPACE in text.lstrip(SPACE) or "\n" in text or LETTER_END(text) for text in self.ids):
            raise ValueError("models with pieces across words or lines are not supported")
        self.chunks = re.compile(rf"\n|{SPACE}*[^{SPACE}\n{LETTERS}]*[{LETTERS}]+|{SPACE}*[^{SPACE}\n{LETTERS}]+|{SPACE}+").findall

    def merged(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until none can be joined."""
        parts, rank = list(text), self.rank
        scores = [rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
        while scores and (best := min(scores)) < np.inf:
            at = scores.index(best)
            parts[at : at + 2] = [joined := parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = rank.get(parts[at - 1] + joined, np.inf)
            if at < len(scores):
                scores[at] = rank.get(joined + parts[at + 1], np.inf)
        return parts

    def text_of(self, code: int) -> str:
        return self.texts[code] if code < len(self.texts) else chr(code - len(self.texts))

    def fallback(self, character: str) -> bytes:
        """The ids of a character without a piece: its bytes', or else the unknown id."""
        ids = [self.byte_ids[b] for b in character.encode()] if self.byte_ids else [self.unknown]
        return np.array(ids, "<i4").tobytes()

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether pieces may stand side by side: merging their text alone gives them back.

        Answers stay in a table of fixed size, where a new pair may displace an older one.
        """
        pair = ((left << CODE_BITS) | right).astype(np.uint64)
        slot = (pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)
        found = self.checked[slot]
        for i in np.flatnonzero(found >> np.uint64(1) != pair).tolist():
            a, b = self.text_of(int(left[i])), self.text_of(int(right[i]))
            found[i] = self.checked[slot[i]] = (int(pair[i]) << 1) | (self.merged(a + b) == [a, b])
        return (found & np.uint64(1)).astype(bool)

    def split(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, all chunks walked side by side."""
        line = "\n".join([*chunks, ""])
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks)) + 1
        stop = np.cumsum(sizes) - 1
        start = stop + 1 - sizes
        # What may stand at each position, shortest first: the character itself, then the matches.
        single = {c: self.ids.get(c, len(self.texts) + ord(c)) for c in set(line)}
        own = np.fromiter(map(single.__getitem__, line), np.int64, len(line))
        matches = np.fromiter(chain.from_iterable(self.automaton.iter(line)), np.int64).reshape(-1, 2)
        length = np.concatenate([np.ones(len(line), np.int64), matches[:, 1] >> CODE_BITS])
        code = np.concatenate([own, matches[:, 1] & ((1 << CODE_BITS) - 1)])
        begin = np.concatenate([np.arange(len(line)), matches[:, 0] + 1 - length[len(line) :]])
        order = np.lexsort((length, begin))
        length, code = length[order], code[order]
        last = np.cumsum(np.bincount(begin, minlength=len(line))) - 1
        first = np.concatenate([[0], last[:-1] + 1])

        failed = np.zeros(len(line) + 1, bool)
        chosen = np.zeros(len(line), np.int64)  # by position: the option taken there
        before = np.full(len(line) + 1, -1)  # by position: where the piece that ends there begins
        at, end, option = start.copy(), stop, last[start]
        while len(at):
            stuck = option < first[at]
            if stuck.any():
                failed[at[stuck]] = True
                at[stuck] = before[at[stuck]]
                option[stuck] = chosen[at[stuck]] - 1
                stuck = option < first[at]
            tried = np.where(stuck, first[at], option)
            reach = at + length[tried]
            good = ~stuck & ~failed[reach]
            check = np.flatnonzero(good & (before[at] >= 0))
            good[check] = self.fits(code[chosen[before[at[check]]]], code[tried[check]])
            chosen[at[good]] = option[good]
            before[reach[good]] = at[good]
            at = np.where(good, reach, at)
            option = np.where(good, last[at], option - ~stuck)
            going = at < end
            if not going.all():
                at, end, option = at[going], end[going], option[going]

        taken = np.zeros(len(line), bool)  # positions where a piece of the result begins
        at, low = before[stop], start
        while len(at):
            taken[at] = True
            going = at > low
            at, low = before[at[going]], low[going]
        where = np.flatnonzero(taken)
        codes = code[chosen[where]]
        data = codes.astype("<i4").tobytes()
        cuts = np.searchsorted(where, [*start, len(line)]).tolist()
        found = [data[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]
        for i in np.unique(np.searchsorted(cuts, np.flatnonzero(codes >= len(self.texts)), "right") - 1).tolist():
            own_codes = codes[cuts[i] : cuts[i + 1]].tolist()
            found[i] = b"".join(
                c.to_bytes(4, "little") if c < len(self.texts) else self.fallback(self.text_of(c)) for c in own_codes
            )
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """All ids of each text, as little-endian 32-bit numbers."""
        cut = [self.chunks(self.normalize(text)) for text in texts]
        fresh = list({c for chunks in cut for c in chunks}.difference(self.known))
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known = {"\n": self.known["\n"]}
            fresh = list({c for chunks in cut for c in chunks}.difference(self.known))
        self.known.update(zip(fresh, self.split(fresh)))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in cut]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per model and worker process."""
    return PieceEncoder(model)


@lru_cache(maxsize=2)
def library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """One library decoder per model and worker process."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode_pieces(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: the ids of each whole text, without begin or end ids.

    ``model`` is the content of a merge-type model file. Null and empty texts
    have no ids; repeated rows are encoded each; an empty table gives none.
    """

    def make() -> Callable[[list[str]], tuple]:
        encode = encoder(model).encode

        def work(texts: list[str]) -> tuple:
            found = encode(texts)
            ends = np.cumsum([0, *(len(f) // 4 for f in found)])
            flat = np.frombuffer(b"".join(found), "<i4")
            return (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32())),)

        return work

    return map_texts(docs, make, [StructField("ids", ArrayType(IntegerType()))], id_column, text_column)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to the rows of :func:`encode_pieces`; null ids give an empty text."""
    rows = encoded.select("doc_id", "ids")
    schema = StructType([*rows.schema, StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, arrow = library(model).decode, to_arrow_schema(schema)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [decode(ids.values.tolist()) if ids.is_valid and len(ids) else "" for ids in part.column(1)]
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)
