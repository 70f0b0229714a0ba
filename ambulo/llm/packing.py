"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Only the number of pieces of each length matters for a plan, and there are at
most as many lengths as a sequence has tokens. So the plan is made from these
counts, whatever the number of documents: large lengths are rounded up within
groups of about equal size, the best mixtures of the few rounded sizes are
found by linear programming, actual lengths take the rounded ones' places, and
small lengths fill the gaps best-fit. The pieces are then numbered by length
on the cluster, and each finds its place in the plan by its number.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from ambulo.llm.rows import map_texts, stored
from ambulo.operators.sequences import number_rows

#: Lengths above this part of the capacity count as large.
LARGE_PART = 8
#: Groups into which large lengths are rounded.
SIZE_GROUPS = 32
#: Bytes of text encoded at once: each distinct word in them is encoded once.
BYTES_AT_ONCE = 4 << 20


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and letter case.

    Texts are cut at white space, and each distinct word of the texts given at
    once is encoded once. Words of Latin letters, whose normal form is their
    lower case, go straight to the tokenizer's merges, many at once, with any
    marks behind them encoded apart; other words take the tokenizer's full path.
    """

    plain = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"
    separators = re.compile("[\x1c-\x1f]").search  # the cut at white space takes these away, the tokenizer keeps them

    def __init__(self, tokenizer: str):
        self.library = Tokenizer.from_str(tokenizer)
        self.merges = Tokenizer(self.library.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = [(chr(c), as_bytes(chr(c))[0][0]) for c in range(ord("ß"), 256) if chr(c).isalpha()]
        vocabulary = self.library.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(self.library.model.end_of_word_suffix)]] = True

    def full(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def stems(self, words: pa.Array) -> pa.Array:
        """The ids of lower-case words of letters; the tokens that end a word tell them apart."""
        text = " ".join(words.to_pylist())
        for letter, as_bytes in self.letters:
            text = text.replace(letter, as_bytes)
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * np.flatnonzero(self.ends[ids]) + 4
        offsets = np.concatenate([[0], ends]).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def words(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words."""
        parts = pc.extract_regex(words, self.plain)
        others = pc.filter(words, parts.is_null())
        letters = pc.utf8_lower(pc.struct_field(parts.drop_null(), "letters")).dictionary_encode()
        marks = pc.struct_field(parts.drop_null(), "marks").dictionary_encode()
        behind = pa.array(self.full(marks.dictionary.to_pylist()), pa.large_binary())
        joined = pc.binary_join_element_wise(
            self.stems(letters.dictionary).take(letters.indices), behind.take(marks.indices), pa.scalar(b"", pa.large_binary())
        )
        place = np.argsort(np.argsort(parts.is_null().to_numpy(zero_copy_only=False), kind="stable"))
        return pa.concat_arrays([joined, pa.array(self.full(others.to_pylist()), pa.large_binary())]).take(pa.array(place))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        whole = {i: ids for i, text in enumerate(texts) if self.separators(text) for ids in self.full([text])}
        cut = pc.utf8_split_whitespace(pa.array(["" if i in whole else text for i, text in enumerate(texts)], pa.large_string()))
        words = cut.flatten().dictionary_encode()
        _, offsets, buffer = self.words(words.dictionary).take(words.indices).buffers()
        at = np.frombuffer(offsets, np.int64)[cut.offsets.to_numpy()].tolist()
        return [whole.get(i) or buffer[start:end].to_pybytes() for i, (start, end) in enumerate(zip(at, at[1:]))]


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder per tokenizer and worker process."""
    return WordEncoder(tokenizer)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``capacity`` ids.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``tokens`` (little-endian unsigned 32-bit ids). Null and
    empty texts make one piece with the end id alone.
    """
    end = end_id.to_bytes(4, "little")

    def make() -> Callable[[list[str]], tuple]:
        encode = word_encoder(tokenizer).encode

        def work(texts: list[str]) -> tuple:
            rows: list[tuple] = []
            for i, ids in enumerate(encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    tokens = ids[at : at + 4 * capacity]
                    rows.append((i, piece, at // 4, len(tokens) // 4, tokens))
            return tuple(map(list, zip(*rows)))

        return work

    fields = [
        StructField("piece", IntegerType()),
        StructField("start", LongType()),
        StructField("length", LongType()),
        StructField("tokens", BinaryType()),
    ]
    return map_texts(docs, make, fields, id_column, text_column, BYTES_AT_ONCE)


class Run:
    """``count`` sequences filled alike; parts are (length, pieces in each sequence, rank of the first piece)."""

    def __init__(self, count: int, gap: int, parts: list[tuple[int, int, int]]):
        self.count, self.gap, self.parts = count, gap, parts

    def split(self, count: int) -> Run:
        """Leave ``count`` sequences here and return the others."""
        rest = Run(self.count - count, self.gap, [(size, each, first + count * each) for size, each, first in self.parts])
        self.count = count
        return rest


class Plan:
    """Sequences by their free space, and the pieces of each length placed so far."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_gap: dict[int, list[Run]] = {}
        self.gaps: list[int] = []
        self.placed: dict[int, int] = {}

    def put(self, run: Run) -> None:
        if run.count:
            if not self.by_gap.setdefault(run.gap, []):
                insort(self.gaps, run.gap)
            self.by_gap[run.gap].append(run)

    def take(self, length: int, needed: int) -> Run:
        """Sequences with the smallest gap that holds the length, or new ones."""
        at = bisect_left(self.gaps, length)
        if at == len(self.gaps):
            return Run(-(-needed // (self.capacity // length)), self.capacity, [])
        runs = self.by_gap[self.gaps[at]]
        run = runs.pop()
        if not runs:
            del self.gaps[at]
        return run

    def add(self, run: Run, length: int, each: int) -> None:
        first = self.placed.get(length, 0)
        run.parts.append((length, each, first))
        run.gap -= each * length
        self.placed[length] = first + each * run.count

    def best_fit(self, length: int, count: int) -> None:
        """Place pieces of one length; each goes where it leaves the least space."""
        while count:
            run = self.take(length, count)
            each = run.gap // length
            if count < each:
                each = count
            self.put(run.split(min(run.count, count // each)))
            self.add(run, length, each)
            count -= each * run.count
            self.put(run)

    def fill(self, sizes: list[list[int]], count: int) -> None:
        """New sequences that take a piece from each pool [[length, left], ...] in ``sizes``."""
        while count:
            heads = [pool[-1] for pool in sizes]
            each = {id(head): sum(head is other for other in heads) for head in heads}
            alike = min(count, *(head[1] // each[id(head)] for head in heads))
            if alike:
                run = Run(alike, self.capacity, [])
                for head in heads:
                    self.add(run, head[0], 1)
                    head[1] -= alike
            else:  # a length runs out within one sequence
                run, alike = Run(1, self.capacity, []), 1
                for pool in sizes:
                    while not pool[-1][1]:
                        pool.pop()
                    self.add(run, pool[-1][0], 1)
                    pool[-1][1] -= 1
            self.put(run)
            count -= alike
            for pool in sizes:
                while len(pool) > 1 and not pool[-1][1]:
                    pool.pop()


def best_mixture(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size make the most valuable sequence."""
    worth, steps = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        more, chosen = worth.copy(), np.full(capacity + 1, -1)
        for i, size in enumerate(sizes):
            with_it = worth[: capacity + 1 - size] + values[i]
            better = with_it > more[size:] + 1e-12
            more[size:][better] = with_it[better]
            chosen[size:][better] = i
        steps.append(chosen)
        worth = more
    mixture, space = np.zeros(len(sizes)), capacity
    for chosen in reversed(steps):
        if chosen[space] >= 0:
            mixture[chosen[space]] += 1
            space -= sizes[chosen[space]]
    return mixture


def optimal_mixtures(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Mixtures of sizes and how often to use each, for the fewest sequences (fractions allowed).

    Mixtures enter a simplex basis as long as one is worth more than a sequence.
    """
    basis = np.diag(capacity // sizes).astype(float)
    used = counts / np.diag(basis)
    for _ in range(50 * len(sizes)):
        values = np.linalg.solve(basis.T, np.ones(len(sizes)))
        mixture = best_mixture(sizes, values, capacity)
        if mixture @ values <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, mixture)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        used = used - ratio[out] * change
        used[out] = ratio[out]
        basis[:, out] = mixture
    return [(basis[:, i], used[i]) for i in range(len(sizes))]


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces, from the number of pieces of each length.

    Rows: number of the first piece (pieces are numbered from 0 by length),
    pieces in each sequence, length, first sequence, offset there. Sorted.
    """
    plan = Plan(capacity)
    plan.put(Run(counts.get(capacity, 0), capacity, []).split(0))
    for run in plan.by_gap.pop(capacity, []):
        plan.gaps.remove(capacity)
        plan.add(run, capacity, 1)
        plan.put(run)
    large = [[length, counts[length]] for length in sorted(counts) if capacity // LARGE_PART < length < capacity]
    if large:
        goal, groups = -(-sum(n for _, n in large) // SIZE_GROUPS), [[]]
        for entry in large:
            if sum(n for _, n in groups[-1]) >= goal:
                groups.append([])
            groups[-1].append(entry)
        sizes = np.array([group[-1][0] for group in groups])
        left = np.array([sum(n for _, n in group) for group in groups])
        for mixture, times in optimal_mixtures(sizes, left.astype(float), capacity):
            whole = min([int(times + 1e-6), *(int(n // m) for n, m in zip(left, mixture) if m)])
            left = left - (whole * mixture).astype(int)
            plan.fill([groups[i] for i, m in enumerate(mixture) for _ in range(int(m))], whole)
    rest = {length: n for length, n in large if n} | {k: n for k, n in counts.items() if k <= capacity // LARGE_PART}
    for length in sorted(rest, reverse=True):
        plan.best_fit(length, rest[length])

    base = dict(zip(sorted(counts), np.cumsum([0, *(counts[k] for k in sorted(counts))]).tolist()))
    places, sequence = [], 0
    for run in (run for gap in sorted(plan.by_gap) for run in plan.by_gap[gap]):
        offset = 0
        for length, each, first in run.parts:
            places.append((base[length] + first, each, length, sequence, offset))
            offset += each * length
        sequence += run.count
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps.
    Repeated rows are packed each; an empty table gives none. The driver sees
    one count per length and the plan made from them, never the pieces.
    """
    pieces = stored(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    order = ["length", *(c for c in pieces.columns if c != "length")]
    numbered = number_rows(pieces, order, "__number")
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            number = batch.column("__number").to_numpy(zero_copy_only=False) - 1
            first, each, length, sequence, offset = plan[np.searchsorted(plan[:, 0], number, "right") - 1].T
            behind, inside = np.divmod(number - first, each)
            added = [pa.array(sequence + behind), pa.array(offset + inside * length)]
            kept = [batch.column(name).cast(arrow.field(name).type) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, *added], schema=arrow)

    return numbered.select(*names, "__number").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise whole texts and pack them: one row per piece, with a checksum of its ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer, capacity, end_id)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), capacity)
