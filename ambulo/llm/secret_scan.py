"""Scan for credentials, also behind nested encodings.

A text is searched as it stands. Then URL escapes, Unicode escapes, base64 runs
and compressed data in it are unwrapped, each result is searched and unwrapped
in turn, until nothing new appears. All findings are spans of the original
text; what is found behind base64 has the span of the encoded part.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from ambulo.llm.rows import map_texts

#: Kinds in the order in which equal starts are listed: pattern, the group that is measured, its least length.
KINDS = {
    "assign": (
        re.compile(
            r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.I
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
ORDER = {kind: i for i, kind in enumerate(KINDS)}
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
#: A run goes on over line ends, but not into a word that begins a line of prose.
BASE64 = re.compile(
    r"[A-Za-z0-9+/_-]{16,}+"
    r"(?:[ \t]*\r?\n[ \t]*(?![A-Za-z]?[a-z]*+(?:[.,;:!?]|[ \t]+\S))[A-Za-z0-9+/_-]++)*={0,2}"
)
URL_SAFE = str.maketrans("-_", "+/", " \t\r\n=")
#: Characters beside which an encoded part of a run may begin or end.
SEPARATORS = frozenset("+/_- \t\r\n")
#: Bytes of the shortest secret; shorter stretches of text are not searched.
SHORTEST = 12
UTF8 = re.compile(
    rb"(?:[\t\n\r\x20-\x7e]++|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3})++"
)
#: Latin letters and signs as UTF-16, of which all secrets and their encodings consist, in both byte orders.
UTF16 = (re.compile(rb"(?:[\t\n\r\x20-\x7e]\0){12,}+"), re.compile(rb"(?:\0[\t\n\r\x20-\x7e]){12,}+"))
COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
#: A compressed block is unpacked up to so many bytes; what lies beyond is searched as a further block.
UNPACKED_AT_ONCE = 1 << 20
#: What may go on in the next block, read from a block's end backwards: the last word, the encoded lines
#: before it, and the word before those, which may name a password.
OPEN = re.compile(
    rb"\S*+(?:[ \t\r\0]*+\n[ \t\r\0]*+[A-Za-z0-9+/_=%\\\0-]++)*+[\s\0\"':=]*+\S*+"
)
SPAN = StructType(
    [
        StructField("kind", StringType()),
        StructField("start", IntegerType()),
        StructField("end", IntegerType()),
        StructField("plain", BooleanType()),
    ]
)


def matches(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the patterns find in a text as it stands."""
    return [
        (kind, *match.span())
        for kind, (pattern, group, least) in KINDS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]


def unescape(match: re.Match) -> str:
    code = match[0]
    return unquote_to_bytes(code).decode("utf-8", "replace") if code[0] == "%" else chr(int(code[2:], 16))


def unescaped(text: str) -> tuple[str, array, array] | None:
    """The text without its URL and Unicode escapes, and where each character begins and ends in it."""
    parts: list[str] = []
    starts, ends = array("i"), array("i")
    at = 0
    for match in ESCAPES.finditer(text):
        new = unescape(match)
        parts += text[at : match.start()], new
        starts.extend(range(at, match.start()))
        ends.extend(range(at + 1, match.start() + 1))
        size = match.end() - match.start()
        starts.extend(match.start() + i * size // len(new) for i in range(len(new)))
        ends.extend(match.start() - (-(i + 1) * size // len(new)) for i in range(len(new)))
        at = match.end()
    if not parts:
        return None
    starts.extend(range(at, len(text)))
    ends.extend(range(at + 1, len(text) + 1))
    return "".join([*parts, text[at:]]), starts, ends


def unpacked(data: memoryview) -> Iterator[bytes]:
    """What compressed data holds, in blocks that cut no secret or encoded run; nothing if it is not compressed."""
    engine, held = zlib.decompressobj(47), []
    try:
        while data and not engine.eof:
            block = engine.decompress(data, UNPACKED_AT_ONCE)
            data = engine.unconsumed_tail
            cut = len(block) - OPEN.match(block[::-1]).end() if data else 0
            if cut:
                yield b"".join([*held, block[:cut]])
                held = []
            held.append(block[cut:])
        held.append(engine.flush())
    except zlib.error:
        pass
    if any(held):
        yield b"".join(held)


def texts_in(data: bytes) -> Iterator[tuple[int, int, int, str]]:
    """(begin, slack, end, text) of each readable stretch of the bytes, compressed ones unpacked.

    The encoded part begins at most ``slack`` bytes after ``begin``: the bytes
    before it may be readable by chance.
    """
    for head in COMPRESSED.finditer(data):
        for block in unpacked(memoryview(data)[head.start() :]):
            for *_, text in texts_in(block):
                yield head.start(), 0, len(data), text
    for pattern in UTF16 if b"\0" in data else ():
        for stretch in pattern.finditer(data):
            yield 0, 0, len(data), stretch[0].replace(b"\0", b"").decode()
    for stretch in UTF8.finditer(data):
        if len(stretch[0]) >= SHORTEST:
            yield stretch.start(), SHORTEST, stretch.end(), stretch[0].decode("utf-8", "replace")


def decoded(run: str) -> Iterator[tuple[int, int, int, int, str]]:
    """What a base64 run says, read in each step in which a part of it may begin: the step, then as ``texts_in``."""
    code = run.translate(URL_SAFE)
    if code.isalpha() and (code.islower() or code.istitle()):
        return  # a word
    wrapped = "\n" in run
    for step in range(4):
        if step and not wrapped and not any(c in SEPARATORS for c in run[step - 1 :: 4]):
            continue
        part = code[step : len(code) - ((len(code) - step) % 4 == 1)]
        for found in texts_in(base64.b64decode(part + "=" * (-len(part) % 4))):
            yield step, *found


def inner_texts(text: str) -> Iterator[str]:
    """The text without its escapes, and what its base64 runs say."""
    if ESCAPES.search(text):
        yield ESCAPES.sub(unescape, text)
    for run in BASE64.finditer(text):
        for *_, new in decoded(run[0]):
            yield new


def kinds_within(text: str) -> set[str]:
    """Kinds of the secrets in a text and all that is encoded in it."""
    kinds: set[str] = set()
    seen, work = set(), [iter([text])]
    while work and len(kinds) < len(KINDS):
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        digest = hashlib.sha256(layer.encode("utf-8", "surrogatepass")).digest()
        if digest not in seen:
            seen.add(digest)
            kinds.update(kind for kind, _, _ in matches(layer))
            work.append(inner_texts(layer))
    return kinds


def secrets_behind(run: str) -> set[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that a base64 run encodes, with the part of the run that holds them."""
    found = set()
    for step, begin, slack, end, text in decoded(run):
        if not (kinds := kinds_within(text)):
            continue
        at = [i for i, c in enumerate(run) if c not in " \t\r\n="]
        opens = lambda k: k == 0 or run[at[k] - 1] in SEPARATORS
        closes = lambda k: k == len(at) or run[at[k - 1] + 1] in SEPARATORS
        low = step - (-begin * 4 // 3)
        low += (step - low) % 4
        first = next((k for k in range(low, min(len(at), low + slack * 4 // 3 + 1), 4) if opens(k)), None)
        high = min(len(at), step + (4 * end + 3) // 3)
        last = next((k for k in range(high, max(0, high - SHORTEST * 4 // 3), -1) if closes(k)), len(at))
        if slack:  # what is left out must not touch a secret
            low = 0 if first is None else (first - step) * 3 // 4 - begin
            kept = text.encode()[low : (last - step) * 3 // 4 - begin].decode("utf-8", "replace")
            if [kept[a:b] for _, a, b in matches(kept)] != [text[a:b] for _, a, b in matches(text)] or kinds_within(kept) != kinds:
                first, last = None, len(at)
        if first is None:
            first = next((k for k in range(step, len(at), 4) if opens(k)), 0)
        stop = len(run) if last == len(at) else at[last - 1] + 1
        found.update((kind, at[first], stop) for kind in kinds)
    return found


def find_secrets(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain) by start, then kind, then end; plain ones need no decoding."""
    plain = set(matches(text))
    spans = set(plain)
    behind: dict[str, set[tuple[str, int, int]]] = {}
    layer, starts, ends = text, range(len(text)), range(1, len(text) + 1)
    while True:
        for run in BASE64.finditer(layer):
            if run[0] not in behind:
                behind[run[0]] = secrets_behind(run[0])
            at = run.start()
            spans.update((kind, starts[at + a], ends[at + b - 1]) for kind, a, b in behind[run[0]])
        if not ("%" in layer or "\\" in layer) or not (found := unescaped(layer)):
            break
        layer, begin, end = found
        starts, ends = array("i", (starts[i] for i in begin)), array("i", (ends[i - 1] for i in end))
        spans.update((kind, starts[a], ends[b - 1]) for kind, a, b in matches(layer))
    return [(*s, s in plain) for s in sorted(spans, key=lambda s: (s[1], ORDER[s[0]], s[2]))]


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``: the secrets of each whole text as (kind, start, end, plain).

    Offsets are characters, ends exclusive. Null and empty texts have an empty
    list; repeated rows are answered each.
    """

    def make() -> Callable[[list[str]], tuple]:
        return lambda texts: ([find_secrets(text) for text in texts],)

    return map_texts(docs, make, [StructField("spans", ArrayType(SPAN))], id_column, text_column)


def masked(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with each stretch of secrets replaced by the mask."""
    parts, at = [], 0
    for _, start, end, _ in find_secrets(text or ""):
        if start >= at:
            parts += text[at:start], mask
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def mask_secrets(text: Column) -> Column:
    """A text column with its secrets masked; null stays null."""

    @F.pandas_udf(StringType())
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked)

    return mask(text)
