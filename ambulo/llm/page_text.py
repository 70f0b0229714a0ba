"""Main text of web pages, found by comparing each page with its nearest neighbour on the same host.

Pages of a site repeat its menus, notices and footers, and differ in their
articles. So pages are sorted by host and URL path, each is aligned line by line
with the nearest other page by their longest common subsequence, and shared
lines go. The page's markup then corrects what a single comparison cannot know:
furniture that is unlike on every page (adverts, readers' comments) goes too,
and lines within the article element stay, as articles may quote one another.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from ambulo.llm.html_lines import PageLines
from ambulo.llm.rows import map_texts, stored
from ambulo.operators.sequences import number_rows

#: Pages compared in one group, by their place in the order of URLs.
GROUP = 64
#: Neighbours on each side among which a page finds the one to compare with.
NEIGHBOURS = 4
#: Pages that share a larger part of their words are copies of one article, which tell nothing of the site's furniture.
COPY = 0.8

LINES = ArrayType(
    StructType(
        [
            StructField("text", StringType()),  # null in page furniture
            StructField("open", BooleanType()),  # neither in page furniture nor in an article element
            StructField("key", LongType()),
            StructField("words", IntegerType()),  # 0 in page furniture
        ]
    )
)


def _lengths(a: Sequence, b: Sequence) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each beginning of ``b``, by bit-parallel rows."""
    places: dict[object, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    every = (1 << len(b)) - 1
    row = every
    for x in a:
        found = row & places.get(x, 0)
        row = ((row + found) | (row - found)) & every
    bits = np.unpackbits(np.frombuffer(row.to_bytes(-(-len(b) // 8), "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(bits[: len(b)] == 0)])


def _align(a: Sequence, b: Sequence, start: int, found: list[int]) -> None:
    """Add ``start`` plus each place of ``a`` in the alignment; memory grows with the lines, not with their square."""
    if not a or not b:
        return
    if len(a) == 1:
        if a[0] in b:
            found.append(start)
        return
    middle = len(a) // 2
    cut = int((_lengths(a[:middle], b) + _lengths(a[middle:][::-1], b[::-1])[::-1]).argmax())
    _align(a[:middle], b[:cut], start, found)
    _align(a[middle:], b[cut:], start + middle, found)


def shared_places(a: Sequence, b: Sequence) -> list[int]:
    """The places in ``a`` of a longest common subsequence of ``a`` and ``b``, ascending."""
    same = set(a) & set(b)
    places = [i for i, x in enumerate(a) if x in same]
    a, b = [a[i] for i in places], [x for x in b if x in same]
    first = 0
    while first < min(len(a), len(b)) and a[first] == b[first]:
        first += 1
    last = 0
    while last < min(len(a), len(b)) - first and a[-1 - last] == b[-1 - last]:
        last += 1
    found = list(range(first))
    _align(a[first : len(a) - last], b[first : len(b) - last], first, found)
    return [places[i] for i in [*found, *range(len(a) - last, len(a))]]


def page_lines(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the ``lines`` of each page, in order."""

    def make():
        def line(text: str, part: str) -> dict:
            key, kept = xxhash.xxh64_intdigest(text) - (1 << 63), part != "furniture"
            return {"text": text if kept else None, "open": part == "open", "key": key, "words": kept * (text.count(" ") + 1)}

        return lambda texts: ([[line(*x) for x in PageLines(html).lines] for html in texts],)

    rows = pages.select(F.struct(F.col(id_column).alias("page_id"), F.col(url_column).alias("url")).alias("page"), html_column)
    found = map_texts(rows, make, [StructField("lines", LINES)], "page", html_column)
    return found.select("doc_id.page_id", "doc_id.url", "lines")


def _template_lines(group: pa.Table) -> pa.Table:
    """The places of open lines that each page of a group shares with its nearest neighbour."""
    rows = sorted(group.to_pylist(), key=lambda row: row["number"])
    found = []
    for at, page in enumerate(rows):
        if page["number"] // GROUP != page["group"]:
            continue
        around = range(max(0, at - NEIGHBOURS), min(len(rows), at + NEIGHBOURS + 1))
        near = [i for i in around if i != at and rows[i]["host"] == page["host"]]
        near.sort(key=lambda i: (-len(commonprefix([rows[i]["path"], page["path"]])), abs(i - at), i))
        total, best, places = sum(page["words"]), None, []
        for i in near:
            shared = shared_places(page["keys"], rows[i]["keys"])
            words = sum(page["words"][place] for place in shared)
            if words < total and (best is None or words < best):
                best, places = words, shared
            if words <= COPY * total:
                break
        places = [place for place in places if page["open"][place]]
        if places:
            found.append((page["row"], places))
    rows, places = zip(*found) if found else ((), ())
    return pa.table({"row": pa.array(rows, pa.int64()), "places": pa.array(places, pa.list_(pa.int32()))})


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text is the page's lines without page furniture, joined by line feeds:
    character references are decoded and white space within a line is one
    space. A page is compared with the nearest by URL path among its neighbours
    on the host; one that shares over four fifths of its words is a copy, and
    the next nearest is taken, if any differs more. A page without neighbours,
    or with exact copies alone, keeps all lines that its markup does not rule out.

    Null and empty html gives an empty text; null URLs, and those without a
    host, count as one site; repeated rows each have a row. Very long pages are
    aligned whole, in memory that grows with their lines.
    """
    lines = page_lines(pages, id_column, url_column, html_column)
    lines = stored(lines.withColumn("row", F.monotonically_increasing_id()), "page-lines", "zstd")
    of = lambda name: F.transform("lines", lambda line: line[name])
    address = F.coalesce("url", F.lit(""))
    keys = lines.where(F.size("lines") > 0).select(
        F.lower(F.regexp_extract(address, r"^[^/?#]*://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^[^/?#]*://[^/?#]*([^?#]*)", 1).alias("path"),
        "url",
        "row",
        of("key").alias("keys"),
        of("open").alias("open"),
        of("words").alias("words"),
    )
    numbered = number_rows(keys, ["host", "path", "url", "row"], "number")
    place, own = F.pmod("number", F.lit(GROUP)), F.floor(F.col("number") / GROUP)
    groups = F.array(own, F.when(place < NEIGHBOURS, own - 1), F.when(place >= GROUP - NEIGHBOURS, own + 1))
    dealt = numbered.withColumn("group", F.explode(F.array_compact(groups))).drop("url")
    template = stored(dealt.groupBy("group").applyInArrow(_template_lines, "row long, places array<int>"), "template-lines")
    dropped = F.coalesce("places", F.array().cast("array<int>"))
    kept = F.filter("lines", lambda line, i: line["text"].isNotNull() & ~F.array_contains(dropped, i))
    text = F.array_join(F.transform(kept, lambda line: line["text"]), "\n")
    found = lines.join(template, "row", "left").select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
