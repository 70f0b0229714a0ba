"""Main text of web pages made up for these tests."""

import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from ambulo.llm import page_text
from ambulo.llm.html_lines import PageLines


def extracted(spark, pages):
    """Texts by page id; a further column has the name of a result."""
    rows = [(i, url, html, -1) for i, (url, html) in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int").repartition(3)
    found = page_text.extract_text(frame).orderBy("page_id").collect()
    assert [row.page_id for row in found] == list(range(len(pages)))
    assert all(row.n_chars == len(row.text) for row in found)
    return [row.text for row in found]


def test_marked_up_pages(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="ad">Buy this</div><div id="cookie-notice">We use cookies</div>
    <article class="post"><header><h1>Title &amp;\n more</h1></header><p><b>First &eacute; line<br>goes
    on<p>Second <i>li</i>ne&am<aside>Related</aside><form>Mail <input name=x> <button>Go</button></form>
    <p>Third</p><footer>Posted</footer></article>
    <section id="comments"><article class="comment"><p>Nice!</p></article></section><footer>&copy; Site</footer>"""
    assert extracted(spark, [("http://a.example/x", page)]) == ["Title & more\nFirst é line goes on\nSecond line&am\nThird"]


def test_unmarked_lines_shared_with_the_nearest_page_go(spark):
    page = lambda *lines: "<body>" + "".join(f"<div>{line}</div>" for line in ("Home", "News", *lines, "All rights reserved"))
    pages = [
        ("http://a.example/news/1", page("One storm came", "Seen by many", "Read it again")),
        ("http://a.example/news/2", page("Two teams won", "In the rain")),
        ("http://A.example/news/2?ref=x", page("Two teams won", "In the rain")),  # a copy, which tells nothing
        ("http://b.example/news/1", page("One storm came", "Seen by many")),  # alone on its host
    ]
    assert extracted(spark, pages) == [
        "One storm came\nSeen by many\nRead it again",
        "Two teams won\nIn the rain",
        "Two teams won\nIn the rain",
        "Home\nNews\nOne storm came\nSeen by many\nAll rights reserved",
    ]


def test_articles_may_share_text_but_not_their_links(spark):
    page = lambda text: f"<article><p>{text}</p><p>The same quotation in both</p><p><a href=x>Read more</a></p></article>"
    pages = [("http://a.example/1", page("one thing")), ("http://a.example/2", page("another thing"))]
    assert extracted(spark, pages) == ["one thing\nThe same quotation in both", "another thing\nThe same quotation in both"]


def test_odd_pages(spark):
    whole = "<article>" + "".join(f"<p>line {i}</p>" for i in range(30_000)) + "</article>"
    pages = [
        (None, None), ("", ""), ("no address", "plain text"), ("http://a.example", "<p>  </p>"), (None, "<p>x<script>y"),
        ("http://a.example/long", whole), ("http://a.example/long", whole), ("http://a.example/cut", "<div class=ad>x<article>kept <b>te"),
        ("http://a.example/open", "<nav>menu<main><p>text</p></main>"),
    ]
    lines = "\n".join(f"line {i}" for i in range(30_000))
    assert extracted(spark, pages) == ["", "", "plain text", "", "x", lines, lines, "kept te", "text"]
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_text.extract_text(none).count() == 0


def test_hot_hosts_are_compared_in_many_groups(spark):
    pages = spark.range(1000).select(
        F.col("id").alias("page_id"),
        F.concat(F.lit("http://a.example/p/"), "id").alias("url"),
        F.concat(F.lit("<div>Menu</div><div>text "), "id", F.lit("</div><div>words "), F.col("id") * 7, F.lit("</div>")).alias("html"),
    )
    found = page_text.extract_text(pages)
    assert found.where(F.col("text") != F.concat(F.lit("text "), "page_id", F.lit("\nwords "), F.col("page_id") * 7)).count() == 0
    assert found.count() == 1000


@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_alignment_is_longest(letters):
    rng = random.Random(4)
    for _ in range(200):
        a, b = ("".join(rng.choice(letters) for _ in range(rng.randint(0, 24))) for _ in range(2))

        @lru_cache(None)
        def length(i, j):
            if i == len(a) or j == len(b):
                return 0
            return 1 + length(i + 1, j + 1) if a[i] == b[j] else max(length(i + 1, j), length(i, j + 1))

        places = page_text.shared_places(a, b)
        assert len(places) == length(0, 0) and places == sorted(set(places))
        rest = iter(b)
        assert all(a[i] in rest for i in places)


def test_unclosed_elements_end_with_their_surroundings():
    lines = PageLines("<div><p>a<p>b<ul><li>c<li>d</ul>e</div><div class='menu-bar'>f<div>g</div>h</div>i").lines
    assert lines == [(x, "furniture" if x in "fgh" else "open") for x in "abcdefghi"]
