"""Text lines of a web page, each with the part of the page that it stands in."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements that hold no text for readers.
SILENT = frozenset("head script style noscript template svg math iframe object canvas audio video map".split())
#: Elements that hold page furniture.
FURNITURE = frozenset("nav aside footer form button select textarea dialog menu".split())
#: Words in class names, ids and roles that mark page furniture.
MARKS = frozenset(
    """ad ads adsense advert adverts advertisement advertisements advertorial banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies consent dialog discussion disqus footer gdpr login menu menubar modal nav navbar
    navigation newsletter notice notices outbrain pager pagination paywall popup promo promoted promotion related respond
    search share sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola toolbar widget""".split()
)
#: Marks that an article element may carry itself: readers' comments are often articles of their own.
REPLIES = frozenset("comment comments discussion reply replies respond disqus".split())
#: First words of class names that tell what a page has, not what an element is.
ABOUT = frozenset("has no with without is".split())
#: Elements within a line of text; all others begin a new line.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall


def is_marked(names: str, marks: frozenset[str]) -> bool:
    """Whether a class name, id or role begins or ends with one of the words."""
    for name in names.split():
        words = [word.lower() for word in WORDS(name)]
        if words and words[0] not in ABOUT and (words[0] in marks or words[-1] in marks):
            return True
    return False


class PageLines(HTMLParser):
    """Collects a page's lines: character references decoded, white space turned into single spaces.

    Each line is ``(text, part)``; the part is "article" inside an article
    element, "furniture" inside menus, footers, adverts, forms, comments and the
    like, and "open" anywhere else, also for lines of an article that are links
    as a whole ("Read more"). Unclosed elements end with the element
    around them; an article or main element always ends open furniture, as none
    stands in a menu or an advert.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str]] = []
        self.text: list[str] = []
        self.linked = True  # whether all text of the line so far belongs to links
        self.links = 0
        self.open: list[tuple[str, str]] = []  # elements that are not inline, with the part they begin
        self.feed(html)
        self.close()
        self.end_line()

    @property
    def part(self) -> str:
        return self.open[-1][1] if self.open else "open"

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, "open" if self.linked and self.part == "article" else self.part))
        self.text, self.linked = [], True

    def begins(self, tag: str, attributes: list[tuple[str, str | None]]) -> str:
        """The part that an element begins, given the part around it."""
        given = {name: value or "" for name, value in attributes}
        names = " ".join(given.get(name, "") for name in ("class", "id", "role"))
        if tag in SILENT or "hidden" in given:
            return "silent"
        if tag in ("article", "main"):
            if names and is_marked(names, REPLIES):
                return "furniture"
            return "article" if tag == "article" else "open"
        if self.part in ("silent", "furniture"):
            return self.part
        if tag in FURNITURE or (tag == "header" and self.part != "article"):
            return "furniture"
        if names and tag not in ("html", "body") and is_marked(names, MARKS):
            return "furniture"
        return self.part

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        self.links += tag == "a"
        if tag in VOID:
            if tag not in INLINE:
                self.end_line()
            return
        part = self.begins(tag, attributes)
        if tag in INLINE and part == self.part:
            return
        self.end_line()
        if tag in ("article", "main") and part != "furniture":
            while self.part in ("silent", "furniture"):
                self.open.pop()
        elif tag == "p":
            self.leave("p", "article main section div td li blockquote aside nav header footer form".split())
        self.open.append((tag, part))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self.links -= tag == "a" and self.links > 0
        if tag not in INLINE or any(tag == name for name, _ in self.open):
            self.end_line()
            self.leave(tag)

    def leave(self, tag: str, borders: list[str] | tuple = ()) -> None:
        """End the innermost open element of this name and all within it, unless a border stands between."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in borders:
                return

    def handle_data(self, data: str) -> None:
        if self.part != "silent":
            self.text.append(data)
            self.linked &= self.links > 0 or data.isspace()
