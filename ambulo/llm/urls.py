"""URL filter: block and allow rules, carried over to aliases of the judged pages.

Pages that redirect to each other or name each other as canonical are one
resource. Rules judge each address; connected components over these links carry
a decision to addresses that no rule fits. Everything runs as DataFrame
expressions, joins and grouped aggregates.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambulo.llm.components import connected_components

_TAG = r"(?is)<{tag}\b[^>]*\b{name}\s*=\s*[\"']?{value}\b[^>]*>"
CANONICAL_TAG = _TAG.format(tag="link", name="rel", value="canonical")
REFRESH_TAG = _TAG.format(tag="meta", name="http-equiv", value="refresh")
#: Names of signs in character references.
REFERENCES = {"&": "amp", '"': "quot", "'": "apos", "<": "lt", ">": "gt"}


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query or fragment, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query: the same resource whatever the scheme and fragment."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.concat(host_of(url), path_of(url), F.coalesce(query, F.lit("")))


def unescaped(value: Column) -> Column:
    """An attribute's value with its character references to ASCII signs, such as ``&amp;``, replaced by the signs."""
    for sign in [*string.punctuation.replace("&", ""), "&"]:  # the ampersand last, so that nothing is replaced twice
        named = f"|{REFERENCES[sign]}" if sign in REFERENCES else ""
        value = F.regexp_replace(value, f"(?i)&(?:#0*{ord(sign)}|#x0*{ord(sign):x}{named});", f"\\{sign}")
    return value


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``source`` and ``target`` URL for each page's canonical link and refresh redirect, if it has them."""
    url, html = F.col(url_column), F.col(html_column)
    canonical = F.regexp_extract(
        F.regexp_extract(html, CANONICAL_TAG, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1
    )
    refresh = F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    named = pages.select(url.alias("source"), F.explode(F.array(canonical, refresh)).alias("named")).where("named != ''")
    named = named.select("source", unescaped(F.col("named")).alias("named"))
    origin = F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*)", 1)
    scheme = F.regexp_extract("source", r"(?s)^(.*?:)//", 1)
    target = (
        F.when(F.col("named").contains("://"), F.col("named"))
        .when(F.col("named").startswith("//"), F.concat(scheme, "named"))
        .when(F.col("named").startswith("/"), F.concat(origin, "named"))
        .otherwise(F.concat(F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1), "named"))
    )
    return named.select("source", target.alias("target")).where("source is not null")


def fitting_rules(places: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of the longest rule that fits; places without one have no row.

    A rule is a verdict and a host with a path, such as ``("block", "net/")``.
    It fits its host and all subdomains where the path starts with its own.
    """
    listed = [(verdict, rule, *(rule.partition("/")[0], "/" + rule.partition("/")[2])) for verdict, rule in rules]
    table = places.sparkSession.createDataFrame(listed, "verdict string, rule string, rule_host string, rule_path string")
    labels = F.split("host", r"\.")
    tails = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    tried = places.select("host", "path").distinct().select("host", "path", F.explode(tails).alias("rule_host"))
    fits = tried.join(table, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    best = F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best")
    return fits.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each page.

    The longest fitting rule decides. A page that no rule fits is allowed if a
    rule allows one of its aliases, else blocked if a rule blocks one, else
    allowed. Null or malformed URLs have an empty host and path and no alias.
    Repeated rows are answered each.
    """
    url = F.col(url_column)
    judged = pages.select(
        F.col(id_column).alias("page_id"),
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        address_of(url).alias("address"),
    )
    links = page_links(pages, url_column, html_column)
    ends = links.select(F.explode(F.array("source", "target")).alias("url"))
    places = ends.select(
        address_of(F.col("url")).alias("node"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    ).where("host != ''")
    edges = links.select(address_of(F.col("source")).alias("a"), address_of(F.col("target")).alias("b"))
    groups = connected_components(edges.where("a != '' and b != ''"))
    known = places.distinct().join(fitting_rules(places, rules), ["host", "path"]).select("node", "verdict")
    decided = groups.join(known, "node").groupBy("component").agg(F.min("verdict").alias("alias_verdict"))
    aliases = groups.join(decided, "component").select(F.col("node").alias("address"), "alias_verdict")
    return (
        judged.join(fitting_rules(judged, rules), ["host", "path"], "left")
        .join(aliases, "address", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict"))
    )
