"""Allow and block pages by rules on their URLs, and by what their URLs are aliases of.

A rule names a host and the start of a path, and holds for the host's subdomains
too; the longest rule that fits a URL decides.  Sites evade such rules by serving
a page under further addresses.  So pages that redirect to each other, or declare
the same canonical address, form one group: connected components over these
links, found by Spark joins.  If a rule blocks one URL of a group, the others are
blocked too, except those that a rule of their own allows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwatch.llm.components import connected_components
from gearwatch.session import discard, materialize

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The attribute value that follows, quoted or bare.
_VALUE = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
CANONICAL_LINK = rf"""(?is)<link(?=[^>]*\srel\s*=\s*["']?canonical["'\s/>])[^>]*?\shref{_VALUE}"""
REFRESH = r"""(?is)<meta(?=[^>]*\shttp-equiv\s*=\s*["']?refresh["'\s/>])[^>]*?\scontent\s*=\s*(?:"[^">]*?url\s*=\s*'?([^"'>]+)|'[^'>]*?url\s*=\s*"?([^"'>]+))"""


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A to Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_address(url: Column) -> Column:
    """A URL as servers see it: without its fragment, and with the scheme and host in lower case."""
    start = F.regexp_extract(url, r"^([^/?#]*://[^/?#]*)", 1)
    rest = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(F.translate(start, UPPER, LOWER), F.when(rest == "", "/").otherwise(rest)))


def with_rule(urls: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``, else null.

    Of two rules of equal length the one with the longer host decides.  Each
    host is looked up once, with all domains above it, so a host with very many
    pages costs no more than one with few.
    """
    table = urls.sparkSession.createDataFrame(
        [(r.host.lower(), r.path, r.verdict) for r in rules], "domain string, rule_path string, rule_verdict string"
    )
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = urls.select("host").distinct().select("host", F.explode(above).alias("domain")).join(table, "domain")
    rule = F.concat("domain", "rule_path")
    by_host = fitting.groupBy("host").agg(
        F.sort_array(
            F.collect_list(F.struct(F.char_length(rule).alias("length"), F.char_length("domain").alias("specific"), rule.alias("rule"), "rule_path", "rule_verdict")),
            asc=False,
        ).alias("host_rules")
    )
    best = F.filter("host_rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))
    found = urls.join(by_host, "host", "left").withColumn("_best", F.get(best, F.lit(0)))
    return found.select(*urls.columns, F.col("_best.rule").alias("rule"), F.col("_best.rule_verdict").alias("rule_verdict"))


def declared_links(pages: DataFrame) -> DataFrame:
    """The addresses ``a`` and ``b`` of every page that redirects to another address or names it as canonical.

    ``pages`` has ``url`` and ``html``.  Addresses that start with ``/`` are those of the page's own host.
    """
    found = []
    for pattern, groups in ((CANONICAL_LINK, 3), (REFRESH, 2)):
        found.append(F.concat(*[F.regexp_extract("html", pattern, i) for i in range(1, groups + 1)]))
    link = F.replace(F.trim("link"), F.lit("&amp;"), F.lit("&"))
    scheme, origin = (F.regexp_extract("url", p, 1) for p in (r"^([^/?#]*:)//", r"^([^/?#]*://[^/?#]*)"))
    whole = F.when(F.startswith("link", F.lit("//")), F.concat(scheme, "link")).when(
        F.startswith("link", F.lit("/")), F.concat(origin, "link")
    ).otherwise(F.col("link"))
    links = pages.where("url is not null and html is not null").select("url", F.explode(F.array(*found)).alias("link"))
    both = links.where("link <> ''").withColumn("link", link).select(
        url_address(F.col("url")).alias("a"), url_address(whole).alias("b")
    )
    return both.where("a is not null and b is not null and a <> b").distinct()


def judge_urls(pages: DataFrame, rules: list[UrlRule], links: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages by their ``url``.

    ``links`` are further pairs of addresses ``a`` and ``b`` of one page, such as
    redirects seen by a crawler; those in ``html``, if pages have it, count
    anyway.  The verdict is that of the page's rule.  Without a rule it is
    ``block`` if a rule blocks an alias, and ``allow`` otherwise, as for a null
    URL or one without ``://``.  Repeated rows all stay.  Columns that have one
    of the added names are replaced, and ``html`` is left out.
    """
    edges = [links.select("a", "b")] if links is not None else []
    if "html" in pages.columns:
        edges.append(declared_links(pages))
    spark = pages.sparkSession
    rest = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "host", "path", "rule", "verdict")]
    rows = pages.select(F.struct(*rest).alias("row"), F.col("url"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = with_rule(rows, rules).withColumn("address", url_address(F.col("url")))

    all_edges = edges[0] if edges else spark.createDataFrame([], "a string, b string")
    for more in edges[1:]:
        all_edges = all_edges.unionByName(more)
    groups = materialize(connected_components(all_edges))
    addresses = with_rule(groups.select("node", "component", url_host(F.col("node")).alias("host"), url_path(F.col("node")).alias("path")), rules)
    tainted = addresses.where(F.col("rule_verdict") == BLOCK).select("component").distinct()
    aliases = materialize(groups.join(tainted, "component").select(F.col("node").alias("address"), F.lit(BLOCK).alias("alias_verdict")))
    discard(groups)
    return judged.join(aliases, "address", "left").select(
        "row.*", "host", "path", "rule", F.coalesce("rule_verdict", "alias_verdict", F.lit(ALLOW)).alias("verdict")
    )
