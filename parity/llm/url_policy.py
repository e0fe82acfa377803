"""URL policy: allow and block rules, carried over to aliases of the ruled addresses.

Pages name other addresses of themselves: canonical links, redirects, and the usual
variants of one address (scheme, www., tracking parameters, trailing slash). These edges
make groups of equivalent addresses. A rule that fits an address decides it; an address
without a rule follows its group, where an explicit allow outweighs any block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parity.llm.components import connected_components, own_exchange
from parity.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What lies between the first :// and the next / ? # or the end; empty without ://."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ? # or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as (size, rule, verdict), or NULL."""
    found = []
    for r in rules:
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found.append(F.when(fits, F.struct(F.lit(len(r.name)).alias("size"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def usual_form(url: Column) -> Column:
    """The one spelling that sites redirect the variants of an address to."""
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(path_of(url), r"(/index\.html?|/+)$", "")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|gclid|fbclid)(=|$)"))
    return F.concat(F.lit("https://"), host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise(""))


def _target(html: Column, tag: str, value: str, url: Column) -> Column:
    """The address that the first such tag names, resolved against the page's own; NULL if none."""
    found = F.regexp_extract(F.regexp_extract(html, tag, 0), value, 1)
    found = F.replace(found, F.lit("&amp;"), F.lit("&"))
    own = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*", 0)
    full = F.when(found.startswith("//"), F.concat(F.lit("https:"), found)).when(found.startswith("/"), F.concat(own, found)).otherwise(found)
    return F.when(full.contains("://"), full)


def page_links(pages: DataFrame) -> DataFrame:
    """(url, alias): canonical links and redirects in each page, and its url's usual form.

    A tag ends at the next angle bracket, so tags that are never closed cost no more than others.
    """
    url, html = F.col("url"), F.col("html")
    canonical = _target(html, r"(?i)<link\b[^<>]*\brel\s*=\s*[\"']?canonical\b[^<>]*>", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", url)
    refresh = _target(html, r"(?i)<meta\b[^<>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^<>]*>", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", url)
    aliases = F.filter(F.array(usual_form(url), canonical, refresh), lambda x: x.isNotNull())
    return pages.where(url.contains("://")).select("url", F.explode(aliases).alias("alias"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """``row`` (the page as it came), host, path, rule and verdict for each page (url).

    ``links`` has (url, alias) edges between equivalent addresses, in either direction.
    ``rule`` names the longest rule that fits the page's own url, and decides it. Other pages
    take the verdict of their group of equivalent addresses: allow if one of them is
    allowed by a rule, else block if one is blocked, else ``default``. A NULL url, or one
    without ://, has an empty host and path, fits no rule and has no aliases. Addresses are
    grouped by 64-bit hashes; repeated rows are judged alike.
    """
    node = F.xxhash64("url")
    edges = links.select(F.col("url"), F.col("alias")).where("url IS NOT NULL AND alias IS NOT NULL").distinct()
    edges = stored(edges, "url-aliases")
    groups = connected_components(edges.select(F.xxhash64("url").alias("a"), F.xxhash64("alias").alias("b")))
    groups = stored(groups, "url-groups")
    urls = edges.select("url").union(edges.select("alias")).distinct()
    ruled = urls.select(node.alias("of"), _fitting_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("verdict")).where("verdict IS NOT NULL")
    # 'allow' sorts before 'block', so the least verdict of a group is the one that counts
    decided = ruled.join(groups, F.col("of") == F.col("node")).groupBy("component").agg(F.min("verdict").alias("shared"))
    decided = decided.select(own_exchange("component").alias("key"), "shared")
    inherited = stored(groups.join(decided, F.col("component") == F.col("key")).select("node", "shared"), "url-verdicts")

    url = F.col("url")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), node.alias("of"), host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("fit", _fitting_rule(F.col("host"), F.col("path"), rules))
    out = rows.join(inherited, F.col("of") == F.col("node"), "left")
    return out.select("row", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "shared", F.lit(default)).alias("verdict"))


def remove_blocked(pages: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` without those whose address is blocked."""
    return judge_urls(pages, links, rules).where("verdict = 'allow'").select("row.*")
