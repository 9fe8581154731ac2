"""Allow or block URLs by rules, and carry decisions over redirects and canonical links.

A rule names a host, with all its subdomains, and the start of a path; the longest
rule that fits a URL decides it. A URL that no rule fits may still be another name
of one that is blocked: URLs that redirect to each other, or that pages declare as
their canonical address, form connected components, and a component takes over the
decisions made inside it. An explicit allow goes before any block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amrlake.llm.components import connected_components
from amrlake.llm.tables import broadcast_if_small, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What follows the first "://": the host, then the path, then the query.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
CANONICAL_TAG = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_TAG = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: str) -> Column:
    """Host in lower case; empty for a NULL URL or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """Path up to the query or fragment; empty for a NULL URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _without_dots(path: Column) -> Column:
    """A path without its ``.`` and ``..`` steps."""
    steps = F.split(path, "/")
    last = F.element_at(steps, -1)
    # A path that ends in such a step names a folder.
    steps = F.when(last.isin(".", ".."), F.concat(steps, F.array(F.lit("")))).otherwise(steps)
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    step = lambda done, name: F.when(name == "..", up(done)).when(name == ".", done).otherwise(F.concat(done, F.array(name)))
    walked = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array(F.lit("")), step)
    return F.array_join(walked, "/")


def resolved(target: str, base: str) -> Column:
    """The full URL of a link on the page ``base``; NULL for links that are no web address.

    Links may be full, start at the scheme, the host or the query, or be relative to the
    page's folder.
    """
    link = F.regexp_replace(target, "&amp;", "&")
    # A link that is only a fragment stays on the page, query included.
    page = F.when(link.startswith("#"), F.substring_index(base, "#", 1)).otherwise(F.regexp_extract(base, r"(?s)^[^?#]*", 0))
    scheme, origin = F.regexp_extract(base, r"(?s)^(.*?:)//", 1), F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_replace(path_of(base), "[^/]*$", "")
    path, rest = F.regexp_extract(link, r"(?s)^[^?#]*", 0), F.regexp_extract(link, r"(?s)[?#].*$", 0)
    rooted = F.when(path.startswith("/"), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (origin == ""), None)
        .when(link.startswith("//"), F.concat(scheme, link))
        .when(path == "", F.concat(page, rest))
        .otherwise(F.concat(origin, _without_dots(rooted), rest))
    )


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links (source, target) to other addresses that pages declare in canonical or refresh tags.

    All such tags of a page count. Pages without a URL, and links that are no web address, give none.
    """
    tags = F.concat(*(F.regexp_extract_all(html_col, F.lit(tag), F.lit(1)) for tag in (CANONICAL_TAG, REFRESH_TAG)))
    links = pages.select(F.col(url_col).alias("source"), F.explode(tags).alias("link"))
    return links.select("source", resolved("link", "source").alias("target")).dropna()


def _address(url: str) -> Column:
    """What redirects are followed by: host, path and query, without scheme, fragment and the path's last slash."""
    query = F.coalesce(F.regexp_extract(url, ADDRESS, 3), F.lit(""))
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), query)


def judge_addresses(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (url, host, path, rule, action) for distinct URLs; NULL rule and action if no rule fits."""
    parts = urls.select("url", host_of("url").alias("host"), path_of("url").alias("path"))
    labels = F.split("host", r"\.")
    suffix = F.concat_ws(".", F.slice("labels", F.col("first"), F.size("labels")))
    hosts = parts.select("url", "path", labels.alias("labels"), F.explode(F.sequence(F.lit(1), F.size(labels))).alias("first"))
    listed = rules.selectExpr("action", "host AS rule_host", "path AS rule_path")
    fitting = (
        hosts.withColumn("rule_host", suffix)
        .join(broadcast_if_small(listed), "rule_host")
        .where(F.expr("startswith(path, rule_path)"))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "action", "rule")).alias("best"))
    )
    return parts.join(fitting, "url", "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"), F.col("best.action").alias("action")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Return (id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has action (``allow`` or ``block``), host and path; ``links`` has source
    and target URLs of redirects and canonical links, in any number and order. Of two
    equally long rules for one URL, which can only be the same rule twice, a block wins.
    A URL without a rule is allowed if a rule allows any of its other addresses, else
    blocked if a rule blocks one, else allowed. URLs that are NULL or have no host are
    no one's other address. Repeated rows are returned as often as they come.
    """
    links = stored(links.select("source", "target"), "links")
    known = pages.select(F.col(url_col).alias("url")).unionAll(links.selectExpr("source AS url"))
    known = known.unionAll(links.selectExpr("target AS url")).dropna().distinct()
    judged = stored(judge_addresses(known, rules).withColumn("address", _address("url")), "judged")

    ends = links.select(_address("source").alias("a"), _address("target").alias("b")).where("a <> '' AND b <> ''")
    components = connected_components(ends).withColumnRenamed("node", "address")
    placed = judged.join(components, "address", "left").withColumn("site", F.coalesce("component", "address"))
    decided = (
        placed.where("action IS NOT NULL AND host <> ''")
        .groupBy("site")
        .agg(F.min("action").alias("inherited"))  # "allow" sorts before "block"
    )
    verdicts = placed.join(decided, "site", "left").select(
        "url", "host", "path", "rule", F.coalesce("action", "inherited", F.lit("allow")).alias("verdict")
    )
    return (
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
        .join(verdicts, "url", "left")
        .select(
            "id",
            F.coalesce("host", F.lit("")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "rule",
            F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        )
    )
