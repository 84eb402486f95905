"""URL filters that follow redirects: a block decision reaches every alias of an address.

Addresses that redirect to one another, or name the same canonical address, form one group
(a connected component of the link graph). Rules judge single addresses; an address without
a rule takes the verdict of its group, where an explicit allow outweighs any block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.graphs import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The publisher's own rules: (host, path prefix, verdict).
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

CANONICAL = r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = (
    r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\bcontent\s*=\s*[\"']?[^\"'>]*?url\s*=\s*'?([^\"'\s>]+)"
)


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``; A to Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address a site redirects its variants to: no scheme, fragment, campaign tags or closing slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda part: ~part.rlike("^(utm_[^=]*(=|$)|$)")), "&")
    path = F.regexp_replace(path_of(url), "/+$", "")
    return F.concat(F.lit("//"), host_of(url), path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def without_dots(path: Column) -> Column:
    """``path``, which starts with a slash, with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.substr(path, F.lit(2)), "/")
    taken = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda folders, step: F.when(step == "..", F.slice(folders, 1, F.greatest(F.size(folders) - 1, F.lit(0))))
        .when(step == ".", folders)
        .otherwise(F.concat(folders, F.array(step))),
    )
    # A path that ends in such a step names a folder.
    closing = F.when(path.rlike(r"/\.\.?\z") & (F.size(taken) > 0), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(/|\z)"), F.concat(F.lit("/"), F.array_join(taken, "/"), closing)).otherwise(path)


def absolute(href: Column, base: Column) -> Column:
    """``href`` as found in the page at ``base``; relative paths count from the page's own folder."""
    root = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(F.regexp_extract(path_of(base), r"(?s)^(/.*)?/", 1), F.lit("/"))
    path = F.regexp_extract(href, r"(?s)^([^?#]*)", 1)
    rest = F.regexp_extract(href, r"(?s)^[^?#]*(.*)", 1)
    return (
        F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), href)
        .when(href.startswith("//"), F.concat(F.regexp_extract(base, "(?s)^(.*?:)//", 1), href))
        .when(href.startswith("/"), F.concat(root, without_dots(path), rest))
        .when(href.startswith("#"), F.concat(F.regexp_extract(base, "(?s)^([^#]*)", 1), href))
        .when(href.startswith("?"), F.concat(root, path_of(base), href))
        .otherwise(F.concat(root, without_dots(F.concat(folder, path)), rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``(source, target)``: canonical links, refresh redirects and each address's plain form."""
    html = F.coalesce("html", F.lit(""))
    targets = F.array(
        *(
            F.when(found != "", absolute(F.regexp_replace(found, "&amp;", "&"), F.col("url")))
            for found in (F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1))
        )
    )
    found = pages.where(F.col("url").contains("://")).select("url", F.explode(targets).alias("target"))
    return found.where("target IS NOT NULL").select(F.col("url").alias("source"), "target").distinct()


def matched_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` for the addresses that a rule fits; the longest rule wins, then allow.

    A rule fits its host and all subdomains if the path starts with the rule's. Hosts are joined by
    equality on each of their suffixes, so the rules may be a list of millions.
    """
    labels = F.split("host", "\\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    rank = F.struct(F.length("rule").alias("length"), (F.col("verdict") == "allow").alias("allow"), "rule", "verdict")
    known = rules.select(
        F.translate("host", UPPER, LOWER).alias("suffix"),
        F.col("path").alias("prefix"),
        F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"),
        "verdict",
    )
    return (
        addresses.select("url", path_of(F.col("url")).alias("path"), host_of(F.col("url")).alias("host"))
        .where("host <> ''")
        .select("url", "path", F.explode(suffixes).alias("suffix"))
        .join(known, "suffix")
        .where(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(F.max(rank).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def judge_urls(addresses: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` for every distinct non-null ``url`` of ``addresses``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``), ``links`` has ``source``
    and ``target``. An address with a rule takes its verdict. One without is blocked if its group
    holds a blocked address and no explicitly allowed one; else it is allowed. Addresses that only
    occur in ``links`` are judged too and count in their group. Rows with nulls link nothing.
    """
    urls = addresses.select("url").where("url IS NOT NULL").distinct()
    links = links.select("source", "target").where("source IS NOT NULL AND target IS NOT NULL")
    # Variants of one address meet in its plain form; only forms that link two addresses matter.
    seen = urls.union(links.select("source")).union(links.select("target")).distinct()
    variants = seen.select(F.col("url").alias("a"), plain_address(F.col("url")).alias("b")).where("a LIKE '%://%'")
    shared = variants.groupBy("b").agg(F.min("a").alias("first"), F.max("a").alias("last")).where("first < last")
    edges = variants.join(shared, "b", "left_semi").union(links)
    groups = connected_components(edges)

    ruled = matched_rules(seen, rules)
    members = groups.select(F.col("node").alias("url"), "component").join(ruled, "url")
    verdicts = members.groupBy("component").agg(
        F.when(F.max(F.col("verdict") == "allow"), "allow").otherwise("block").alias("group_verdict")
    )
    inherited = groups.join(verdicts, "component").select(F.col("node").alias("url"), "group_verdict")
    return (
        urls.join(ruled, "url", "left")
        .join(inherited, "url", "left")
        .select("url", "rule", F.coalesce("verdict", "group_verdict", F.lit("allow")).alias("verdict"))
    )


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages``, links read from the pages themselves.

    A null address, or one without ``://``, has empty host and path, no rule, and is allowed.
    Repeated rows stay repeated; other columns are ignored.
    """
    verdicts = judge_urls(pages, rules, page_links(pages))
    return (
        pages.select("page_id", "url")
        .join(verdicts, "url", "left")
        .select(
            "page_id",
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            "rule",
            F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page under ``root`` by the publisher's rules."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_pages(spark.read.parquet(f"{root}/pages.parquet"), rules)
