"""URL allow/block rules, with blocks propagated through redirects and canonical links."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.components import connected_components
from lumenfold.llm.scratch import ScratchSpace

ALLOW, BLOCK = "allow", "block"
# Join keys: the URL parts that determine which rules match.
LOCATION_COLUMNS = ["host", "stem"]

# Also match HTML comments, so that commented-out tags are skipped.
TAG_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(?:link|meta)\s[^<>]*>"
CANONICAL_PATTERN = r"""(?is)^<link.*\srel\s*=\s*["']?canonical\b"""
CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
REFRESH_PATTERN = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def extract_host(url: Column) -> Column:
    """Return the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return F.translate(
        _extract_url_part(url, "://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment and resolve dot segments. Return null if there is no host."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        appended = F.when(segment == ".", acc).otherwise(F.array_append(acc, segment))
        return F.when(segment == "..", parent).otherwise(appended)

    host, path = extract_host(url), extract_path(url)
    segments = F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"), apply_segment
    )
    resolved_path = F.when(path.contains("/."), F.array_join(segments, "/")).otherwise(
        path
    )
    absolute_path = F.when(path == "", "/").otherwise(resolved_path)
    return F.when(
        host != "",
        F.concat(
            F.lit("://"),
            host,
            absolute_path,
            _extract_url_part(url, "://[^?#]*([^#]*)"),
        ),
    )


def _resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` to an absolute URL against the URL of the page that contains it."""
    origin, path = _extract_url_part(base_url, "(?s)^(.*?://[^/?#]*)"), extract_path(
        base_url
    )
    directory = F.when(path == "", "/").otherwise(_extract_url_part(path, "(?s)^(.*/)"))
    prefix = (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(link.startswith("//"), _extract_url_part(base_url, "^([^:]*:)"))
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), F.concat(origin, path))
        .when(link.startswith("#"), base_url)
        .otherwise(F.concat(origin, directory))
    )
    return F.concat(prefix, link)


def extract_aliases(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return ``(source, target)`` for each canonical link and meta refresh redirect in the HTML."""
    exploded_tag = F.explode(F.regexp_extract_all(html, F.lit(TAG_PATTERN), 0))
    tags = pages.select(F.col(url).alias("source"), exploded_tag.alias("tag"))
    tag = F.col("tag")
    link = F.when(
        tag.rlike(CANONICAL_PATTERN), _extract_url_part(tag, CANONICAL_TARGET_PATTERN)
    ).when(tag.rlike(REFRESH_PATTERN), _extract_url_part(tag, REFRESH_TARGET_PATTERN))
    links = tags.select("source", F.regexp_replace(link, "&amp;", "&").alias("link"))
    target = _resolve_link(F.col("source"), F.col("link"))
    return links.where("link != ''").select("source", target.alias("target"))


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """A short list like ``{"example.com/en/": BLOCK}`` as the rules of :func:`judge_urls`."""
    if not set(verdicts.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}.")
    rule_map = F.create_map(
        *(F.lit(value) for entry in verdicts.items() for value in entry)
    )
    rules = F.explode(rule_map.cast("map<string, string>")).alias("rule", "verdict")
    return spark.range(1, numPartitions=1).select(rules)


class _RuleIndex:
    """Index for prefix matching with equi-joins, which scales to any number of rules per host.

    Each location is first joined to the rule path lengths of its domains. Its path prefix of each
    such length is then joined to the rules.
    """

    def __init__(self, rules: DataFrame, scratch: ScratchSpace) -> None:
        self._scratch = scratch
        self._verdicts = scratch.table(
            rules.dropna(subset=["rule", "verdict"])
            .groupBy("rule")
            .agg(F.bool_or(F.col("verdict") == ALLOW).alias("allows"))
        )
        domain = F.substring_index("rule", "/", 1)
        path_lengths = self._verdicts.select(
            domain, F.length("rule") - F.length(domain)
        )
        self._lengths = scratch.table(path_lengths.toDF("domain", "n_chars").distinct())
        max_depth, max_path_length = self._lengths.agg(
            F.max(F.size(F.split("domain", r"\."))), F.max("n_chars")
        ).first()
        self._depth = max_depth or 1
        self._longest = max_path_length or 0

    def locate(self, df: DataFrame, url: str, *extra_cols: Column | str) -> DataFrame:
        """Select ``extra_cols``, ``host``, ``path`` and ``stem``, the matchable path prefix."""
        host = extract_host(F.col(url))
        path = extract_path(F.col(url))
        parsed = df.select(*extra_cols, host.alias("host"), path.alias("path"))
        return parsed.withColumn("stem", F.substring("path", 1, self._longest))

    def winners(self, locations: DataFrame) -> DataFrame:
        """Return the longest matching ``rule`` and its ``allows`` flag per matched location."""
        domains = (
            F.substring_index("host", ".", -n) for n in range(1, self._depth + 1)
        )
        prefix = F.concat("domain", F.left("stem", "n_chars"))
        # Structs compare field by field, so max picks the longest rule and allow wins ties.
        priority = F.struct(F.length("rule"), "allows", "rule")
        return (
            self._scratch.table(locations.distinct())
            .withColumn("domain", F.explode(F.array_distinct(F.array(*domains))))
            .join(self._lengths, "domain")
            .where(F.col("n_chars") <= F.length("stem"))
            .select(*LOCATION_COLUMNS, prefix.alias("rule"))
            .join(self._verdicts, "rule")
            .groupBy(LOCATION_COLUMNS)
            .agg(F.max(priority).alias("winner"))
            .select(*LOCATION_COLUMNS, "winner.rule", "winner.allows")
        )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    Each rule in ``rules (rule, verdict)`` is a lowercase host plus a path prefix, such as
    ``example.com/en/``, and matches that host and its subdomains. The longest match applies, and
    allow wins ties. ``aliases (source, target)`` holds redirects and canonical links, from
    :func:`extract_aliases` or a crawl log. Aliases are undirected edges that group URLs into
    connected components, including URLs that were never fetched. A page with no matching rule is
    blocked if a rule blocks a URL in its component and no rule allows one; otherwise it is allowed.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. Rules and aliases
    containing nulls are ignored. Duplicate rows get identical results, and empty input gives empty
    output. Other columns pass through unless their names collide with the output columns.
    """
    with ScratchSpace(pages.sparkSession, "url-filter") as scratch:
        edges = aliases.select(
            normalize_url(F.col("source")), normalize_url(F.col("target"))
        )
        components = connected_components(edges.toDF("a", "b"), scratch)
        index = _RuleIndex(rules, scratch)
        members = index.locate(components, "node", "component")
        parsed_pages = index.locate(
            pages,
            url,
            F.struct("*").alias("page"),
            normalize_url(F.col(url)).alias("address"),
        )
        locations = parsed_pages.select(LOCATION_COLUMNS).union(
            members.select(LOCATION_COLUMNS)
        )
        best_matches = scratch.result(index.winners(locations))
        blocked_components = scratch.table(
            members.join(best_matches, LOCATION_COLUMNS)
            .groupBy("component")
            .agg(F.bool_or("allows").alias("allows"))
            .where("NOT allows")
        )
        blocked_urls = scratch.result(
            components.join(blocked_components, "component").select("node")
        )
    pages_with_rules = parsed_pages.join(best_matches, LOCATION_COLUMNS, "left")
    joined = pages_with_rules.join(
        blocked_urls, F.col("address") == F.col("node"), "left"
    )
    is_allowed = F.coalesce("allows", F.isnull("node"))
    passthrough_cols = pages.drop("host", "path", "rule", "verdict").columns
    return joined.select(
        *(F.col("page")[name].alias(name) for name in passthrough_cols),
        "host",
        "path",
        "rule",
        F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
    )
