"""URL filtering that propagates blocks to a page's aliases via redirects and canonical links."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from wattmart.functions import strings_sql
from wattmart.llm.columns import let_sql, unused_column_prefix, with_struct_fields
from wattmart.llm.components import find_connected_components
from wattmart.llm.tables import materialise_lookup, read_corpus_table, materialise
from wattmart.storage.parquet import create_literal_df

RULE_SCHEMA = "action string, host string, path string"

DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# DuckDB query for each page's host and path, plus the matching rule and its verdict, if any.
URL_RULES_SQL = f"""
WITH rules(action, host, path) AS (VALUES {", ".join(map(str, DEFAULT_RULES))}),
parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, rule, verdict
FROM parts LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, action AS verdict
    FROM rules
    WHERE ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1) ON true
"""

_ATTRIBUTE_VALUE = r"""\s*=\s*["']?\s*"""
_CANONICAL_LINK = (
    rf"""(?i)<link(?=[^<>]*\srel{_ATTRIBUTE_VALUE}canonical\b)"""
    rf"""[^<>]*\shref{_ATTRIBUTE_VALUE}([^"'\s>]+)"""
)
_META_REFRESH = (
    rf"""(?i)<meta(?=[^<>]*\shttp-equiv{_ATTRIBUTE_VALUE}refresh\b)"""
    rf"""[^<>]*?[;,\s]url{_ATTRIBUTE_VALUE}([^"'\s>]+)"""
)

# (pattern, replacement) pairs that normalise equivalent URLs to the same form.
_URL_NORMALISATION_RULES = (
    (r"(?s)#.*", ""),
    (r"(?<=[?&])(?:utm_\w+|fbclid|gclid)=[^&]*&?", ""),
    (r"[?&]\z", ""),
    (r"^([^?]*?)/(?=\?|\z)", "$1"),
)


def _host_sql(url: str) -> str:
    case_mapping = strings_sql(ascii_uppercase, ascii_lowercase)
    return f"translate(regexp_extract(nvl({url}, ''), '://([^/?#]*)'), {case_mapping})"


def _path_sql(url: str) -> str:
    return f"regexp_extract(nvl({url}, ''), '://[^/?#]*([^?#]*)')"


def _hash_key_sql(text: str) -> str:
    return f"unhex(left(sha2({text}, 256), 32))"


def _url_key_sql(url: str) -> str:
    """Build SQL for a hash key of the normalised URL.

    The key ignores the scheme, default port, fragment, tracking parameters and trailing slash.
    """
    suffix = f"regexp_extract({url}, '(?s)://[^/?#]*(.*)')"
    for pattern, replacement in _URL_NORMALISATION_RULES:
        suffix = f"regexp_replace({suffix}, {strings_sql(pattern, replacement)})"
    host = f"regexp_replace(nullif({_host_sql(url)}, ''), '[.]?(:80|:443)?$', '')"
    return _hash_key_sql(f"{host} || {suffix}")


def _resolve_url_sql(base: str, link: str) -> str:
    """Build SQL that resolves ``link`` against the ``base`` URL."""
    path = let_sql(
        """'/' || array_join(
            aggregate(steps, cast(array() AS array<string>), (kept, step) -> CASE step
                WHEN '.' THEN kept
                WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
                ELSE array_append(kept, step) END),
            '/')""",
        own=f"regexp_extract({link}, '^([^?#]*)')",
        whole=f"""CASE WHEN own = '' THEN {_path_sql(base)} WHEN startswith(own, '/') THEN own
            ELSE nvl(nullif(regexp_extract({_path_sql(base)}, '(.*/)'), ''), '/') || own END""",
        steps="split(substr(whole, 2), '/')",
    )
    return f"""CASE
        WHEN {link} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*:' THEN {link}
        WHEN startswith({link}, '//') THEN substring_index({base}, '//', 1) || {link}
        ELSE regexp_extract({base}, '^(.*?://[^/?#]*)') || {path}
            || regexp_extract({link}, '([?#].*)') END"""


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh in ``html``."""
    link_arrays = ", ".join(
        f"regexp_extract_all(html, {strings_sql(pattern)})"
        for pattern in (_CANONICAL_LINK, _META_REFRESH)
    )
    return (
        pages.selectExpr("url", f"explode(concat({link_arrays})) AS link")
        .withColumn("link", expr("replace(link, '&amp;', '&')"))
        .selectExpr("url", f"{_resolve_url_sql('url', 'link')} AS target")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``action`` for each distinct URL with a match.

    URLs are joined to rules on every domain suffix of their host. Spark broadcasts the materialised
    rules if their files are small, and otherwise splits the skewed partitions of hot domains.
    """
    rules = rules.filter("action IN ('allow', 'block') AND host != ''").selectExpr(
        "lower(host) AS domain", "nvl(path, '') AS prefix", "action"
    )
    domains = "transform(split(host, '[.]'), (label, at) -> substring_index(host, '.', -at - 1))"
    return (
        urls.selectExpr(
            "url", f"{_host_sql('url')} AS host", f"{_path_sql('url')} AS path"
        )
        .selectExpr("url", "path", f"explode({domains}) AS domain")
        .join(materialise(rules.distinct()), "domain")
        .filter("startswith(path, prefix)")
        .selectExpr("url", "action", "domain || prefix AS rule")
        .groupBy("url")
        .agg(expr("min(struct(-length(rule) AS shortness, action, rule)) AS best"))
        .selectExpr("url", f"{_url_key_sql('url')} AS node", "best.action", "best.rule")
    )


def _find_blocked_url_keys(rule_matches: DataFrame, links: DataFrame) -> DataFrame:
    """Return the URL keys in components that match at least one block rule and no allow rule."""
    components = find_connected_components(
        links.selectExpr(_url_key_sql("url"), _url_key_sql("target"))
    )
    blocked_roots = materialise(
        rule_matches.join(components, "node", "left")
        .groupBy(coalesce("root", "node").alias("root"))
        .agg(expr("every(action = 'block') AS blocked"))
        .filter("blocked")
        .select("root")
    )
    return blocked_roots.union(components.join(blocked_roots, "root").select("node"))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``by_alias`` to pages with a ``url``.

    A rule has an ``action`` (allow or block) and matches URLs on its ``host`` or a subdomain whose
    path starts with its ``path``. The longest matching rule applies, and allow wins ties.

    URLs are aliases if they normalise to the same key or are connected by a chain of links in
    either direction: canonical links and meta refreshes in ``html``, and the ``url`` and ``target``
    of the crawler's ``redirects``. Rules also apply to targets that were never fetched. A URL with
    no matching rule is blocked, with ``by_alias`` set, if one of its aliases is blocked and none
    is explicitly allowed. Otherwise it is allowed.

    A null URL, or one without ``://``, has an empty host and path, no rule and no aliases. Null
    HTML has no links. Rules without an action or host are ignored, and a null path matches every
    path. Long pages are scanned in full, duplicate rows are kept, existing output columns are
    overwritten, and empty input gives empty output.
    """
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(
            redirects.selectExpr("url", _resolve_url_sql("url", "target"))
        )
    links = materialise(links)
    urls = pages.select("url").union(links.selectExpr("explode(array(url, target))"))
    rule_matches = materialise(_match_rules(urls, rules))

    temp_prefix = unused_column_prefix(pages)
    raw_key, normalised_key, match_col, blocked_col = (
        f"{temp_prefix}_{i}" for i in range(4)
    )
    rule_lookup = rule_matches.selectExpr(
        f"{_hash_key_sql('url')} AS {raw_key}", f"struct(rule, action) AS {match_col}"
    )
    blocked_keys = (
        _find_blocked_url_keys(rule_matches, links)
        .toDF(normalised_key)
        .withColumn(blocked_col, lit(True))
    )
    join_keys_sql = f"struct({_hash_key_sql('url')} AS {raw_key}, {_url_key_sql('url')} AS {normalised_key})"
    joined = (
        with_struct_fields(pages, expr(join_keys_sql))
        .join(materialise_lookup(blocked_keys), normalised_key, "left")
        .join(rule_lookup, raw_key, "left")
    )
    results_sql = f"""struct(
        {_host_sql("url")} AS host,
        {_path_sql("url")} AS path,
        {match_col}.rule AS rule,
        nvl({match_col}.action, if({blocked_col}, 'block', 'allow')) AS verdict,
        {match_col} IS NULL AND {blocked_col} IS NOT NULL AS by_alias)"""
    return with_struct_fields(joined, expr(results_sql)).drop(
        raw_key, normalised_key, match_col, blocked_col
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the default rules and its aliases."""
    columns = ("action", "host", "path")
    rules = create_literal_df(
        spark, [dict(zip(columns, rule)) for rule in DEFAULT_RULES], RULE_SCHEMA
    )
    classified = classify_urls(read_corpus_table(spark, input_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "by_alias")
