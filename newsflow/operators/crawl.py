"""Crawl planning: which listing URLs to fetch for which symbols.

A plan has a request for every enabled symbol and rule, which is a plain cross
join of the two tables; Spark picks how to run it from their sizes. All
comparisons of symbols and names are exact: case and white space count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACEHOLDER = "&1"


def enabled_stocks(stocks: DataFrame) -> DataFrame:
    """Watchlist rows that are switched on; repeated symbols stay repeated."""
    return stocks.filter(F.col("enabled")).select("symbol", "name")


def enabled_rules(sites: DataFrame) -> DataFrame:
    return sites.filter(F.col("enabled"))


def _pair_with_rules(stocks: DataFrame, rules: DataFrame) -> DataFrame:
    """Every enabled watchlist row once per rule row (repeated rows stay)."""
    return enabled_stocks(stocks).select("symbol").crossJoin(rules)


_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)"


def host_of(url) -> F.Column:
    """Host of a URL as written: case kept, no port or user info; NULL if none.

    Taken from the authority alone, so characters a strict parser rejects
    elsewhere in the URL (a space or '^' from a ticker in the path) do not
    hide the host.
    """
    authority = F.regexp_extract(url, _AUTHORITY, 1)
    hostport = F.regexp_replace(authority, r"^.*@", "")
    host = F.regexp_replace(hostport, r"^(\[[^\]]*\]|[^:]*):[0-9]*$", "$1")
    return F.nullif(host, F.lit(""))


def fill_template(template, symbol) -> F.Column:
    """Every literal '&1' of the template replaced by the symbol, unescaped."""
    return F.replace(template, F.lit(PLACEHOLDER), symbol)


def host_allowed(allowed_domains, host) -> F.Column:
    """True when the allow-list is NULL or empty, or lists the host exactly."""
    return (F.coalesce(F.size(allowed_domains) <= 0, F.lit(True))
            | F.coalesce(F.array_contains(allowed_domains, host), F.lit(False)))


def build_urls(stocks: DataFrame, sites: DataFrame) -> DataFrame:
    """Every enabled rule paired with every enabled watchlist row, URL filled in."""
    rules = enabled_rules(sites).select(
        "pos", F.col("name").alias("source"), F.col("url").alias("template"), "allowed_domains")
    pairs = _pair_with_rules(stocks, rules)
    return pairs.select("pos", "source", "symbol",
                        fill_template(F.col("template"), F.col("symbol")).alias("page_url"),
                        "allowed_domains")


def filter_allowed_domains(stocks: DataFrame, sites: DataFrame) -> DataFrame:
    """Built requests with their host and whether the rule's allow-list permits it."""
    built = build_urls(stocks, sites)
    host = host_of(F.col("page_url"))
    return built.select("pos", "source", "symbol", "page_url", host.alias("host"),
                        host_allowed(F.col("allowed_domains"), host).alias("allowed"))


def first_rules(sites: DataFrame, sources: list[str]) -> DataFrame:
    """Per requested source name, its enabled rule with the smallest pos."""
    wanted = sites.sparkSession.createDataFrame([(s,) for s in dict.fromkeys(sources)],
                                                "source string")
    picked = (enabled_rules(sites).groupBy(F.col("name").alias("source"))
              .agg(F.min_by(F.struct("pos", "url", "allowed_domains"), "pos").alias("rule")))
    return wanted.join(picked, "source", "left")


def unknown_sources(sites: DataFrame, sources: list[str]) -> DataFrame:
    """Requested names that no enabled rule serves (exact comparison)."""
    return first_rules(sites, sources).filter(F.col("rule").isNull()).select("source")


def plan_crawl(stocks: DataFrame, sites: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """One request per enabled symbol and requested source, using its first rule.

    Raises ``ValueError`` naming the sources no enabled rule serves. Requests
    whose host the rule's allow-list does not permit are left out.
    """
    sources = ["yahoo"] if sources is None else sources
    rules = first_rules(sites, sources)
    missing = [r["source"] for r in rules.filter(F.col("rule").isNull()).select("source").collect()]
    if missing:
        raise ValueError(f"no enabled site rule for source(s): {', '.join(missing)}")
    rules = rules.select("source", F.col("rule.pos").alias("pos"),
                         F.col("rule.url").alias("template"),
                         F.col("rule.allowed_domains").alias("allowed_domains"))
    pairs = _pair_with_rules(stocks, rules)
    url = fill_template(F.col("template"), F.col("symbol"))
    return (pairs.select("source", "pos", "symbol", url.alias("page_url"), "allowed_domains")
            .filter(host_allowed(F.col("allowed_domains"), host_of(F.col("page_url"))))
            .select("source", "pos", "symbol", "page_url"))


def crawl_requests_per_host(stocks: DataFrame, sites: DataFrame) -> DataFrame:
    """Allowed requests per host, with distinct symbols and rule names."""
    allowed = filter_allowed_domains(stocks, sites).filter(F.col("allowed"))
    return allowed.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("symbol").alias("symbols"),
        F.countDistinct("source").alias("sources"))


def site_rule_audit(sites: DataFrame) -> DataFrame:
    """Rules shadowed by an earlier rule of the same name, without a placeholder,
    or whose own listing host their allow-list blocks."""
    earlier = (enabled_rules(sites).groupBy("name").agg(F.min("pos").alias("first_pos")))
    host = host_of(fill_template(F.col("url"), F.lit("X")))
    return (sites.join(earlier, "name", "left")
            .select("pos", "name", "enabled",
                    (F.col("enabled") & F.coalesce(F.col("first_pos") < F.col("pos"), F.lit(False)))
                    .alias("shadowed"),
                    (~F.col("url").contains(PLACEHOLDER)).alias("no_placeholder"),
                    (~host_allowed(F.col("allowed_domains"), host)).alias("host_blocked")))


def watchlist_audit(stocks: DataFrame) -> DataFrame:
    """Symbols listed more than once, or not trimmed and upper-cased."""
    trimmed = F.regexp_replace(F.col("symbol"), r"(?U)^\s+|\s+$", "")
    untidy = F.col("symbol") != F.upper(trimmed)
    return (stocks.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("enabled")).alias("enabled_rows"))
            .select("symbol", "rows", "enabled_rows", untidy.alias("untidy"))
            .filter((F.col("rows") > 1) | F.col("untidy")))


# Reference SQL (DuckDB) over the input tables, for checking the operators above.
_HOST_SQL = ("nullif(regexp_replace(regexp_replace(regexp_extract({u}, "
             "'^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1), '^.*@', ''), "
             "'^(\\[[^\\]]*\\]|[^:]*):[0-9]*$', '\\1'), '')")

ENABLED_STOCKS_SQL = "SELECT symbol, name FROM watchlist WHERE enabled"

BUILD_URLS_SQL = """
SELECT r.pos, r.name AS source, w.symbol, replace(r.url, '&1', w.symbol) AS page_url
FROM site_rules r JOIN watchlist w ON r.enabled AND w.enabled
"""

FILTER_ALLOWED_DOMAINS_SQL = f"""
SELECT pos, source, symbol, page_url, host,
       coalesce(len(allowed_domains) = 0, true)
         OR coalesce(list_contains(allowed_domains, host), false) AS allowed
FROM (SELECT r.pos, r.name AS source, w.symbol, replace(r.url, '&1', w.symbol) AS page_url,
             {_HOST_SQL.format(u="replace(r.url, '&1', w.symbol)")} AS host, r.allowed_domains
      FROM site_rules r JOIN watchlist w ON r.enabled AND w.enabled)
"""

PLAN_CRAWL_SQL = f"""
WITH rule AS (
  SELECT name, pos, url, allowed_domains FROM site_rules
  WHERE enabled AND name = 'yahoo' ORDER BY pos LIMIT 1)
SELECT source, pos, symbol, page_url FROM (
  SELECT r.name AS source, r.pos, w.symbol, replace(r.url, '&1', w.symbol) AS page_url,
         {_HOST_SQL.format(u="replace(r.url, '&1', w.symbol)")} AS host, r.allowed_domains
  FROM rule r JOIN watchlist w ON w.enabled)
WHERE coalesce(len(allowed_domains) = 0, true)
   OR coalesce(list_contains(allowed_domains, host), false)
"""

UNKNOWN_SOURCES_SQL = """
SELECT DISTINCT source
FROM (VALUES ('yahoo'), ('Yahoo-UK'), ('oldsource'), ('yahoo '), ('Briefs'), ('wirefeed')) t(source)
WHERE NOT EXISTS (SELECT 1 FROM site_rules r WHERE r.enabled AND r.name = t.source)
"""

CRAWL_REQUESTS_PER_HOST_SQL = f"""
SELECT host, count(*) AS requests, count(DISTINCT symbol) AS symbols,
       count(DISTINCT source) AS sources
FROM ({FILTER_ALLOWED_DOMAINS_SQL}) WHERE allowed GROUP BY host
"""

SITE_RULE_AUDIT_SQL = f"""
SELECT r.pos, r.name, r.enabled,
       r.enabled AND EXISTS (SELECT 1 FROM site_rules e
                             WHERE e.enabled AND e.name = r.name AND e.pos < r.pos) AS shadowed,
       NOT contains(r.url, '&1') AS no_placeholder,
       NOT (coalesce(len(r.allowed_domains) = 0, true)
            OR coalesce(list_contains(r.allowed_domains,
                                      {_HOST_SQL.format(u="replace(r.url, '&1', 'X')")}), false))
         AS host_blocked
FROM site_rules r
"""

WATCHLIST_AUDIT_SQL = """
SELECT symbol, count(*) AS rows, count(*) FILTER (WHERE enabled) AS enabled_rows,
       symbol <> upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS untidy
FROM watchlist GROUP BY symbol
HAVING count(*) > 1 OR symbol <> upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))
"""
