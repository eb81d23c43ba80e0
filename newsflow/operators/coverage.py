"""How well the article table covers the watchlist.

Watchlist symbols are compared with stored symbols exactly; ``' ABC'`` and
``'ABC'`` are different values. The per-symbol article side is aggregated
before it meets the watchlist, so the joins see one row per symbol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators.crawl import enabled_stocks


def enabled_symbols(stocks: DataFrame) -> DataFrame:
    """Distinct symbols with at least one enabled watchlist row."""
    return enabled_stocks(stocks).select("symbol").distinct()


def uncovered_symbols(stocks: DataFrame, articles: DataFrame) -> DataFrame:
    """Enabled symbols with no stored article, with the name of one enabled row."""
    names = enabled_stocks(stocks).groupBy("symbol").agg(F.min("name").alias("name"))
    covered = articles.select("symbol").distinct()
    return names.join(covered, "symbol", "left_anti")


def orphan_symbols(stocks: DataFrame, articles: DataFrame) -> DataFrame:
    """Stored symbols that match no watchlist row at all, enabled or not."""
    per_symbol = articles.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("articles"), F.min("id").alias("first_id"))
    return per_symbol.join(stocks.select("symbol").distinct(), "symbol", "left_anti")


def stale_symbols(stocks: DataFrame, articles: DataFrame, as_of: dt.datetime | None = None,
                  days: int = 7) -> DataFrame:
    """Enabled symbols whose newest story is older than ``as_of`` minus ``days``.

    ``as_of`` defaults to the newest scraped_at in the article table.
    """
    per_symbol = articles.groupBy("symbol").agg(
        F.max("scraped_at").alias("last_scraped_at"), F.count(F.lit(1)).alias("articles"))
    if as_of is None:
        newest = articles.agg(F.max("scraped_at").alias("as_of"))
        threshold = F.timestamp_micros(
            F.unix_micros(newest.select("as_of").scalar()) - F.lit(days * 86_400_000_000))
    else:
        threshold = F.timestamp_micros(
            F.unix_micros(F.lit(as_of).cast("timestamp")) - F.lit(days * 86_400_000_000))
    return (enabled_symbols(stocks).join(per_symbol, "symbol")
            .filter(F.col("last_scraped_at") < threshold)
            .select("symbol", "last_scraped_at", "articles"))


# Reference SQL (DuckDB) over the input tables, for checking the operators above.
UNCOVERED_SYMBOLS_SQL = """
SELECT symbol, min(name) AS name FROM watchlist
WHERE enabled AND symbol NOT IN (SELECT symbol FROM article_store)
GROUP BY symbol
"""

ORPHAN_SYMBOLS_SQL = """
SELECT symbol, count(*) AS articles, min(id) AS first_id FROM article_store
WHERE symbol NOT IN (SELECT symbol FROM watchlist) GROUP BY symbol
"""

STALE_SYMBOLS_SQL = """
SELECT a.symbol, max(a.scraped_at) AS last_scraped_at, count(*) AS articles
FROM article_store a
WHERE a.symbol IN (SELECT symbol FROM watchlist WHERE enabled)
GROUP BY a.symbol
HAVING max(a.scraped_at) < (SELECT max(scraped_at) FROM article_store) - INTERVAL 7 DAY
"""
