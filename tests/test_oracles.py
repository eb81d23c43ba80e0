"""Queries whose result plain SQL can state, checked against DuckDB."""

from __future__ import annotations

import pytest

from newsflow.operators import coverage, crawl, metrics, query, search
from newsflow.plans import runs

from conftest import bag, duck, folder

CASES = {
    "enabled_stocks": crawl.ENABLED_STOCKS_SQL,
    "build_urls": crawl.BUILD_URLS_SQL,
    "filter_allowed_domains": crawl.FILTER_ALLOWED_DOMAINS_SQL,
    "plan_crawl": crawl.PLAN_CRAWL_SQL,
    "unknown_sources": crawl.UNKNOWN_SOURCES_SQL,
    "crawl_requests_per_host": crawl.CRAWL_REQUESTS_PER_HOST_SQL,
    "site_rule_audit": crawl.SITE_RULE_AUDIT_SQL,
    "watchlist_audit": crawl.WATCHLIST_AUDIT_SQL,
    "ingest_stats": metrics.INGEST_STATS_SQL,
    "worker_throughput_hourly": metrics.WORKER_THROUGHPUT_HOURLY_SQL,
    "scraper_stats": metrics.SCRAPER_STATS_SQL,
    "task_backlog": metrics.TASK_BACKLOG_SQL,
    "pending_tasks": metrics.PENDING_TASKS_SQL,
    "fetch_failures_by_host": metrics.FETCH_FAILURES_BY_HOST_SQL,
    "fetch_gaps_per_symbol": metrics.FETCH_GAPS_PER_SYMBOL_SQL,
    "uncovered_symbols": coverage.UNCOVERED_SYMBOLS_SQL,
    "orphan_symbols": coverage.ORPHAN_SYMBOLS_SQL,
    "stale_symbols": coverage.STALE_SYMBOLS_SQL,
    "article_by_id": query.ARTICLE_BY_ID_SQL,
    "article_by_url": query.ARTICLE_BY_URL_SQL,
    "articles_by_symbol": query.ARTICLES_BY_SYMBOL_SQL,
    "articles_by_site": query.ARTICLES_BY_SITE_SQL,
    "count_by_symbol": query.COUNT_BY_SYMBOL_SQL,
    "count_by_site": query.COUNT_BY_SITE_SQL,
    "counts_all_symbols": query.COUNTS_ALL_SYMBOLS_SQL,
    "counts_all_sites": query.COUNTS_ALL_SITES_SQL,
    "news_by_symbol": query.NEWS_BY_SYMBOL_SQL,
    "news_by_site": query.NEWS_BY_SITE_SQL,
    "news_pages_all_symbols": query.NEWS_PAGES_ALL_SYMBOLS_SQL,
    "news_pages_all_sites": query.NEWS_PAGES_ALL_SITES_SQL,
    "news_deep_page": query.NEWS_DEEP_PAGE_SQL,
    "recent_articles_per_symbol": query.RECENT_ARTICLES_PER_SYMBOL_SQL,
    "feed_snapshot_export": query.FEED_SNAPSHOT_SQL,
    "articles_roundtrip": query.ARTICLES_ROUNDTRIP_SQL,
    "company_news": search.COMPANY_NEWS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, scale, name):
    path = folder(data_root, scale)
    got = getattr(runs, name)(spark, path)
    expected = duck(path).execute(CASES[name])
    assert list(got.columns) == [d[0] for d in expected.description]
    assert bag(got.collect()) == bag(expected.fetchall())
