"""Every query of the engine as a function of (spark, folder).

``folder`` holds the input tables as ``<name>.parquet``. Parameters the
queries take are given their default or derived from the tables by Spark (for
example the most frequent symbol), so each function runs the query over the
whole tables. Jobs that write results write below a fresh folder of the
session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import (coverage, crawl, extract, merge, metrics, query, search, stories,
                                tasks as task_ops)
from newsflow.plans import jobs
from newsflow.session import work_dir
from newsflow.sources import tables

REQUESTED_SOURCES = ["yahoo", "Yahoo-UK", "oldsource", "yahoo ", "Briefs", "wirefeed"]


def _most_frequent(df: DataFrame, column: str) -> str:
    row = (df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(column)).select(column).first())
    return row[0] if row else ""


def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.accepted_arrivals(tables.task_log(spark, folder))


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    return merge.upsert_articles(tables.article_store(spark, folder), _arrivals(spark, folder))


# -- sources, sinks and jobs -------------------------------------------------

def scrape_publish_batch(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "scrape_publish")
    return jobs.scrape_publish_batch(tables.listing_pages(spark, folder), f"{root}/tasks",
                                     f"{root}/work")


def consume_upsert_batch(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "consume_upsert")
    return jobs.consume_upsert_batch(tables.task_log(spark, folder),
                                     tables.article_store(spark, folder), f"{root}/articles",
                                     f"{root}/quarantine", f"{root}/outcomes", f"{root}/work")


def resume_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "resume_ingest")
    return jobs.resume_ingest(tables.task_log(spark, folder), tables.article_store(spark, folder),
                              f"{root}/articles", f"{root}/quarantine", f"{root}/outcomes", f"{root}/work",
                              earlier=tables.worker_outcomes(spark, folder))


def recover_failed_saves(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "recover_failed_saves")
    return jobs.recover_failed_saves(tables.task_log(spark, folder), tables.article_store(spark, folder),
                                     f"{root}/articles", f"{root}/outcomes", f"{root}/work",
                                     tables.worker_outcomes(spark, folder))


def rebuild_articles_from_log(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "rebuild")
    return jobs.rebuild_articles_from_log(tables.task_log(spark, folder), f"{root}/articles",
                                          f"{root}/quarantine", f"{root}/outcomes",
                                          f"{root}/work")


def articles_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "roundtrip")
    return jobs.articles_roundtrip(tables.article_store(spark, folder), f"{root}/articles")


def export_articles(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "export")
    return jobs.export_articles(tables.article_store(spark, folder), f"{root}/articles.jsonl")


def feed_snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    root = work_dir(spark, "feeds")
    return jobs.feed_snapshot_export(tables.watchlist(spark, folder),
                                     tables.article_store(spark, folder), root)


# -- crawl planning ----------------------------------------------------------

def enabled_stocks(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.enabled_stocks(tables.watchlist(spark, folder))


def build_urls(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.build_urls(tables.watchlist(spark, folder),
                            tables.site_rules(spark, folder)).drop("allowed_domains")


def filter_allowed_domains(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.filter_allowed_domains(tables.watchlist(spark, folder),
                                        tables.site_rules(spark, folder))


def plan_crawl(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.plan_crawl(tables.watchlist(spark, folder), tables.site_rules(spark, folder))


def unknown_sources(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.unknown_sources(tables.site_rules(spark, folder), REQUESTED_SOURCES)


def crawl_requests_per_host(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.crawl_requests_per_host(tables.watchlist(spark, folder),
                                         tables.site_rules(spark, folder))


def site_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.site_rule_audit(tables.site_rules(spark, folder))


def watchlist_audit(spark: SparkSession, folder: str) -> DataFrame:
    return crawl.watchlist_audit(tables.watchlist(spark, folder))


def seed_tasks(spark: SparkSession, folder: str) -> DataFrame:
    backlog = metrics.task_backlog(tables.task_log(spark, folder),
                                   tables.worker_outcomes(spark, folder))
    seeded = task_ops.seed_tasks(tables.watchlist(spark, folder), backlog, "scrape", "yahoo")
    root = work_dir(spark, "seed")
    seeded.write.mode("overwrite").parquet(f"{root}/seeded")
    written = spark.read.parquet(f"{root}/seeded")
    jobs.publish_envelopes(written, f"{root}/tasks", "task:scrape")
    return written


# -- extraction ---------------------------------------------------------------

def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_articles(tables.listing_pages(spark, folder))


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    return extract.resolve_links(tables.listing_pages(spark, folder))


def incomplete_items(spark: SparkSession, folder: str) -> DataFrame:
    return extract.incomplete_items(tables.listing_pages(spark, folder))


def extraction_yield(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extraction_yield(tables.listing_pages(spark, folder))


# -- task log -----------------------------------------------------------------

def decode_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.decode_tasks(tables.task_log(spark, folder))


def to_article_rows(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.to_article_rows(tables.task_log(spark, folder))


def rejected_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.rejected_tasks(tables.task_log(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return task_ops.reject_summary(tables.task_log(spark, folder))


def task_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.task_backlog(tables.task_log(spark, folder),
                                tables.worker_outcomes(spark, folder))


def pending_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.pending_tasks(tables.task_log(spark, folder),
                                 tables.worker_outcomes(spark, folder))


def ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.ingest_stats(tables.worker_outcomes(spark, folder))


def worker_throughput_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.worker_throughput_hourly(tables.worker_outcomes(spark, folder))


def scraper_stats(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.scraper_stats(tables.listing_pages(spark, folder))


def fetch_failures_by_host(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.fetch_failures_by_host(tables.listing_pages(spark, folder))


def fetch_gaps_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.fetch_gaps_per_symbol(tables.watchlist(spark, folder),
                                         tables.listing_pages(spark, folder))


# -- merge and what it did ------------------------------------------------------

def upsert_articles(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder)


def upsert_delta(spark: SparkSession, folder: str) -> DataFrame:
    return merge.upsert_delta(tables.article_store(spark, folder), _arrivals(spark, folder))


def url_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return merge.url_version_history(_arrivals(spark, folder))


def symbol_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    return merge.symbol_reassignments(tables.article_store(spark, folder),
                                      _arrivals(spark, folder))


def late_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    return merge.late_overwrites(tables.article_store(spark, folder), _arrivals(spark, folder))


def text_lost_on_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    return merge.text_lost_on_overwrite(tables.article_store(spark, folder),
                                        _arrivals(spark, folder))


def symbol_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    return merge.symbol_count_changes(tables.article_store(spark, folder),
                                      _merged(spark, folder))


def arrival_repeat_stats(spark: SparkSession, folder: str) -> DataFrame:
    return merge.arrival_repeat_stats(_arrivals(spark, folder))


def daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return merge.daily_arrivals(_arrivals(spark, folder))


def url_variants(spark: SparkSession, folder: str) -> DataFrame:
    return merge.url_variants(_merged(spark, folder))


# -- lookups, counts and feeds ---------------------------------------------------

def article_by_id(spark: SparkSession, folder: str) -> DataFrame:
    articles = tables.article_store(spark, folder)
    smallest = articles.agg(F.min("id")).first()[0]
    return query.article_by_id(articles, smallest if smallest is not None else 0)


def article_by_url(spark: SparkSession, folder: str) -> DataFrame:
    articles = tables.article_store(spark, folder)
    url = articles.agg(F.min_by("url", "id")).first()[0]
    return query.article_by_url(articles, url if url is not None else "")


def articles_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    articles = tables.article_store(spark, folder)
    return query.articles_by_symbol(articles, _most_frequent(articles, "symbol"))


def articles_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return query.articles_by_site(tables.article_store(spark, folder), "yahoo")


def count_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    articles = tables.article_store(spark, folder)
    return query.count_by_symbol(articles, _most_frequent(articles, "symbol"))


def count_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return query.count_by_site(tables.article_store(spark, folder), "yahoo")


def counts_all_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return query.counts_all_symbols(tables.article_store(spark, folder))


def counts_all_sites(spark: SparkSession, folder: str) -> DataFrame:
    return query.counts_all_sites(tables.article_store(spark, folder))


def news_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    articles = tables.article_store(spark, folder)
    return query.news_by_symbol(articles, _most_frequent(articles, "symbol"))


def news_by_site(spark: SparkSession, folder: str) -> DataFrame:
    articles = tables.article_store(spark, folder)
    return query.news_by_site(articles, _most_frequent(articles, "site_name"))


def news_pages_all_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return query.news_pages_all(tables.article_store(spark, folder), "symbol")


def news_pages_all_sites(spark: SparkSession, folder: str) -> DataFrame:
    return query.news_pages_all(tables.article_store(spark, folder), "site_name")


def recent_articles_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return query.recent_articles_per_symbol(tables.article_store(spark, folder))


# -- coverage -------------------------------------------------------------------

def uncovered_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.uncovered_symbols(tables.watchlist(spark, folder),
                                      tables.article_store(spark, folder))


def orphan_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.orphan_symbols(tables.watchlist(spark, folder),
                                   tables.article_store(spark, folder))


def stale_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.stale_symbols(tables.watchlist(spark, folder),
                                  tables.article_store(spark, folder))


def latest_news_for_busiest_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Feed page 1 of the most frequent symbol after merging the task log."""
    merged = _merged(spark, folder)
    return query.news_by_symbol(merged, _most_frequent(merged, "symbol"))


# -- stories across pages, messages and articles ------------------------------

def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, for plans that read it several times."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def related_symbols(spark: SparkSession, folder: str) -> DataFrame:
    listed = _arrivals(spark, folder).select("url", "symbol").distinct()
    return stories.related_symbols(_stored(listed, "listed-symbols"))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    listed = stories.listed_stories(extract.extract_articles(tables.listing_pages(spark, folder)))
    return stories.delivery_audit(_stored(listed, "listed-stories"), _arrivals(spark, folder),
                                  tables.article_store(spark, folder))


def delivery_delay_daily(spark: SparkSession, folder: str) -> DataFrame:
    delays = metrics.delivery_delays(_arrivals(spark, folder), tables.worker_outcomes(spark, folder))
    return metrics.delivery_delay_daily(_stored(delays, "delivery-delays"))


def news_deep_page(spark: SparkSession, folder: str) -> DataFrame:
    articles = tables.article_archive(spark, folder)
    return query.feed_rows(articles, _most_frequent(articles, "symbol"))


def crawl_finds(spark: SparkSession, folder: str) -> DataFrame:
    pages = tables.listing_pages(spark, folder)
    extracted = extract.extract_articles(pages).select("page_id", "source", "symbol", "url", "scraped_at")
    return stories.crawl_finds(pages, _stored(extracted, "extracted-stories"))


def article_history(spark: SparkSession, folder: str) -> DataFrame:
    arrivals = _stored(_arrivals(spark, folder).select("seq", "url", *merge.STATE), "history-arrivals")
    return _stored(merge.article_history(tables.article_store(spark, folder), arrivals), "article-history")


def company_news(spark: SparkSession, folder: str) -> DataFrame:
    articles, names = tables.article_store(spark, folder), search.company_names(tables.watchlist(spark, folder))
    return search.company_news(articles, names, _stored(search.word_weights(articles, names), "word-weights"))
