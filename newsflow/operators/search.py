"""Articles that match the names of watched companies, whatever symbol they are filed under.

An article scores for each word of a name that it holds: more for rare words and
for repeated ones, less in long articles (BM25 with k1 = 1.2 and b = 0.75).

Common words such as "inc" occur in very many articles and names. Pairing them all
is avoided: the tenth best article for any one word of a name is a score that the
name's tenth best article reaches at least. Words that can't reach it even together
need no search of their own; they only add to the articles found by the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEST = 10
ROUNDING = 2e-6  # scores are rounded to six decimals before they are ranked


def words(text: Column) -> Column:
    """Runs of letters and decimal digits, lower-cased; none for NULL."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.transform(runs, F.lower)


def company_names(watchlist: DataFrame) -> DataFrame:
    """Distinct names of enabled stocks with their distinct words, sorted."""
    return (watchlist.filter("enabled").select("name").distinct()
            .select("name", F.array_sort(F.array_distinct(words(F.col("name")))).alias("words")))


def word_weights(articles: DataFrame, names: DataFrame) -> DataFrame:
    """What each word of some name adds to the score of each article that holds it: id, word, weight."""
    texts = articles.select("id", F.concat(words(F.col("title")), words(F.col("text"))).alias("words"))
    texts = texts.withColumn("length", F.size("words"))
    totals = texts.agg(F.count(F.lit(1)).alias("articles"), F.avg("length").alias("mean_length"))
    vocabulary = names.select(F.explode("words").alias("word")).distinct()
    held = (texts.select("id", "length", F.explode("words").alias("word")).join(vocabulary, "word", "left_semi")
            .groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("times")))
    holders = held.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (F.col("articles") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean_length"))
    # ``totals`` is a single row.
    return (held.join(holders, "word").crossJoin(totals)
            .select("id", "word", (rarity * 2.2 * F.col("times") / (F.col("times") + length)).alias("weight")))


def searched_words(weights: DataFrame, names: DataFrame, best: int = BEST) -> DataFrame:
    """Distinct word lists of ``names`` with the words that must be searched for: words, searched."""
    ranked = weights.withColumn("rank", F.row_number().over(Window.partitionBy("word").orderBy(F.desc("weight"))))
    bounds = ranked.filter(F.col("rank") <= best).groupBy("word").agg(
        F.max("weight").alias("most"), F.max(F.when(F.col("rank") == best, F.col("weight"))).alias("reached"))
    listed = (names.select("words").distinct().select("words", F.explode("words").alias("word")).join(bounds, "word"))
    together = F.sum("most").over(Window.partitionBy("words").orderBy("most", "word")
                                  .rowsBetween(Window.unboundedPreceding, 0))
    reached = F.coalesce(F.max("reached").over(Window.partitionBy("words")), F.lit(0.0))
    return (listed.select("words", "word", (together + ROUNDING >= reached).alias("needed")).filter("needed")
            .groupBy("words").agg(F.sort_array(F.collect_list("word")).alias("searched")))


def company_news(articles: DataFrame, names: DataFrame, weights: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` articles for each name: name, rank, id, title, symbol, score.

    ``weights`` is the stored result of :func:`word_weights`, which is read several times.
    """
    searches = searched_words(weights, names, best)
    held = weights.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("word", "weight"))).alias("held"))
    # The names go to the articles: shuffled by word, each article would travel with
    # all its weights once for every word it holds.
    found = (held.select("id", "held", F.explode(F.map_keys("held")).alias("word"))
             .join(F.broadcast(searches.select("*", F.explode("searched").alias("word"))), "word")
             # An article that holds several searched words counts at the first of them.
             .filter(F.col("word") == F.element_at(
                 F.filter("searched", lambda w: F.map_contains_key(F.col("held"), w)), 1)))
    score = F.aggregate("words", F.lit(0.0), lambda total, w: total + F.coalesce(F.col("held")[w], F.lit(0.0)))
    order = Window.partitionBy("words").orderBy(F.desc("score"), "id")
    top = (found.select("words", "id", F.round(score, 6).alias("score")).filter("score > 0")
           .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best))
    return (names.join(top, "words").join(articles.select("id", "title", "symbol"), "id")
            .select("name", F.col("rank").cast("int").alias("rank"), "id", "title", "symbol", "score"))


COMPANY_NEWS_SQL = r"""
WITH names AS (
  SELECT name, unnest(list_distinct(list_transform(regexp_extract_all(name, '[\p{L}\p{Nd}]+'), lambda w: lower(w)))) AS word
  FROM (SELECT DISTINCT name FROM watchlist WHERE enabled)),
texts AS (
  SELECT id, list_transform(regexp_extract_all(title || ' ' || coalesce(text, ''), '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
  FROM article_store),
totals AS (SELECT count(*) AS articles, avg(len(words)) AS mean_length FROM texts),
held AS (
  SELECT id, length, word, count(*) AS times
  FROM (SELECT id, len(words) AS length, unnest(words) AS word FROM texts) GROUP BY ALL),
holders AS (SELECT word, count(*) AS holders FROM held GROUP BY word),
scores AS (
  SELECT name, id, round(sum(ln(1 + (articles - holders + 0.5) / (holders + 0.5)) * 2.2 * times
                             / (times + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
  FROM names JOIN held USING (word) JOIN holders USING (word), totals GROUP BY name, id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY score DESC, id) AS rank FROM scores WHERE score > 0)
SELECT name, CAST(rank AS INTEGER) AS rank, id, title, symbol, score
FROM ranked JOIN article_store USING (id) WHERE rank <= 10
"""
