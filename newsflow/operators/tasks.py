"""Task envelopes: publishing, decoding, validation and quarantine.

A consume message is the JSON envelope
``{"type":"consume","params":{"article":{...},"source":...,"symbol":...},"created_at":...}``.
Decoding follows the Go decoder that consumes the queue:

* the payload must be JSON; a repeated key keeps its last value;
* envelope keys and article keys match case-insensitively, ``params`` keys
  exactly;
* a JSON null leaves a field at its zero value (``''`` or the year-1 time);
* a field of the wrong JSON type fails the whole decode.

The first failing check names the rejection: ``bad_json``, ``missing_symbol``,
``missing_source``, ``wrong_type``, ``missing_article``, ``bad_article``.
Everything is built-in variant and higher-order expressions, so decoding runs
inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.timefmt import JSON_TIME_OPTIONS, ZERO_TIME, rfc3339_to_timestamp, zero_time
from newsflow.functions.partitioning import spread_small
from newsflow.session import ensure_settings

CONSUME_QUEUE = "task:consume"
INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _object(v: Column) -> Column:
    """The JSON object held by variant ``v`` as a map, NULL if not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _reversed_lower_keys(m: Column) -> Column:
    """``m``'s keys lower-cased, last key first; computed once per map."""
    return F.reverse(F.transform(F.map_keys(m), lambda k: F.lower(k)))


def _get_ci(m: Column, reversed_keys: Column, name: str) -> Column:
    """Value of key ``name`` in map ``m``, matching the key case-insensitively.

    ``reversed_keys`` is :func:`_reversed_lower_keys` of ``m``. When several
    spellings are present the greatest key in byte order wins, which is the
    one Go's decoder assigns last after its sorted re-encoding.
    """
    from_end = F.array_position(reversed_keys, F.lit(name.lower()))
    index = F.size(reversed_keys) - from_end + 1
    return F.when(from_end > 0, F.element_at(F.map_values(m), index.cast("int")))


def _last_spelling(m: Column, written_keys: Column, name: str) -> Column:
    """Value of the key of ``m`` that was written last among the spellings of ``name``."""
    spellings = F.filter(written_keys, lambda k: F.lower(k) == name.lower())
    return F.try_element_at(m, F.try_element_at(spellings, F.lit(-1)))


def _sealed_json(payload: Column, seal: Column) -> Column:
    """An array of the JSON value of ``payload`` and ``seal``, a checksum of it."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), seal, F.lit('"]')))


def _whole_json(sealed: Column, seal: Column) -> Column:
    """The JSON value in :func:`_sealed_json`, NULL if anything but white space follows it.

    The parser stops after the first value. Put first in an array that a
    checksum of the payload closes, a payload that ends early or holds several
    values moves the checksum from its place.
    """
    whole = F.try_variant_get(sealed, "$[1]", "string") == seal
    return F.when(whole, F.try_variant_get(sealed, "$[0]", "variant"))


def _get(m: Column, name: str) -> Column:
    return F.try_element_at(m, F.lit(name))


def _is_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def _null_or_object(v: Column, as_map: Column) -> Column:
    """Whether ``v``, which is ``as_map`` if it is an object, is absent, null or an object."""
    return v.isNull() | _is_null(v) | as_map.isNotNull()


def _kind(v: Column) -> Column:
    """JSON type of a variant value: OBJECT<...>, STRING, BIGINT, VOID, ...; NULL if absent."""
    return F.schema_of_variant(v)


def _string(v: Column, kind: Column) -> Column:
    return F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))


def _shortest(number: Column, style: str, most_digits: int) -> Column:
    """``number`` in printf style ``e`` or ``f`` with as few decimals as identify it."""
    written = F.transform(F.sequence(F.lit(0), F.lit(most_digits)), lambda digits: F.call_function(
        "format_string", F.concat(F.lit("%."), digits.cast("string"), F.lit(style)), number))
    return F.get(F.filter(written, lambda text: text.cast("double") == number), F.lit(0))


def number_text(number: Column) -> Column:
    """A double as the consumer writes it: ``5``, ``0.25``, ``1.5e+06``."""
    size = F.abs(number)
    plain = (size == 0) | ((size >= 0.0001) & (size < 1_000_000))
    return F.when(plain, _shortest(number, "f", 20)).otherwise(_shortest(number, "e", 16))


ENVELOPE_KEYS = ["type", "created_at", "id", "priority", "params"]
ARTICLE_KEYS = {"title": "title", "url": "url", "text": "text", "site_name": "sitename",
                "article_symbol": "symbol", "scraped_at": "scraped_at",
                "article_created_at": "created_at"}
TEXT_FIELDS = ["title", "url", "text", "site_name", "article_symbol"]
TIME_FIELDS = ["scraped_at", "article_created_at"]


def decode_messages(tasks: DataFrame) -> DataFrame:
    """Decode task-log rows (seq, queue, payload) into typed fields.

    Returns seq, queue, payload, reject_reason, symbol, source, title, url,
    text, site_name, scraped_at and published_at (the envelope's own time,
    NULL when absent). Field columns are NULL on rejected rows.

    Each stage computes a value once and later stages refer to it by name, so
    the generated code stays small.
    """
    ensure_settings(tasks.sparkSession)
    c = F.col
    base = ["seq", "queue", "payload"]
    df = spread_small(tasks).select(*base, F.md5("payload").alias("seal"))
    df = df.select(*base, "seal", _sealed_json(c("payload"), c("seal")).alias("sealed"))
    df = df.select(*base, _whole_json(c("sealed"), c("seal")).alias("v"))
    df = df.select(*base, "v", _object(c("v")).alias("env"), F.json_object_keys("payload").alias("env_keys"))
    # What is left to check of an object is noted once its fields are out, so that rows
    # don't carry it, and all it holds, to the end.
    fields = [*base, "env_ok"]
    df = df.select(*base, (c("v").isNotNull() & (c("env").isNotNull() | _is_null(c("v")))).alias("env_ok"),
                   *[_last_spelling(c("env"), c("env_keys"), k).alias(f"e_{k}") for k in ENVELOPE_KEYS])
    fields += [f"e_{k}" for k in ENVELOPE_KEYS if k != "params"]
    df = df.select(*fields, "e_params", _object(c("e_params")).alias("params"))
    df = df.select(*fields, _null_or_object(c("e_params"), c("params")).alias("params_ok"),
                   _get(c("params"), "symbol").alias("symbol_v"),
                   _get(c("params"), "source").alias("source_v"),
                   _get(c("params"), "article").alias("article_v"))
    fields += ["params_ok", "symbol_v", "source_v"]
    df = df.select(*fields, "article_v", _object(c("article_v")).alias("article"))
    df = df.select(*fields, "article_v", "article", _reversed_lower_keys(c("article")).alias("article_keys"))
    df = df.select(*fields, c("article_v").isNull().alias("no_article"),
                   _null_or_object(c("article_v"), c("article")).alias("article_ok"),
                   *[_get_ci(c("article"), c("article_keys"), key).alias(f"a_{name}")
                     for name, key in ARTICLE_KEYS.items()])
    valued = [f"e_{k}" for k in ENVELOPE_KEYS if k != "params"] + [f"a_{n}" for n in ARTICLE_KEYS] + [
        "symbol_v", "source_v"]
    df = df.select("*", *[_kind(c(v)).alias(f"k_{v}") for v in valued])
    strings = ["e_type", "e_created_at"] + [f"a_{n}" for n in ARTICLE_KEYS]
    df = df.select("*", *[_string(c(v), c(f"k_{v}")).alias(f"s_{v}") for v in strings])
    times = ["e_created_at", "a_scraped_at", "a_article_created_at"]
    df = df.select("*", *[rfc3339_to_timestamp(c(f"s_{v}")).alias(f"t_{v}") for v in times])

    def absent_or(v: str, ok: Column) -> Column:
        return c(v).isNull() | (c(f"k_{v}") == "VOID") | F.coalesce(ok, F.lit(False))

    def time_ok(v: str) -> Column:
        return absent_or(v, c(f"t_{v}").isNotNull())

    envelope_ok = (
        c("env_ok")
        & absent_or("e_type", c("k_e_type") == "STRING")
        & time_ok("e_created_at")
        & absent_or("e_id", c("k_e_id") == "STRING")
        & absent_or("e_priority", c("k_e_priority").isin(INTEGER_KINDS))
        & c("params_ok"))
    article_ok = c("article_ok")
    for name in TEXT_FIELDS:
        article_ok = article_ok & absent_or(f"a_{name}", c(f"k_a_{name}") == "STRING")
    for name in TIME_FIELDS:
        article_ok = article_ok & time_ok(f"a_{name}")
    reason = (F.when(~envelope_ok, "bad_json")
              .when(c("symbol_v").isNull(), "missing_symbol")
              .when(c("source_v").isNull(), "missing_source")
              .when(F.coalesce(c("s_e_type"), F.lit("")) != "consume", "wrong_type")
              .when(c("no_article"), "missing_article")
              .when(~article_ok, "bad_article"))
    df = df.select("*", reason.alias("reject_reason"))

    def keep(col: Column, name: str) -> Column:
        return F.when(c("reject_reason").isNull(), col).alias(name)

    def param_text(v: str) -> Column:
        # Strings as they are, JSON null as <nil>, numbers in short form.
        is_number = c(f"k_{v}").isin(INTEGER_KINDS + ["DOUBLE"]) | c(f"k_{v}").startswith("DECIMAL")
        return (F.when(c(f"k_{v}") == "VOID", F.lit("<nil>"))
                .when(is_number, number_text(F.try_variant_get(c(v), "$", "double")))
                .otherwise(F.try_variant_get(c(v), "$", "string")))

    decoded = F.struct(
        "reject_reason",
        keep(param_text("symbol_v"), "symbol"),
        keep(param_text("source_v"), "source"),
        *[keep(F.coalesce(c(f"s_a_{n}"), F.lit("")), n) for n in ("title", "url", "text", "site_name")],
        keep(F.coalesce(c("t_a_scraped_at"), zero_time()), "scraped_at"),
        keep(c("t_e_created_at"), "published_at"))
    # The decoded fields leave through a generator. Filters and aggregates on
    # them then stay above it instead of being pushed down and substituted
    # into the decoding expressions, which would copy the JSON parse into
    # every predicate.
    return df.select(*base, F.inline(F.array(decoded)))


def decode_tasks(tasks: DataFrame) -> DataFrame:
    """One row per message: typed article fields, or the first reject reason."""
    return decode_messages(tasks).select(
        "seq", "queue", "reject_reason", "symbol", "source", "title", "url", "text",
        "site_name", "scraped_at")


def validate_tasks(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages (see :func:`decode_messages`) into accepted and rejected.

    Accepted rows become article rows: seq, title, url, text ('' becomes
    NULL), site_name, symbol (the envelope's, not the article's own field),
    scraped_at, published_at. Rejected rows keep seq, queue and payload byte
    for byte, with the first failing ``reject_reason``. Every message is in
    exactly one of the two.
    """
    ok = F.col("reject_reason").isNull()
    accepted = decoded.filter(ok).select(
        "seq", "title", "url", F.nullif(F.col("text"), F.lit("")).alias("text"), "site_name",
        "symbol", "scraped_at", "published_at")
    rejected = decoded.filter(~ok).select("seq", "queue", "payload", "reject_reason")
    return accepted, rejected


def accepted_arrivals(tasks: DataFrame) -> DataFrame:
    """Accepted consume-queue messages as article rows, with their publish time."""
    consume = tasks.filter(F.col("queue") == CONSUME_QUEUE)
    return validate_tasks(decode_messages(consume))[0]


def to_article_rows(tasks: DataFrame) -> DataFrame:
    """Accepted consume-queue messages projected to stored article fields."""
    return accepted_arrivals(tasks).drop("published_at")


def rejected_tasks(tasks: DataFrame) -> DataFrame:
    """Consume-queue messages that cannot be ingested, payload kept byte for byte."""
    consume = tasks.filter(F.col("queue") == CONSUME_QUEUE)
    return validate_tasks(decode_messages(consume))[1]


def reject_summary(tasks: DataFrame) -> DataFrame:
    """Rejected messages per queue and reason, with the seq range of each."""
    return (decode_messages(tasks).filter(F.col("reject_reason").isNotNull())
            .groupBy("queue", "reject_reason")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq")))


def envelope(article: Column, source: Column, symbol: Column, created_at: Column) -> Column:
    """The consume envelope for one article struct, as a JSON string."""
    body = F.struct(
        F.lit("consume").alias("type"),
        F.struct(article.alias("article"), source.alias("source"), symbol.alias("symbol"))
        .alias("params"),
        created_at.alias("created_at"))
    return F.to_json(body, JSON_TIME_OPTIONS)


def publish_tasks(extracted: DataFrame) -> DataFrame:
    """Wrap every extracted article in a consume envelope.

    ``extracted`` has page_id, item_pos, source, symbol, title, url, text,
    site_name and scraped_at. The article's own symbol is empty and its
    created_at the zero time, as the scraper leaves them; the envelope's time
    is the fetch time plus ``item_pos`` microseconds, so it never decreases
    along a page.
    """
    article = F.struct(
        F.col("title").alias("Title"), F.col("url").alias("URL"), F.col("text").alias("Text"),
        F.col("site_name").alias("SiteName"), F.lit("").alias("symbol"),
        F.col("scraped_at").alias("scraped_at"), F.lit(ZERO_TIME).alias("created_at"))
    created = F.timestamp_micros(F.unix_micros("scraped_at") + F.col("item_pos").cast("long"))
    return extracted.select(
        "page_id", "item_pos", F.lit(CONSUME_QUEUE).alias("queue"),
        envelope(article, F.col("source"), F.col("symbol"), created).alias("payload"),
        "symbol", "title", "url", "text", "site_name", "scraped_at")


def seed_envelopes(stocks: DataFrame, task_type: str, source: str, created_at: Column) -> DataFrame:
    """One ``task:<task_type>`` envelope per stock row: queue, symbol, source, payload."""
    body = F.struct(
        F.lit(task_type).alias("type"),
        F.struct(F.col("symbol").alias("symbol"), F.lit(source).alias("source")).alias("params"),
        created_at.alias("created_at"))
    return stocks.select(F.lit(f"task:{task_type}").alias("queue"), "symbol",
                         F.lit(source).alias("source"),
                         F.to_json(body, JSON_TIME_OPTIONS).alias("payload"))


def seed_tasks(stocks: DataFrame, backlog: DataFrame, task_type: str, source: str = "yahoo",
               created_at: Column | None = None) -> DataFrame:
    """One new ``task:<task_type>`` per enabled watchlist row, unless the queue has work.

    ``backlog`` is the per-queue backlog (queue, pending, ...); when it reports
    pending work for the queue the result is empty, for every symbol at once.
    A queue the backlog does not list has nothing pending.
    """
    created_at = F.current_timestamp() if created_at is None else created_at
    enabled = stocks.filter(F.col("enabled")).select("symbol")
    busy = backlog.filter(F.col("pending") > 0).select("queue")
    return (seed_envelopes(enabled, task_type, source, created_at)
            .join(busy, "queue", "left_anti"))
