"""Task decoding: hand-written envelopes and a row-by-row check against a
plain-Python decoder written independently from the Spark one."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from newsflow.functions import timefmt
from newsflow.operators import tasks
from newsflow.sources import tables

from conftest import folder

FIXTURE = ('{"type":"consume","params":{"article":{"Title":"T","URL":"https://news.example.com/n/1",'
           '"Text":"","SiteName":"yahoo","symbol":"","scraped_at":"2024-01-01T01:00:00.123456+01:00",'
           '"created_at":"0001-01-01T00:00:00Z"},"source":"yahoo","symbol":"S1"},'
           '"created_at":"2024-01-01T00:00:01Z"}')

RFC = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?"
                 r"(Z|([+-])(\d{2}):(\d{2}))")
ZERO = dt.datetime(1, 1, 1)
EPOCH = dt.datetime(1970, 1, 1)


def micros(t):
    """Microseconds since the epoch; Python cannot collect year-1 datetimes from Spark."""
    return None if t is None else (t - EPOCH) // dt.timedelta(microseconds=1)


def parse_time(s):
    m = RFC.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, sec = (int(m.group(i)) for i in range(1, 7))
    if h > 23 or mi > 59 or sec > 59:
        return None
    try:
        base = dt.datetime(y, mo, d, h, mi, sec)
    except ValueError:
        return None
    frac = (m.group(7) or "").ljust(9, "0")
    nanos = int(frac)
    micros = nanos // 1000 + (1 if nanos % 1000 >= 500 else 0)
    if m.group(8) != "Z":
        oh, om = int(m.group(10)), int(m.group(11))
        if oh > 23 or om > 59:
            return None
        sign = -1 if m.group(9) == "-" else 1
        base -= sign * dt.timedelta(hours=oh, minutes=om)
    return base + dt.timedelta(microseconds=micros)


def get_ci(obj, name):
    keys = [k for k in obj if k.lower() == name]
    return (True, obj[max(keys)]) if keys else (False, None)


# An invented message with every part that is needed.
GOOD = ('{"type": "consume", "params": {"symbol": "S", "source": "yahoo", "article": '
        '{"Title": "t", "URL": "u", "scraped_at": "2026-03-01T00:00:00Z"}}}')


def last_spelling(obj, name):
    """The value of the spelling of ``name`` that a document writes last."""
    keys = [k for k in obj if k.lower() == name]
    return (True, obj[keys[-1]]) if keys else (False, None)


def reject(value):
    raise ValueError(value)


def py_decode(payload):
    """(reason, symbol, source, title, url, text, site_name, scraped_at)."""
    try:
        doc = json.loads(payload, parse_constant=reject)
    except ValueError:
        return ("bad_json",) + (None,) * 7
    if doc is not None and not isinstance(doc, dict):
        return ("bad_json",) + (None,) * 7
    doc = doc or {}
    ok = True
    has, v = last_spelling(doc, "type")
    ok &= not has or v is None or isinstance(v, str)
    typ = v if isinstance(v, str) else ""
    has, v = last_spelling(doc, "created_at")
    ok &= not has or v is None or (isinstance(v, str) and parse_time(v) is not None)
    has, v = last_spelling(doc, "id")
    ok &= not has or v is None or isinstance(v, str)
    has, v = last_spelling(doc, "priority")
    ok &= not has or v is None or (isinstance(v, int) and not isinstance(v, bool))
    has, params = last_spelling(doc, "params")
    ok &= not has or params is None or isinstance(params, dict)
    if not ok:
        return ("bad_json",) + (None,) * 7
    params = params or {}
    for key, reason in (("symbol", "missing_symbol"), ("source", "missing_source")):
        if key not in params:
            return (reason,) + (None,) * 7
    if typ != "consume":
        return ("wrong_type",) + (None,) * 7
    if "article" not in params:
        return ("missing_article",) + (None,) * 7
    art = params["article"]
    if art is not None and not isinstance(art, dict):
        return ("bad_article",) + (None,) * 7
    art = art or {}
    out = {}
    for name in ("title", "url", "text", "sitename", "symbol"):
        has, v = get_ci(art, name)
        if has and v is not None and not isinstance(v, str):
            return ("bad_article",) + (None,) * 7
        out[name] = v if isinstance(v, str) else ""
    times = {}
    for name in ("scraped_at", "created_at"):
        has, v = get_ci(art, name)
        if has and v is not None and not (isinstance(v, str) and parse_time(v) is not None):
            return ("bad_article",) + (None,) * 7
        times[name] = parse_time(v) if isinstance(v, str) else ZERO

    def text(v):
        if v is None:
            return "<nil>"
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, str):
            return v
        return str(v) if not isinstance(v, (dict, list)) else json.dumps(v, separators=(",", ":"))
    return (None, text(params["symbol"]), text(params["source"]), out["title"], out["url"],
            out["text"], out["sitename"], micros(times["scraped_at"]))


def decoded_rows(df):
    from pyspark.sql import functions as F
    out = tasks.decode_tasks(df).withColumn("scraped_at", F.unix_micros("scraped_at"))
    return {r.seq: r for r in out.collect()}


def spark_rows(spark, rows):
    return decoded_rows(spark.createDataFrame(rows, "seq long, queue string, payload string"))


def test_fixture_envelope(spark):
    r = spark_rows(spark, [(1, "task:consume", FIXTURE)])[1]
    assert (r.reject_reason, r.symbol, r.source, r.title, r.text) == (None, "S1", "yahoo", "T", "")
    assert r.scraped_at == micros(dt.datetime(2024, 1, 1, 0, 0, 0, 123456))


def _drop(payload, path):
    doc = json.loads(payload)
    target = doc
    for key in path[:-1]:
        target = target[key]
    del target[path[-1]]
    return json.dumps(doc)


def _set(payload, path, value):
    doc = json.loads(payload)
    target = doc
    for key in path[:-1]:
        target = target[key]
    target[path[-1]] = value
    return json.dumps(doc)


CASES = [
    (FIXTURE[:60], "bad_json"),
    ("", "bad_json"),
    ("null", "missing_symbol"),
    ("[1, 2]", "bad_json"),
    (_drop(FIXTURE, ["params", "symbol"]), "missing_symbol"),
    (_drop(FIXTURE, ["params", "source"]), "missing_source"),
    (_drop(FIXTURE, ["params", "article"]), "missing_article"),
    (_set(FIXTURE, ["type"], "api_call"), "wrong_type"),
    (_drop(_set(FIXTURE, ["type"], "api_call"), ["params", "symbol"]), "missing_symbol"),
    (_set(FIXTURE, ["params", "article", "Title"], 5), "bad_article"),
    (_set(FIXTURE, ["params", "article"], "a string"), "bad_article"),
    (_set(FIXTURE, ["params", "article", "scraped_at"], "2024-01-01"), "bad_article"),
    (_set(FIXTURE, ["created_at"], "2024-01-01"), "bad_json"),
    (_set(FIXTURE, ["params", "symbol"], 5), None),
    (_set(FIXTURE, ["params", "symbol"], None), None),
    (_set(FIXTURE, ["params", "article", "Title"], ""), None),
    (_set(FIXTURE, ["params", "article"], None), None),
    (FIXTURE.replace('"type":"consume"', '"type":"api_call","type":"consume"'), None),
    (FIXTURE.replace('"Title"', '"title"').replace('"URL"', '"url"'), None),
]


def test_reject_reasons(spark):
    got = spark_rows(spark, [(i, "task:consume", p) for i, (p, _) in enumerate(CASES)])
    for i, (payload, reason) in enumerate(CASES):
        assert got[i].reject_reason == reason, payload
        assert got[i].reject_reason == py_decode(payload)[0], payload
    assert got[13].symbol == "5" and got[14].symbol == "<nil>"
    assert got[16].title == "" and got[16].scraped_at == micros(ZERO)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_plain_python_decoder(spark, data_root, scale):
    log = tables.task_log(spark, folder(data_root, scale))
    decoded = decoded_rows(log)
    payloads = {r.seq: r.payload for r in log.select("seq", "payload").collect()}
    assert decoded.keys() == payloads.keys()
    for seq, payload in payloads.items():
        r = decoded[seq]
        got = (r.reject_reason, r.symbol, r.source, r.title, r.url, r.text, r.site_name,
               r.scraped_at)
        assert got == py_decode(payload), payload


def test_publish_then_decode_round_trip(spark):
    rows = [(7, 1, "yahoo", "S1", "T é \"q\"", "https://x.test/a", "", "yahoo",
             dt.datetime(2026, 3, 1, 12, 0, 0, 1)),
            (7, 2, "yahoo", " s2", "T2", "https://x.test/b?x=1", "body", "yahoo",
             dt.datetime(1, 1, 1))]
    extracted = spark.createDataFrame(
        rows, "page_id long, item_pos int, source string, symbol string, title string, "
              "url string, text string, site_name string, scraped_at timestamp")
    env = tasks.publish_tasks(extracted).withColumn("seq", F.col("item_pos").cast("long"))
    back = decoded_rows(env.select("seq", "queue", "payload"))
    for r in env.withColumn("scraped_at", F.unix_micros("scraped_at")).collect():
        d = back[r.seq]
        assert d.reject_reason is None
        assert (d.symbol, d.title, d.url, d.text, d.site_name, d.scraped_at) == (
            r.symbol, r.title, r.url, r.text, r.site_name, r.scraped_at)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accepted_and_rejected_partition_the_consume_queue(spark, data_root, scale):
    log = tables.task_log(spark, folder(data_root, scale))
    consume = {r.seq for r in log.filter(log.queue == tasks.CONSUME_QUEUE).select("seq").collect()}
    accepted = [r.seq for r in tasks.to_article_rows(log).select("seq").collect()]
    rejected = [r.seq for r in tasks.rejected_tasks(log).select("seq").collect()]
    assert len(accepted) + len(rejected) == len(consume)
    assert set(accepted) | set(rejected) == consume
    assert not set(accepted) & set(rejected)


@pytest.mark.parametrize("payload, accepted", [
    (GOOD, True), (GOOD + " \n", True), (GOOD + " garbage", False), (GOOD + "{}", False),
    (GOOD + "}", False), (GOOD + "," + GOOD, False), (GOOD + "],[" + GOOD, False), (GOOD + "]", False),
    (GOOD[:-1] + ', "Type": "other"}', False), ('{"Type": "other", ' + GOOD[1:], True),
])
def test_whole_payload_and_last_spelling_count(spark, payload, accepted):
    log = spark.createDataFrame([(1, "task:consume", payload)], "seq long, queue string, payload string")
    row = tasks.decode_tasks(log).first()
    assert (row.reject_reason is None) == accepted


def test_numbers_as_symbols(spark):
    """A number is written with as few digits as identify it, plain or with an exponent by its size."""
    numbers = {"0": "0", "5": "5", "-12.50": "-12.5", "1e2": "100", "0.0001": "0.0001", "0.00001": "1e-05", "999999": "999999",
               "1000000": "1e+06", "1500000": "1.5e+06", "0.1": "0.1", "123456.789": "123456.789",
               "12345678901234567890": "1.2345678901234567e+19", "1e21": "1e+21", "0.30000000000000004": "0.30000000000000004"}
    rows = [(i, "task:consume", FIXTURE.replace('"symbol":"S1"', f'"symbol":{n}')) for i, n in enumerate(numbers)]
    decoded = tasks.decode_tasks(spark.createDataFrame(rows, "seq long, queue string, payload string"))
    assert [r.symbol for r in decoded.orderBy("seq").collect()] == list(numbers.values())


def test_times_of_any_precision_and_offset(spark):
    times = {"2026-03-01T20:00:19.1234565000Z": "2026-03-01 20:00:19.123457",
             "2026-03-01T20:00:19.99999951+23:00": "2026-02-28 21:00:20",
             "2026-03-01T20:00:19-00:30": "2026-03-01 20:30:19",
             "2026-03-01T20:00:19+24:00": None, "2026-02-30T00:00:00Z": None, "2026-03-01T24:00:00Z": None, "2026-03-01": None}
    rows = [(i, "task:consume", FIXTURE.replace("2024-01-01T01:00:00.123456+01:00", t)) for i, t in enumerate(times)]
    decoded = tasks.decode_tasks(spark.createDataFrame(rows, "seq long, queue string, payload string"))
    got = decoded.select("seq", "reject_reason", F.col("scraped_at").cast("string").alias("t")).orderBy("seq").collect()
    assert [r.t for r in got] == list(times.values())
    assert [r.reject_reason for r in got] == [None if t else "bad_article" for t in times.values()]


def test_a_payload_is_parsed_once(spark):
    log = spark.createDataFrame([(1, tasks.CONSUME_QUEUE, "{}")], "seq long, queue string, payload string")
    plan = tasks.decode_messages(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1


def test_cast_times_equal_times_read_by_fields(spark):
    texts = ["0000-01-01T00:00:00Z", "0001-01-01T00:00:00Z", "0001-01-01T00:00:00+17:59", "2024-02-30T00:00:00Z",
             "2024-02-29T24:00:00Z", "2024-02-29T23:59:60Z", "1582-10-10T00:00:00Z", "1969-12-31T23:59:59.5Z",
             "2024-01-01T00:00:00.123456-04:30", "2024-01-01T00:00:00.1234567Z", "2024-01-01T00:00:00+23:00"]
    times = spark.createDataFrame([(t,) for t in texts], "t string")
    both = times.select("t", timefmt.rfc3339_to_timestamp(F.col("t")).alias("a"), timefmt._by_fields(F.col("t")).alias("b"))
    assert both.where("not (a <=> b)").count() == 0
    assert both.where("a is not null").count() == 8
