"""Incremental secret scans over every version of a corpus.

Versions are addressed by their content: equal texts are one blob, whatever
their paths. A ledger keeps, for each blob and each version of a rule, where the
rule matched. A scan reads only blobs that some current rule version has not
seen yet, appends what it finds, and joins the ledger back to all paths. New
paths of a known text, and repeated scans, cost no matching; a changed rule is
given a new version and run over every blob once.

A null text is an empty blob. Paths may repeat or be null. An empty table gives
no rows. Positions count characters (code points); an end is exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.corpus import read_table, stage
from newsflow.session import work_dir
from newsflow.sources.store import folder_bytes

LEDGER = "blob binary, rule string, rule_version int, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1


# Where a run is too short, so is any part of it; a least length in the pattern then
# finds the same spans without listing every single letter from a to f.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=12, group=2),
    Rule("access", r"AKIA[A-Z0-9]{14,}", least=18),
    Rule("hex", r"[0-9a-f]{16,}", least=16),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches: leftmost matches that don't overlap, weak ones dropped.

    The text between matches has known lengths, and so have the matches; their
    running total gives the positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    pairs = F.arrays_zip(found.alias("match"), F.slice(between, F.lit(1), F.size(found)).alias("gap"))
    span = "struct<start:int,end:int,strong:boolean>"

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        part = F.regexp_extract(pair["match"], rule.pattern, rule.group)
        new = F.struct(start.alias("start"), end.alias("end"), (F.length(part) >= rule.least).alias("strong"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(new.cast(span))).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    spans = F.aggregate(pairs, begin, step)["spans"]
    strong = F.transform(F.filter(spans, lambda s: s["strong"]),
                         lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), strong).otherwise(
        F.array().cast("array<struct<start:int,end:int>>"))


def blob_of(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def current(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger entries of the current version of each rule."""
    wanted = F.lit(False)
    for rule in rules:
        wanted = wanted | ((F.col("rule") == rule.name) & (F.col("rule_version") == rule.version))
    return ledger.where(wanted)


def scan(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings for every row of ``versions`` (path, text), after scanning what is new.

    Returns path, blob and findings, an array of (start, rule_no, rule, end) in
    that order; rules are numbered as listed.
    """
    spark = versions.sparkSession
    texts = versions.select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    paths = stage(texts.select("path", blob_of(F.col("text")).alias("blob")), "secret-paths")

    # One path for each blob that some rule version has not seen.
    unseen = paths.groupBy("blob").agg(F.min("path").alias("path"))
    if folder_bytes(spark, ledger_path):
        seen = current(spark.read.schema(LEDGER).parquet(ledger_path), rules).groupBy("blob").agg(
            F.collect_set("rule").alias("seen"))
        unseen = unseen.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        unseen = unseen.where(F.size("seen") < len(rules))
    else:
        unseen = unseen.withColumn("seen", F.array().cast("array<string>"))

    addressed = texts.withColumn("blob", blob_of(F.col("text")))
    todo = addressed.alias("t").join(
        unseen.alias("u"), F.col("t.path").eqNullSafe(F.col("u.path")) & (F.col("t.blob") == F.col("u.blob")))
    entries = F.array(*[
        F.when(~F.array_contains("u.seen", rule.name),
               F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.version).alias("rule_version"),
                        find_spans(F.col("t.text"), rule).alias("spans")))
        for rule in rules])
    (todo.select(F.col("t.blob").alias("blob"), F.explode(F.array_compact(entries)).alias("entry"))
     .select("blob", "entry.*").write.mode("append").parquet(ledger_path))

    # A blob may have been entered twice by rows that share path and text.
    number = F.array_position(F.array(*[F.lit(r.name) for r in rules]), F.col("rule")).cast("int")
    hits = (current(spark.read.schema(LEDGER).parquet(ledger_path), rules).where(F.size("spans") > 0)
            .withColumn("number", number)
            .select("blob", F.transform("spans", lambda s: F.struct(
                s["start"].alias("start"), F.col("number").alias("rule_no"), F.col("rule").alias("rule"),
                s["end"].alias("end"))).alias("found"))
            .groupBy("blob").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("found")))).alias("findings")))
    hits = stage(hits, "secret-hits")
    nothing = F.array().cast(hits.schema["findings"].dataType)
    return paths.join(hits, "blob", "left").select("path", "blob", F.coalesce("findings", nothing).alias("findings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the whole ``documents`` table with the standard rules and a new ledger."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("path"), "text")
    found = scan(docs, f"{work_dir(spark, 'secret-ledger')}/ledger")
    count = lambda name: F.size(F.filter("findings", lambda f: f["rule"] == name)).cast("long")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")
    return found.select(F.col("path").alias("doc_id"), *[count(r.name).alias(f"n_{r.name}") for r in RULES],
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
