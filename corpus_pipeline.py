"""From crawled documents to training sequences, in five stages.

1. ``language``: documents whose language can't be told go.
2. ``exact_copies``: of equal texts one row stays.
3. ``similar_texts``: of each group of similar texts the smallest doc_id stays.
4. ``mix``: sources are brought to their target weights; a document may repeat.
5. ``pack``: token sequences whose lengths are powers of two.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last
keep the columns of ``docs``. Every stage may get an empty table, null values and
repeated rows, as its operator describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.llm import dedup, jaccard, language, mixing, pack, tokens
from newsflow.llm.corpus import prepare, read_table, stage


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    prepare(spark)
    return language.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    prepare(spark)
    return dedup.drop_copies(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    prepare(spark)
    return jaccard.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    prepare(spark)
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    prepare(spark)
    return pack.pack(docs, tokens.default_path("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_identified_languages),
    ("exact_copies", drop_exact_copies),
    ("similar_texts", drop_similar_texts),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``, each written before the next."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
