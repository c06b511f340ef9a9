"""Full-text search of alert details over a stored word index.

The index is three tables: ``postings`` (which alert holds which word, how
often, and how long its details are), ``words`` (how many alerts hold each word)
and ``totals``. Postings are split into shelves by a hash of the word and sorted
by word inside each file, so a search reads only the shelves of its words, and
of those only the row groups that can hold them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.tokens import name_tokens

SHELVES = 32
POSTINGS = "doc_id string, word string, frequency long, length long, shelf int"

#: How fast repeats of a word stop adding to a score, and how much longer details count against it.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _shelf(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHELVES)).cast("int")


def postings(store: DataFrame) -> DataFrame:
    """(doc_id, word, frequency, length, shelf) per alert and word of its details; length counts all words, repeats included."""
    words = store.select("doc_id", name_tokens("details").alias("words"))
    each = words.select("doc_id", F.size("words").cast("long").alias("length"), F.explode("words").alias("word"))
    return each.groupBy("word", "doc_id", "length").agg(F.count(F.lit(1)).alias("frequency")).select(
        "doc_id", "word", "frequency", "length", _shelf(F.col("word")).alias("shelf")
    )


def write_index(store: DataFrame, path: str) -> str:
    """Write the word index of the details of ``store`` under ``path``."""
    rows = postings(store).hint("rebalance", "shelf").sortWithinPartitions("shelf", "word", "doc_id")
    rows.write.partitionBy("shelf").parquet(f"{path}/postings")
    found = store.sparkSession.read.schema(POSTINGS).parquet(f"{path}/postings")
    found.groupBy("word").agg(F.count(F.lit(1)).alias("alerts")).sort("word").write.parquet(f"{path}/words")
    totals = found.agg(F.coalesce(F.sum("frequency"), F.lit(0)).alias("words")).select(
        "words", F.lit(store.where(F.size(name_tokens("details")) > 0).count()).alias("alerts")
    )
    totals.write.parquet(f"{path}/totals")
    return path


def search(spark: SparkSession, index: str, text: str) -> DataFrame:
    """(doc_id, score) of the alerts whose details hold a word of ``text``; rare words and short details score higher.

    Words are as in name search, so case does not matter. Each alert adds up its
    words in the same order, so equal details score exactly equally.
    """
    asked = spark.range(1).select(F.array_sort(F.array_distinct(name_tokens(F.lit(text)))).alias("words")).first()["words"]
    held = {r.word: r.alerts for r in spark.read.parquet(f"{index}/words").where(F.col("word").isin(asked)).collect()}
    totals = spark.read.parquet(f"{index}/totals").first()
    shelf, word = F.col("shelf"), F.col("word")
    hits = spark.read.schema(POSTINGS).parquet(f"{index}/postings").where(
        reduce(Column.__or__, [(shelf == _shelf(F.lit(w))) & (word == w) for w in held], F.lit(False))
    )
    per_alert = hits.groupBy("doc_id", "length").agg(F.lit(0).alias("none"), *[
        F.max(F.when(word == w, F.col("frequency"))).alias(f"f{i}") for i, w in enumerate(held)
    ])
    score = F.lit(0.0)
    for i, alerts in enumerate(held.values()):
        f, n = F.col(f"f{i}"), totals["alerts"]
        rarity = F.log(1 + (n - F.lit(alerts).cast("double") + 0.5) / (F.lit(alerts) + 0.5))
        length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") * n / F.lit(totals["words"])
        score = score + F.coalesce(rarity * (SATURATION + 1) * f / (f + SATURATION * length), F.lit(0.0))
    return per_alert.select("doc_id", score.alias("score"))
