"""Message templates behind free-text details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake import schema as S

VARIABLE = "<*>"


def details_templates(raw: DataFrame, percent: float = 1.0) -> DataFrame:
    """The templates of ``raw`` (ingest_seq, details), each with how many alerts follow it and an example.

    A word is part of the template if at least ``percent`` of all texts have it at
    the same position; other words vary. At most 100 / percent words can be so
    common at one position, so the common words of all positions number at most
    that many times the mean length of a text, and go to every task as a set.
    """
    words = F.array_remove(F.split("details", S.ASCII_SPACE_RUN), "")
    texts = raw.where("details is not null").select("ingest_seq", "details", words.alias("words"))
    total = texts.count()
    placed = texts.select(F.posexplode("words").alias("place", "word")).groupBy("place", "word").agg(F.count(F.lit(1)).alias("n"))
    common = [f"{r.place} {r.word}" for r in placed.where(F.col("n") * 100 >= total * percent).collect()]
    shown = F.transform("words", lambda w, i: F.when(F.concat_ws(" ", i, w).isin(common), w).otherwise(VARIABLE))
    return texts.select("ingest_seq", "details", F.array_join(shown, " ").alias("template")).groupBy("template").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("details").alias("distinct_details"), F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"), F.min_by("details", "ingest_seq").alias("example"),
    )
