"""Corpus queries over a folder of tables: each applies one operator to its whole table and returns a digest per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertlake.llm import (
    byte_pairs, decontamination, language_id, language_models, lexical_search, near_duplicates, personal_data, quality_rules,
    secret_scan, source_mixing,
)
from alertlake.llm.storage import written

#: Labels that are sent to every task, about 50 MB.
MOST_SENT = 2_000_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    """The rank file of the byte-level vocabulary in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _listed(spans: Column, kinds: list[str]) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")


def _counted(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s.fixed & (s.kind == kind))).cast("long")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words_per_shingle=3, min_percent=85)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside copies of benchmark passages, and which items they come from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_matches(docs, _table(spark, folder, "benchmark"))
    items = F.sort_array(F.array_distinct("matches.item_id"))
    return found.select("row.doc_id", "n_words", decontamination.n_words_hit().alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts behind the quality rules, and whether it passes."""
    return quality_rules.quality_report(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of its token ids and of the text they decode to."""
    ids = byte_pairs.encoded(_table(spark, folder, "documents"), ranks_path())
    return byte_pairs.decoded(ids, ranks_path()).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: personal data by kind, and where it stands."""
    kinds, spans = personal_data.KINDS, F.col("spans")
    found = personal_data.personal_spans(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", *[_counted(spans, i).alias(f"n_{kind}") for i, kind in enumerate(kinds)],
        F.sha2(_listed(F.filter(spans, lambda s: s.fixed), kinds), 256).alias("base_sha256"), _listed(spans, kinds).alias("spans"),
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets by kind, and where they stand."""
    kinds, spans = secret_scan.KINDS, F.col("spans")
    return secret_scan.secret_spans(_table(spark, folder, "documents")).select(
        "doc_id",
        *[F.size(F.filter(spans, _is_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(kinds[:3])],
        F.sha2(_listed(F.filter(spans, lambda s: s.kind < 3), kinds), 256).alias("base_sha256"), _listed(spans, kinds).alias("spans"),
    )


def _is_kind(kind: int):
    return lambda s: s.kind == kind


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: predicted language; two thirds of the documents teach, the rest are held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.trained(docs.where(~held_out))
    return language_id.predicted(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much more it reads like documents labelled good than like the others."""
    good = _table(spark, folder, "labels").groupBy("doc_id").agg((F.max("quality") == 1).alias("target")).where("target")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    # The models read the texts several times: few labels go to every task, many are joined once.
    if good.count() <= MOST_SENT:
        return language_models.scored(docs.join(F.broadcast(good), "doc_id", "left"))
    return language_models.scored(written(docs.join(good, "doc_id", "left"), "labelled-documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words a mix of one and a half times the corpus takes; sources weigh 3, 1, 2, repeating."""
    docs = _table(spark, folder, "documents")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, (3.0, 1.0, 2.0))), (place - 1) % 3 + 1)
    weights = docs.select("source").distinct().select("source", weight.alias("weight"))
    return source_mixing.words_taken(source_mixing.mixed(docs, weights, share=1.5, repeats=2))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that best match the words of each benchmark item."""
    return lexical_search.ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 20)
