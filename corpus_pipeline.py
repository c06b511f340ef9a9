"""From raw documents to token ids: filter, de-duplicate, decontaminate, redact and encode.

``run(spark, folder)`` applies ``STAGES`` in order to the documents table of
``folder``. Each stage's result is written to the cluster's shared folder
(``spark.checkpoint.dir``) and read again as the next stage's input, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.llm.byte_pairs import encoded
from alertlake.llm.decontamination import clean_documents
from alertlake.llm.near_duplicates import without_near_duplicates
from alertlake.llm.personal_data import without_personal_data
from alertlake.llm.quality_rules import good_documents
from alertlake.llm.queries import ranks_path
from alertlake.llm.storage import written


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts; n_chars follows the new text."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text: doc_id, n_tokens, and ids as little-endian 32-bit integers."""
    return encoded(docs, ranks_path()).select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus-pipeline")
    return docs
