"""Models over alerts, trained and applied with Spark ML.

* A category classifier learns the five mapped threat categories from the
  words of threat names and details of labelled alerts, and predicts one for
  alerts whose category text maps to none of them.
* Behaviour clusters group sources by scaled volume, spread, port, hour and
  severity features with k-means.

Feature extraction (tokenising, hashing, scaling) and training run as Spark
jobs on the executors; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlake import schema as S
from alertlake.functions.tokens import name_tokens


def _words(df: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("threat_name", F.lit("")), F.coalesce("details", F.lit("")))
    return df.withColumn("words", F.coalesce(name_tokens(text), F.array()))


def labelled(raw: DataFrame) -> DataFrame:
    """Rows whose raw category is one of the five mapped names; the label is that name."""
    return _words(raw.where(F.col("threat_category").isin(*S.CATEGORY_LABELS.keys())))


def unlabelled(raw: DataFrame) -> DataFrame:
    """Rows whose category maps to none of the five names (missing included)."""
    cat = F.col("threat_category")
    return _words(raw.where(cat.isNull() | ~cat.isin(*S.CATEGORY_LABELS.keys())))


def category_pipeline(num_features: int = 1 << 14, reg: float = 0.01, max_iter: int = 30) -> Pipeline:
    indexer = StringIndexer(inputCol="threat_category", outputCol="label", handleInvalid="skip")
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, family="multinomial")
    return Pipeline(stages=[indexer, tf, idf, lr])


def train_category_model(raw: DataFrame, **params) -> PipelineModel:
    """Fit on the labelled rows. Their words are checkpointed once, so the label
    index, the IDF pass and every optimiser pass read tokens instead of
    re-running the tokeniser over whole details texts."""
    words = labelled(raw).select("threat_category", "words").checkpoint()
    return category_pipeline(**params).fit(words)


def predict_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(ingest_seq, threat_name, predicted_category, predicted_label, confidence)."""
    indexer = model.stages[0]
    # The label indexer is only needed for training; applying it would drop
    # rows whose category is not one of the learned labels.
    features_and_model = PipelineModel(stages=model.stages[1:])
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=indexer.labels)
    scored = to_name.transform(features_and_model.transform(rows))
    return scored.select(
        "ingest_seq",
        "threat_name",
        "predicted_category",
        F.coalesce(
            F.try_element_at(
                F.create_map(*[x for k, v in S.CATEGORY_LABELS.items() for x in (F.lit(k), F.lit(v))]),
                F.col("predicted_category"),
            ),
            F.lit(S.OTHER_CATEGORY),
        ).alias("predicted_label"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def category_classifier(raw: DataFrame, **params) -> DataFrame:
    """Train on labelled alerts and predict a category for every unmapped one."""
    model = train_category_model(raw, **params)
    return predict_categories(model, unlabelled(raw))


BEHAVIOUR_FEATURES = [
    "log_events",
    "distinct_destinations",
    "distinct_ports",
    "active_days",
    "active_hours",
    "mean_severity",
    "critical_share",
]


def source_features(cleaned: DataFrame) -> DataFrame:
    """Per known source: volume, spread, ports, activity and severity features."""
    rows = cleaned.where(F.col("src_ip") != S.UNKNOWN_IP)
    agg = rows.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("dst_ip").alias("distinct_destinations"),
        F.count_distinct("dst_port").alias("distinct_ports"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct("hour").alias("active_hours"),
        F.coalesce(F.avg("severity"), F.lit(5.0)).alias("mean_severity"),
        (F.count_if(F.col("severity") <= S.CRITICAL_THRESHOLD) / F.count(F.lit(1))).alias("critical_share"),
    )
    return agg.withColumn("log_events", F.log1p("events"))


def behaviour_clusters(cleaned: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """(src_ip, cluster, the features) with k-means over standardised features.

    The per-source features (one row per source) are checkpointed once, so the
    scaler fit, the k-means passes and the final assignment all read them
    instead of re-aggregating the alerts.
    """
    feats = source_features(cleaned).checkpoint()
    assembler = VectorAssembler(inputCols=BEHAVIOUR_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    out = model.transform(feats)
    return out.select("src_ip", F.col("cluster").cast("int").alias("cluster"), "events", *BEHAVIOUR_FEATURES[1:])
