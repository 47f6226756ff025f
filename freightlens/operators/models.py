"""Learned models over tracking mail, with Spark ML pipelines.

* :func:`train_tracking_classifier` learns from the upstream topic label which
  messages are tracking mail, using only the text a message carries (subject,
  tag-stripped body, sender and recipient domains): hashed term frequencies,
  IDF weighting and logistic regression, all distributed fit/transform stages.
* :func:`topic_clusters` groups cleaned bodies into k topics with k-means over
  L2-normalised TF-IDF vectors of hashed words, and names each topic by the words it has in
  excess.
* :func:`readiness_model` predicts which (carrier, customer) pairs stay
  automatable: features from the earlier part of the window, label from the
  later part, logistic regression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    RegexTokenizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.text import domain_of, strip_tags
from freightlens.functions.timeparts import day_start
from freightlens.session import checkpoint_dir


def message_text(df: DataFrame) -> DataFrame:
    """One text column from subject, tag-stripped body, sender and recipient domains."""
    rdoms = F.array_join(F.transform(F.coalesce("recipients", F.array().cast("array<string>")), domain_of), " ")
    text = F.concat_ws(
        " ",
        F.coalesce("subject", F.lit("")),
        strip_tags(F.col("email_text")),
        F.concat(F.lit("sender_"), F.coalesce(domain_of(F.col("sender")), F.lit(""))),
        rdoms,
    )
    return df.withColumn("text", text)


def tracking_label(df: DataFrame, topic: str = "tracking") -> DataFrame:
    return df.withColumn("label", F.lower("classification").contains(topic).cast("double"))


def classifier_pipeline(features: int = 1 << 18) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def split_by_time(df: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    ts = day_start(cutoff)
    return df.filter(F.col("time_sent_utc") < ts), df.filter(F.col("time_sent_utc") >= ts)


def train_tracking_classifier(messages: DataFrame, cutoff: dt.date, model_path: str | None = None):
    """Fit on messages sent before ``cutoff``; returns (model, held-out messages with text).

    ``messages`` has the ``text`` of :func:`message_text`. It is kept in the checkpoint folder, since fitting,
    prediction and the report each read it.
    """
    checkpoint_dir(messages.sparkSession)
    labelled = tracking_label(messages.filter(F.col("classification").isNotNull() & F.col("time_sent_utc").isNotNull()))
    rows = labelled.select("message_id", "time_sent_utc", "text", "label").checkpoint()
    train, held = split_by_time(rows, cutoff)
    # Each task shuffles a gradient over all features in every step, however few messages it has.
    model = classifier_pipeline().fit(train.coalesce(messages.sparkSession.sparkContext.defaultParallelism))
    if model_path:
        model.write().save(model_path)
    return model, train, held


def predict_tracking(model, held: DataFrame) -> DataFrame:
    scored = model.transform(held)
    score = vector_to_array("probability")[1]
    return scored.select("message_id", (score >= 0.5).alias("predicted"), score.alias("score"), "label")


def accuracy_report(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Held-out accuracy and the accuracy of always predicting the training majority."""
    majority = train.agg(F.avg("label") >= 0.5).scalar()
    joined = predictions.withColumn("_maj", majority)
    return joined.agg(
        F.avg((F.col("predicted") == (F.col("label") == 1)).cast("double")).alias("accuracy"),
        F.avg((F.col("_maj") == (F.col("label") == 1)).cast("double")).alias("majority_accuracy"),
        F.count(F.lit(1)).alias("held_out"),
    )


def topic_clusters(docs: DataFrame, k: int = 8, features: int = 1 << 14, terms: int = 6, seed: int = 7) -> DataFrame:
    """``docs(message_id, text)`` -> (message_id, topic, topic_terms).

    All words count. A topic is named by the words that it holds most of in excess of its share of all
    words, from grouped counts. Words are split once and kept in the checkpoint folder for all passes.
    """
    checkpoint_dir(docs.sparkSession)
    split = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tok", pattern=r"[^\p{L}]+", toLowercase=True, minTokenLength=3),
            StopWordsRemover(inputCol="tok", outputCol="words"),
        ]
    )
    words = split.fit(docs).transform(docs).select("message_id", "words").checkpoint()
    cluster = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
            KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed),
        ]
    )
    placed = cluster.fit(words).transform(words).select("message_id", F.col("topic").cast("int").alias("topic"), "words").checkpoint()
    counts = placed.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n"))
    overall = counts.groupBy("word").agg(F.sum("n").alias("everywhere"))
    sizes = counts.groupBy("topic").agg(F.sum("n").alias("size"))
    total = counts.agg(F.sum("n")).scalar()
    excess = F.col("n") - F.col("everywhere") * F.col("size") / total
    order = Window.partitionBy("topic").orderBy(F.desc("excess"), "word")
    named = counts.join(overall, "word").join(F.broadcast(sizes), "topic").select("topic", "word", excess.alias("excess"))
    named = named.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= terms)
    labels = named.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("topic_terms"))
    # One row per topic.
    out = placed.join(F.broadcast(labels), "topic", "left")
    return out.select("message_id", "topic", F.coalesce("topic_terms", F.array().cast("array<string>")).alias("topic_terms"))


def readiness_features(dist: DataFrame) -> DataFrame:
    """Numeric features of a (carrier, customer) distribution."""
    top = F.coalesce(F.try_element_at("percentages", F.lit(1)), F.lit(0.0))
    second = F.coalesce(F.try_element_at("percentages", F.lit(2)), F.lit(0.0))
    return dist.select(
        "carrier_code",
        "party_code",
        F.col("total").cast("double").alias("total"),
        top.alias("top_pct"),
        second.alias("second_pct"),
        F.col("unique_addresses").cast("double").alias("unique_addresses"),
        F.log1p(F.col("total").cast("double")).alias("log_total"),
    )


FEATURES = ["total", "top_pct", "second_pct", "unique_addresses", "log_total"]


def readiness_model(early: DataFrame, late: DataFrame, full: DataFrame, min_total: int, min_pct: float) -> DataFrame:
    """Score every pair of ``full`` by a model trained on early features and later readiness.

    A pair is labelled ready when, in the later period, its leading address still
    takes at least ``min_pct`` of at least ``min_total`` outreach occurrences. Where all pairs have the
    same label, every pair gets that label's constant score, in the same columns.
    """
    feats = readiness_features(early)
    later = readiness_features(late).select(
        "carrier_code", "party_code", ((F.col("total") >= min_total) & (F.col("top_pct") >= min_pct)).cast("double").alias("label")
    )
    train = feats.join(later, ["carrier_code", "party_code"], "left").fillna({"label": 0.0})
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.05)
    scoring = Pipeline(stages=[assembler, lr])
    labels = train.agg(F.count_distinct("label").alias("n")).first()["n"]
    target = readiness_features(full)
    if labels < 2:
        # One class only: the model is the constant rate of that class.
        rate = train.agg(F.avg("label").alias("r")).first()["r"] or 0.0
        return target.select("carrier_code", "party_code", *FEATURES[:4], F.lit(float(rate)).alias("readiness_score"), F.lit(rate >= 0.5).alias("ready"))
    model = scoring.fit(train)
    score = vector_to_array("probability")[1]
    return model.transform(target).select(
        "carrier_code", "party_code", *FEATURES[:4], score.alias("readiness_score"), (score >= 0.5).alias("ready")
    )
