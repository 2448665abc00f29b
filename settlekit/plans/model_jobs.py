"""Review sentiment model: learn the sentiment class from review text, labelled by star rating.

A Spark ML pipeline (tokens of the clean text -> term counts -> TF-IDF ->
multinomial logistic regression) trains on labelled reviews of captures with
``capture_id % 5 <> 0``; captures with ``capture_id % 5 = 0`` are held out.
Features depend only on the clean text, so equal texts get equal predictions.
The fitted pipeline is saved below the shared folder together with its
held-out accuracy.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import content
from settlekit.session import new_run_dir
from settlekit.sources.tables import Tables

HOLD_OUT_MOD = 5


def labelled_reviews(captures: DataFrame) -> DataFrame:
    rows = captures.select("capture_id", F.inline(content.clean_reviews_array()))
    return rows.select("capture_id", "pos", "clean", F.col("sentiment").alias("label_text"),
                       ((F.col("capture_id") % HOLD_OUT_MOD) == 0).alias("held_out"))


def sentiment_pipeline(num_features: int = 1 << 16) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc",
                      handleInvalid="skip"),
        RegexTokenizer(inputCol="clean", outputCol="words", pattern=" ", gaps=True, minTokenLength=1),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=60,
                           regParam=0.01, elasticNetParam=0.0),
    ])


def train(reviews: DataFrame) -> PipelineModel:
    train_rows = reviews.where(~F.col("held_out") & F.col("label_text").isNotNull())
    return sentiment_pipeline().fit(train_rows)


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Predicted class for every review (labelled or not); the indexer stage is skipped at prediction."""
    labels = model.stages[0].labels
    scoring = PipelineModel(stages=model.stages[1:])
    scored = scoring.transform(reviews)
    mapping = F.array(*[F.lit(x) for x in labels])
    return scored.withColumn("predicted", F.element_at(mapping, F.col("prediction").cast("int") + 1))


def held_out_accuracy(predictions: DataFrame) -> dict:
    held = predictions.where(F.col("held_out") & F.col("label_text").isNotNull())
    stats = held.agg(F.count(F.lit(1)).alias("n"),
                     F.sum((F.col("predicted") == F.col("label_text")).cast("int")).alias("hits")).first()
    top = held.groupBy("label_text").count().orderBy(F.col("count").desc()).first()
    n = stats["n"] or 0
    return {"held_out_reviews": n, "accuracy": (stats["hits"] or 0) / n if n else None,
            "majority_share": (top["count"] / n) if (n and top) else None}


def review_sentiment_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    reviews = labelled_reviews(Tables(spark, base_dir).product_records)
    model = train(reviews)
    predictions = predict(model, reviews)
    out_dir = model_dir or new_run_dir(spark, "sentiment-model")
    model.write().overwrite().save(f"{out_dir}/model")
    metrics = held_out_accuracy(predictions)
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.mode("overwrite").text(
        f"{out_dir}/metrics")
    return predictions.select("capture_id", "pos", "predicted", "held_out")

