"""Which open booking requests are likely to confirm: a Spark ML logistic regression.

Features come from the request and its hotel only, never from the outcome:
lead time and party size (log-scaled), the offered discount, whether the event
falls on a weekend, whether the hotel is the flagship, and flags for missing
values. Training is distributed L-BFGS over the labelled (closed) requests,
so it grows with the data without gathering rows anywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from banqueteer.config import OUTCOME_HOLDOUT_FROM
from banqueteer.operators import quotes
from banqueteer.sources.sinks import cut_lineage

FLAGSHIP_CODE = "BGL1"
FEATURES = ("log_days", "days_missing", "days_negative", "discount", "discount_missing",
            "log_pax", "pax_missing", "weekend", "flagship")


def features(requests: DataFrame, hotels: DataFrame, flagship: str = FLAGSHIP_CODE) -> DataFrame:
    reqs = quotes.with_hotel(quotes.latest_requests(requests), hotels, "left")
    days = F.datediff("event_date", "request_date")
    return reqs.select(
        "request_id", "received_at", "outcome",
        F.log1p(F.greatest(days, F.lit(0)).cast("double")).alias("log_days"),
        days.isNull().cast("double").alias("days_missing"),
        (days < 0).cast("double").alias("days_negative"),
        F.col("discount_pct").cast("double").alias("discount"),
        F.col("discount_pct").isNull().cast("double").alias("discount_missing"),
        F.log1p(F.greatest(F.col("pax"), F.lit(0)).cast("double")).alias("log_pax"),
        F.col("pax").isNull().cast("double").alias("pax_missing"),
        F.dayofweek("event_date").isin(1, 7).cast("double").alias("weekend"),
        (F.col("hotel_code") == flagship).cast("double").alias("flagship"),
    ).fillna(0.0, subset=list(FEATURES)).withColumn(
        "label", F.when(F.col("outcome").isNotNull(),
                        (F.col("outcome") == "confirmed").cast("double")))


def pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(featuresCol="features", labelCol="label",
                                                          maxIter=50)])


def fit(labelled: DataFrame) -> PipelineModel:
    return pipeline().fit(labelled)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    out = model.transform(rows)
    return out.withColumn("p_confirmed", vector_to_array("probability")[1].cast(T.DoubleType()))


def holdout_auc(requests: DataFrame, hotels: DataFrame,
                split: dt.date = OUTCOME_HOLDOUT_FROM) -> float:
    """Area under the ROC curve on labelled requests received from ``split`` on."""
    return features_auc(cut_lineage(features(requests, hotels)), split)


def features_auc(rows: DataFrame, split: dt.date = OUTCOME_HOLDOUT_FROM) -> float:
    """``holdout_auc`` of what ``features`` returns. Training reads it many times, so it should be stored."""
    f = rows.filter(F.col("label").isNotNull())
    cut = F.lit(split).cast("timestamp")
    model = fit(f.filter(F.col("received_at") < cut))
    scored = score(model, f.filter(F.col("received_at") >= cut))
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_confirmed",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored)


def score_open_requests(f: DataFrame) -> DataFrame:
    """Train on every labelled request and score the open ones; takes what ``features`` returns, stored."""
    model = fit(f.filter(F.col("label").isNotNull()))
    return score(model, f.filter(F.col("outcome").isNull())).select("request_id", "p_confirmed")
