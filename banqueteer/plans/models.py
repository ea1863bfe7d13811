"""Model jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banqueteer.operators import outcome
from banqueteer.sources.sinks import cut_lineage, new_location, write_table
from banqueteer.sources.tables import Tables


def request_outcome_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Confirmation probability of every open request, from a model of the closed ones.

    The scores are written together with a report of the model's held-out quality.
    """
    return spark.read.parquet(outcome_model_run(spark, data_dir, out_dir)["scored_path"])


def outcome_model_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Write the scored open requests and report the held-out area under the ROC curve."""
    t = Tables(spark, data_dir)
    out_dir = out_dir or new_location(spark, "outcome-model")
    rows = cut_lineage(outcome.features(t.booking_requests, t.hotels))
    scored = outcome.score_open_requests(rows)
    write_table(scored, f"{out_dir}/scored_open_requests")
    auc = outcome.features_auc(rows)
    write_table(spark.createDataFrame([(auc,)], "holdout_auc double"), f"{out_dir}/model_report")
    return {"scored_path": f"{out_dir}/scored_open_requests", "holdout_auc": auc}
