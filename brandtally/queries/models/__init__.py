"""Modeling jobs: attribution, forecasting, anomaly detection and branded query scoring."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from brandtally.operators import anomalies, attribution, brand_model, forecast
from brandtally.operators.sessions import sessions
from brandtally.queries.agency import CATALOG, TODAY
from brandtally.runtime import checkpoint, scratch_folder
from brandtally.sources.tables import Tables
from brandtally.storage.model_quality import ModelQuality

log = logging.getLogger(__name__)

HELD_OUT_DAYS = 14


def _report_model_quality(
    spark: SparkSession, quality: ModelQuality | None, **metrics: float | None
) -> None:
    (quality or ModelQuality(spark, scratch_folder(spark, "model-quality"))).record(
        **metrics
    )
    log.info("held-out quality: %s", metrics)


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each account's converting users to the channels in their conversion paths."""
    return attribution.channel_attribution(
        sessions(Tables(spark, folder)["web_events"])
    )


def forecast_daily_sessions(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    quality: ModelQuality | None = None,
) -> DataFrame:
    """Forecast sessions for the last 14 full days from prior data and record the holdout error."""
    facts = Tables(spark, folder).facts
    # Today's data is still incomplete, so the holdout period ends yesterday.
    train_end = today - timedelta(days=HELD_OUT_DAYS + 1)
    forecasts = checkpoint(forecast.forecast_sessions(facts, train_end, HELD_OUT_DAYS))
    days, model_error, baseline_error = (
        forecast.forecast_errors(forecasts).groupBy().sum().first()
    )
    _report_model_quality(
        spark,
        quality,
        held_out_days=days,
        forecast_error=model_error,
        baseline_error=baseline_error,
    )
    return forecasts


def detect_traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates on which an account's traffic deviates sharply from its baseline."""
    return anomalies.traffic_anomalies(Tables(spark, folder).facts, catalog=CATALOG)


def score_branded_queries(
    spark: SparkSession, folder: str, quality: ModelQuality | None = None
) -> DataFrame:
    """Score how likely each query is to be branded, with its site's terms held out of training."""
    tables = Tables(spark, folder)
    scores = brand_model.score_queries(tables["search_log"], tables["account_settings"])
    _report_model_quality(spark, quality, held_out_auc=scores.held_out_auc)
    return scores.queries


def suggest_brand_terms(
    spark: SparkSession, folder: str, quality: ModelQuality | None = None
) -> DataFrame:
    """Suggest the top three brand terms for each site that has none configured."""
    return brand_model.suggest_terms(score_branded_queries(spark, folder, quality))
