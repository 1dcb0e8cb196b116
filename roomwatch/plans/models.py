"""Model jobs: forecasts, anomaly scores and sensor clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomwatch.operators import models
from roomwatch.plans.core import decoded


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day hourly mean temperature per sensor."""
    return models.forecast_next_day(decoded(spark, data_dir))


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust per-reading anomaly scores against the sensor's hourly profile."""
    return models.anomaly_scores(decoded(spark, data_dir))


def sensor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors grouped by their daily temperature and humidity profiles."""
    return models.cluster_profiles(decoded(spark, data_dir))
