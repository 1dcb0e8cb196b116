"""Named Parquet tables in a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomwatch.sources.schemas import ENVELOPE_SCHEMA

SENSOR_ENVELOPES = "sensor_envelopes"
ALERT_ENVELOPES = "alert_envelopes"
ALERT_RULES = "alert_rules"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sensor_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records of the reading topics, in the broker's column layout."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(data_dir, SENSOR_ENVELOPES))


def alert_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records of the alert topics, in the broker's column layout."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(data_dir, ALERT_ENVELOPES))


def raw_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert rule file as loaded: every column text."""
    return read_table(spark, data_dir, ALERT_RULES)
