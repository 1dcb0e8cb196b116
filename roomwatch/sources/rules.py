"""Reading the alert rule file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomwatch.operators.rules import typed_rules
from roomwatch.sources.schemas import RULE_TEXT_SCHEMA

RULES_VIEW = "alert_rules_typed"


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule CSV file (header row, quoted messages) as text columns.

    Columns are read as text and typed by :func:`typed_rules`, whose strict
    number rules decide what a bound or code is; the result has the declared
    :data:`RULE_SCHEMA` plus ``usable``.  Messages keep quotes and commas.
    """
    raw = (spark.read.schema(RULE_TEXT_SCHEMA)
           .option("header", True).option("quote", '"').option("escape", '"')
           .option("mode", "PERMISSIVE").csv(path))
    return typed_rules(raw)


def read_rule_stream(spark: SparkSession, directory: str, files_per_trigger: int = 1) -> DataFrame:
    """Rule files of a folder as a stream, ``files_per_trigger`` files a trigger."""
    raw = (spark.readStream.schema(RULE_TEXT_SCHEMA)
           .option("header", True).option("quote", '"').option("escape", '"')
           .option("maxFilesPerTrigger", files_per_trigger).csv(directory))
    return typed_rules(raw)


def load_rules(rules: DataFrame, view_name: str = RULES_VIEW,
               quarantine_path: str | None = None) -> DataFrame:
    """Register typed rules as a SQL view and set aside unusable rows.

    The view holds every typed row; rows with ``usable`` false are written to
    ``quarantine_path`` when given.  Returns the typed rules.
    """
    rules.createOrReplaceTempView(view_name)
    if quarantine_path is not None:
        rules.where("NOT usable").write.mode("overwrite").parquet(quarantine_path)
    return rules
