"""Which fields the payloads of a topic carry, whatever the fixed schema expects."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomwatch.operators.readings import RECORD_ID
from roomwatch.sources.schemas import READING_PAYLOAD_SCHEMA

TYPE_NAMES = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "integer", float: "decimal"}


def _not_json(text: str):
    raise ValueError(text)


def field_types(value: bytes | None) -> list[tuple[str, str]] | None:
    """Name and type of each top-level field of a JSON object; null for anything else."""
    try:
        # NaN and Infinity are no JSON; numbers need not be converted to tell their type.
        found = json.loads(value.decode("utf-8"), parse_constant=_not_json, parse_int=lambda text: 0,
                           parse_float=lambda text: 0.0) if value else None
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    # Half a surrogate pair can be escaped in JSON, but is no text.
    return [(name.encode("utf-8", "replace").decode("utf-8"), TYPE_NAMES[type(x)]) for name, x in found.items()]


FIELDS = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("type", T.StringType())]))


def all_field_types(values: pd.Series) -> pd.Series:
    return pd.Series([fields and [{"field": name, "type": kind} for name, kind in fields] for fields in map(field_types, values)], dtype=object)


# Spark's own JSON functions lose how a number was written, or whether it was in quotes.
payload_fields = F.pandas_udf(all_field_types, FIELDS)


def field_inventory(envelopes: DataFrame) -> DataFrame:
    """``topic, field, type, n_records, first_seen, last_seen, expected`` of all JSON object payloads.

    Payloads are reduced to their fields before copies of a record are dropped, so none is shuffled.
    """
    records = (envelopes.select(*RECORD_ID, "timestamp", payload_fields("value").alias("fields"))
               .where("fields is not null").dropDuplicates(RECORD_ID))
    return (records.select("topic", "timestamp", F.inline("fields")).groupBy("topic", "field", "type")
            .agg(F.count("*").alias("n_records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .withColumn("expected", F.col("field").isin(READING_PAYLOAD_SCHEMA.names)))
