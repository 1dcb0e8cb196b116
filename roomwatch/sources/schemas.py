"""Schemas of the broker record, the reading payload and the rule file."""

from pyspark.sql import types as T

# The broker's record layout, as a Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A reading payload.  Integer fields accept JSON integers only: fractions,
# quoted numbers and out-of-range values parse to null while the other fields
# survive.  The time stays text so a number and a numeric string both work.
READING_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("humidity", T.IntegerType()),
])

# The rule file as read: a header row and seven text columns.
RULE_TEXT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("humidity_min", T.StringType()),
    T.StructField("humidity_max", T.StringType()),
    T.StructField("temperature_min", T.StringType()),
    T.StructField("temperature_max", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("message", T.StringType()),
])

# The rule file's declared types.  Bounds are double so fractional bounds
# work and compare exactly with double averages.
RULE_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("humidity_min", T.DoubleType()),
    T.StructField("humidity_max", T.DoubleType()),
    T.StructField("temperature_min", T.DoubleType()),
    T.StructField("temperature_max", T.DoubleType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("message", T.StringType()),
])

RULE_COLUMNS = [f.name for f in RULE_SCHEMA.fields]
