"""Stream sources: broker records from Kafka or from landed files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomwatch.sources.schemas import ENVELOPE_SCHEMA


def _jaas_quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def kafka_options(brokers: list[str] | str, topic: str | None = None, username: str | None = None,
                  password: str | None = None, security_protocol: str = "SASL_PLAINTEXT",
                  sasl_mechanism: str = "PLAIN", starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None, subscribe: bool = True,
                  min_partitions: int | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source (``subscribe=True``) or sink.

    Brokers are joined with commas.  Credentials go into a JAAS string with
    quotes and backslashes escaped; the options dictionary is the only place
    they appear, so never log it.  ``min_partitions`` splits busy topic
    partitions into more Spark tasks, so decoding is not capped by the
    topic's partition count.
    """
    servers = brokers if isinstance(brokers, str) else ",".join(brokers)
    opts = {"kafka.bootstrap.servers": servers}
    if username is not None:
        opts["kafka.security.protocol"] = security_protocol
        opts["kafka.sasl.mechanism"] = sasl_mechanism
        opts["kafka.sasl.jaas.config"] = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f"username={_jaas_quote(username)} password={_jaas_quote(password or '')};")
    if topic is not None:
        opts["subscribe" if subscribe else "topic"] = topic
    if subscribe:
        opts["startingOffsets"] = starting_offsets
        if max_offsets_per_trigger is not None:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        if min_partitions is not None:
            opts["minPartitions"] = str(min_partitions)
    return opts


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Broker records from Kafka (needs the spark-sql-kafka connector)."""
    return spark.readStream.format("kafka").options(**options).load()


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_parquet_files(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream.

    ``path`` is a folder of Parquet files or one Parquet file; files are
    taken in modification order, ``files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or "/")


def read_envelope_files(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Broker records landed as Parquet, read as a stream by :func:`read_parquet_files`."""
    return read_parquet_files(spark, path, ENVELOPE_SCHEMA, files_per_trigger)


def replay_by_arrival(envelopes: DataFrame, folder: str, parts: int, run: Callable[[DataFrame], None]) -> None:
    """Replay a landed topic dump in arrival order.

    The records are added to ``folder`` in ``parts`` steps of about equal size, by broker time.  After each step ``run`` gets
    the folder as a stream and has to drain it, so a job that keeps its checkpoint sees each part as a
    later micro-batch, as it would after a restart.  The order doesn't depend on file names or times.
    """
    spark, arrival = envelopes.sparkSession, F.unix_micros("timestamp")
    shares = [i / parts for i in range(1, parts)]
    edges = envelopes.agg(F.percentile_approx(arrival, shares)).first()[0] if shares else []
    for low, high in zip([None, *(edges or [])], [*(edges or []), None], strict=True):
        part = envelopes
        if low is not None:
            part = part.where(arrival > low)
        if high is not None:
            part = part.where(arrival <= high)
        part.write.mode("append").parquet(folder)
        run(read_envelope_files(spark, folder))
