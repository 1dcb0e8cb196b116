"""The landed readings table keeps its content when its files are rewritten."""

import pytest
from pyspark.sql import functions as F

from roomwatch.sources import tables
from roomwatch.streaming import compaction, jobs, sinks
from roomwatch.streaming.sources import read_envelope_files


def rows_of(table):
    # As text, since wrong clocks lead to years that Python lacks.
    return sorted(map(str, table.select(*(F.col(c).cast("string") for c in table.columns if c != "batch_id")).collect()))


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_compaction_keeps_all_readings_and_ingest_goes_on(spark, scratch, data, request):
    env = tables.sensor_envelopes(spark, request.getfixturevalue(data)).withColumn("part", F.pmod("offset", F.lit(4)))

    def ingest(part, table):
        env.where(F.col("part") == part).drop("part").write.mode("append").parquet(f"{scratch}/src")
        sinks.drain(jobs.start_ingest(read_envelope_files(spark, f"{scratch}/src"), f"{scratch}/{table}", f"{scratch}/quarantine",
                                      f"{scratch}/checkpoint"))

    for part in range(3):
        ingest(part, "readings")
    landed = spark.read.parquet(f"{scratch}/readings")
    # As a stopped run may leave it: one day is there in part.
    begun = landed.where("batch_id = 0 and event_date = '2026-03-25'").withColumn("batch_id", F.lit(-1))
    begun.limit(1).write.partitionBy("batch_id", "event_date").parquet(f"{scratch}/compacted")
    per_day = landed.groupBy(F.col("event_date").cast("string").alias("event_date")).count().collect()
    for _ in range(2):
        report = compaction.compact_days(spark, f"{scratch}/readings", f"{scratch}/compacted").withColumn("event_date", F.col("event_date").cast("string")).collect()
        assert rows_of(spark.read.parquet(f"{scratch}/compacted")) == rows_of(landed)
        assert {r.event_date: r.n_readings for r in report} == {r.event_date: r["count"] for r in per_day}
        assert all(1 <= r.files_after <= r.files_before for r in report)
    assert sum(r.files_after for r in report) < sum(r.files_before for r in report)
    ingest(3, "compacted")
    everything = spark.read.parquet(f"{scratch}/compacted")
    place = everything.select("topic", "partition", "offset")
    assert everything.count() == place.distinct().count() > landed.count()
