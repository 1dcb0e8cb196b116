"""Rewriting a landed table's many small files as few large ones, some days at a time.

The compacted table is a new folder of the same layout, which readers and the ingest job
take up in place of the old one once all days are done.  Until then the old table stays as it is,
so a run that stops leaves every day readable.  The old files are left to the table's owner.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# About half a gigabyte of readings.
ROWS_PER_FILE = 20_000_000
# A job takes days until it has this many files to write.  Wrong clocks make many days of a few rows.
FILES_PER_JOB = 1000
# The batch number under which all settled batches are kept together.
SETTLED = -1


def _by_day(table: DataFrame) -> DataFrame:
    """Rows and data files of each day and batch.  ``day`` is the date as a number, for years that Python lacks."""
    return (table.groupBy("event_date", "batch_id", F.unix_date("event_date").alias("day"))
            .agg(F.count("*").alias("n"), F.count_distinct("file").alias("files")))


def _with_files(table: DataFrame) -> DataFrame:
    return table.withColumn("file", F.col("_metadata.file_path"))


def _jobs(todo: list[tuple]) -> Iterator[list[tuple]]:
    """Days in order, as many at a time as one job takes; the last field is a day's number of files."""
    taken, files = [], 0
    for entry in sorted(todo):
        taken.append(entry)
        files += entry[-1]
        if files >= FILES_PER_JOB:
            yield taken
            taken, files = [], 0
    if taken:
        yield taken


def compact_days(spark: SparkSession, source: str, target: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Copy the table at ``source``, partitioned by ``batch_id`` and ``event_date``, to ``target`` in few files.

    Returns ``event_date, n_readings, files_before, files_after``.

    Each day is written whole by one job and its rows are counted afterwards; a difference is an error.
    Another run skips the days that are complete in ``target`` and writes the others again.
    The newest batch keeps its number: an ingest job that stopped before it could note that batch as done
    writes it again, and so replaces it instead of adding it twice.
    """
    landed = spark.read.parquet(source)
    # Makes the folder, so that a first run finds an empty table.
    landed.limit(0).write.mode("append").partitionBy("batch_id", "event_date").parquet(target)

    def written() -> DataFrame:
        return _with_files(spark.read.schema(landed.schema).parquet(target))

    def counts(table: DataFrame) -> dict:
        return {(r.day, r.batch_id): (r.n, r.files) for r in _by_day(table).drop("event_date").collect()}

    done, before = counts(written()), counts(_with_files(landed))
    # An earlier run's newest batch stays apart too, where ingest has gone on since.
    apart = {number for _, number in done} | {max((number for _, number in before), default=SETTLED)}
    batch = F.when(F.col("batch_id").isin(*apart), F.col("batch_id")).otherwise(SETTLED).cast("int")
    rows = landed.withColumn("batch_id", batch)
    wanted = {}
    for (day, number), (n, files) in before.items():
        place = day, number if number in apart else SETTLED
        wanted[place] = tuple(map(sum, zip(wanted.get(place, (0, 0)), (n, files), strict=True)))
    todo = [(*place, min(files, -(-n // rows_per_file))) for place, (n, files) in wanted.items() if done.get(place, (0, 0))[0] != n]
    for days in _jobs(todo):
        plan = spark.createDataFrame(days, "day int, batch_id int, parts int")
        of_days = (rows.withColumn("day", F.unix_date("event_date")).where(F.col("day").between(days[0][0], days[-1][0]))
                   .join(F.broadcast(plan), ["day", "batch_id"]))
        (of_days.repartition("batch_id", "event_date", F.pmod(F.xxhash64("offset"), F.col("parts"))).select(*landed.columns)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "event_date").parquet(target))
    done = counts(written())
    differing = {k for k in wanted.keys() | done.keys() if wanted.get(k, (0, 0))[0] != done.get(k, (0, 0))[0]}
    if differing:
        raise RuntimeError(f"Compaction of {source} is not complete; days and batches that differ: {sorted(map(str, differing))}")
    report = {}
    for (day, number), (n, files) in done.items():
        total = report.get(day, (0, 0, 0))
        report[day] = total[0] + n, total[1] + wanted[day, number][1], total[2] + files
    days = spark.createDataFrame([(day, *total) for day, total in report.items()], "day int, n_readings long, files_before long, files_after long")
    return days.select(F.date_from_unix_date("day").alias("event_date"), "n_readings", "files_before", "files_after")
