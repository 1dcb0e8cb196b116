"""The streaming alerters and stream maintenance jobs.

Every job takes a stream of broker records (from Kafka or from landed
files), decodes it with the batch operators, and starts a query with its
own checkpoint.  Queries drain what is available and stop, or run until stopped
with a micro-batch ``every`` so often; a restart resumes from the checkpoint.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomwatch.functions.codec import unquote
from roomwatch.functions.timeutil import utc_date
from roomwatch.operators import alerts, published, quality, thresholds, windows
from roomwatch.operators.readings import READING_COLUMNS, RECORD_ID, decode_readings
from roomwatch.streaming import sinks
from roomwatch.streaming.sources import is_dir

WATERMARK = "10 seconds"
# A reading timed later than this after its arrival comes from a wrong clock.
MAX_AHEAD_SECONDS = 3600

# The groups that a batch replaces as a whole in each keyed table.
ALERT_COUNT_KEYS = ["out_topic"]
LATEST_STATE_KEYS = ["sensor_id"]
WINDOW_ALERT_KEYS = ["topic", "window_start"]
FINAL_ALERT_KEYS = ["topic", "window_start", "code"]


def dedup_records(stream: DataFrame, horizon: str | None = None, time_col: str = "broker_time") -> DataFrame:
    """Drop redelivered copies on a stream.

    Without ``horizon`` every record id is kept in state, so copies are
    dropped however far apart they land (use the RocksDB state store for
    large feeds).  With ``horizon`` the state is bounded by a watermark on
    ``time_col``, which copies share; a copy landing more than ``horizon``
    behind the newest record is then treated as late and dropped.
    """
    if horizon is None:
        return stream.dropDuplicates(RECORD_ID)
    return stream.withWatermark(time_col, horizon).dropDuplicates([*RECORD_ID, time_col])


def readings_stream(envelopes: DataFrame, extra=()) -> DataFrame:
    """Decoded readings of a record stream (not yet deduplicated), fenced so
    the watermark and window filters do not re-parse the JSON."""
    return decode_readings(envelopes, extra=extra, fence=True)


def has_wrong_clock(max_ahead: int) -> Column:
    """True for readings timed more than ``max_ahead`` seconds after their arrival."""
    return F.unix_seconds("event_time") - F.unix_seconds("broker_time") > max_ahead


def event_timed(envelopes: DataFrame, delay: str, max_ahead: int | None) -> DataFrame:
    """Readings with an event time behind a watermark.

    One reading from the far future would move the watermark past all others
    and end the stream's output.  With ``max_ahead`` such readings are left out
    before the watermark; ``start_wrong_clocks`` keeps them in a side table.
    """
    r = readings_stream(envelopes).where(F.col("event_time").isNotNull())
    if max_ahead is not None:
        r = r.where(~has_wrong_clock(max_ahead))
    return r.withWatermark("event_time", delay)


def start_wrong_clocks(envelopes: DataFrame, path: str, checkpoint: str, max_ahead: int = MAX_AHEAD_SECONDS,
                       every: str | None = None) -> StreamingQuery:
    """Append the readings that ``event_timed`` leaves out to a table."""
    wrong = readings_stream(envelopes).where(has_wrong_clock(max_ahead)).select(*READING_COLUMNS)
    return sinks.start_file_sink(wrong, path, checkpoint, every=every)


def timed_readings(envelopes: DataFrame, delay: str = WATERMARK, max_ahead: int | None = None) -> DataFrame:
    """Readings with an event time, behind an event-time watermark, one per
    record.  Copies share their event time, so the dedup state is bounded by
    the same watermark."""
    r = event_timed(envelopes, delay, max_ahead)
    return r.dropDuplicates([*RECORD_ID, "event_time"])


def windowed_readings(envelopes: DataFrame, size: str, slide: str | None, delay: str = WATERMARK,
                      max_ahead: int | None = None) -> DataFrame:
    """Readings tagged with each event-time window they fall in, one row per
    (record, window), behind an event-time watermark.

    Deduplicating on (record, window) rather than (record, event time) makes
    the dedup state expire, and late copies drop, by the window's end: the
    same rule the window aggregate applies.  A reading that is late for its
    first window still counts in a later one that is open.
    """
    r = event_timed(envelopes, delay, max_ahead)
    tagged = r.select("*", F.window("event_time", size, slide or size).alias("window"))
    # The window now carries the watermark; a stream may have only one
    # event-time column downstream, so the raw event time is dropped.
    return tagged.drop("event_time").dropDuplicates([*RECORD_ID, "window"])


def window_alert_stream(envelopes: DataFrame, rules: DataFrame, delay: str = WATERMARK,
                        size: str = windows.WINDOW_SIZE, slide: str = windows.WINDOW_SLIDE,
                        now: datetime | None = None, max_ahead: int | None = None) -> DataFrame:
    """Windowed rule alerts of a record stream.

    Averages per topic over sliding windows behind a ``delay`` watermark,
    matched against the static rule bands (broadcast).  In append mode a
    window is emitted once, when the watermark passes its end; in update
    mode every batch re-emits the windows it changed.  A late reading is
    dropped per window, so it can count in one of its two windows only.
    """
    w = windows.window_averages(windowed_readings(envelopes, size, slide, delay, max_ahead), window_col="window")
    return alerts.match_rules(w, rules, now=now)


def start_window_alerts(envelopes: DataFrame, rules: DataFrame, path: str, checkpoint: str,
                        every: str | None = None, delay: str = WATERMARK,
                        max_ahead: int | None = None) -> StreamingQuery:
    """The windowed alert service in append mode, into a Parquet table."""
    return sinks.start_file_sink(window_alert_stream(envelopes, rules, delay, max_ahead=max_ahead), path, checkpoint,
                                 mode="append", every=every)


def start_window_alert_updates(envelopes: DataFrame, rules: DataFrame, path: str, checkpoint: str,
                               every: str | None = None, delay: str = WATERMARK,
                               max_ahead: int | None = None) -> StreamingQuery:
    """Update-mode window alerts: each batch's partial averages matched and
    appended with the batch id.  Alerts are never retracted."""
    stream = window_alert_stream(envelopes, rules, delay, max_ahead=max_ahead)
    return sinks.start_batches(stream, lambda df, bid: sinks.write_batch_partition(df, path, bid),
                               checkpoint, mode="update", every=every)


def publish_messages(alerts_stream: DataFrame) -> DataFrame:
    """Window alerts as keyed JSON messages for each site's window-alert topic."""
    from roomwatch.plans.core import window_alert_message
    msgs = window_alert_message(alerts_stream)
    return msgs.select(
        thresholds.retopic(F.col("topic"), thresholds.WINDOW_ALERT_SUFFIX).alias("out_topic"),
        "key", "value", "window_start", "code")


def start_publish(envelopes: DataFrame, rules: DataFrame, path: str, checkpoint: str,
                  every: str | None = None, kafka: dict[str, str] | None = None,
                  max_ahead: int | None = None) -> StreamingQuery:
    """Publish window alerts: to Kafka with ``kafka`` options (the
    ``out_topic`` column becomes the record topic), else to a folder per
    topic."""
    msgs = publish_messages(window_alert_stream(envelopes, rules, max_ahead=max_ahead))
    if kafka is not None:
        return sinks.start_kafka_sink(msgs.select(F.col("out_topic").alias("topic"), "key", "value"), kafka, checkpoint,
                                      every=every)
    return sinks.start_file_sink(msgs, path, checkpoint, partition_by=["out_topic"], every=every)


def routed_alert_stream(envelopes: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """Per-reading alerts of a record stream with their message value."""
    r = dedup_records(readings_stream(envelopes), dedup_horizon)
    detected = (F.unix_micros(F.current_timestamp()) / F.lit(1_000_000.0))
    routed = thresholds.route_alerts(r, detected_at=detected)
    return routed.withColumn("value", thresholds.alert_value(routed))


def start_threshold_routing(envelopes: DataFrame, path: str, checkpoint: str, every: str | None = None,
                            dedup_horizon: str | None = None,
                            kafka: dict[str, str] | None = None) -> StreamingQuery:
    """The per-reading alerter: alerts into their topic (Kafka) or topic folder."""
    routed = routed_alert_stream(envelopes, dedup_horizon)
    if kafka is not None:
        return sinks.start_kafka_sink(routed.select(F.col("out_topic").alias("topic"), "key", "value"),
                                      kafka, checkpoint, every=every)
    return sinks.start_file_sink(routed, path, checkpoint, partition_by=["out_topic"], every=every)


def start_alert_service(envelopes: DataFrame, rules: DataFrame, path: str, checkpoint: str, every: str | None = None,
                        dedup_horizon: str | None = None, kafka: dict[str, str] | None = None,
                        max_ahead: int = MAX_AHEAD_SECONDS) -> list[StreamingQuery]:
    """The whole alerting service over one stream of records.

    Three queries run side by side, each with its own checkpoint, so that per-reading alerts don't
    wait for windows to close: ``window_alerts``, ``reading_alerts`` and ``wrong_clocks``.  Alerts go to
    their topics with ``kafka`` options, else to tables below ``path``; the side table of wrong clocks
    always lies there.  Readings with a wrong clock join no window, but raise alerts of their own.
    """
    return [
        start_publish(envelopes, rules, f"{path}/window_alerts", f"{checkpoint}/window_alerts", every, kafka, max_ahead),
        start_threshold_routing(envelopes, f"{path}/reading_alerts", f"{checkpoint}/reading_alerts", every, dedup_horizon, kafka),
        start_wrong_clocks(envelopes, f"{path}/wrong_clocks", f"{checkpoint}/wrong_clocks", max_ahead, every),
    ]


def start_ingest(envelopes: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str,
                 every: str | None = None, dedup_horizon: str | None = None) -> StreamingQuery:
    """Land records as a clean readings table and a quarantine table.

    Usable readings (an event time and at least one measure) go to the
    readings table partitioned by ``event_date``; other records go to the
    quarantine with the first reason that applies.  Each micro-batch is decoded once
    for both, and written to partitions of its own, so a restart adds nothing twice.
    """
    cls = quality.payload_class(F.col("value")).alias("payload_class")
    raw = quality.raw_text(F.col("value")).alias("raw")
    usable = F.coalesce(F.col("event_time").isNotNull() & (F.col("temperature").isNotNull() | F.col("humidity").isNotNull()), F.lit(False))
    # Only the quarantine shows the text, so that of usable readings is neither shuffled nor kept.
    r = dedup_records(readings_stream(envelopes, extra=[cls, raw]).withColumn("raw", F.when(~usable, F.col("raw"))), dedup_horizon)
    reason = F.coalesce(F.col("payload_class"),
                        F.when(F.col("event_time").isNull(), "no_event_time"), F.lit("no_measure"))

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = batch.where(usable).select(*READING_COLUMNS, utc_date(F.col("event_time")).alias("event_date"))
            sinks.write_batch_partition(good, readings_path, batch_id, ["event_date"])
            bad = batch.where(~usable).select("topic", "partition", "offset", "broker_time", reason.alias("reason"), "raw")
            sinks.write_batch_partition(bad, quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return sinks.start_batches(r, land, checkpoint, mode="append", every=every)


def start_record_dedup(envelopes: DataFrame, path: str, checkpoint: str, every: str | None = None,
                       horizon: str | None = None) -> StreamingQuery:
    """Keep each broker record once, into a Parquet table."""
    deduped = dedup_records(envelopes.withColumnRenamed("timestamp", "broker_time"), horizon)
    return sinks.start_file_sink(deduped.withColumnRenamed("broker_time", "timestamp"), path, checkpoint,
                                 every=every)


def start_hourly_summary(envelopes: DataFrame, path: str, checkpoint: str, delay: str = "10 minutes",
                         every: str | None = None) -> StreamingQuery:
    """Hourly per-sensor statistics, appended once the watermark closes the hour."""
    r = windowed_readings(envelopes, "1 hour", None, delay).where(F.col("sensor_id").isNotNull())
    s = (r.groupBy("sensor_id", F.col("window").alias("w"))
         .agg(F.count(F.lit(1)).alias("n_readings"),
              F.min("temperature").alias("t_min"), F.max("temperature").alias("t_max"),
              F.avg("temperature").alias("t_avg"),
              F.min("humidity").alias("h_min"), F.max("humidity").alias("h_max"), F.avg("humidity").alias("h_avg"))
         .select("sensor_id", F.col("w.start").alias("hour"), "n_readings", "t_min", "t_max", "t_avg",
                 "h_min", "h_max", "h_avg", utc_date(F.col("w.start")).alias("date")))
    return sinks.start_file_sink(s, path, checkpoint, partition_by=["date"], every=every)


def start_sensor_sessions(envelopes: DataFrame, path: str, checkpoint: str, gap: str = "5 minutes",
                          delay: str = WATERMARK, every: str | None = None) -> StreamingQuery:
    """Per-sensor session windows, appended once closed by the watermark."""
    r = timed_readings(envelopes, delay).where(F.col("sensor_id").isNotNull())
    s = (r.groupBy("sensor_id", F.session_window("event_time", gap).alias("s"))
         .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("temperature").alias("t_avg"))
         .select("sensor_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                 "n_readings", "t_avg"))
    return sinks.start_file_sink(s, path, checkpoint, every=every)


def start_alert_counts(envelopes: DataFrame, path: str, checkpoint: str, every: str | None = None,
                       dedup_horizon: str | None = None) -> StreamingQuery:
    """Running per-reading alert totals per alert topic, kept in a keyed table."""
    routed = routed_alert_stream(envelopes, dedup_horizon)
    counts = routed.groupBy("out_topic").agg(F.count(F.lit(1)).alias("n_alerts"),
                                             F.max("incident_timestamp").alias("last_incident"))
    return sinks.start_batches(counts, lambda df, bid: sinks.replace_groups(df, path, ALERT_COUNT_KEYS, bid),
                               checkpoint, mode="update", every=every)


def start_latest_state(envelopes: DataFrame, path: str, checkpoint: str, every: str | None = None,
                       dedup_horizon: str | None = None) -> StreamingQuery:
    """Each sensor's latest usable reading, merged into a keyed table.

    The state keeps, per sensor, the best-ranked reading (event time, then
    broker time, topic, partition, offset) and the record count; each batch
    replaces the rows of the sensors it changed, so a late reading never
    overwrites a newer one and replays change nothing.
    """
    r = dedup_records(readings_stream(envelopes), dedup_horizon)
    usable = (F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
              & (F.col("temperature").isNotNull() | F.col("humidity").isNotNull()))
    rank = F.struct("event_time", "broker_time", "topic", "partition", "offset")
    best = F.struct("event_time", "temperature", "humidity", "topic", "partition", "offset")
    state = (r.where(usable).groupBy("sensor_id")
             .agg(F.max_by(best, rank).alias("b"), F.count(F.lit(1)).alias("n_readings"))
             .select("sensor_id", "b.*", "n_readings"))
    return sinks.start_batches(state, lambda df, bid: sinks.replace_groups(df, path, LATEST_STATE_KEYS, bid),
                               checkpoint, mode="update", every=every)


def start_window_alert_state(envelopes: DataFrame, rules: DataFrame, path: str, checkpoint: str,
                             every: str | None = None, dedup_horizon: str | None = None) -> StreamingQuery:
    """Current window alerts keyed by (topic, window_start, rule_id, code, measure).

    Window averages are kept in state without a watermark, so no reading is
    dropped as late.  Each batch re-matches the windows whose averages
    changed and replaces all their alert rows: alerts that stop matching are
    deleted.
    """
    r = dedup_records(readings_stream(envelopes), dedup_horizon).where(F.col("event_time").isNotNull())
    w = windows.window_averages(r)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        m = alerts.band_matches(batch, rules).where(F.col("rule_id").isNotNull() & F.col("code").isNotNull())
        rows = (m.groupBy("topic", "window_start", "rule_id", "code", "measure")
                .agg(F.first("window_end").alias("window_end"), F.first("t_avg").alias("t_avg"),
                     F.first("h_avg").alias("h_avg"), F.min("message").alias("message")))
        sinks.replace_groups(rows, path, WINDOW_ALERT_KEYS, batch_id, touched_groups=batch)

    return sinks.start_batches(w, merge, checkpoint, mode="update", every=every)


def start_final_window_alerts(alert_envelopes: DataFrame, path: str, checkpoint: str,
                              every: str | None = None, dedup_horizon: str | None = None) -> StreamingQuery:
    """Latest published alert per (topic, window, code), merged into a keyed table."""
    recs = dedup_records(published.window_alert_copies(alert_envelopes), dedup_horizon)
    finals = published.final_window_alerts(recs)
    return sinks.start_batches(finals, lambda df, bid: sinks.replace_groups(df, path, FINAL_ALERT_KEYS, bid),
                               checkpoint, mode="update", every=every)


def start_threshold_alert_dedup(alert_envelopes: DataFrame, path: str, checkpoint: str,
                                every: str | None = None) -> StreamingQuery:
    """Forward each per-reading alert incident once.

    Per batch: the earliest record of each incident (broker time, partition,
    offset) is kept, incidents already sent in earlier batches are removed,
    and the rest is written into the batch's own partition, so a replayed
    batch rewrites the same rows.
    """
    recs = published.threshold_alert_records(alert_envelopes).where(F.col("incident_at").isNotNull())

    def forward(batch: DataFrame, batch_id: int) -> None:
        first = F.struct("broker_time", "partition", "offset")
        inc = (batch.groupBy("topic", "key", "incident_at")
               .agg(F.min_by(F.struct("measure", "value"), first).alias("f"))
               .select("topic", "key", "incident_at", "f.measure", "f.value"))
        if is_dir(batch.sparkSession, path):
            sent = batch.sparkSession.read.parquet(path).where(F.col("batch_id") != batch_id)
            inc = inc.join(sent, [inc["topic"] == sent["topic"], inc["key"].eqNullSafe(sent["key"]),
                                  inc["incident_at"] == sent["incident_at"]], "left_anti")
        sinks.write_batch_partition(inc, path, batch_id)

    return sinks.start_batches(recs, forward, checkpoint, mode="append", every=every)


def undelivered_alerts(envelopes: DataFrame, alert_envelopes: DataFrame, within_seconds: int = 600,
                       delay: str = "0 seconds") -> DataFrame:
    """Readings over a limit for which no alert reached its topic within ``within_seconds``.

    Both record streams are joined on topic, key and incident time.  Spark keeps a due alert in state
    until one arrives or its time has run out, and then drops it.  ``delay`` is how far records may land out of order.
    The join's key includes the whole second of the incident, so that a busy sensor's alerts are not compared with all
    its readings.  A sent alert close to a full second is copied to the second beside it.
    """
    # Copies share their broker time, so the watermark bounds the dedup state too.
    readings = readings_stream(envelopes).withWatermark("broker_time", delay).dropDuplicates([*RECORD_ID, "broker_time"])
    due = (thresholds.route_alerts(readings, detected_at=F.lit(None), carry=["broker_time"])
           .where("incident_timestamp is not null").drop("temperature", "humidity", "detected_at")
           .withColumns({"sensor_key": unquote(F.col("key")), "second": F.floor("incident_timestamp")}))
    # A filter on generated fields stays above the watermark, which so advances with every record of the alert topics.
    fields = F.struct(F.col("topic").alias("sent_topic"), published.alert_key().alias("sent_key"),
                      published.incident_seconds().alias("sent_incident"))
    sent = (alert_envelopes.withColumnRenamed("timestamp", "sent_time").withWatermark("sent_time", delay)
            .select("sent_time", F.inline(F.array(fields))).where("sent_incident is not null"))
    # Slightly wider than the tolerance below, against rounding.
    seconds = F.array_distinct(F.array(*(F.floor(F.col("sent_incident") + F.lit(apart)) for apart in (-2e-6, 2e-6))))
    sent = sent.select("*", F.explode(seconds).alias("sent_second"))
    arrived = ((F.col("out_topic") == F.col("sent_topic")) & F.col("sensor_key").eqNullSafe(F.col("sent_key"))
               & (F.col("second") == F.col("sent_second"))
               & (F.abs(F.col("incident_timestamp") - F.col("sent_incident")) <= 1e-6)
               & (F.col("sent_time") >= F.col("broker_time"))
               & (F.col("sent_time") <= F.expr(f"broker_time + interval {int(within_seconds)} seconds")))
    return due.join(sent, arrived, "left_outer").where("sent_topic is null").select(
        "topic", "partition", "offset", "out_topic", "key", "incident_timestamp", "broker_time")


def start_undelivered_alerts(envelopes: DataFrame, alert_envelopes: DataFrame, path: str, checkpoint: str,
                             within_seconds: int = 600, every: str | None = None) -> StreamingQuery:
    """Append undelivered alerts to a table.

    Time goes by the newest record of either stream: when the alert topics fall silent, which is
    when alerts get lost, the readings still move it on.
    """
    spark, policy = envelopes.sparkSession, "spark.sql.streaming.multipleWatermarkPolicy"
    before = spark.conf.get(policy)
    # A query keeps the settings that it was started with.
    spark.conf.set(policy, "max")
    try:
        return sinks.start_file_sink(undelivered_alerts(envelopes, alert_envelopes, within_seconds), path, checkpoint, every=every)
    finally:
        spark.conf.set(policy, before)


def silent_sensor_stream(envelopes: DataFrame, silence_seconds: int = 600, delay: str = WATERMARK,
                         max_ahead: int | None = MAX_AHEAD_SECONDS) -> DataFrame:
    """Alerts for sensors that stop reporting for ``silence_seconds``.

    Each sensor's readings form session windows with a ``silence_seconds``
    gap.  Spark keeps one open session per sensor in state and closes it
    when the watermark passes its last reading plus the gap, which is
    exactly when the sensor has been silent that long; the closed session
    becomes the alert.  A later reading opens a new session and re-arms the
    alert.
    """
    r = timed_readings(envelopes, delay, max_ahead).where(F.col("sensor_id").isNotNull())
    s = (r.groupBy("sensor_id", F.session_window("event_time", f"{silence_seconds} seconds").alias("s"))
         .agg(F.max("event_time").alias("last_event_time"), F.count(F.lit(1)).alias("n_readings")))
    return s.select("sensor_id", F.col("s.start").alias("reporting_since"), "last_event_time",
                    F.col("s.end").alias("silent_since"), "n_readings")


def start_silent_sensors(envelopes: DataFrame, path: str, checkpoint: str, silence_seconds: int = 600,
                         every: str | None = None) -> StreamingQuery:
    return sinks.start_file_sink(silent_sensor_stream(envelopes, silence_seconds), path, checkpoint,
                                 every=every)


def start_rule_stream(rule_files: DataFrame, path: str, checkpoint: str,
                      every: str | None = None) -> StreamingQuery:
    """Append typed rules read as a stream (one file per trigger) to a table."""
    return sinks.start_file_sink(rule_files, path, checkpoint, every=every)
