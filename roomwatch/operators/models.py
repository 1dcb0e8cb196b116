"""Models of normal sensor behaviour: forecasts, anomaly scores, clusters.

Readings with physically impossible values (sensor error codes) are left
out of training so one broken probe does not distort a sensor's model.
Models are per-sensor aggregates computed with partial aggregation; the
only per-sensor tables joined back to readings have one row per sensor and
hour of day, and are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwatch.functions.timeutil import utc_date, utc_hour_of_day
from roomwatch.operators.broadcast import checked_broadcast

T_RANGE = (-40, 85)
H_RANGE = (0, 100)


def plausible(readings: DataFrame) -> DataFrame:
    """Readings with a sensor, measures inside the physical ranges and an
    event time no later than a day after broker time (clock errors such as
    milliseconds sent as seconds are left out)."""
    t_ok = F.col("temperature").between(*T_RANGE)
    h_ok = F.col("humidity").between(*H_RANGE)
    in_time = F.col("event_time") <= F.col("broker_time") + F.make_interval(days=F.lit(1))
    return readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull() & t_ok & h_ok
                          & in_time).select("topic", "partition", "offset", "sensor_id", "event_time",
                                            "broker_time", "temperature", "humidity")


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean temperature per sensor, UTC day and hour of day."""
    r = plausible(readings)
    return (r.groupBy("sensor_id", utc_date(F.col("event_time")).alias("day"),
                      utc_hour_of_day(F.col("event_time")).alias("hour_of_day"))
            .agg(F.avg("temperature").alias("t_mean"), F.count(F.lit(1)).alias("n")))


def forecast_next_day(readings: DataFrame, half_life_days: float = 3.0, until=None) -> DataFrame:
    """Forecast each sensor's hourly mean temperature for the day after its
    last observed day.

    The forecast for hour h is an exponentially weighted mean of the
    sensor's past hourly means at hour h (weight halves every
    ``half_life_days``), shifted by the difference between the sensor's
    recent level (last day) and the weighted level of those same days.
    ``until`` (a date) limits training to earlier days, for held-out checks.
    Hours never seen fall back to the sensor's weighted daily level.
    """
    hm = hourly_means(readings)
    if until is not None:
        hm = hm.where(F.col("day") < F.lit(until).cast("date"))
    hm = hm.checkpoint()
    last = hm.groupBy("sensor_id").agg(F.max("day").alias("last_day"))
    hm = hm.join(last, "sensor_id")
    age = F.datediff(F.col("last_day"), F.col("day")).cast("double")
    w = F.pow(F.lit(0.5), age / F.lit(half_life_days))
    by_hour = (hm.groupBy("sensor_id", "last_day", "hour_of_day")
               .agg((F.sum(w * F.col("t_mean")) / F.sum(w)).alias("seasonal"),
                    F.countDistinct("day").alias("n_days")))
    level = (hm.groupBy("sensor_id")
             .agg((F.sum(w * F.col("t_mean")) / F.sum(w)).alias("level_w"),
                  F.avg(F.when(F.col("day") == F.col("last_day"), F.col("t_mean"))).alias("level_last")))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    grid = last.select("sensor_id", "last_day", hours)
    f = (grid.join(by_hour, ["sensor_id", "last_day", "hour_of_day"], "left").join(level, "sensor_id"))
    shift = F.coalesce(F.col("level_last") - F.col("level_w"), F.lit(0.0))
    day = F.date_add(F.col("last_day"), 1)
    return f.select(
        "sensor_id", day.alias("forecast_day"), "hour_of_day",
        F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + F.col("hour_of_day") * 3600)
        .alias("forecast_hour"),
        (F.coalesce(F.col("seasonal"), F.col("level_w")) + 0.5 * shift).alias("t_forecast"),
        F.coalesce(F.col("n_days"), F.lit(0)).alias("n_days_used"))


def normal_profile(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per sensor and hour of day: median and median absolute deviation of
    both measures (robust location and scale)."""
    r = plausible(readings).withColumn("hour_of_day", utc_hour_of_day(F.col("event_time"))).checkpoint()
    med = (r.groupBy("sensor_id", "hour_of_day")
           .agg(F.percentile_approx("temperature", 0.5, accuracy).alias("t_med"),
                F.percentile_approx("humidity", 0.5, accuracy).alias("h_med"),
                F.count(F.lit(1)).alias("n"))).checkpoint()
    side, _ = checked_broadcast(med, 1_000_000)
    dev = (r.join(side, ["sensor_id", "hour_of_day"])
           .groupBy("sensor_id", "hour_of_day")
           .agg(F.percentile_approx(F.abs(F.col("temperature") - F.col("t_med")), 0.5, accuracy).alias("t_mad"),
                F.percentile_approx(F.abs(F.col("humidity") - F.col("h_med")), 0.5, accuracy).alias("h_mad")))
    return med.join(dev, ["sensor_id", "hour_of_day"])


def anomaly_scores(readings: DataFrame, threshold: float = 4.0, min_scale: float = 0.5) -> DataFrame:
    """Robust z-scores of each reading against its sensor's hour-of-day profile.

    score = max(|t - median| / (1.4826 * MAD), |h - median| / (1.4826 * MAD)),
    with the scale floored at ``min_scale`` so constant sensors do not divide
    by zero.  Error codes score very high; readings without a profile (a
    sensor or hour never seen in range) get null scores.
    """
    profile = normal_profile(readings).checkpoint()
    side, _ = checked_broadcast(profile, 1_000_000)
    r = (readings.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
         .withColumn("hour_of_day", utc_hour_of_day(F.col("event_time"))))
    j = r.join(side, ["sensor_id", "hour_of_day"], "left")
    t_score = F.abs(F.col("temperature") - F.col("t_med")) / F.greatest(F.col("t_mad") * 1.4826, F.lit(min_scale))
    h_score = F.abs(F.col("humidity") - F.col("h_med")) / F.greatest(F.col("h_mad") * 1.4826, F.lit(min_scale))
    score = F.greatest(t_score, h_score)
    return j.select("topic", "partition", "offset", "sensor_id", "event_time", "temperature", "humidity",
                    t_score.alias("t_score"), h_score.alias("h_score"), score.alias("score"),
                    F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"))


def profile_vectors(readings: DataFrame) -> DataFrame:
    """One row per sensor: mean temperature and humidity for each hour of
    day (48 values), gaps filled with the sensor's overall means."""
    r = plausible(readings).withColumn("hour_of_day", utc_hour_of_day(F.col("event_time"))).checkpoint()
    per_hour = r.groupBy("sensor_id", "hour_of_day").agg(F.avg("temperature").alias("t"), F.avg("humidity").alias("h"))
    overall = r.groupBy("sensor_id").agg(F.avg("temperature").alias("t_all"), F.avg("humidity").alias("h_all"),
                                         F.count(F.lit(1)).alias("n_readings"))
    wide = per_hour.groupBy("sensor_id").pivot("hour_of_day", list(range(24))).agg(
        F.first("t").alias("t"), F.first("h").alias("h"))
    wide = wide.join(overall, "sensor_id")
    cols = []
    for hr in range(24):
        cols.append(F.coalesce(F.col(f"{hr}_t"), F.col("t_all")).alias(f"t{hr:02d}"))
        cols.append(F.coalesce(F.col(f"{hr}_h"), F.col("h_all")).alias(f"h{hr:02d}"))
    return wide.select("sensor_id", "n_readings", *cols)


def cluster_profiles(readings: DataFrame, k_values=(2, 3, 4, 5, 6), seed: int = 7) -> DataFrame:
    """Cluster sensors by their standardised daily profiles with k-means.

    k is chosen from ``k_values`` by the silhouette score.  Returns
    sensor_id, cluster, k, silhouette and the distance to the cluster
    centre.  The feature table has one row per sensor.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    vec = profile_vectors(readings)
    feats = [c for c in vec.columns if c[0] in "th" and c[1:].isdigit()]
    assembled = VectorAssembler(inputCols=feats, outputCol="raw").transform(vec)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled).checkpoint()
    n = scaled.count()
    best = None
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster")
    for k in k_values:
        if k >= n:
            break
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
        pred = model.transform(scaled)
        sil = evaluator.evaluate(pred)
        if best is None or sil > best[0]:
            best = (sil, k, model)
    if best is None:
        return scaled.select("sensor_id", F.lit(0).alias("cluster"), F.lit(1).alias("k"),
                             F.lit(None).cast("double").alias("silhouette"), F.lit(0.0).alias("distance"),
                             "n_readings")
    sil, k, model = best
    centers = model.clusterCenters()
    spark = scaled.sparkSession
    centre_df = spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(centers)],
                                      "cluster int, centre array<double>")
    pred = model.transform(scaled).withColumn("f", vector_to_array("features"))
    dist = F.sqrt(F.aggregate(F.zip_with("f", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    return (pred.join(F.broadcast(centre_df), "cluster")
            .select("sensor_id", "cluster", F.lit(k).alias("k"), F.lit(sil).alias("silhouette"),
                    dist.alias("distance"), "n_readings"))
