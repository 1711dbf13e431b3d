"""Structured Streaming jobs over the message bus and the readings stream.

Every job reads its source as a stream, keeps its state in a checkpoint
folder (so a restart neither loses nor repeats output) and writes to a sink
that commits with the checkpoint. ``start_*`` functions start a long-running
query with a 60-second trigger; ``*_job`` functions run the same plan over
what is available now and return the sink's content, for batch use and tests.

Event-time rules: a 15-minute watermark on ``ts``; rows later than that may be
dropped, and state older than the watermark is removed, so state size is bounded
by 15 minutes of traffic. Jobs over messages keep every row, however late, and
remember 15 minutes of kept messages to drop repeats (``deliveries``).
"""

from __future__ import annotations

import logging
import os
import time
from collections.abc import Callable
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glycolens.functions import clock
from glycolens.functions import physiology as ph
from glycolens.operators.scoring import COHERENCE_INPUTS, flag_incoherent, score_deduplicated
from glycolens.session import fresh_dir
from glycolens.sources import payloads as pl
from glycolens.sources.states import latest_state, read_snapshot, version_path
from glycolens.sources.tables import STATES, load, load_stream, path_exists
from glycolens.streaming.deliveries import epoch_path, keep_new_messages
from glycolens.streaming.publish import MESSAGES, Sink, deliver

WATERMARK = "15 minutes"
TRIGGER_SECONDS = 60
TRIGGER_EVERY = f"{TRIGGER_SECONDS} seconds"

log = logging.getLogger(__name__)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=TRIGGER_EVERY)


def _run(writer, available_now: bool):
    query = _trigger(writer, available_now).start()
    if available_now:
        query.awaitTermination()
    return query


# --- Bus ingest -----------------------------------------------------------------

HEALTH = T.StructType([
    T.StructField("batch", T.LongType()), T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()), T.StructField("messages", T.LongType()),
    T.StructField("invalid", T.LongType()), T.StructField("newest_publish_ts", T.TimestampType()),
    T.StructField("seconds", T.DoubleType()), T.StructField("behind", T.BooleanType())])


def record_health(decoded: DataFrame, path: str, epoch_id: int, started: float) -> None:
    """Append one micro-batch's figures to the table ``path``, and warn if it took longer
    than the time between two triggers. A replayed batch replaces its figures."""
    figures = decoded.agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("messages"), F.count("reason").alias("invalid"),
        F.max("publish_ts").alias("newest_publish_ts")).where("messages > 0").persist()
    try:
        read = figures.count()
        seconds = time.monotonic() - started
        (figures.select(F.lit(epoch_id).cast("long").alias("batch"), "*", F.lit(seconds).alias("seconds"),
                        F.lit(seconds > TRIGGER_SECONDS).alias("behind"))
         .write.mode("overwrite").parquet(epoch_path(path, epoch_id)))
        if read and seconds > TRIGGER_SECONDS:
            log.warning("ingest batch %d took %.0f s, longer than the %d s between triggers",
                        epoch_id, seconds, TRIGGER_SECONDS)
    finally:
        figures.unpersist()


def stream_health_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_dir(spark, "stream-health")
    start_ingest(load_stream(spark, base, "payloads"), f"{out}/readings", f"{out}/quarantine",
                 f"{out}/checkpoint", available_now=True, health_path=f"{out}/health")
    return spark.read.schema(HEALTH).parquet(f"{out}/health").select(*HEALTH.fieldNames())


def start_ingest(payload_stream: DataFrame, curated_path: str, quarantine_path: str,
                 checkpoint: str, available_now: bool = False, health_path: str | None = None):
    """Append decoded messages to the curated readings table (by UTC date of ts) and
    invalid ones to the quarantine table, dropping repeats published within 15 minutes
    of a kept copy.

    Every body is parsed once. Each micro-batch writes its own folder in both tables,
    which a replay replaces, so a restart neither loses nor repeats rows. The tables
    belong to the checkpoint: a new checkpoint needs new tables. ``health_path`` names a
    table that gets the size, invalid messages and duration of every batch."""
    def ingest(batch: DataFrame, epoch_id: int) -> None:
        started = time.monotonic()
        curated = epoch_path(curated_path, epoch_id)

        def store(readings: DataFrame) -> DataFrame:
            (readings.withColumn("event_date", clock.utc_date("ts")).hint("rebalance", "event_date")
             .write.mode("overwrite").partitionBy("event_date").parquet(curated))
            return pl.read_curated(batch.sparkSession, curated)

        decoded = pl.decode_with_reason(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pl.invalid_messages(decoded).write.mode("overwrite").parquet(
                epoch_path(quarantine_path, epoch_id))
            keep_new_messages(decoded.where("reason is null").select(*pl.CURATED_COLUMNS), epoch_id,
                              os.path.join(checkpoint, "kept"), "publish_ts", "msg_offset", store)
            if health_path:
                record_health(decoded, health_path, epoch_id, started)
        finally:
            decoded.unpersist()

    return _run(payload_stream.writeStream.foreachBatch(ingest)
                .option("checkpointLocation", checkpoint), available_now)


def stream_ingest_payloads_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_dir(spark, "stream-ingest")
    start_ingest(load_stream(spark, base, "payloads"), f"{out}/readings",
                 f"{out}/quarantine", f"{out}/checkpoint", available_now=True)
    return pl.read_curated(spark, f"{out}/readings").select(
        "message_id", "device_id", "ts", "publish_ts", "msg_offset", "glucose_mgdl",
        "heart_rate_bpm")


SCORES = T.StructType([
    T.StructField("msg_offset", T.LongType()), T.StructField("message_id", T.StringType()),
    T.StructField("known_device", T.BooleanType()), T.StructField("sev", T.DoubleType()),
    T.StructField("hr_residual", T.DoubleType()), T.StructField("qt_residual", T.DoubleType()),
    T.StructField("eda_residual", T.DoubleType()),
    T.StructField("failed_rules", T.ArrayType(T.StringType()))])


def start_scores(payload_stream: DataFrame, profiles: DataFrame, path: str, checkpoint: str,
                 available_now: bool = False):
    """Decode each message, drop repeats as the ingest does, join the static profiles,
    score, and publish the scored rows every trigger. ``path`` belongs to the checkpoint."""
    def score(batch: DataFrame, epoch_id: int) -> None:
        target = epoch_path(path, epoch_id)

        def store(readings: DataFrame) -> DataFrame:
            scored = score_deduplicated(readings, profiles)
            scored.select(*SCORES.fieldNames(), "publish_ts").write.mode("overwrite").parquet(target)
            return batch.sparkSession.read.parquet(target)

        keep_new_messages(pl.valid_readings(batch), epoch_id, os.path.join(checkpoint, "kept"),
                          "publish_ts", "msg_offset", store)

    return _run(payload_stream.writeStream.foreachBatch(score)
                .option("checkpointLocation", checkpoint), available_now)


def stream_scores_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_dir(spark, "stream-scores")
    start_scores(load_stream(spark, base, "payloads"), load(spark, base, "profiles"),
                 f"{out}/scores", f"{out}/checkpoint", available_now=True)
    return spark.read.schema(SCORES).parquet(f"{out}/scores").select(
        "msg_offset", "message_id", "known_device", "sev", "hr_residual", "failed_rules")


# --- Publishing -------------------------------------------------------------------

def stream_publish_payloads_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_dir(spark, "stream-publish")
    start_publish(load_stream(spark, base, "readings"), f"{out}/log", f"{out}/checkpoint",
                  {"format": "parquet", "path": f"{out}/messages", "compression": "zstd"}, available_now=True)
    return spark.read.schema(MESSAGES).parquet(f"{out}/messages").select(*MESSAGES.fieldNames())


def _stored(rows: DataFrame, folder: str, epoch_id: int, *by: str) -> DataFrame:
    """Rows of one micro-batch, written once (partitioned ``by`` columns) and read back, so
    that the work behind them isn't done again for every sink and log that they go to."""
    path = epoch_path(folder, epoch_id)
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy(*by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def start_publish(reading_stream: DataFrame, log: str, checkpoint: str, sink: Sink = None,
                  available_now: bool = False):
    """Publish new readings as wire messages to ``sink`` every trigger.

    A copy that arrives within 15 minutes of a delivered one is not sent again. ``log``
    keeps every message with the error of its last failed delivery (null when delivered),
    so failed ones can be sent later with ``publish.resend``. After a stop the interrupted
    batch is sent again: a bus may see its messages twice, a folder does not."""
    def publish(batch: DataFrame, epoch_id: int) -> None:
        def store(readings: DataFrame) -> DataFrame:
            readings = _stored(readings, f"{checkpoint}/accepted", epoch_id)
            messages = readings.select("message_id", "arrival_ts", pl.encode_body().alias("body"))
            deliver(messages, sink, epoch_path(log, epoch_id), epoch_id)
            return readings

        keep_new_messages(batch, epoch_id, os.path.join(checkpoint, "kept"), "arrival_ts",
                          "arrival_ts", store)

    return _run(reading_stream.writeStream.foreachBatch(publish)
                .option("checkpointLocation", checkpoint), available_now)


def start_routes(reading_stream: DataFrame, routes: DataFrame, log_path: str, checkpoint: str,
                 sink_of: Callable[[str], Sink], available_now: bool = False):
    """Fan new readings out to the routes that they match, each route to its own sink with
    its own columns, every trigger.

    ``sink_of`` gives the sink of a route's name. Repeats are dropped and failures logged as
    in ``start_publish``, with a log folder per route below ``log_path``."""
    names = [r[0] for r in routes.select("route_name").distinct().orderBy("route_name").collect()]

    def fan_out(batch: DataFrame, epoch_id: int) -> None:
        def store(readings: DataFrame) -> DataFrame:
            readings = _stored(readings, f"{checkpoint}/accepted", epoch_id)
            routed = pl.match_routes(readings, routes).withColumnRenamed("payload", "body").select(
                *MESSAGES.fieldNames(), F.concat(F.lit("route-"), "route_name").alias("route"))
            routed = _stored(routed, f"{checkpoint}/routed", epoch_id, "route")
            for name in names:
                messages = routed.where(F.col("route") == f"route-{name}").drop("route")
                deliver(messages, sink_of(name), epoch_path(f"{log_path}/{folder_name(name)}", epoch_id), epoch_id)
            return readings

        keep_new_messages(batch, epoch_id, os.path.join(checkpoint, "kept"), "arrival_ts", "arrival_ts", store)

    return _run(reading_stream.writeStream.foreachBatch(fan_out)
                .option("checkpointLocation", checkpoint), available_now)


def folder_name(route: str) -> str:
    """A route's name as part of a path."""
    return "route-" + quote(route, safe="").replace("%", "~")


def read_routed(routes: DataFrame, path: str) -> DataFrame:
    """All messages of folder sinks named after their routes."""
    spark = routes.sparkSession
    out = spark.createDataFrame([], T.StructType([T.StructField("route_name", T.StringType()), *MESSAGES.fields]))
    for (name,) in routes.select("route_name").distinct().collect():
        folder = f"{path}/{folder_name(name)}"
        if path_exists(spark, folder):
            messages = spark.read.schema(MESSAGES).parquet(folder).select(*MESSAGES.fieldNames())
            out = out.unionByName(messages.withColumn("route_name", F.lit(name)))
    return out.withColumnRenamed("body", "payload")


def stream_route_payloads_job(spark: SparkSession, base: str) -> DataFrame:
    out, routes = fresh_dir(spark, "stream-routes"), load(spark, base, "routes")
    start_routes(load_stream(spark, base, "readings"), routes, f"{out}/log", f"{out}/checkpoint",
                 lambda name: {"format": "parquet", "path": f"{out}/routes/{folder_name(name)}", "compression": "zstd"},
                 available_now=True)
    return read_routed(routes, f"{out}/routes")


# --- Readings stream -----------------------------------------------------------------

def readings_once(reading_stream: DataFrame) -> DataFrame:
    """Readings with a 15-minute watermark on ts, each message_id once (the
    first copy the stream meets)."""
    return (reading_stream.withWatermark("ts", WATERMARK)
            .dropDuplicatesWithinWatermark(["message_id"]))


def first_arrivals_per_window(reading_stream: DataFrame, size: str,
                              columns: tuple = ("glucose_mgdl", "heart_rate_bpm")) -> DataFrame:
    """Each message once per tumbling event-time window: the copy with the
    earliest arrival_ts, so redeliveries never change a window's values.
    The state holds the messages of the windows the watermark has not yet
    passed."""
    return (reading_stream.withWatermark("ts", WATERMARK)
            .groupBy("device_id", F.window("ts", size).alias("w"), "message_id")
            .agg(F.min_by(F.struct(*columns), F.col("arrival_ts")).alias("r")))


def vitals_windows(reading_stream: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Per device and event-time window: readings, mean glucose and heart
    rate, minimum and maximum glucose. Windows are emitted once, after the
    watermark passes their end.

    Messages are first reduced per tumbling window of ``slide`` (or ``size``);
    a sliding window is then the union of the tumbling windows it covers, so
    the second aggregation groups by the sliding windows that contain each
    tumbling window's event time."""
    once = first_arrivals_per_window(reading_stream, slide or size)
    win = (F.window(F.window_time("w"), size, slide) if slide else F.col("w"))
    g = F.col("r.glucose_mgdl")
    return (once.groupBy("device_id", win.alias("win"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(g).alias("glucose_mean"),
                 F.avg("r.heart_rate_bpm").alias("hr_mean"), F.min(g).alias("glucose_min"),
                 F.max(g).alias("glucose_max"))
            .select("device_id", F.col("win.start").alias("window_start"), "readings",
                    "glucose_mean", "hr_mean", "glucose_min", "glucose_max"))


def _to_parquet(df: DataFrame, spark: SparkSession, name: str, available_now: bool = True,
                mode: str = "append") -> DataFrame:
    """Run the stream into a fresh Parquet sink and read the sink back with
    the stream's schema (an empty sink too)."""
    out = fresh_dir(spark, name)
    writer = (df.writeStream.format("parquet").option("path", f"{out}/data")
              .option("checkpointLocation", f"{out}/checkpoint").outputMode(mode))
    _run(writer, available_now)
    return spark.read.schema(df.schema).parquet(f"{out}/data")


def stream_vitals_job(spark: SparkSession, base: str) -> DataFrame:
    return _to_parquet(vitals_windows(load_stream(spark, base, "readings"), "5 minutes"),
                       spark, "stream-vitals")


def stream_vitals_sliding_job(spark: SparkSession, base: str) -> DataFrame:
    df = vitals_windows(load_stream(spark, base, "readings"), "15 minutes", "5 minutes")
    return _to_parquet(df.drop("glucose_min", "glucose_max"), spark, "stream-vitals-sliding")


def coherence_alerts(reading_stream: DataFrame) -> DataFrame:
    """Incoming readings whose signals contradict each other; a repeat of a
    message_id arriving within 15 minutes of the first is dropped."""
    once = (reading_stream.withWatermark("arrival_ts", WATERMARK)
            .dropDuplicatesWithinWatermark(["message_id"]))
    return flag_incoherent(once.select(*COHERENCE_INPUTS)).select(
        "message_id", "device_id", "ts", "failed_rules")


def stream_coherence_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    return _to_parquet(coherence_alerts(load_stream(spark, base, "readings")), spark,
                       "stream-coherence")


def throughput(reading_stream: DataFrame) -> DataFrame:
    """Messages, distinct devices, worst delay and late messages per arrival
    minute, emitted once per minute after the watermark passes it (the
    newest minute waits for later data). Distinct devices come from a first
    aggregation per (minute, device), chained into the per-minute one."""
    d = (F.unix_micros("arrival_ts") - F.unix_micros("ts")).cast("double") / F.lit(1e6)
    per_device = (reading_stream.withWatermark("arrival_ts", "1 minute")
                  .groupBy(F.window("arrival_ts", "1 minute").alias("w"), "device_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.max(d).alias("mx"),
                       F.count_if(d > 60).alias("late")))
    return (per_device.groupBy(F.col("w"))
            .agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("devices"),
                 F.max("mx").alias("max_delay_s"), F.sum("late").alias("delayed"))
            .select(F.col("w.start").alias("minute"), "messages", "devices", "max_delay_s",
                    "delayed"))


def throughput_partials(target: str):
    """foreachBatch function writing one micro-batch's partial counts per
    (arrival minute, device) to its own folder ``epoch=<id>`` below
    ``target``. A replayed batch overwrites its own folder, so every message
    counts once; no streaming state is kept."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        d = (F.unix_micros("arrival_ts") - F.unix_micros("ts")).cast("double") / F.lit(1e6)
        (batch.groupBy(clock.minute_ts("arrival_ts").alias("minute"), "device_id")
         .agg(F.count(F.lit(1)).alias("n"), F.max(d).alias("mx"), F.count_if(d > 60).alias("late"))
         .write.mode("overwrite").parquet(f"{target.rstrip('/')}/epoch={epoch_id:012d}"))
    return write


def throughput_from_partials(spark: SparkSession, target: str) -> DataFrame:
    """The throughput report over every partial written so far: messages,
    distinct devices, worst delay and messages delayed over 60 s per minute."""
    return (spark.read.parquet(target).groupBy("minute")
            .agg(F.sum("n").alias("messages"), F.countDistinct("device_id").alias("devices"),
                 F.max("mx").alias("max_delay_s"), F.sum("late").alias("delayed")))


def start_throughput(reading_stream: DataFrame, target: str, checkpoint: str,
                     available_now: bool = False):
    writer = (reading_stream.select("device_id", "ts", "arrival_ts").writeStream
              .foreachBatch(throughput_partials(target))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def stream_throughput_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_dir(spark, "stream-throughput")
    start_throughput(load_stream(spark, base, "readings"), f"{out}/partials",
                     f"{out}/checkpoint", available_now=True)
    return throughput_from_partials(spark, f"{out}/partials")


def low_glucose_alerts(reading_stream: DataFrame) -> DataFrame:
    """Low-glucose episodes found continuously: each device-minute keeps its
    latest reading (a one-minute window; among copies of one message the
    first arrival), low minutes are merged into sessions
    whose gap is just over a minute, and an episode is emitted once the
    watermark passes its end."""
    latest_first = F.struct("ts", "message_id", (-F.unix_micros("arrival_ts")).alias("a"))
    minute = (reading_stream.withWatermark("ts", WATERMARK)
              .groupBy("device_id", F.window("ts", "1 minute").alias("w"))
              .agg(F.max_by("glucose_mgdl", latest_first).alias("g")))
    low = (minute.where(F.col("g") < ph.LOW_GLUCOSE)
           .select("device_id", F.window_time("w").alias("et"),
                   F.col("w.start").alias("minute"), "g"))
    return (low.groupBy("device_id", F.session_window("et", "61 seconds").alias("s"))
            .agg(F.min("minute").alias("start_minute"), F.max("minute").alias("end_minute"),
                 F.count(F.lit(1)).alias("minutes"), F.min("g").alias("nadir"))
            .select("device_id", "start_minute", "end_minute", "minutes", "nadir"))


def stream_episodes_job(spark: SparkSession, base: str) -> DataFrame:
    return _to_parquet(low_glucose_alerts(load_stream(spark, base, "readings")), spark,
                       "stream-episodes")


# --- State snapshots ---------------------------------------------------------------------

def upsert_states(target: str):
    """foreachBatch function merging a micro-batch of state rows into the
    snapshot table by device_id: the newest row per device wins, so an older
    snapshot arriving later never replaces a newer one. Each batch writes a
    new version folder, so readers switch versions atomically and a replayed
    batch rewrites the same version."""
    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        current = read_snapshot(spark, target)
        rows = batch.select(*STATES.fieldNames())
        if current is not None:
            rows = current.unionByName(rows)
        latest_state(rows).write.mode("overwrite").parquet(version_path(target, epoch_id))
    return merge


def start_latest_state(state_stream: DataFrame, target: str, checkpoint: str,
                       available_now: bool = False):
    writer = (state_stream.writeStream.foreachBatch(upsert_states(target))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def stream_latest_state_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_dir(spark, "stream-state")
    start_latest_state(load_stream(spark, base, "states"), f"{out}/snapshot",
                       f"{out}/checkpoint", available_now=True)
    return read_snapshot(spark, f"{out}/snapshot")


# --- Carried features --------------------------------------------------------------------

def stream_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the feature stream over what is available now and return its sink."""
    from glycolens.streaming.features import rocksdb_state, stream_features
    features = stream_features(load_stream(spark, base, "readings"), load_stream(spark, base, "meals"),
                               load_stream(spark, base, "doses"), load(spark, base, "profiles"))
    with rocksdb_state(spark):
        return _to_parquet(features, spark, "stream-features")
