"""Incremental per-device features over the readings, meal and dose streams.

One stateful step per device carries, minute by minute, the same models as
the batch jobs: the glucose change between consecutive readings, cumulative
activity fatigue, rapid-acting and basal insulin pools, the 60-minute insulin
action kernel and carbs on board. The state has typed columns and lives in the
query's checkpoint, so a restarted query resumes exactly where it stopped. It
needs Spark's RocksDB state store (``rocksdb_state``).

Event-time rules:

* Rows are buffered in the device's state until the watermark (15 minutes
  behind the newest ``ts`` seen) passes the end of their minute; then the
  buffered minutes are applied in time order. A row for a minute that has
  already been applied is too late and is counted, not applied.
* Before the shuffle to the stateful step, each input batch is reduced
  (``combine_events``, a stateless map-side combine) to at most one reading
  per device-minute (the greatest ``ts``, ties by the greatest
  ``message_id``, then the first arrival) plus per-minute meal and dose sums;
  the buffer in the state holds the same per minute, so the state of a
  device is bounded by the watermark delay, however many messages it sends.
* An event-time timer flushes a device whose stream goes quiet.
* A device without rows for ``FORGET_AFTER_DAYS`` leaves the state. If it comes
  back, its models start anew, like those of a new device.

Minutes without a row advance every model in closed form (fatigue and the
rapid pool decay, the basal pool converges, carbs are absorbed), so a gap of
days costs one step. The insulin-action sum needs the profile's sensitivity;
it is multiplied in by a stream-static join after the stateful step.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from glycolens.functions.clock import minute_to_ts
from glycolens.functions.physiology import ACTION_WINDOW, action_weight, trend_arrow
from glycolens.operators.metabolic import (
    BASAL_DECAY, BASAL_RATE, BASAL_START, FAST_ABOVE, FAST_ABSORPTION, FATIGUE_DECAY,
    FATIGUE_GAIN, RAPID_DECAY, RAPID_START, SLOW_ABSORPTION, carbs_after)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WATERMARK = "15 minutes"

READING, MEAL, DOSE = 0, 1, 2

OUTPUT = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("minute_no", T.LongType()),
    T.StructField("reading_us", T.LongType()),
    T.StructField("glucose_mgdl", T.IntegerType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("fatigue", T.DoubleType()),
    T.StructField("rapid", T.DoubleType()),
    T.StructField("basal", T.DoubleType()),
    T.StructField("dose_sum", T.DoubleType()),
    T.StructField("carbs_on_board", T.DoubleType()),
    T.StructField("absorbed", T.DoubleType()),
])

# The models after the last applied minute: their values, the last glucose
# reading, the doses of the last hour and the count of minutes that arrived after
# they had been applied. At
# ``check_ms`` a timer looks whether the device has gone.
DOSE_MINUTES = T.ArrayType(T.StructType([
    T.StructField("minute_no", T.LongType()), T.StructField("units", T.DoubleType())]))
MODELS = T.StructType([
    T.StructField("last_minute", T.LongType()),
    T.StructField("fatigue", T.DoubleType()),
    T.StructField("pools_started", T.BooleanType()),
    T.StructField("rapid", T.DoubleType()),
    T.StructField("basal", T.DoubleType()),
    T.StructField("carbs", T.DoubleType()),
    T.StructField("g_last", T.DoubleType()),
    T.StructField("g_last_us", T.LongType()),
    T.StructField("doses", DOSE_MINUTES),
    T.StructField("too_late", T.LongType()),
    T.StructField("check_ms", T.LongType()),
])
FIRST_MODELS = (None, 0.0, False, None, None, 0.0, None, None, (), 0, 0)

# Minutes not yet applied, in a map by UTC day: a backlog of months stays a few
# entries a device, and a running stream has one or two.
WAITING_DAY = T.StructType([T.StructField("day", T.LongType())])
WAITING_MINUTES = T.StructType([T.StructField("minutes", T.ArrayType(T.StructType([
    T.StructField("minute_no", T.LongType()),
    T.StructField("reading", T.StructType([
        T.StructField("us", T.LongType()), T.StructField("message_id", T.StringType()),
        T.StructField("glucose_mgdl", T.LongType()), T.StructField("activity_intensity", T.DoubleType()),
        T.StructField("arrival_us", T.LongType())])),
    T.StructField("carbs", T.DoubleType()),
    T.StructField("units", T.DoubleType()),
    T.StructField("dosed", T.BooleanType()),
])))])

FORGET_AFTER_DAYS = 30
MINUTES_PER_DAY = 1440
US_PER_MINUTE = 60_000_000
_WEIGHTS = [action_weight(a) for a in range(ACTION_WINDOW)]


def _basal_after(basal: float, k: int) -> float:
    p = BASAL_DECAY ** k
    return basal * p + BASAL_RATE * (1.0 - p) / (1.0 - BASAL_DECAY)


def _merge_rows(pending: dict, pdf: pd.DataFrame) -> None:
    """Fold new rows into the per-minute buffer ``pending``: the latest reading
    per minute and the sums of meal carbs and dose units."""
    micros = pdf["us"].astype("int64")
    minutes = micros // US_PER_MINUTE
    arrivals = pdf["arrival_us"].fillna(0).astype("int64")
    for kind, us, m, mid, g, i, amt, arr in zip(pdf["kind"], micros, minutes, pdf["message_id"],
                                                pdf["glucose_mgdl"], pdf["activity_intensity"],
                                                pdf["amount"], arrivals):
        slot = pending.setdefault(int(m), {"r": None, "c": 0.0, "u": 0.0, "d": False})
        if kind == READING:
            cand = (int(us), mid or "", None if pd.isna(g) else int(g),
                    None if pd.isna(i) else float(i), int(arr))
            slot["r"] = _better(slot["r"], cand)
        elif kind == MEAL:
            if not pd.isna(amt) and amt > 0:
                slot["c"] += float(amt)
        elif not pd.isna(amt):
            slot["u"] += float(amt)
            slot["d"] = True


def _better(a: tuple | None, b: tuple | None) -> tuple | None:
    """Of two readings of a minute the one with the greatest ts, then the greatest
    message_id; among copies of one message, the first arrival."""
    if a is None or b is None:
        return a or b
    return max(a, b, key=lambda r: (r[0], r[1], -r[4]))


def _merge_slots(a: dict, b: dict) -> dict:
    return {"r": _better(a["r"], b["r"]), "c": a["c"] + b["c"], "u": a["u"] + b["u"], "d": a["d"] or b["d"]}


def _advance(st: dict, m: int, slot: dict, out: list, device: str) -> None:
    """Apply minute ``m`` (all earlier minutes already applied)."""
    reading = slot["r"]
    if st["last_minute"] is not None:
        gap = m - st["last_minute"] - 1
        if gap > 0:
            st["fatigue"] *= FATIGUE_DECAY ** gap
            if st["pools_started"]:
                st["rapid"] *= RAPID_DECAY ** gap
                st["basal"] = _basal_after(st["basal"], gap)
            st["carbs"] = carbs_after(st["carbs"], gap)
    # Carbs: add the minute's meals, then absorb.
    st["carbs"] += slot["c"]
    c = st["carbs"]
    absorbed = min(c, FAST_ABSORPTION if c > FAST_ABOVE else SLOW_ABSORPTION)
    st["carbs"] = c - absorbed
    # Pools start at the first reading or dose.
    if not st["pools_started"] and (reading is not None or slot["d"]):
        st["pools_started"] = True
        st["rapid"], st["basal"] = RAPID_START, BASAL_START
    if st["pools_started"]:
        st["rapid"] = RAPID_DECAY * st["rapid"] + slot["u"]
        st["basal"] = BASAL_DECAY * st["basal"] + BASAL_RATE
    doses = [d for d in st["doses"] if m - d[0] < ACTION_WINDOW]
    if slot["d"]:
        doses.append((m, slot["u"]))
    st["doses"] = doses
    i = reading[3] if reading is not None and reading[3] is not None else 0.0
    st["fatigue"] = min(1.0, max(0.0, FATIGUE_DECAY * st["fatigue"] + FATIGUE_GAIN * i))
    st["last_minute"] = m
    if reading is None:
        return
    rate = None
    g = reading[2]
    if g is not None:
        if st["g_last"] is not None:
            elapsed = (reading[0] - st["g_last_us"]) / US_PER_MINUTE
            if elapsed != 0:
                rate = (g - st["g_last"]) / elapsed
        st["g_last"], st["g_last_us"] = float(g), reading[0]
    dose_sum = sum(u * _WEIGHTS[m - dm] for dm, u in doses)
    out.append((device, m, reading[0], g, rate,
                st["fatigue"], st["rapid"] if st["pools_started"] else None,
                st["basal"] if st["pools_started"] else None, dose_sum,
                st["carbs"], absorbed))


class DeviceFeatures(StatefulProcessor):
    """Buffers a device's new rows, applies every minute that the watermark has
    passed and emits one row per applied reading minute."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.models = handle.getValueState("models", MODELS)
        self.waiting = handle.getMapState("waiting", WAITING_DAY, WAITING_MINUTES)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new: dict = {}
        for pdf in rows:
            _merge_rows(new, pdf)
        yield from self._apply(key[0], new, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._apply(key[0], {}, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass

    def _apply(self, device: str, new: dict, watermark_ms: int) -> Iterator[pd.DataFrame]:
        st = dict(zip(MODELS.names, self.models.get() or FIRST_MODELS))
        st["doses"] = [tuple(dose) for dose in st["doses"]]
        if st["last_minute"] is not None:
            late = [m for m in new if m <= st["last_minute"]]
            for m in late:
                del new[m]
            st["too_late"] += len(late)
        buffer = {}
        stored = set()
        for (day,), (minutes,) in self.waiting.iterator():
            stored.add(day)
            for m, r, c, u, d in minutes:
                buffer[m] = {"r": tuple(r) if r else None, "c": c, "u": u, "d": d}
        for m, slot in new.items():
            buffer[m] = _merge_slots(buffer[m], slot) if m in buffer else slot

        out: list = []
        ready = sorted(m for m in buffer if (m + 1) * 60_000 <= watermark_ms)
        for m in ready:
            _advance(st, m, buffer.pop(m), out, device)
        self._store(buffer, stored, {m // MINUTES_PER_DAY for m in (*ready, *new)})

        gone_ms = ((st["last_minute"] or 0) + FORGET_AFTER_DAYS * MINUTES_PER_DAY) * 60_000
        if buffer:
            self.handle.registerTimer(max((min(buffer) + 1) * 60_000, watermark_ms + 1))
        if not buffer and gone_ms <= watermark_ms:
            self.models.clear()
        else:
            if st["last_minute"] is not None and st["check_ms"] <= watermark_ms:
                st["check_ms"] = max(gone_ms, watermark_ms + 1)
                self.handle.registerTimer(st["check_ms"])
            self.models.update(tuple(st[name] for name in MODELS.names))
        if out:
            yield pd.DataFrame(out, columns=OUTPUT.names)

    def _store(self, buffer: dict, stored: set, changed: set) -> None:
        """Write the changed days of the buffer back."""
        days: dict = {}
        for m, slot in buffer.items():
            days.setdefault(m // MINUTES_PER_DAY, []).append((m, slot["r"], slot["c"], slot["u"], slot["d"]))
        for day in changed:
            if day in days:
                self.waiting.updateValue((day,), (days[day],))
            elif day in stored:
                self.waiting.removeKey((day,))


EVENT_COLUMNS = ["device_id", "ts", "kind", "message_id", "glucose_mgdl", "activity_intensity",
                 "amount", "arrival_us", "us"]


def event_stream(readings: DataFrame, meals: DataFrame, doses: DataFrame) -> DataFrame:
    """One stream of device events: readings, meals (exact copies once) and
    doses (exact copies once), with a watermark on ``ts``."""
    r = readings.select("device_id", "ts", F.lit(READING).alias("kind"), "message_id",
                        "glucose_mgdl", "activity_intensity",
                        F.lit(None).cast("double").alias("amount"),
                        F.unix_micros("arrival_ts").alias("arrival_us"))
    m = (meals.withWatermark("ts", WATERMARK).dropDuplicatesWithinWatermark()
         .select("device_id", "ts", F.lit(MEAL).alias("kind"),
                 F.lit(None).cast("string").alias("message_id"),
                 F.lit(None).cast("int").alias("glucose_mgdl"),
                 F.lit(None).cast("double").alias("activity_intensity"),
                 F.col("carbs_grams").alias("amount"),
                 F.lit(None).cast("long").alias("arrival_us")))
    d = (doses.withWatermark("ts", WATERMARK).dropDuplicatesWithinWatermark()
         .select("device_id", "ts", F.lit(DOSE).alias("kind"),
                 F.lit(None).cast("string").alias("message_id"),
                 F.lit(None).cast("int").alias("glucose_mgdl"),
                 F.lit(None).cast("double").alias("activity_intensity"),
                 F.col("bolus_units").alias("amount"),
                 F.lit(None).cast("long").alias("arrival_us")))
    return (r.withWatermark("ts", WATERMARK).unionByName(m).unionByName(d)
            .withColumn("us", F.unix_micros("ts")))


def _combine(pdf: pd.DataFrame) -> list:
    """Reduce one batch of events to what the stateful step keeps of it: per
    (device_id, minute) the reading with the greatest ts, then the greatest
    message_id, then the earliest arrival; one meal row with the summed
    positive carbs; one dose row with the summed units. Returns the reading
    rows and the log rows as two frames; the step merges the reduced rows
    exactly as it would merge the raw ones."""
    pdf = pdf.assign(_m=pdf["us"] // US_PER_MINUTE)
    reads = pdf[pdf["kind"] == READING]
    reads = (reads.assign(_mid=reads["message_id"].fillna(""),
                          _first=-reads["arrival_us"].fillna(0))
             .sort_values(["device_id", "_m", "us", "_mid", "_first"])
             .drop_duplicates(["device_id", "_m"], keep="last"))
    logs = pdf[((pdf["kind"] == MEAL) & (pdf["amount"] > 0))
               | ((pdf["kind"] == DOSE) & pdf["amount"].notna())]
    sums = (logs.groupby(["device_id", "kind", "_m"], as_index=False, dropna=False)
            .agg(amount=("amount", "sum"), us=("us", "max"), ts=("ts", "max")))
    sums["message_id"] = None
    for c in ("glucose_mgdl", "activity_intensity", "arrival_us"):
        sums[c] = float("nan")
    return [reads[EVENT_COLUMNS], sums[EVENT_COLUMNS]]


def combine_events(batches):
    """``mapInPandas`` function: a map-side combine of the event stream, so a
    device sending a large share of all traffic sends at most one reading
    and two log sums per minute and input batch to its stateful task."""
    for pdf in batches:
        for part in _combine(pdf):
            if len(part):
                yield part


def stream_features(readings: DataFrame, meals: DataFrame, doses: DataFrame,
                    profiles: DataFrame) -> DataFrame:
    """Per device and applied reading minute: glucose, trend rate and arrow,
    fatigue, rapid, basal and total insulin, insulin action and carbs on
    board with the grams absorbed that minute."""
    raw = event_stream(readings, meals, doses)
    # The combine is stateless and keeps ``ts``, so the watermark carries over.
    events = raw.mapInPandas(combine_events, raw.schema)
    stepped = (events.groupBy("device_id")
               .transformWithStateInPandas(DeviceFeatures(), OUTPUT, "Append", "EventTime"))
    p = profiles.select("patient_id", "insulin_sensitivity_factor")
    joined = stepped.join(p, stepped["device_id"] == p["patient_id"], "left")
    return joined.select(
        "device_id", minute_to_ts(F.col("minute_no")).alias("minute"),
        F.timestamp_micros("reading_us").alias("reading_ts"),
        "glucose_mgdl", "rate", trend_arrow("rate").alias("trend"), "fatigue", "rapid", "basal",
        (F.col("rapid") + F.col("basal")).alias("total"), "dose_sum",
        (F.col("insulin_sensitivity_factor") * F.lit(2.5) * F.col("dose_sum")).alias("action"),
        "carbs_on_board", "absorbed")


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch then uploads its changes, not whole stores.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Let queries started inside keep their state in RocksDB, which typed state and timers need.
    A query takes these settings from the session when it starts."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_features(readings: DataFrame, meals: DataFrame, doses: DataFrame,
                   profiles: DataFrame, path: str, checkpoint: str,
                   available_now: bool = False):
    """Append features to Parquet at ``path``; state and progress live in
    ``checkpoint``."""
    writer = (stream_features(readings, meals, doses, profiles)
              .writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="60 seconds"))
    with rocksdb_state(readings.sparkSession):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

