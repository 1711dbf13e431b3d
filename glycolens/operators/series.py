"""Deduplication and the per-device minute series.

Two reductions are the base of most jobs:

* ``first_copies`` keeps one row per ``message_id``: the copy that arrived
  first. The shuffle is on ``message_id``, which is near-unique, so a device
  that sends a large share of all traffic does not make one task large.
* ``minute_series`` keeps one reading per ``(device_id, minute)``: the one with
  the greatest ``ts``, ties broken by the greatest ``message_id``. The shuffle
  is on the pair, again never on the device alone.

After ``minute_series`` a device holds at most 1,440 rows per day, however
much it sends. Jobs that order a device's history run on the minute series
with windows partitioned by (device_id, day), and carry what crosses midnight
through one summary row per device-day, so no window partition holds more
than a day of one device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycolens.functions.clock import epoch_day, epoch_minute, minute_to_ts


def first_copies(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message_id: the copy with the earliest arrival_ts.

    ``columns`` limits the output (and the columns read); ``message_id`` is
    always kept. Copies of a message that arrived at the same instant are
    identical, so the choice among them does not matter.
    """
    cols = list(readings.columns) if columns is None else list(columns)
    if "message_id" not in cols:
        cols = ["message_id"] + cols
    w = Window.partitionBy("message_id").orderBy(F.col("arrival_ts").asc())
    return (readings
            .select(*dict.fromkeys(cols + ["arrival_ts"]))
            .withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1)
            .select(*cols))


def with_minute(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``minute_no`` (epoch minute) and ``minute`` (timestamp) of ``ts``."""
    return (df.withColumn("minute_no", epoch_minute(ts))
              .withColumn("minute", minute_to_ts(F.col("minute_no"))))


def minute_series(readings: DataFrame, columns: list[str] | None = None,
                  deduplicated: bool = False) -> DataFrame:
    """One reading per (device_id, UTC minute), keeping the greatest ts, ties
    the greatest message_id.

    The input is first reduced to one row per message_id unless
    ``deduplicated`` is true. The result carries ``minute_no``, ``minute`` and
    ``day_no`` (epoch day) besides the requested columns.
    """
    keep = ["message_id", "device_id", "ts"] + [
        c for c in (columns or []) if c not in ("message_id", "device_id", "ts")]
    base = readings if deduplicated else first_copies(readings, keep)
    w = Window.partitionBy("device_id", "minute_no").orderBy(
        F.col("ts").desc(), F.col("message_id").desc())
    return (with_minute(base.select(*keep))
            .withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1)
            .drop("_pick")
            .withColumn("day_no", epoch_day("ts")))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies once (a hash aggregate on all columns)."""
    return df.distinct()


def per_device_minute(log: DataFrame, value: str, out: str) -> DataFrame:
    """Sum of non-null ``value`` per (device_id, minute_no) of a meal or dose
    log, counting exact copies once. ``rows`` counts the distinct log rows."""
    return (distinct_rows(log)
            .withColumn("minute_no", epoch_minute("ts"))
            .groupBy("device_id", "minute_no")
            .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias(out),
                 F.count(F.lit(1)).alias("rows")))


def looked_up(minutes: DataFrame) -> DataFrame:
    """Rows exploded into many minutes, to be joined to others on their minute.

    Spark takes them for as small as the rows that they come from, and would send all of
    them through the driver to every executor. So the join sorts both sides instead."""
    return minutes.hint("merge")


# --- Ordered windows bounded to one device-day ---------------------------------
#
# A window partitioned by device_id alone puts a device's whole history in
# one task. The helpers below order rows inside (device_id, day) partitions,
# at most 1,440 minute-series rows each, and carry what crosses midnight
# through per-day summaries: one row per device-day, ordered per device by a
# second window that holds one row per day of history.

MINUTES_PER_DAY = 1440


def _day(order: str = "minute_no") -> F.Column:
    return F.floor(F.col(order) / MINUTES_PER_DAY).cast("long")


def carry_last(df: DataFrame, value: F.Column, out: str, order: tuple = ("minute_no",),
               key: str = "device_id") -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the same ``key`` at or
    before each row, in ``order`` (the first order column is an epoch
    minute). Rows tied on ``order`` are taken in no set order, so ``order``
    should make rows unique where that matters."""
    ordered = [F.col(c) for c in order]
    # One shuffle by (key, day) serves both the in-day window and the per-day
    # summary, so the input is computed and moved once.
    d = df.withColumns({"_day": _day(order[0]), "_val": value}).repartition(key, "_day")
    w_in_day = (Window.partitionBy(key, "_day").orderBy(*ordered)
                .rowsBetween(Window.unboundedPreceding, 0))
    within = d.withColumn("_within", F.last("_val", ignorenulls=True).over(w_in_day))
    # One row per device-day: its last non-null value (null when it has
    # none; max_by skips rows whose ordering is null).
    per_day = (d.groupBy(key, "_day")
               .agg(F.max_by("_val", F.when(F.col("_val").isNotNull(), F.struct(*ordered)))
                    .alias("_day_last")))
    w_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry_days = per_day.select(key, "_day", F.last("_day_last", ignorenulls=True).over(w_days)
                                .alias("_carry"))
    return (within.join(carry_days, [key, "_day"], "left")
            .withColumn(out, F.coalesce(F.col("_within"), F.col("_carry")))
            .drop("_day", "_val", "_within", "_carry"))


def previous_row(df: DataFrame, values: dict, order: tuple = ("minute_no",),
                 key: str = "device_id") -> DataFrame:
    """Add, for each ``{out: column}`` of ``values``, the column's value on
    the same key's previous row in ``order`` (null for the first row). The
    first row of a day takes the last row of the key's latest earlier day."""
    ordered = [F.col(c) for c in order]
    d = df.withColumn("_day", _day(order[0])).repartition(key, "_day")
    w_in_day = Window.partitionBy(key, "_day").orderBy(*ordered)
    inner = d.withColumn("_first", F.row_number().over(w_in_day) == 1)
    for out, col in values.items():
        inner = inner.withColumn(out, F.lag(col).over(w_in_day))
    last_of_day = (d.groupBy(key, "_day")
                   .agg(F.max_by(F.struct(*[F.col(c).alias(o) for o, c in values.items()]),
                                 F.struct(*ordered)).alias("_last")))
    carried = last_of_day.select(key, "_day", F.lag("_last").over(
        Window.partitionBy(key).orderBy("_day")).alias("_prev_day"))
    out = inner.join(carried, [key, "_day"], "left")
    for name in values:
        out = out.withColumn(name, F.when(F.col("_first"), F.col(f"_prev_day.{name}"))
                             .otherwise(F.col(name)))
    return out.drop("_day", "_first", "_prev_day")


def with_day_buckets(df: DataFrame, reach: int, order: str = "minute_no") -> DataFrame:
    """Rows tagged with the day bucket ``_bucket`` they belong to (``_own``
    true) plus copies (``_own`` false) in every later day's bucket whose
    first minute lies within ``reach`` minutes after the row, so a trailing
    frame of ``reach`` minutes can be evaluated inside (key, bucket)
    partitions. A frame of up to a day copies only each day's last ``reach``
    minutes, into the next day."""
    day = _day(order)
    own = df.withColumn("_bucket", day).withColumn("_own", F.lit(True))
    if reach <= 0:
        return own
    later_days = -(-reach // MINUTES_PER_DAY)
    tail = (df.withColumn("_bucket", F.explode(F.sequence(day + 1, day + later_days)))
            .where(F.col("_bucket") * MINUTES_PER_DAY - F.col(order) <= reach)
            .withColumn("_own", F.lit(False)))
    return own.unionByName(tail)
