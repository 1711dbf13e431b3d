"""Per-device time-series features: trends, rolling statistics, dropout
filling, gaps and episodes.

Windows that order a device's history run on the minute series (at most one
row per device-minute), so one window partition holds at most the minutes of
the span, however much a device sends. ``trend_arrows`` works on individual
readings, where a busy device can send many per minute; it orders readings
inside each device-minute and links minutes through a per-minute summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycolens.functions import clock
from glycolens.functions import physiology as ph
from glycolens.operators.series import (carry_last, first_copies, minute_series, previous_row,
                                        with_day_buckets, with_minute)
from glycolens.session import materialize

MINUTES_PER_DAY = 1440


def previous_reading(df: DataFrame, value: str, order: tuple = ("ts", "message_id")) -> DataFrame:
    """Add ``prev_ts`` and ``prev_<value>``: the device's previous row in
    ``order`` (one row per message, already filtered).

    Rows are ordered within each (device_id, minute) partition; the first row
    of a minute takes the last row of the device's previous minute that has
    rows, found on a per-minute summary (at most one row per device-minute).
    """
    df = df if "minute_no" in df.columns else with_minute(df)
    w_in = Window.partitionBy("device_id", "minute_no").orderBy(*order)
    inner = (df.withColumn("prev_ts", F.lag("ts").over(w_in))
               .withColumn(f"prev_{value}", F.lag(value).over(w_in)))
    last = (df.groupBy("device_id", "minute_no")
              .agg(F.max_by(F.struct(F.col("ts").alias("t"), F.col(value).alias("v")),
                            F.struct(*[F.col(c) for c in order])).alias("_last")))
    carried = previous_row(last, {"_prev": "_last"}).select("device_id", "minute_no", "_prev")
    out = inner.join(carried, ["device_id", "minute_no"], "left")
    first_in_minute = F.col("prev_ts").isNull()
    return (out.withColumn(f"prev_{value}", F.when(first_in_minute, F.col("_prev.v"))
                           .otherwise(F.col(f"prev_{value}")))
               .withColumn("prev_ts", F.when(first_in_minute, F.col("_prev.t"))
                           .otherwise(F.col("prev_ts")))
               .drop("_prev"))


def trend_arrows(readings: DataFrame, extra: list[str] | None = None,
                 deduplicated: bool = False) -> DataFrame:
    """Glucose change per minute since the device's previous reading with a
    glucose value, and its trend arrow. ``deduplicated`` says the readings
    are already one row per message_id."""
    cols = ["message_id", "device_id", "ts", "glucose_mgdl"] + list(extra or [])
    r = (readings.select(*cols) if deduplicated else first_copies(readings, cols)).where(
        F.col("glucose_mgdl").isNotNull())
    p = previous_reading(r, "glucose_mgdl")
    elapsed_min = (F.unix_micros("ts") - F.unix_micros("prev_ts")).cast("double") / F.lit(6e7)
    rate = F.when(elapsed_min != 0,
                  (F.col("glucose_mgdl") - F.col("prev_glucose_mgdl")).cast("double") / elapsed_min)
    return (p.withColumn("rate", rate)
             .withColumn("trend", ph.trend_arrow("rate"))
             .drop("prev_ts", "prev_glucose_mgdl", "minute_no", "minute"))


TREND_ARROWS_SQL = """
with r as (select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1),
g as (select message_id, device_id, ts, glucose_mgdl,
             lag(glucose_mgdl) over (partition by device_id order by ts, message_id) as pg,
             lag(ts) over (partition by device_id order by ts, message_id) as pts
      from r where glucose_mgdl is not null),
x as (select *, case when epoch(ts) - epoch(pts) <> 0
                     then (glucose_mgdl - pg) / ((epoch(ts) - epoch(pts)) / 60.0) end as rate from g)
select message_id, device_id, ts, rate,
       case when rate > 5 then 'RISING_QUICKLY' when rate > 2 then 'RISING'
            when rate < -5 then 'FALLING_QUICKLY' when rate < -2 then 'FALLING'
            when rate is not null then 'STABLE' end as trend
from x
"""


def trend_arrow_audit(readings: DataFrame) -> DataFrame:
    """Per device: readings where both the sent and the recomputed arrow
    exist, how many disagree, and the share."""
    # The sent arrow is not needed for the per-minute links, so the branches
    # would differ and each deduplicate the readings; store them once.
    cols = ["message_id", "device_id", "ts", "glucose_mgdl", "trend_arrow"]
    once = materialize(first_copies(readings, cols), "readings-once")
    t = (trend_arrows(once, ["trend_arrow"], deduplicated=True)
         .withColumn("sent", ph.clean_text("trend_arrow")))
    both = t.where(F.col("sent").isNotNull() & F.col("trend").isNotNull())
    return (both.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("compared"),
                 F.count_if(F.col("sent") != F.col("trend")).alias("mismatches"))
            .withColumn("mismatch_share", F.col("mismatches") / F.col("compared")))


def rolling_vitals(readings: DataFrame, minutes: int = 15) -> DataFrame:
    """Trailing ``minutes``-minute mean, minimum and maximum of glucose and
    heart rate, and the frame's reading count, for each minute-series row."""
    ms = with_day_buckets(minute_series(readings, ["glucose_mgdl", "heart_rate_bpm"]), minutes - 1)
    w = (Window.partitionBy("device_id", "_bucket").orderBy("minute_no")
         .rangeBetween(-(minutes - 1), 0))
    g, hr = F.col("glucose_mgdl"), F.col("heart_rate_bpm")
    return ms.select(
        "device_id", "minute", "_own",
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg(g).over(w).alias("glucose_mean"),
        F.min(g).over(w).alias("glucose_min"),
        F.max(g).over(w).alias("glucose_max"),
        F.avg(hr).over(w).alias("hr_mean"),
        F.min(hr).over(w).alias("hr_min"),
        F.max(hr).over(w).alias("hr_max")).where("_own").drop("_own")


FILL_COLUMNS = ["glucose_mgdl", "heart_rate_bpm", "hrv_sdnn", "qt_interval_ms"]


def fill_dropouts(readings: DataFrame, max_gap: int = 5,
                  columns: list[str] = FILL_COLUMNS) -> DataFrame:
    """Fill null values from the device's latest non-null value of the
    previous ``max_gap`` minutes; ``filled`` names what was filled."""
    ms = with_day_buckets(minute_series(readings, columns), max_gap)
    w = Window.partitionBy("device_id", "_bucket").orderBy("minute_no").rangeBetween(-max_gap, -1)
    out = ms
    flags = []
    for c in columns:
        recent = F.last(F.col(c), ignorenulls=True).over(w)
        out = out.withColumn(f"_{c}", recent)
        flags.append(F.when(F.col(c).isNull() & F.col(f"_{c}").isNotNull(), F.lit(c)))
    out = (out.withColumn("filled", F.filter(F.array(*flags), lambda x: x.isNotNull()))
           .where("_own"))
    return out.select("device_id", "minute",
                      *[F.coalesce(F.col(c), F.col(f"_{c}")).alias(c) for c in columns],
                      "filled")


def gap_report(readings: DataFrame) -> DataFrame:
    """Every gap in each device's minute series: consecutive readings more
    than one minute apart, with the minutes missing between them."""
    ms = previous_row(minute_series(readings), {"_prev": "minute_no"})
    return (ms
              .where(F.col("minute_no") - F.col("_prev") > 1)
              .select("device_id",
                      clock.minute_to_ts(F.col("_prev")).alias("gap_start"),
                      F.col("minute").alias("gap_end"),
                      (F.col("minute_no") - F.col("_prev") - 1).alias("missing")))


GAP_REPORT_SQL = """
with r as (select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1),
ms as (select device_id, floor(epoch(ts) / 60)::bigint as m from r
       qualify row_number() over (partition by device_id, floor(epoch(ts) / 60) order by ts desc, message_id desc) = 1),
l as (select device_id, m, lag(m) over (partition by device_id order by m) as pm from ms)
select device_id, to_timestamp(pm * 60) as gap_start, to_timestamp(m * 60) as gap_end, m - pm - 1 as missing
from l where m - pm > 1
"""


def minute_before(ms: DataFrame, value: str, alias: str) -> DataFrame:
    """Equi-join each minute-series row to the same device's row exactly one
    minute earlier, adding ``alias`` (null when that minute has no row)."""
    prev = ms.select("device_id", (F.col("minute_no") + 1).alias("minute_no"),
                     F.col(value).alias(alias))
    return ms.join(prev, ["device_id", "minute_no"], "left")


def dawn_glucose_report(readings: DataFrame) -> DataFrame:
    """Per device: count and mean of one-minute glucose changes in the dawn
    hours (04:00-08:00 UTC) and at other hours."""
    ms = minute_series(readings, ["glucose_mgdl"])
    ch = (minute_before(ms, "glucose_mgdl", "g_prev")
          .where(F.col("glucose_mgdl").isNotNull() & F.col("g_prev").isNotNull())
          .withColumn("change", (F.col("glucose_mgdl") - F.col("g_prev")).cast("double"))
          .withColumn("h", clock.hour_fraction("ts")))
    dawn = (F.col("h") >= 4.0) & (F.col("h") < 8.0)
    return (ch.groupBy("device_id")
            .agg(F.count_if(dawn).alias("dawn_changes"),
                 F.avg(F.when(dawn, F.col("change"))).alias("dawn_mean"),
                 F.count_if(~dawn).alias("other_changes"),
                 F.avg(F.when(~dawn, F.col("change"))).alias("other_mean")))


def episodes(ms: DataFrame, flag: F.Column, measures: list) -> DataFrame:
    """Maximal runs of flagged minute-series rows at consecutive minutes, per
    device: a missing minute or an unflagged row ends a run.

    A run starts at a flagged row whose previous row is not a flagged row of
    the minute before; every flagged row belongs to the run of the latest
    start at or before it. One pass over (device, day) partitions finds the
    starts after each day's first row and the latest of them up to each row;
    one summary row per device-day (its first and last rows and its last
    such start), ordered per device, then decides whether each day's first
    row starts a run and carries the latest start of earlier days, so a run
    may cross any number of midnights. ``measures`` are aggregate columns
    computed per run.
    """
    day = F.floor(F.col("minute_no") / MINUTES_PER_DAY).cast("long")
    d = (ms.withColumns({"_f": F.coalesce(flag, F.lit(False)), "_day": day})
         .repartition("device_id", "_day"))
    w = Window.partitionBy("device_id", "_day").orderBy("minute_no")
    follows = (F.lag("_f").over(w) & (F.lag("minute_no").over(w) == F.col("minute_no") - 1))
    d = d.withColumn("_s", F.when(F.col("_f") & (F.row_number().over(w) > 1)
                                  & ~F.coalesce(follows, F.lit(False)), F.col("minute_no")))
    d = d.withColumn("_s_upto", F.max("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    row = F.struct(F.col("minute_no").alias("m"), F.col("_f").alias("f"))
    w_dev = Window.partitionBy("device_id").orderBy("_day")
    prev = F.lag("_last").over(w_dev)
    days = (d.groupBy("device_id", "_day")
            .agg(F.min_by(row, F.col("minute_no")).alias("_first"),
                 F.max_by(row, F.col("minute_no")).alias("_last"),
                 F.max("_s").alias("_last_s"))
            .withColumn("_first_starts", F.col("_first.f") & ~F.coalesce(
                prev["f"] & (prev["m"] == F.col("_first.m") - 1), F.lit(False)))
            .withColumn("_day_start", F.coalesce(
                F.col("_last_s"), F.when(F.col("_first_starts"), F.col("_first.m"))))
            .select("device_id", "_day", "_first_starts", F.col("_first.m").alias("_first_m"),
                    F.last("_day_start", ignorenulls=True)
                    .over(w_dev.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")))
    run = F.coalesce(F.col("_s_upto"), F.when(F.col("_first_starts"), F.col("_first_m")),
                     F.col("_carry"))
    return (d.where(F.col("_f"))
              .join(days, ["device_id", "_day"])
              .withColumn("_run", run)
              .groupBy("device_id", "_run")
              .agg(F.min("minute").alias("start_minute"), F.max("minute").alias("end_minute"),
                   F.count(F.lit(1)).alias("minutes"), *measures)
              .drop("_run"))


def low_glucose_episodes(readings: DataFrame, ms: DataFrame | None = None) -> DataFrame:
    """Runs of consecutive minutes below 70 mg/dL: start, end, length, nadir
    and peak severity. ``ms`` is the readings' minute series when the caller already has it."""
    ms = minute_series(readings, ["glucose_mgdl"]) if ms is None else ms
    ep = episodes(ms, F.col("glucose_mgdl") < ph.LOW_GLUCOSE,
                  [F.min("glucose_mgdl").alias("nadir")])
    return ep.withColumn("peak_severity", ph.severity("nadir"))


LOW_GLUCOSE_EPISODES_SQL = """
with r as (select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1),
ms as (select device_id, floor(epoch(ts) / 60)::bigint as m, glucose_mgdl as g from r
       qualify row_number() over (partition by device_id, floor(epoch(ts) / 60) order by ts desc, message_id desc) = 1),
f as (select *, coalesce(g < 70, false) as low,
             lag(coalesce(g < 70, false)) over (partition by device_id order by m) as plow,
             lag(m) over (partition by device_id order by m) as pm from ms),
s as (select *, sum(case when low and not (coalesce(plow, false) and pm = m - 1) then 1 else 0 end)
                 over (partition by device_id order by m rows between unbounded preceding and current row) as run
      from f)
select device_id, to_timestamp(min(m) * 60) as start_minute, to_timestamp(max(m) * 60) as end_minute,
       count(*) as minutes, min(g) as nadir,
       least(greatest((70 - min(g)) / 30.0, 0.0), 1.0) as peak_severity
from s where low group by device_id, run
"""


def stress_episodes(readings: DataFrame) -> DataFrame:
    """Runs of consecutive minutes at stress-level intensity (>= 0.80)."""
    ms = minute_series(readings, ["activity_intensity"])
    return episodes(ms, F.col("activity_intensity") >= ph.STRESS_INTENSITY,
                    [F.max("activity_intensity").alias("peak_intensity")])


def low_glucose_report(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per device with low-glucose episodes: count, total and longest length,
    lowest value, with the profile's BMI class and maximum heart rate."""
    from glycolens.operators.profiles import enrich_profiles
    per_device = (low_glucose_episodes(readings).groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("episodes"),
                       F.sum("minutes").alias("low_minutes"),
                       F.max("minutes").alias("longest"),
                       F.min("nadir").alias("nadir")))
    p = enrich_profiles(profiles).select("patient_id", "bmi_class", "max_hr")
    return (per_device.join(p, per_device["device_id"] == p["patient_id"], "left")
            .drop("patient_id"))


def top_low_glucose_devices(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most low-glucose minutes (ties by device_id).

    Counting is a partial aggregation; the top-k is Spark's take-ordered,
    which keeps k rows per task before the final merge."""
    counts = (minute_series(readings, ["glucose_mgdl"])
              .where(F.col("glucose_mgdl") < ph.LOW_GLUCOSE)
              .groupBy("device_id").agg(F.count(F.lit(1)).alias("low_minutes")))
    top = counts.orderBy(F.col("low_minutes").desc(), F.col("device_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("low_minutes").desc(), F.col("device_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "device_id", "low_minutes")


_MINUTE_SERIES_SQL = """
with r as (select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1),
ms as (select *, floor(epoch_us(ts) / 60000000)::bigint as m from r
       qualify row_number() over (partition by device_id, floor(epoch_us(ts) / 60000000)
                                  order by ts desc, message_id desc) = 1)"""

TREND_ARROW_AUDIT_SQL = "with t as (" + TREND_ARROWS_SQL + """),
r as (select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1),
j as (select t.device_id, upper(trim(r.trend_arrow)) as sent, t.trend from t join r using (message_id))
select device_id, count(*) as compared, count(*) filter (where sent <> trend) as mismatches,
       count(*) filter (where sent <> trend) / count(*) as mismatch_share
from j where sent is not null and trend is not null group by device_id
"""

ROLLING_VITALS_SQL = _MINUTE_SERIES_SQL + """
select device_id, to_timestamp(m * 60) as minute,
       count(*) over w as n,
       avg(glucose_mgdl) over w as glucose_mean, min(glucose_mgdl) over w as glucose_min,
       max(glucose_mgdl) over w as glucose_max,
       avg(heart_rate_bpm) over w as hr_mean, min(heart_rate_bpm) over w as hr_min,
       max(heart_rate_bpm) over w as hr_max
from ms
window w as (partition by device_id order by m range between 14 preceding and current row)
"""

FILL_DROPOUTS_SQL = _MINUTE_SERIES_SQL + """,
f as (select device_id, m, glucose_mgdl as g, heart_rate_bpm as hr, hrv_sdnn as hrv, qt_interval_ms as qt,
             last(glucose_mgdl ignore nulls) over w as pg, last(heart_rate_bpm ignore nulls) over w as phr,
             last(hrv_sdnn ignore nulls) over w as phrv, last(qt_interval_ms ignore nulls) over w as pqt
      from ms
      window w as (partition by device_id order by m range between 5 preceding and 1 preceding))
select device_id, to_timestamp(m * 60) as minute,
       coalesce(g, pg) as glucose_mgdl, coalesce(hr, phr) as heart_rate_bpm,
       coalesce(hrv, phrv) as hrv_sdnn, coalesce(qt, pqt) as qt_interval_ms,
       list_filter([case when g is null and pg is not null then 'glucose_mgdl' end,
                    case when hr is null and phr is not null then 'heart_rate_bpm' end,
                    case when hrv is null and phrv is not null then 'hrv_sdnn' end,
                    case when qt is null and pqt is not null then 'qt_interval_ms' end],
                   lambda x: x is not null) as filled
from f
"""

DAWN_GLUCOSE_REPORT_SQL = _MINUTE_SERIES_SQL + """,
c as (select a.device_id, (a.glucose_mgdl - b.glucose_mgdl)::double as change,
             (epoch_us(a.ts) % 86400000000) / 3600000000.0 as h
      from ms a join ms b on b.device_id = a.device_id and b.m = a.m - 1
      where a.glucose_mgdl is not null and b.glucose_mgdl is not null)
select device_id,
       count(*) filter (where h >= 4 and h < 8) as dawn_changes,
       avg(change) filter (where h >= 4 and h < 8) as dawn_mean,
       count(*) filter (where not (h >= 4 and h < 8)) as other_changes,
       avg(change) filter (where not (h >= 4 and h < 8)) as other_mean
from c group by device_id
"""

_RUNS_SQL = """,
f as (select *, lag(flag) over (partition by device_id order by m) as pflag,
             lag(m) over (partition by device_id order by m) as pm from fl),
s as (select *, sum(case when flag and not (coalesce(pflag, false) and pm = m - 1) then 1 else 0 end)
                 over (partition by device_id order by m rows between unbounded preceding and current row) as run
      from f)"""

STRESS_EPISODES_SQL = _MINUTE_SERIES_SQL + """,
fl as (select device_id, m, activity_intensity, coalesce(activity_intensity >= 0.8, false) as flag from ms)"""\
    + _RUNS_SQL + """
select device_id, to_timestamp(min(m) * 60) as start_minute, to_timestamp(max(m) * 60) as end_minute,
       count(*) as minutes, max(activity_intensity) as peak_intensity
from s where flag group by device_id, run
"""

LOW_GLUCOSE_REPORT_SQL = "with e as (" + LOW_GLUCOSE_EPISODES_SQL + """),
p as (select patient_id, weight_kg / ((height_cm / 100.0) * (height_cm / 100.0)) as bmi,
             208 - 0.7::double * age as max_hr from profiles)
select e.device_id, count(*) as episodes, sum(minutes) as low_minutes, max(minutes) as longest,
       min(nadir) as nadir,
       any_value(case when p.bmi is null then null
            when p.bmi >= 40 then 'Obese Class III' when p.bmi >= 35 then 'Obese Class II'
            when p.bmi >= 30 then 'Obese Class I' when p.bmi >= 25 then 'Overweight'
            when p.bmi >= 18.5 then 'Normal' else 'Underweight' end) as bmi_class,
       any_value(p.max_hr) as max_hr
from e left join p on p.patient_id = e.device_id group by e.device_id
"""

TOP_LOW_GLUCOSE_DEVICES_SQL = _MINUTE_SERIES_SQL + """,
c as (select device_id, count(*) as low_minutes from ms where glucose_mgdl < 70 group by 1)
select row_number() over (order by low_minutes desc, device_id)::integer as rank, device_id, low_minutes
from c order by low_minutes desc, device_id limit 10
"""
