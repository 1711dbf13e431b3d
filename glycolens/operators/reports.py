"""Aggregate reports over readings, profiles and meal logs.

All reports group with Spark's hash aggregation, which combines partially on
the map side before the shuffle: a device that sends a third of all traffic
costs one partial row per task, not a third of the data in one task. Sketches
(percentiles, distinct counts) use Spark's mergeable approximate aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycolens.functions import clock
from glycolens.functions import physiology as ph
from glycolens.operators.profiles import enrich_profiles
from glycolens.operators.scoring import label_activity
from glycolens.operators.series import first_copies, looked_up, minute_series, per_device_minute

DEDUP_SQL = ("with r as (select * from readings qualify row_number() over "
             "(partition by message_id order by arrival_ts) = 1)\n")
MINUTE_SERIES_SQL = (
    DEDUP_SQL
    + ", ms as (select *, to_timestamp(floor(epoch(ts) / 60) * 60) as minute from r "
      "qualify row_number() over (partition by device_id, floor(epoch(ts) / 60) "
      "order by ts desc, message_id desc) = 1)\n")


def delay_seconds(arrival: str = "arrival_ts", ts: str = "ts") -> F.Column:
    return (F.unix_micros(F.col(arrival)) - F.unix_micros(F.col(ts))).cast("double") / F.lit(1e6)


def cohort_summary(profiles: DataFrame, by: tuple = ()) -> DataFrame:
    """Cohort size, mean age and percent of patients with insulin sensitivity
    below 1.0 (among those with a value); optionally per ``by`` columns."""
    isf = F.col("insulin_sensitivity_factor")
    aggs = [F.count(F.lit(1)).alias("patients"),
            F.avg("age").alias("mean_age"),
            (F.lit(100.0) * F.try_divide(F.count_if(isf < 1.0).cast("double"),
                                         F.count(isf).cast("double"))).alias("resistant_pct")]
    return profiles.groupBy(*by).agg(*aggs)


COHORT_SUMMARY_SQL = """
select count(*) as patients, avg(age) as mean_age,
       100.0 * count(*) filter (where insulin_sensitivity_factor < 1.0)
             / nullif(count(insulin_sensitivity_factor), 0) as resistant_pct
from profiles
"""


def cohort_by_bmi_class(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per BMI class: profiles, their readings (one per message), mean glucose
    and the share of readings below 70 mg/dL.

    Readings are reduced per device first, so the join to profiles handles one
    row per device."""
    g = F.col("glucose_mgdl")
    per_device = (first_copies(readings, ["message_id", "device_id", "glucose_mgdl"])
                  .groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(g).alias("g_sum"),
                       F.count(g).alias("g_n"), F.count_if(g < ph.LOW_GLUCOSE).alias("low_n")))
    p = enrich_profiles(profiles).select("patient_id", "bmi_class")
    joined = p.join(per_device, p["patient_id"] == per_device["device_id"], "left")
    return (joined.groupBy("bmi_class")
            .agg(F.count(F.lit(1)).alias("patients"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("readings"),
                 F.try_divide(F.sum("g_sum").cast("double"), F.sum("g_n").cast("double"))
                  .alias("mean_glucose"),
                 F.try_divide(F.sum("low_n").cast("double"), F.sum("g_n").cast("double"))
                  .alias("low_share")))


def throughput_report(readings: DataFrame) -> DataFrame:
    """Per UTC arrival minute: messages (copies included), distinct devices,
    worst arrival delay and messages delayed more than 60 s."""
    d = delay_seconds()
    return (readings.select("device_id", "ts", "arrival_ts")
            .withColumn("minute", clock.minute_ts("arrival_ts"))
            .groupBy("minute")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("device_id").alias("devices"),
                 F.max(d).alias("max_delay_s"),
                 F.count_if(d > 60).alias("delayed")))


THROUGHPUT_REPORT_SQL = """
select to_timestamp(floor(epoch(arrival_ts) / 60) * 60) as minute, count(*) as messages,
       count(distinct device_id) as devices,
       max(epoch(arrival_ts) - epoch(ts)) as max_delay_s,
       count(*) filter (where epoch(arrival_ts) - epoch(ts) > 60) as delayed
from readings group by 1
"""


def activity_mix(readings: DataFrame) -> DataFrame:
    """Minutes and share per activity mode, per device and (device_id null)
    over all devices, on the minute series."""
    ms = minute_series(readings, ["activity_intensity", "steps_per_minute"])
    labelled = label_activity(ms, deduplicated=True)
    per_device = labelled.groupBy("device_id", "activity_mode").agg(
        F.count(F.lit(1)).alias("minutes"))
    overall = (per_device.groupBy("activity_mode").agg(F.sum("minutes").alias("minutes"))
               .select(F.lit(None).cast("string").alias("device_id"), "activity_mode",
                       F.col("minutes").cast("long").alias("minutes")))
    both = per_device.unionByName(overall)
    total = F.sum("minutes").over(Window.partitionBy("device_id"))
    return both.withColumn("share", F.col("minutes").cast("double") / total)


def sensor_error_profile(readings: DataFrame) -> DataFrame:
    """Per device and intensity band: readings, pairs with a fingerstick
    reference, bias and spread of sensor minus reference, and HRV dropout rate."""
    i = F.col("activity_intensity")
    band = (F.when(i.isNull(), F.lit("unknown")).when(i < 0.1, F.lit("low"))
            .when(i > 0.5, F.lit("high")).otherwise(F.lit("mid")))
    diff = (F.col("glucose_mgdl") - F.col("reference_glucose_mgdl")).cast("double")
    cols = ["message_id", "device_id", "activity_intensity", "glucose_mgdl",
            "reference_glucose_mgdl", "hrv_sdnn"]
    return (first_copies(readings, cols)
            .withColumn("band", band).withColumn("diff", diff)
            .groupBy("device_id", "band")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("diff").alias("paired"),
                 F.avg("diff").alias("bias"),
                 F.stddev_samp("diff").alias("spread"),
                 F.avg(F.col("hrv_sdnn").isNull().cast("double")).alias("dropout_rate")))


SENSOR_ERROR_PROFILE_SQL = DEDUP_SQL + """
select device_id,
       case when activity_intensity is null then 'unknown' when activity_intensity < 0.1 then 'low'
            when activity_intensity > 0.5 then 'high' else 'mid' end as band,
       count(*) as readings,
       count(glucose_mgdl - reference_glucose_mgdl) as paired,
       avg((glucose_mgdl - reference_glucose_mgdl)::double) as bias,
       stddev_samp((glucose_mgdl - reference_glucose_mgdl)::double) as spread,
       avg(case when hrv_sdnn is null then 1.0 else 0.0 end) as dropout_rate
from r group by 1, 2
"""


def vitals_by_device(readings: DataFrame) -> DataFrame:
    """Per device: readings, first and last ts, and mean vitals."""
    cols = ["message_id", "device_id", "ts", "glucose_mgdl", "heart_rate_bpm", "hrv_sdnn",
            "spo2_pct", "eda_microsiemens"]
    return (first_copies(readings, cols).groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.avg("glucose_mgdl").alias("glucose"),
                 F.avg("heart_rate_bpm").alias("heart_rate"),
                 F.avg("hrv_sdnn").alias("hrv"),
                 F.avg("spo2_pct").alias("spo2"),
                 F.avg("eda_microsiemens").alias("eda")))


VITALS_BY_DEVICE_SQL = DEDUP_SQL + """
select device_id, count(*) as readings, min(ts) as first_ts, max(ts) as last_ts,
       avg(glucose_mgdl) as glucose, avg(heart_rate_bpm) as heart_rate, avg(hrv_sdnn) as hrv,
       avg(spo2_pct) as spo2, avg(eda_microsiemens) as eda
from r group by device_id
"""


def vitals_by_trend(readings: DataFrame) -> DataFrame:
    """Per sent trend arrow (trimmed, upper-cased; null its own group):
    readings, distinct devices and mean glucose, heart rate and HRV."""
    cols = ["message_id", "device_id", "trend_arrow", "glucose_mgdl", "heart_rate_bpm", "hrv_sdnn"]
    return (first_copies(readings, cols)
            .withColumn("trend", ph.clean_text("trend_arrow"))
            .groupBy("trend")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("device_id").alias("devices"),
                 F.avg("glucose_mgdl").alias("glucose"),
                 F.avg("heart_rate_bpm").alias("heart_rate"),
                 F.avg("hrv_sdnn").alias("hrv")))


VITALS_BY_TREND_SQL = DEDUP_SQL + """
select upper(trim(trend_arrow)) as trend, count(*) as readings, count(distinct device_id) as devices,
       avg(glucose_mgdl) as glucose, avg(heart_rate_bpm) as heart_rate, avg(hrv_sdnn) as hrv
from r group by 1
"""


def daily_glucose_summary(readings: DataFrame) -> DataFrame:
    """Per device and UTC day of the minute series: minutes, coverage of the
    1,440 minutes, and statistics over glucose in the valid 40-600 range."""
    g = F.col("glucose_mgdl")
    valid = F.when((g >= 40) & (g <= 600), g)
    return (minute_series(readings, ["glucose_mgdl"])
            .withColumn("valid_g", valid)
            .groupBy("device_id", F.date_from_unix_date("day_no").alias("day"))
            .agg(F.count(F.lit(1)).alias("minutes"),
                 (F.count(F.lit(1)) / F.lit(1440.0)).alias("coverage"),
                 F.count("valid_g").alias("valid"),
                 F.avg("valid_g").alias("mean_glucose"),
                 F.min("valid_g").alias("min_glucose"),
                 F.max("valid_g").alias("max_glucose"),
                 F.count_if(F.col("valid_g") < ph.LOW_GLUCOSE).alias("low_minutes")))


DAILY_GLUCOSE_SUMMARY_SQL = MINUTE_SERIES_SQL + """
select device_id, cast(ts at time zone 'UTC' as date) as day, count(*) as minutes,
       count(*) / 1440.0 as coverage,
       count(*) filter (where glucose_mgdl between 40 and 600) as valid,
       avg(glucose_mgdl) filter (where glucose_mgdl between 40 and 600) as mean_glucose,
       min(glucose_mgdl) filter (where glucose_mgdl between 40 and 600) as min_glucose,
       max(glucose_mgdl) filter (where glucose_mgdl between 40 and 600) as max_glucose,
       count(*) filter (where glucose_mgdl between 40 and 69) as low_minutes
from ms group by 1, 2
"""


def ambulatory_glucose_profile(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each patient's typical day: exact glucose percentiles per local hour of time zone
    ``tz`` (an IANA name) over the whole record, from valid minute-series readings.

    The percentile aggregate keeps counts per glucose value, at most 561 per group."""
    local = F.from_utc_timestamp("minute", tz)
    hour = F.floor(clock.hour_fraction(local)).cast("int")
    shares = [0.05, 0.25, 0.5, 0.75, 0.95]
    return (minute_series(readings, ["glucose_mgdl"]).where("glucose_mgdl between 40 and 600")
            .groupBy("device_id", hour.alias("hour"))
            .agg(F.size(F.collect_set(clock.epoch_day(local))).cast("long").alias("days"),
                 F.count(F.lit(1)).alias("readings"),
                 F.percentile("glucose_mgdl", F.array(*map(F.lit, shares))).alias("p"))
            .select("device_id", "hour", "days", "readings",
                    *[F.col("p")[i].alias(f"p{round(100 * q):02d}") for i, q in enumerate(shares)]))


AMBULATORY_GLUCOSE_PROFILE_NEW_YORK_SQL = MINUTE_SERIES_SQL + """,
l as (select device_id, glucose_mgdl as g, to_timestamp(floor(epoch(ts) / 60) * 60) at time zone 'America/New_York' as t
      from ms where glucose_mgdl between 40 and 600)
select device_id, hour(t)::int as hour, count(distinct t::date) as days, count(*) as readings,
       quantile_cont(g, 0.05) as p05, quantile_cont(g, 0.25) as p25, quantile_cont(g, 0.5) as p50,
       quantile_cont(g, 0.75) as p75, quantile_cont(g, 0.95) as p95
from l group by 1, 2
"""


def hrv_dropout_report(readings: DataFrame) -> DataFrame:
    """HRV dropouts (null hrv_sdnn) per device and UTC day."""
    cols = ["message_id", "device_id", "ts", "hrv_sdnn"]
    return (first_copies(readings, cols)
            .groupBy("device_id", clock.utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("hrv_sdnn").isNull()).alias("dropouts"))
            .withColumn("dropout_share", F.col("dropouts") / F.col("readings")))


HRV_DROPOUT_REPORT_SQL = DEDUP_SQL + """
select device_id, cast(ts at time zone 'UTC' as date) as day, count(*) as readings,
       count(*) filter (where hrv_sdnn is null) as dropouts,
       count(*) filter (where hrv_sdnn is null) / count(*) as dropout_share
from r group by 1, 2
"""


def late_arrival_report(readings: DataFrame) -> DataFrame:
    """Per device: readings (first arrival of each message), arrivals later
    than 1 and 15 minutes, and the worst delay."""
    d = delay_seconds()
    return (first_copies(readings, ["message_id", "device_id", "ts", "arrival_ts"])
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(d > 60).alias("late_1m"),
                 F.count_if(d > 900).alias("late_15m"),
                 F.max(d).alias("max_delay_s")))


LATE_ARRIVAL_REPORT_SQL = DEDUP_SQL + """
select device_id, count(*) as readings,
       count(*) filter (where epoch(arrival_ts) - epoch(ts) > 60) as late_1m,
       count(*) filter (where epoch(arrival_ts) - epoch(ts) > 900) as late_15m,
       max(epoch(arrival_ts) - epoch(ts)) as max_delay_s
from r group by device_id
"""


def glucose_percentiles_approx(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th glucose percentiles per device.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank
    error at most n / accuracy) and returns values present in the data."""
    g = F.col("glucose_mgdl")
    return (first_copies(readings, ["message_id", "device_id", "glucose_mgdl"])
            .where(g.isNotNull())
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(g, [0.1, 0.5, 0.9], accuracy).alias("_p"))
            .select("device_id", "n",
                    F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"),
                    F.col("_p")[2].alias("p90")))


def distinct_devices_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct devices (HyperLogLog++, relative
    standard deviation ``rsd``) and the exact row count, copies included."""
    return (readings.select("device_id", "ts")
            .groupBy(clock.utc_date("ts").alias("day"))
            .agg(F.approx_count_distinct("device_id", rsd).alias("devices"),
                 F.count(F.lit(1)).alias("readings")))


def hour_windows(ts: str = "ts") -> F.Column:
    return ph.meal_window(clock.hour_fraction(ts))


def meal_window_report(meals: DataFrame) -> DataFrame:
    """Per device: distinct meals, those inside a usual meal window, and the share."""
    return (meals.distinct()
            .withColumn("_w", hour_windows("ts"))
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("meals"),
                 F.count("_w").alias("in_window"))
            .withColumn("share", F.col("in_window") / F.col("meals")))


MEAL_WINDOW_REPORT_SQL = """
with m as (select distinct * from meals),
w as (select *, (epoch(ts) % 86400) / 3600.0 as h from m)
select device_id, count(*) as meals,
       count(*) filter (where (h >= 7 and h < 9) or (h >= 12 and h < 14) or (h >= 18 and h < 20)) as in_window,
       count(*) filter (where (h >= 7 and h < 9) or (h >= 12 and h < 14) or (h >= 18 and h < 20)) / count(*) as share
from w group by device_id
"""


def daily_meal_flags(meals: DataFrame) -> DataFrame:
    """Per device and UTC day with meals: breakfast, lunch and dinner flags,
    carbs in each window and carbs against the nominal meal size."""
    df = (meals.distinct()
          .withColumn("_w", hour_windows("ts"))
          .withColumn("meal_date", clock.utc_date("ts")))
    aggs = []
    for name, _, _, _ in ph.MEAL_WINDOWS:
        inside = F.col("_w") == name
        aggs.append(F.coalesce(F.bool_or(inside), F.lit(False)).alias(name))
        aggs.append(F.coalesce(F.sum(F.when(inside, F.col("carbs_grams"))), F.lit(0.0))
                    .alias(f"{name}_carbs"))
    out = df.groupBy("device_id", "meal_date").agg(*aggs)
    for name, _, _, nominal in ph.MEAL_WINDOWS:
        out = out.withColumn(f"{name}_diff", F.when(F.col(name), F.col(f"{name}_carbs") - F.lit(nominal)))
    return out.select("device_id", "meal_date",
                      *[n for n, *_ in ph.MEAL_WINDOWS],
                      *[f"{n}_carbs" for n, *_ in ph.MEAL_WINDOWS],
                      *[f"{n}_diff" for n, *_ in ph.MEAL_WINDOWS])



COHORT_BY_BMI_CLASS_SQL = DEDUP_SQL + """,
p as (select patient_id, weight_kg / ((height_cm / 100.0) * (height_cm / 100.0)) as bmi from profiles),
pc as (select patient_id,
              case when bmi is null then null
                   when bmi >= 40 then 'Obese Class III' when bmi >= 35 then 'Obese Class II'
                   when bmi >= 30 then 'Obese Class I' when bmi >= 25 then 'Overweight'
                   when bmi >= 18.5 then 'Normal' else 'Underweight' end as bmi_class from p),
per_class as (select bmi_class, count(*) as patients from pc group by 1),
j as (select pc.bmi_class, count(*) as readings, avg(r.glucose_mgdl) as mean_glucose,
             count(*) filter (where r.glucose_mgdl < 70) / nullif(count(r.glucose_mgdl), 0) as low_share
      from r join pc on pc.patient_id = r.device_id group by 1)
select per_class.bmi_class, per_class.patients, coalesce(j.readings, 0) as readings, j.mean_glucose, j.low_share
from per_class left join j on j.bmi_class is not distinct from per_class.bmi_class
"""

# The label of each minute-series reading, as defined by label_activity.
ACTIVITY_MIX_SQL = MINUTE_SERIES_SQL + """,
c as (select ms.*, ms.activity_intensity as i,
             floor((epoch_us(ts) % 86400000000) / 1000000) / 3600.0
             + case when (floor(epoch_us(ts) / 86400000000)::bigint + 3) % 7 >= 5 then 2 else 0 end as a,
             case when steps_per_minute is null then null
                  when steps_per_minute <= 5 then 0.0
                  when steps_per_minute >= 150 then least(1.0, 0.8 + (steps_per_minute - 150) / 150.0)
                  when steps_per_minute >= 110 then least(1.0, 0.65 + (steps_per_minute - 110) / 267.0)
                  when steps_per_minute >= 90 then least(1.0, 0.5 + (steps_per_minute - 90) / 133.0)
                  when steps_per_minute >= 60 then least(1.0, 0.35 + (steps_per_minute - 60) / 200.0)
                  else least(1.0, 0.15 + steps_per_minute / 300.0) end as est
      from ms),
l as (select device_id, coalesce(i, est) as intensity, a from c),
lab as (select device_id, case when intensity is null then null
                               when intensity < 0.15 and (a < 6 or a >= 22.5) then 'SLEEP'
                               when intensity < 0.35 then 'SEDENTARY' when intensity < 0.55 then 'WALKING'
                               when intensity < 0.80 then 'RUNNING' else 'STRESS_EVENT' end as activity_mode
        from l),
per_device as (select device_id, activity_mode, count(*) as minutes from lab group by 1, 2),
overall as (select null::varchar as device_id, activity_mode, sum(minutes)::bigint as minutes from per_device group by 2),
both_ as (select * from per_device union all select * from overall)
select device_id, activity_mode, minutes,
       minutes / sum(minutes) over (partition by device_id) as share
from both_
"""

DAILY_MEAL_FLAGS_SQL = """
with m as (select distinct * from meals),
w as (select device_id, date '1970-01-01' + (epoch_us(ts) // 86400000000)::integer as meal_date,
             carbs_grams,
             case when h >= 7 and h < 9 then 'breakfast' when h >= 12 and h < 14 then 'lunch'
                  when h >= 18 and h < 20 then 'dinner' end as win
      from (select *, (epoch_us(ts) % 86400000000) / 3600000000.0 as h from m)),
g as (select device_id, meal_date,
             coalesce(bool_or(win = 'breakfast'), false) as breakfast,
             coalesce(bool_or(win = 'lunch'), false) as lunch,
             coalesce(bool_or(win = 'dinner'), false) as dinner,
             coalesce(sum(carbs_grams) filter (where win = 'breakfast'), 0) as breakfast_carbs,
             coalesce(sum(carbs_grams) filter (where win = 'lunch'), 0) as lunch_carbs,
             coalesce(sum(carbs_grams) filter (where win = 'dinner'), 0) as dinner_carbs
      from w group by 1, 2)
select *, case when breakfast then breakfast_carbs - 45 end as breakfast_diff,
       case when lunch then lunch_carbs - 60 end as lunch_diff,
       case when dinner then dinner_carbs - 65 end as dinner_diff
from g
"""


# Consensus glucose bands (mg/dL), lower bound inclusive: below 54, 54-69,
# 70-180, 181-250, above 250.
GLUCOSE_BANDS = [
    ("very_low", None, 54),
    ("low", 54, 70),
    ("in_range", 70, 181),
    ("high", 181, 251),
    ("very_high", 251, None),
]
VALID_GLUCOSE = (40, 600)  # sensor values outside are fault codes, not glucose


def _valid_glucose() -> F.Column:
    g = F.col("glucose_mgdl")
    return F.when((g >= VALID_GLUCOSE[0]) & (g <= VALID_GLUCOSE[1]), g)


def time_in_range(readings: DataFrame) -> DataFrame:
    """Per device and UTC day of the minute series: minutes with a valid
    glucose (40-600 mg/dL) and the minutes and percent of them in each
    consensus band (very low, low, in range, high, very high)."""
    g = F.col("g")
    aggs = [F.count(g).alias("valid_minutes")]
    for name, lo, hi in GLUCOSE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (g >= lo)
        if hi is not None:
            cond = cond & (g < hi)
        aggs.append(F.count_if(g.isNotNull() & cond).alias(f"{name}_minutes"))
    out = (minute_series(readings, ["glucose_mgdl"])
           .select("device_id", F.date_from_unix_date("day_no").alias("day"), _valid_glucose().alias("g"))
           .groupBy("device_id", "day").agg(*aggs)
           .where(F.col("valid_minutes") > 0))
    return out.withColumns({
        f"{name}_pct": F.lit(100.0) * F.col(f"{name}_minutes") / F.col("valid_minutes")
        for name, _, _ in GLUCOSE_BANDS})


TIME_IN_RANGE_SQL = MINUTE_SERIES_SQL + """,
v as (select device_id, date '1970-01-01' + (epoch_us(ts) // 86400000000)::integer as day,
             case when glucose_mgdl between 40 and 600 then glucose_mgdl end as g from ms),
a as (select device_id, day, count(g) as valid_minutes,
             count(*) filter (where g < 54) as very_low_minutes,
             count(*) filter (where g >= 54 and g < 70) as low_minutes,
             count(*) filter (where g >= 70 and g < 181) as in_range_minutes,
             count(*) filter (where g >= 181 and g < 251) as high_minutes,
             count(*) filter (where g >= 251) as very_high_minutes
      from v group by 1, 2)
select *, 100.0 * very_low_minutes / valid_minutes as very_low_pct, 100.0 * low_minutes / valid_minutes as low_pct,
       100.0 * in_range_minutes / valid_minutes as in_range_pct, 100.0 * high_minutes / valid_minutes as high_pct,
       100.0 * very_high_minutes / valid_minutes as very_high_pct
from a where valid_minutes > 0
"""

# Glucose management indicator: estimated A1c (%) from mean glucose (mg/dL).
GMI_INTERCEPT = 3.31
GMI_SLOPE = 0.02392


def glucose_variability(readings: DataFrame) -> DataFrame:
    """Per device over the minute series' valid glucose: minutes, mean,
    sample standard deviation, coefficient of variation (%) and the glucose
    management indicator (estimated A1c, %)."""
    return (minute_series(readings, ["glucose_mgdl"])
            .select("device_id", _valid_glucose().alias("g"))
            .groupBy("device_id")
            .agg(F.count("g").alias("minutes"), F.avg("g").alias("mean_glucose"),
                 F.stddev_samp("g").alias("sd_glucose"))
            .where(F.col("minutes") > 0)
            .withColumn("cv_pct", F.lit(100.0) * F.try_divide(F.col("sd_glucose"), F.col("mean_glucose")))
            .withColumn("gmi_pct", F.lit(GMI_INTERCEPT) + F.lit(GMI_SLOPE) * F.col("mean_glucose")))


GLUCOSE_VARIABILITY_SQL = MINUTE_SERIES_SQL + """,
v as (select device_id, case when glucose_mgdl between 40 and 600 then glucose_mgdl end as g from ms),
a as (select device_id, count(g) as minutes, avg(g) as mean_glucose, stddev_samp(g) as sd_glucose
      from v group by 1)
select *, 100.0 * sd_glucose / mean_glucose as cv_pct, 3.31 + 0.02392 * mean_glucose as gmi_pct
from a where minutes > 0
"""


MEAL_RESPONSE_HORIZON = 120  # minutes after a meal searched for the glucose peak
MEAL_BASELINE_LOOKBACK = 5  # minutes before a meal searched for the baseline glucose


def meal_response(readings: DataFrame, meals: DataFrame, horizon: int = MEAL_RESPONSE_HORIZON,
                  lookback: int = MEAL_BASELINE_LOOKBACK) -> DataFrame:
    """Glucose response to each meal, per device and meal minute: the carbs
    eaten in that minute (positive values, exact copies once), the baseline
    (the latest valid minute-series glucose of the ``lookback`` minutes
    before), and over the meal minute and the ``horizon`` minutes after it
    the valid readings, the peak glucose, the minutes from the meal to the
    first reading at the peak, the rise over the baseline and that rise per
    10 g of carbs.

    Each meal minute is expanded into its ``lookback + horizon + 1`` lookup
    minutes and equi-joined to the minute series on (device_id, minute), so
    the work per meal is bounded and no range join pairs a device's meals
    with all its readings. Meals with no valid reading nearby keep nulls."""
    meal_min = (per_device_minute(meals.where(F.col("carbs_grams") > 0), "carbs_grams", "carbs")
                .drop("rows"))
    ms = (minute_series(readings, ["glucose_mgdl"])
          .select("device_id", "minute_no", _valid_glucose().alias("g"))
          .where(F.col("g").isNotNull()))
    lookups = meal_min.select(
        "device_id", F.col("minute_no").alias("meal_no"), "carbs",
        F.explode(F.sequence(F.col("minute_no") - lookback, F.col("minute_no") + horizon))
         .alias("minute_no"))
    offset = F.col("minute_no") - F.col("meal_no")
    before = offset < 0
    after = F.col("g").isNotNull() & (offset >= 0)
    # The highest glucose after the meal, the earliest minute first on ties.
    top = F.max(F.when(after, F.struct(F.col("g").alias("g"), (-offset).alias("early"))))
    out = (looked_up(lookups).join(ms, ["device_id", "minute_no"], "left")
           .groupBy("device_id", "meal_no", "carbs")
           .agg(F.max_by(F.col("g"), F.when(before & F.col("g").isNotNull(), F.col("minute_no")))
                .alias("baseline"),
                F.count_if(after).alias("readings_after"),
                top.alias("_top")))
    rise = F.col("_top.g") - F.col("baseline")
    return out.select(
        "device_id", clock.minute_to_ts(F.col("meal_no")).alias("meal_minute"), "carbs",
        "baseline", "readings_after", F.col("_top.g").alias("peak"),
        (-F.col("_top.early")).alias("minutes_to_peak"), rise.alias("rise"),
        (F.lit(10.0) * rise / F.col("carbs")).alias("rise_per_10g"))


MEAL_RESPONSE_SQL = MINUTE_SERIES_SQL + """,
v as (select device_id, floor(epoch(ts) / 60)::bigint as m, glucose_mgdl as g from ms
      where glucose_mgdl between 40 and 600),
mm as (select device_id, floor(epoch(ts) / 60)::bigint as m, sum(carbs_grams) as carbs
       from (select distinct * from meals) where carbs_grams > 0 group by 1, 2),
b as (select mm.device_id, mm.m, arg_max(v.g, v.m) as baseline
      from mm join v on v.device_id = mm.device_id and v.m between mm.m - 5 and mm.m - 1 group by 1, 2),
a as (select mm.device_id, mm.m, count(*) as readings_after, max(v.g) as peak
      from mm join v on v.device_id = mm.device_id and v.m between mm.m and mm.m + 120 group by 1, 2),
p as (select a.device_id, a.m, min(v.m - a.m) as minutes_to_peak
      from a join v on v.device_id = a.device_id and v.m between a.m and a.m + 120 and v.g = a.peak
      group by 1, 2)
select mm.device_id, to_timestamp(mm.m * 60) as meal_minute, mm.carbs, b.baseline,
       coalesce(a.readings_after, 0) as readings_after, a.peak, p.minutes_to_peak,
       a.peak - b.baseline as rise, 10.0 * (a.peak - b.baseline) / mm.carbs as rise_per_10g
from mm left join b using (device_id, m) left join a using (device_id, m) left join p using (device_id, m)
"""
