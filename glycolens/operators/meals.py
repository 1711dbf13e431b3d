"""Meal and dose logs joined to readings: as-of meal lookup, the aligned
device-minute grid, first meals per window and the bolus audit.

Logs are reduced per (device_id, minute) before they meet readings, so every
join here is an equi-join on (device_id, minute) or on device_id over
per-minute summaries; none pairs all rows of one device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycolens.functions import clock
from glycolens.functions import physiology as ph
from glycolens.operators.series import (carry_last, first_copies, looked_up, minute_series,
                                        per_device_minute, with_minute)
from glycolens.session import materialize


def first_meals(meals: DataFrame) -> DataFrame:
    """The first meal per device, UTC day and meal window (breakfast, lunch,
    dinner); ties go to the larger carbs, nulls last. Meals outside every
    window are dropped and meal_name is ignored."""
    df = (meals.distinct()
          .withColumn("window", ph.meal_window(clock.hour_fraction("ts")))
          .where(F.col("window").isNotNull())
          .withColumn("meal_date", clock.utc_date("ts")))
    w = Window.partitionBy("device_id", "meal_date", "window").orderBy(
        F.col("ts").asc(), F.col("carbs_grams").desc_nulls_last())
    return (df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
              .select("device_id", "meal_date", "window", "ts", "carbs_grams"))


def attach_last_meal(readings: DataFrame, meals: DataFrame) -> DataFrame:
    """For each reading, the device's latest meal at or before its ts and the
    minutes since (a backward, inclusive as-of join).

    Meals in the reading's own minute are found by ordering readings and meals
    together within each (device_id, minute); meals of earlier minutes come
    from the device's per-minute summary through a day-bounded carry.
    """
    r = with_minute(first_copies(readings, ["message_id", "device_id", "ts"]))
    m = with_minute(meals.select("device_id", "ts"))
    both = (r.select("device_id", "minute_no", "ts", "message_id", F.lit(1).alias("_k"),
                     F.lit(None).cast("timestamp").alias("_meal"))
            .unionByName(m.select("device_id", "minute_no", "ts",
                                  F.lit(None).cast("string").alias("message_id"),
                                  F.lit(0).alias("_k"), F.col("ts").alias("_meal"))))
    w_min = (Window.partitionBy("device_id", "minute_no").orderBy("ts", "_k")
             .rowsBetween(Window.unboundedPreceding, 0))
    same = (both.withColumn("_same", F.max("_meal").over(w_min))
                .where(F.col("_k") == 1)
                .select("message_id", "device_id", "ts", "minute_no", "_same"))
    meal_minutes = m.groupBy("device_id", "minute_no").agg(F.max("ts").alias("_meal"))
    reading_minutes = r.select("device_id", "minute_no").distinct()
    steps = (reading_minutes.select("device_id", "minute_no", F.lit(0).alias("_k"),
                                    F.lit(None).cast("timestamp").alias("_meal"))
             .unionByName(meal_minutes.select("device_id", "minute_no", F.lit(1).alias("_k"),
                                              "_meal")))
    # Meal times grow with the minute, so the last meal minute before a
    # reading minute holds the latest earlier meal.
    before = (carry_last(steps, F.col("_meal"), "_before", order=("minute_no", "_k"))
              .where(F.col("_k") == 0)
              .select("device_id", "minute_no", "_before"))
    out = same.join(before, ["device_id", "minute_no"], "left")
    last = F.coalesce(F.col("_same"), F.col("_before"))
    return out.select(
        "message_id", "device_id", "ts", last.alias("last_meal_ts"),
        ((F.unix_micros("ts") - F.unix_micros(last)).cast("double") / F.lit(6e7)).alias("minutes_since"))


ATTACH_LAST_MEAL_SQL = """
with r as (select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1)
select r.message_id, r.device_id, r.ts, max(m.ts) as last_meal_ts,
       (epoch(r.ts) - epoch(max(m.ts))) / 60.0 as minutes_since
from r left join meals m on m.device_id = r.device_id and m.ts <= r.ts
group by r.message_id, r.device_id, r.ts
"""


def align_minutes(readings: DataFrame, meals: DataFrame, doses: DataFrame) -> DataFrame:
    """One row per minute of every day on which a device has a reading
    (1,440 per day), with that minute's reading, summed carbs and units, and
    a gap mark where the minute has no reading. The minute series gives both
    the active days and the readings, so it is computed once and stored."""
    ms = materialize(minute_series(readings, ["glucose_mgdl"]), "minute-series")
    days = ms.select("device_id", "day_no").distinct()
    grid = days.select("device_id", F.explode(F.sequence(
        F.col("day_no").cast("long") * 1440, F.col("day_no").cast("long") * 1440 + 1439))
        .alias("minute_no"))
    carbs = per_device_minute(meals, "carbs_grams", "carbs").drop("rows")
    units = per_device_minute(doses, "bolus_units", "units").drop("rows")
    out = (grid
           .join(ms.select("device_id", "minute_no", F.col("ts").alias("reading_ts"), "glucose_mgdl"),
                 ["device_id", "minute_no"], "left")
           .join(carbs, ["device_id", "minute_no"], "left")
           .join(units, ["device_id", "minute_no"], "left"))
    return out.select(
        "device_id", clock.minute_to_ts(F.col("minute_no")).alias("minute"), "reading_ts",
        "glucose_mgdl", F.col("reading_ts").isNull().alias("is_gap"),
        F.coalesce(F.col("carbs"), F.lit(0.0)).alias("carbs"),
        F.coalesce(F.col("units"), F.lit(0.0)).alias("units"))


PRE_MEAL_LOOKBACK = 5  # minutes before the meal minute searched for a glucose value


def audit_boluses(readings: DataFrame, meals: DataFrame, doses: DataFrame, grams_per_unit: float = 0.0,
                  correction_factor: float = 0.0, target: float = 0.0) -> DataFrame:
    """Per device and meal minute: carbs, the pre-meal glucose, the formula
    dose, the logged dose, whether a dose was missed, and the dosing error.
    The formula's carb ratio, correction factor and target glucose are its usual
    ones where 0. A retrospective data check, not dosing advice."""
    given = {"grams_per_unit": grams_per_unit, "correction_factor": correction_factor, "target": target}
    meal_min = (meals.distinct().withColumn("minute_no", clock.epoch_minute("ts"))
                .groupBy("device_id", "minute_no").agg(F.sum("carbs_grams").alias("carbs")))
    dose_min = per_device_minute(doses, "bolus_units", "logged_units")
    r = with_minute(first_copies(readings, ["message_id", "device_id", "ts", "glucose_mgdl"]))
    last_in_minute = (r.groupBy("device_id", "minute_no")
                      .agg(F.max_by(F.struct("ts", "message_id", "glucose_mgdl"),
                                    F.struct("ts", "message_id")).alias("_last")))
    lookups = meal_min.select(
        "device_id", F.col("minute_no").alias("meal_minute"),
        F.explode(F.sequence(F.col("minute_no") - PRE_MEAL_LOOKBACK, F.col("minute_no") - 1))
         .alias("minute_no"))
    pre = (looked_up(lookups).join(last_in_minute, ["device_id", "minute_no"])
           .groupBy("device_id", "meal_minute")
           .agg(F.max_by(F.col("_last.glucose_mgdl"),
                         F.struct(F.col("_last.ts"), F.col("_last.message_id"))).alias("glucose"))
           .withColumnRenamed("meal_minute", "minute_no"))
    out = (meal_min.join(pre, ["device_id", "minute_no"], "left")
                   .join(dose_min, ["device_id", "minute_no"], "left"))
    formula = ph.formula_bolus(F.col("carbs"), F.col("glucose"), **{k: v for k, v in given.items() if v})
    return out.select(
        "device_id", clock.minute_to_ts(F.col("minute_no")).alias("minute"), "carbs",
        "glucose", formula.alias("formula_units"),
        F.coalesce(F.col("logged_units"), F.lit(0.0)).alias("logged_units"),
        ((formula > 0) & F.col("rows").isNull()).alias("missed"),
        (F.coalesce(F.col("logged_units"), F.lit(0.0)) - formula).alias("error"))


def bolus_audit_summary(readings: DataFrame, meals: DataFrame, doses: DataFrame) -> DataFrame:
    """Per device: meal minutes, missed doses, mean and mean absolute dosing
    error from the bolus audit."""
    return (audit_boluses(readings, meals, doses).groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("meal_minutes"),
                 F.count_if(F.col("missed")).alias("missed"),
                 F.avg("error").alias("mean_error"),
                 F.avg(F.abs("error")).alias("mean_abs_error")))


AUDIT_BOLUSES_SQL = """
with r as (select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1),
mm as (select device_id, floor(epoch(ts) / 60)::bigint as m, sum(carbs_grams) as carbs
       from (select distinct * from meals) group by 1, 2),
dm as (select device_id, floor(epoch(ts) / 60)::bigint as m, coalesce(sum(bolus_units), 0) as units
       from (select distinct * from doses) group by 1, 2),
g as (select mm.device_id, mm.m, arg_max_null(r.glucose_mgdl, epoch_us(r.ts)::varchar || r.message_id) as glucose
      from mm join r on r.device_id = mm.device_id
        and epoch(r.ts) < mm.m * 60 and epoch(r.ts) >= mm.m * 60 - 300
      group by 1, 2),
x as (select mm.device_id, mm.m, mm.carbs, g.glucose, dm.units, dm.m is not null as dosed,
             greatest(0, round_even(2 * (mm.carbs / 15.0 + coalesce(greatest(0, g.glucose - 100) / 50.0, 0)), 0) / 2) as formula_units
      from mm left join g using (device_id, m) left join dm using (device_id, m))
select device_id, to_timestamp(m * 60) as minute, carbs, glucose, formula_units,
       coalesce(units, 0) as logged_units, formula_units > 0 and not dosed as missed,
       coalesce(units, 0) - formula_units as error
from x
"""


FIRST_MEALS_SQL = """
with m as (select distinct * from meals),
w as (select *, date '1970-01-01' + (epoch_us(ts) // 86400000000)::integer as meal_date,
             case when h >= 7 and h < 9 then 'breakfast' when h >= 12 and h < 14 then 'lunch'
                  when h >= 18 and h < 20 then 'dinner' end as "window"
      from (select *, (epoch_us(ts) % 86400000000) / 3600000000.0 as h from m))
select device_id, meal_date, "window", ts, carbs_grams from w
where "window" is not null
qualify row_number() over (partition by device_id, meal_date, "window"
                           order by ts, carbs_grams desc nulls last) = 1
"""

ALIGN_MINUTES_SQL = """
with r as (select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1),
ms as (select device_id, ts, glucose_mgdl, floor(epoch_us(ts) / 60000000)::bigint as m from r
       qualify row_number() over (partition by device_id, floor(epoch_us(ts) / 60000000)
                                  order by ts desc, message_id desc) = 1),
days as (select distinct device_id, m // 1440 as d from ms),
grid as (select device_id, unnest(range(d * 1440, d * 1440 + 1440)) as m from days),
cm as (select device_id, floor(epoch_us(ts) / 60000000)::bigint as m, sum(carbs_grams) as carbs
       from (select distinct * from meals) group by 1, 2),
um as (select device_id, floor(epoch_us(ts) / 60000000)::bigint as m, sum(bolus_units) as units
       from (select distinct * from doses) group by 1, 2)
select g.device_id, to_timestamp(g.m * 60) as minute, ms.ts as reading_ts, ms.glucose_mgdl,
       ms.ts is null as is_gap, coalesce(cm.carbs, 0) as carbs, coalesce(um.units, 0) as units
from grid g left join ms using (device_id, m) left join cm using (device_id, m)
     left join um using (device_id, m)
"""

BOLUS_AUDIT_SUMMARY_SQL = "with a as (" + AUDIT_BOLUSES_SQL + """)
select device_id, count(*) as meal_minutes, count(*) filter (where missed) as missed,
       avg(error) as mean_error, avg(abs(error)) as mean_abs_error
from a group by device_id
"""
