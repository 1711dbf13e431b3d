"""Patient profiles: derived measures, joins to readings and range audits.

Joins to ``profiles`` are plain equi-joins on ``device_id = patient_id``.
Spark broadcasts the profile side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks the size
at run time) and falls back to a sort-merge join above it; adaptive skew-join
handling splits the partition of a device that sends a large share of the
readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycolens.functions import physiology as ph
from glycolens.operators.series import first_copies


def enrich_profiles(profiles: DataFrame) -> DataFrame:
    """Add bmi, bmi_class, is_obese, max_hr, expected_resting_hr and
    insulin_sensitivity to each profile. Values are not range-checked."""
    b = ph.bmi("weight_kg", "height_cm")
    return (profiles
            .withColumn("bmi", b)
            .withColumn("bmi_class", ph.bmi_class("bmi"))
            .withColumn("is_obese", F.col("bmi") >= 30.0)
            .withColumn("max_hr", ph.max_hr("age"))
            .withColumn("expected_resting_hr", ph.expected_resting_hr("bmi", "age"))
            .withColumn("insulin_sensitivity", ph.insulin_sensitivity("bmi", "age")))


ENRICHED_COLUMNS = ["patient_id", "bmi", "bmi_class", "is_obese", "max_hr",
                    "expected_resting_hr", "insulin_sensitivity"]

PROFILE_COLUMNS = ["age", "gender", "height_cm", "weight_kg", "resting_hr_baseline",
                   "insulin_sensitivity_factor", "cgm_noise_factor"]


def attach_profiles(readings: DataFrame, profiles: DataFrame,
                    reading_columns: list[str] | None = None,
                    deduplicated: bool = False) -> DataFrame:
    """Left-join each reading (one per message_id) to the profile whose
    patient_id equals its device_id; ``known_device`` tells whether one did."""
    cols = reading_columns or ["message_id", "device_id", "ts", "glucose_mgdl"]
    r = readings.select(*cols) if deduplicated else first_copies(readings, cols)
    p = profiles.select("patient_id", *PROFILE_COLUMNS).withColumn("_known", F.lit(True))
    return (r.join(p, r["device_id"] == p["patient_id"], "left")
             .withColumn("known_device", F.coalesce(F.col("_known"), F.lit(False)))
             .drop("patient_id", "_known"))


# Plausible profile ranges, inclusive: (column, low, high).
PROFILE_BOUNDS = [
    ("age", 18.0, 85.0),
    ("height_cm", 140.0, 210.0),
    ("bmi", 16.0, 50.0),
    ("weight_kg", 35.0, 250.0),
    ("resting_hr_baseline", 40.0, 100.0),
    ("cgm_noise_factor", 0.5, 2.0),
]


def _out_of_bounds(df: DataFrame, keys: list[str], bounds: list[tuple]) -> DataFrame:
    """One row per (keys, field) whose non-null value lies outside [low, high].

    ``bounds`` holds (field, value column, low column or literal, high column
    or literal). Built as one array of structs per row, exploded and filtered:
    a single pass with no shuffle.
    """
    items = []
    for field, value, low, high in bounds:
        lo = low if not isinstance(low, (int, float)) else F.lit(float(low))
        hi = high if not isinstance(high, (int, float)) else F.lit(float(high))
        items.append(F.struct(F.lit(field).alias("field"),
                              value.cast("double").alias("value"),
                              lo.cast("double").alias("low"),
                              hi.cast("double").alias("high")))
    return (df.select(*keys, F.explode(F.array(*items)).alias("_b"))
              .select(*keys, "_b.*")
              .where(F.col("value").isNotNull()
                     & ((F.col("low").isNotNull() & (F.col("value") < F.col("low")))
                        | (F.col("high").isNotNull() & (F.col("value") > F.col("high"))))))


def audit_profile_ranges(profiles: DataFrame) -> DataFrame:
    """Every non-null profile value outside its plausible range. Nothing is
    deleted; the audit only lists."""
    df = profiles.withColumn("bmi", ph.bmi("weight_kg", "height_cm"))
    bounds = [(name, F.col(name), lo, hi) for name, lo, hi in PROFILE_BOUNDS]
    return _out_of_bounds(df, ["patient_id"], bounds)


# Physiological reading ranges, inclusive: (column, low, high). The heart-rate
# upper bound is the patient's age-predicted maximum.
READING_BOUNDS = [
    ("glucose_mgdl", 40.0, 600.0),
    ("heart_rate_bpm", 40.0, None),
    ("spo2_pct", 94.0, 100.0),
    ("qt_interval_ms", 250.0, 600.0),
    ("accel_y_g", 0.0, 2.0),
    ("skin_temp_c", 28.0, 37.0),
    ("eda_microsiemens", 0.5, 20.0),
]


def audit_reading_ranges(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every reading value outside its physiological range, fault codes
    included (glucose 0 and 999, heart rate 0)."""
    cols = ["message_id", "device_id"] + [b[0] for b in READING_BOUNDS]
    r = first_copies(readings, cols)
    p = profiles.select("patient_id", ph.max_hr("age").alias("_max_hr"))
    df = r.join(p, r["device_id"] == p["patient_id"], "left")
    bounds = []
    for name, lo, hi in READING_BOUNDS:
        high = F.col("_max_hr") if hi is None else hi
        bounds.append((name, F.col(name), lo, high))
    return _out_of_bounds(df, ["message_id", "device_id"], bounds)


def orphan_devices(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Devices sending readings without a profile: readings, first and last ts.

    The readings are aggregated per device first (partial aggregation keeps a
    heavy device cheap), then anti-joined to the profile ids.
    """
    per_device = (first_copies(readings, ["message_id", "device_id", "ts"])
                  .groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("readings"),
                       F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    ids = profiles.select(F.col("patient_id").alias("device_id"))
    return per_device.join(ids, "device_id", "left_anti")


ENRICH_PROFILES_SQL = """
select patient_id,
       weight_kg / ((height_cm / 100.0) * (height_cm / 100.0)) as bmi,
       case when bmi is null then null
            when bmi >= 40 then 'Obese Class III' when bmi >= 35 then 'Obese Class II'
            when bmi >= 30 then 'Obese Class I' when bmi >= 25 then 'Overweight'
            when bmi >= 18.5 then 'Normal' else 'Underweight' end as bmi_class,
       bmi >= 30 as is_obese,
       208 - 0.7::double * age as max_hr,
       case when bmi is null or age is null then null
            else 60.0 + case when bmi >= 30 then 10 else 0 end - case when age > 60 then 5 else 0 end
       end as expected_resting_hr,
       case when bmi is null or age is null then null
            else least(greatest(1 - 0.02::double * greatest(0, bmi - 25) - 0.005::double * greatest(0, age - 30), 0.1), 1.5)
       end as insulin_sensitivity
from profiles
"""

ORPHAN_DEVICES_SQL = """
with r as (select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1)
select device_id, count(*) as readings, min(ts) as first_ts, max(ts) as last_ts
from r where device_id not in (select patient_id from profiles)
group by device_id
"""

ATTACH_PROFILES_SQL = """
with r as (select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1)
select r.message_id, r.device_id, r.ts, r.glucose_mgdl, p.age, p.gender, p.height_cm, p.weight_kg,
       p.resting_hr_baseline, p.insulin_sensitivity_factor, p.cgm_noise_factor,
       p.patient_id is not null as known_device
from r left join profiles p on p.patient_id = r.device_id
"""

AUDIT_PROFILE_RANGES_SQL = """
with b as (select patient_id, weight_kg / ((height_cm / 100.0) * (height_cm / 100.0)) as bmi, * exclude (patient_id)
           from profiles),
u as (select patient_id, 'age' as field, age::double as value, 18.0 as low, 85.0 as high from b
      union all select patient_id, 'height_cm', height_cm, 140.0, 210.0 from b
      union all select patient_id, 'bmi', bmi, 16.0, 50.0 from b
      union all select patient_id, 'weight_kg', weight_kg, 35.0, 250.0 from b
      union all select patient_id, 'resting_hr_baseline', resting_hr_baseline, 40.0, 100.0 from b
      union all select patient_id, 'cgm_noise_factor', cgm_noise_factor, 0.5, 2.0 from b)
select * from u where value is not null and (value < low or value > high)
"""

AUDIT_READING_RANGES_SQL = """
with r as (select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1),
x as (select r.*, 208 - 0.7::double * p.age as max_hr from r left join profiles p on p.patient_id = r.device_id),
u as (select message_id, device_id, 'glucose_mgdl' as field, glucose_mgdl::double as value, 40.0 as low, 600.0 as high from x
      union all select message_id, device_id, 'heart_rate_bpm', heart_rate_bpm, 40.0, max_hr from x
      union all select message_id, device_id, 'spo2_pct', spo2_pct, 94.0, 100.0 from x
      union all select message_id, device_id, 'qt_interval_ms', qt_interval_ms, 250.0, 600.0 from x
      union all select message_id, device_id, 'accel_y_g', accel_y_g, 0.0, 2.0 from x
      union all select message_id, device_id, 'skin_temp_c', skin_temp_c, 28.0, 37.0 from x
      union all select message_id, device_id, 'eda_microsiemens', eda_microsiemens, 0.5, 20.0 from x)
select * from u where value is not null and (value < low or (high is not null and value > high))
"""
