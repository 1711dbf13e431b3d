"""Expected-value models and per-reading scores.

Every job here is a narrow projection over readings deduplicated by
``message_id`` (plus, where a profile is needed, one equi-join to profiles):
no per-device ordering, so all of it stays inside whole-stage code generation.
``score_readings`` runs all models as one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycolens.functions import clock
from glycolens.functions import physiology as ph
from glycolens.operators.series import first_copies

WEEKEND_SHIFT_HOURS = 2.0


def time_feature_columns(ts: str = "ts", tz: str = "UTC") -> dict:
    """Clock-derived columns of ``ts``: hour fraction, weekend shift, activity
    drive, dawn effect and meal window, by the clock of the time zone ``tz``."""
    ts = F.col(ts) if tz == "UTC" else F.from_utc_timestamp(ts, tz)
    h = clock.hour_fraction(ts)
    weekend = clock.is_weekend(ts)
    a = (h + F.when(weekend, F.lit(WEEKEND_SHIFT_HOURS)).otherwise(F.lit(0.0))) % F.lit(24.0)
    return {
        "h": h,
        "is_weekend": weekend,
        "activity_hour": a,
        "drive": ph.activity_drive(a),
        "dawn_rise": ph.dawn_rise(h),
        "dawn_resistance": ph.dawn_resistance(h),
        "meal_window": ph.meal_window(h),
    }


def add_time_features(readings: DataFrame, deduplicated: bool = False, tz: str = "UTC") -> DataFrame:
    """Add h, is_weekend, activity_hour, drive, dawn_rise, dawn_resistance and
    meal_window to each reading, by the clock of the time zone ``tz`` (an IANA name)."""
    r = readings if deduplicated else first_copies(readings, ["message_id", "device_id", "ts"])
    return r.withColumns(time_feature_columns("ts", tz))


def label_activity(readings: DataFrame, deduplicated: bool = False, tz: str = "UTC") -> DataFrame:
    """Activity mode per reading; intensity is estimated from cadence when the
    device sends none. ``tz`` is the time zone whose clock tells sleep from rest."""
    r = readings if deduplicated else first_copies(
        readings, ["message_id", "device_id", "ts", "activity_intensity", "steps_per_minute"])
    sent = F.col("activity_intensity")
    est = ph.intensity_from_steps("steps_per_minute")
    a = time_feature_columns("ts", tz)["activity_hour"]
    return (r.withColumn("intensity", F.coalesce(sent, est))
             .withColumn("estimated", F.when(sent.isNotNull(), F.lit(False))
                         .when(est.isNotNull(), F.lit(True)))
             .withColumn("activity_mode", ph.activity_mode("intensity", a)))


def _with_profile(readings: DataFrame, profiles: DataFrame, cols: list[str]) -> DataFrame:
    r = first_copies(readings, cols)
    p = profiles.select("patient_id", "age", "resting_hr_baseline",
                        "insulin_sensitivity_factor").withColumn("_known", F.lit(True))
    return (r.join(p, r["device_id"] == p["patient_id"], "left")
             .withColumn("known_device", F.coalesce(F.col("_known"), F.lit(False)))
             .drop("patient_id", "_known"))


def cardio_columns() -> dict:
    i = F.col("activity_intensity")
    sev = ph.severity("glucose_mgdl")
    mx = ph.max_hr("age")
    exp_hr = ph.expected_hr("resting_hr_baseline", i, sev, mx)
    exp_hrv = ph.expected_hrv(i, sev)
    exp_resp = ph.expected_resp(i)
    exp_spo2 = ph.expected_spo2(i)
    return {
        "sev": sev,
        "expected_hr": exp_hr,
        "hr_residual": F.col("heart_rate_bpm") - exp_hr,
        "expected_hrv": exp_hrv,
        "hrv_residual": F.col("hrv_sdnn") - exp_hrv,
        "expected_resp": exp_resp,
        "resp_residual": F.col("resp_rate_rpm") - exp_resp,
        "expected_spo2": exp_spo2,
        "spo2_residual": F.col("spo2_pct") - exp_spo2,
    }


CARDIO_INPUTS = ["message_id", "device_id", "ts", "activity_intensity", "glucose_mgdl",
                 "heart_rate_bpm", "hrv_sdnn", "resp_rate_rpm", "spo2_pct"]


def score_cardio(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Expected heart rate, HRV, respiration and SpO2 from intensity, glucose
    and the profile, with observed-minus-expected residuals."""
    return _with_profile(readings, profiles, CARDIO_INPUTS).withColumns(cardio_columns())


def score_cardio_legacy(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """The older cardiovascular targets: unclamped heart rate, HRV from
    55 - 40 i, and the severity reported as ``eda_peak_flag``."""
    i = F.col("activity_intensity")
    sev = ph.severity("glucose_mgdl")
    exp_hr = ph.expected_hr_legacy("resting_hr_baseline", i, sev)
    exp_hrv = ph.expected_hrv_legacy(i, sev)
    return (_with_profile(readings, profiles, CARDIO_INPUTS)
            .withColumns({
                "expected_hr": exp_hr,
                "hr_residual": F.col("heart_rate_bpm") - exp_hr,
                "expected_hrv": exp_hrv,
                "hrv_residual": F.col("hrv_sdnn") - exp_hrv,
                "eda_peak_flag": sev,
            }))


def qt_columns() -> dict:
    i = F.col("activity_intensity")
    sev = ph.severity("glucose_mgdl")
    exp_hr = ph.expected_hr("resting_hr_baseline", i, sev, ph.max_hr("age"))
    exp_qt = ph.expected_qt(sev, exp_hr)
    return {
        "observed_qtc": ph.qtc("qt_interval_ms", "heart_rate_bpm"),
        "expected_qt": exp_qt,
        "qt_residual": F.col("qt_interval_ms") - exp_qt,
    }


def score_qt(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Bazett-corrected observed QT and the QT expected at the expected heart
    rate, with the residual."""
    cols = ["message_id", "device_id", "ts", "activity_intensity", "glucose_mgdl",
            "heart_rate_bpm", "qt_interval_ms"]
    return _with_profile(readings, profiles, cols).withColumns(qt_columns())


def movement_columns() -> dict:
    i = F.col("activity_intensity")
    steps = ph.expected_steps(i)
    accel = ph.expected_accel(i)
    return {
        "expected_steps": steps,
        "steps_residual": (F.col("steps_per_minute") - steps).cast("int"),
        "expected_accel": accel,
        "accel_residual": F.col("accel_y_g") - accel,
    }


def score_movement(readings: DataFrame) -> DataFrame:
    """Cadence and vertical acceleration expected from intensity, with residuals."""
    cols = ["message_id", "device_id", "ts", "activity_intensity", "steps_per_minute", "accel_y_g"]
    return first_copies(readings, cols).withColumns(movement_columns())


def thermal_columns() -> dict:
    i = F.col("activity_intensity")
    h = clock.hour_fraction("ts", with_seconds=False)
    core = ph.core_temp_raw(h, i)
    skin = ph.skin_temp_raw(core, i)
    exp_skin = ph.clip(skin, 28.0, 37.0)
    return {
        "expected_core": ph.clip(core, 35.5, 39.5),
        "expected_skin": exp_skin,
        "skin_residual": F.col("skin_temp_c") - exp_skin,
    }


def score_thermal(readings: DataFrame) -> DataFrame:
    """Expected core and skin temperature by time of day and intensity; skin
    temperature residual."""
    cols = ["message_id", "device_id", "ts", "activity_intensity", "skin_temp_c"]
    return first_copies(readings, cols).withColumns(thermal_columns())


def eda_columns() -> dict:
    exp = ph.expected_eda(F.col("activity_intensity"), ph.severity("glucose_mgdl"))
    return {"expected_eda": exp, "eda_residual": F.col("eda_microsiemens") - exp}


def score_eda(readings: DataFrame) -> DataFrame:
    """Skin conductance expected from intensity, glucose and stress; residual."""
    cols = ["message_id", "device_id", "ts", "activity_intensity", "glucose_mgdl",
            "eda_microsiemens"]
    return first_copies(readings, cols).withColumns(eda_columns())


# Coherence rules, in reporting order: (name, condition on the reading).
def coherence_rules() -> list:
    i = F.col("activity_intensity")
    hr = F.col("heart_rate_bpm")
    steps = F.col("steps_per_minute")
    accel = F.col("accel_y_g")
    qtc = ph.qtc("qt_interval_ms", "heart_rate_bpm")
    return [
        ("rest_hr", (i < 0.15) & (hr > 80)),
        ("rest_steps", (i < 0.15) & (steps > 5)),
        ("rest_accel", (i < 0.15) & (accel > 0.3)),
        ("active_hr", (i >= 0.5) & (hr < 90)),
        ("active_steps", (i >= 0.5) & (steps < 70)),
        ("active_accel", (i >= 0.5) & (accel < 0.5)),
        ("qtc", (hr > 0) & ((qtc < 300.0) | (qtc > 500.0))),
    ]


def failed_rules_column() -> F.Column:
    """Names of the failed rules, in rule order; a rule with a null input
    does not fail."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                  for name, cond in coherence_rules()]),
        lambda x: x.isNotNull())


COHERENCE_INPUTS = ["message_id", "device_id", "ts", "activity_intensity", "heart_rate_bpm",
                    "steps_per_minute", "accel_y_g", "qt_interval_ms"]


def flag_incoherent(readings: DataFrame) -> DataFrame:
    """Readings (already one per message) that fail at least one rule, with
    ``failed_rules``. Also usable on a stream."""
    return (readings.withColumn("failed_rules", failed_rules_column())
                    .where(F.size("failed_rules") > 0))


def audit_coherence(readings: DataFrame) -> DataFrame:
    """Readings whose signals contradict each other, naming the failed rules."""
    return flag_incoherent(first_copies(readings, COHERENCE_INPUTS)).select(
        "message_id", "device_id", "ts", "failed_rules")


SCORE_INPUTS = ["message_id", "device_id", "ts", "glucose_mgdl", "activity_intensity",
                "heart_rate_bpm", "hrv_sdnn", "qt_interval_ms", "spo2_pct", "resp_rate_rpm",
                "steps_per_minute", "accel_y_g", "skin_temp_c", "eda_microsiemens"]


def score_deduplicated(r: DataFrame, profiles: DataFrame) -> DataFrame:
    """All models over readings that are already one per message (a batch
    table or a deduplicated stream), joined once to the static profiles.
    Inputs the source does not carry (bus messages have no intensity) are
    null, and so are the values that need them."""
    missing = {c: F.lit(None).cast(t) for c, t in [("activity_intensity", "double")]
               if c not in r.columns}
    r = r.withColumns(missing) if missing else r
    p = profiles.select("patient_id", *[
        "age", "gender", "height_cm", "weight_kg", "resting_hr_baseline",
        "insulin_sensitivity_factor", "cgm_noise_factor"]).withColumn("_known", F.lit(True))
    df = (r.join(p, r["device_id"] == p["patient_id"], "left")
           .withColumn("known_device", F.coalesce(F.col("_known"), F.lit(False)))
           .drop("patient_id", "_known"))
    df = df.withColumns(time_feature_columns("ts"))
    df = df.withColumns(cardio_columns())
    df = df.withColumns(qt_columns())
    df = df.withColumns(movement_columns())
    df = df.withColumns(thermal_columns())
    df = df.withColumns(eda_columns())
    return df.withColumn("failed_rules", failed_rules_column())


def score_readings(readings: DataFrame, profiles: DataFrame, scorers=()) -> DataFrame:
    """Every reading scored by all expected-value models in one plan.

    ``scorers`` are extra functions DataFrame -> DataFrame applied in order
    with ``DataFrame.transform``, for models a user adds.
    """
    df = score_deduplicated(first_copies(readings, SCORE_INPUTS), profiles)
    for scorer in scorers:
        df = df.transform(scorer)
    return df


# --- Reference SQL (DuckDB, over views named like the tables) -------------------
# Clock values are computed from epoch microseconds, so they are UTC whatever
# the session time zone is. Every formula guards nulls explicitly, because
# DuckDB's least and greatest skip null arguments.

_DEDUP = ("with r as (select * from readings qualify row_number() over "
          "(partition by message_id order by arrival_ts) = 1)")

_CLOCK = """
c as (select r.*, r.activity_intensity as i,
             floor((epoch_us(ts) % 86400000000) / 1000000) / 3600.0 as h,
             floor((epoch_us(ts) % 86400000000) / 60000000) / 60.0 as hm,
             (floor(epoch_us(ts) / 86400000000)::bigint + 3) % 7 >= 5 as is_weekend
      from r),
c2 as (select *, (h + case when is_weekend then 2 else 0 end) % 24 as a from c)"""

_PROFILED = """
x as (select c2.*, p.age, p.resting_hr_baseline as rest, p.patient_id is not null as known_device,
             208 - 0.7::double * p.age as max_hr,
             case when c2.glucose_mgdl is null then null
                  else least(greatest((70 - c2.glucose_mgdl) / 30.0, 0.0), 1.0) end as sev
      from c2 left join profiles p on p.patient_id = c2.device_id),
y as (select *, case when rest is null or i is null or sev is null or max_hr is null then null
                     else least(greatest(rest + 110 * i + 30 * sev, 40.0), max_hr) end as expected_hr
      from x)"""

ADD_TIME_FEATURES_SQL = _DEDUP + "," + _CLOCK + """
select message_id, h, is_weekend, a as activity_hour,
       least(greatest((0.5 * exp(-power(a - 8, 2) / 8.0) + 0.6 * exp(-power(a - 18, 2) / 12.5))
             * (0.5 + case when a < 6 or a >= 23 then 0.05
                           when a < 7 then 0.05 + 0.45 * (a - 6)
                           when a >= 22 then 0.5 - 0.45 * (a - 22) else 0.5 end), 0.0), 1.0) as drive,
       0.125 * greatest(0.0, 1 - abs(h - 6) / 2.0) as dawn_rise,
       1 + 0.3 * greatest(0.0, 1 - abs(h - 6) / 2.0) as dawn_resistance,
       case when h >= 7 and h < 9 then 'breakfast' when h >= 12 and h < 14 then 'lunch'
            when h >= 18 and h < 20 then 'dinner' end as meal_window
from c2
"""

_LABELLED = """
e as (select *, case when steps_per_minute is null then null
                     when steps_per_minute <= 5 then 0.0
                     when steps_per_minute >= 150 then least(1.0, 0.8 + (steps_per_minute - 150) / 150.0)
                     when steps_per_minute >= 110 then least(1.0, 0.65 + (steps_per_minute - 110) / 267.0)
                     when steps_per_minute >= 90 then least(1.0, 0.5 + (steps_per_minute - 90) / 133.0)
                     when steps_per_minute >= 60 then least(1.0, 0.35 + (steps_per_minute - 60) / 200.0)
                     else least(1.0, 0.15 + steps_per_minute / 300.0) end as est
      from c2),
l as (select *, coalesce(i, est) as intensity,
             case when i is not null then false when est is not null then true end as estimated
      from e),
lab as (select *, case when intensity is null then null
                       when intensity < 0.15 and (a < 6 or a >= 22.5) then 'SLEEP'
                       when intensity < 0.35 then 'SEDENTARY' when intensity < 0.55 then 'WALKING'
                       when intensity < 0.80 then 'RUNNING' else 'STRESS_EVENT' end as activity_mode
        from l)"""

LABEL_ACTIVITY_SQL = _DEDUP + "," + _CLOCK + "," + _LABELLED + """
select message_id, device_id, ts, intensity, estimated, activity_mode from lab
"""

SCORE_CARDIO_SQL = _DEDUP + "," + _CLOCK + "," + _PROFILED + """,
z as (select *,
             case when i is null then null else greatest(5.0, 60 - 45 * i) * (1 - 0.6 * sev) end as expected_hrv,
             14 + 22 * i as expected_resp,
             case when i is null then null else least(greatest(97 - 0.8 * i, 94.0), 100.0) end as expected_spo2
      from y)
select message_id, sev, expected_hr, heart_rate_bpm - expected_hr as hr_residual,
       expected_hrv, hrv_sdnn - expected_hrv as hrv_residual,
       expected_resp, resp_rate_rpm - expected_resp as resp_residual,
       expected_spo2, spo2_pct - expected_spo2 as spo2_residual
from z
"""

SCORE_CARDIO_LEGACY_SQL = _DEDUP + "," + _CLOCK + "," + _PROFILED + """,
z as (select *, rest + 110 * i + 30 * sev as legacy_hr,
             case when i is null then null else greatest(5.0, 55 - 40 * i) * (1 - 0.6 * sev) end as legacy_hrv
      from y)
select message_id, legacy_hr as expected_hr, heart_rate_bpm - legacy_hr as hr_residual,
       legacy_hrv as expected_hrv, hrv_sdnn - legacy_hrv as hrv_residual, sev as eda_peak_flag
from z
"""

SCORE_QT_SQL = _DEDUP + "," + _CLOCK + "," + _PROFILED + """,
z as (select *, case when heart_rate_bpm > 0 then qt_interval_ms / sqrt(60.0 / heart_rate_bpm) end as observed_qtc,
             case when expected_hr > 0 and sev is not null
                  then least(greatest((420 + 50 * sev) * sqrt(60.0 / expected_hr), 250.0), 600.0) end as expected_qt
      from y)
select message_id, observed_qtc, expected_qt, qt_interval_ms - expected_qt as qt_residual from z
"""

SCORE_MOVEMENT_SQL = _DEDUP + "," + _CLOCK + """,
z as (select *,
             (case when i is null then null when i < 0.15 then 0
                   when i < 0.35 then 0 + floor((i - 0.15::double) * 300.0)
                   when i < 0.50 then 60 + floor((i - 0.35::double) * 200.0)
                   when i < 0.65 then 90 + floor((i - 0.50::double) * 133.0)
                   when i < 0.80 then 110 + floor((i - 0.65::double) * 267.0)
                   else 150 + floor((i - 0.80::double) * 150.0) end)::integer as expected_steps,
             case when i is null then null when i < 0.15 then 0.05
                  when i < 0.5 then 0.2 + 1.4 * (i - 0.15::double) else 0.7 + 1.6 * (i - 0.5) end as expected_accel
      from c2)
select message_id, expected_steps, steps_per_minute - expected_steps as steps_residual,
       expected_accel, accel_y_g - expected_accel as accel_residual
from z
"""

SCORE_THERMAL_SQL = _DEDUP + "," + _CLOCK + """,
t as (select *, 36.6 + 0.5 * cos(2 * pi() * (hm - 17) / 24.0) + 0.8 * i as core from c2),
z as (select *, core - 3.5 + 0.6 * i as skin from t)
select message_id,
       case when core is null then null else least(greatest(core, 35.5), 39.5) end as expected_core,
       case when skin is null then null else least(greatest(skin, 28.0), 37.0) end as expected_skin,
       skin_temp_c - case when skin is null then null else least(greatest(skin, 28.0), 37.0) end as skin_residual
from z
"""

SCORE_EDA_SQL = _DEDUP + "," + _CLOCK + """,
z as (select *,
             case when i is null or glucose_mgdl is null then null
                  else least(greatest(3 + 4 * i + 5 * least(greatest((70 - glucose_mgdl) / 30.0, 0.0), 1.0)
                                      + case when i >= 0.8 then 3 else 0 end, 0.5), 20.0) end as expected_eda
      from c2)
select message_id, expected_eda, eda_microsiemens - expected_eda as eda_residual from z
"""

_RULES = """
f as (select *, list_filter([
          case when coalesce(i < 0.15 and heart_rate_bpm > 80, false) then 'rest_hr' end,
          case when coalesce(i < 0.15 and steps_per_minute > 5, false) then 'rest_steps' end,
          case when coalesce(i < 0.15 and accel_y_g > 0.3, false) then 'rest_accel' end,
          case when coalesce(i >= 0.5 and heart_rate_bpm < 90, false) then 'active_hr' end,
          case when coalesce(i >= 0.5 and steps_per_minute < 70, false) then 'active_steps' end,
          case when coalesce(i >= 0.5 and accel_y_g < 0.5, false) then 'active_accel' end,
          case when heart_rate_bpm > 0 and coalesce(qt_interval_ms / sqrt(60.0 / heart_rate_bpm) < 300
                    or qt_interval_ms / sqrt(60.0 / heart_rate_bpm) > 500, false) then 'qtc' end],
          lambda x: x is not null) as failed_rules
      from c2)"""

AUDIT_COHERENCE_SQL = _DEDUP + "," + _CLOCK + "," + _RULES + """
select message_id, device_id, ts, failed_rules from f where len(failed_rules) > 0
"""

SCORE_READINGS_SQL = (
    "with cardio as (" + SCORE_CARDIO_SQL + "),\nqt as (" + SCORE_QT_SQL
    + "),\nmove as (" + SCORE_MOVEMENT_SQL + "),\nthermal as (" + SCORE_THERMAL_SQL
    + "),\neda as (" + SCORE_EDA_SQL + "),\nrules as (" + _DEDUP + "," + _CLOCK + "," + _RULES
    + "\nselect message_id, failed_rules from f),\nknown as (" + _DEDUP
    + "\nselect r.message_id, p.patient_id is not null as known_device from r "
      "left join profiles p on p.patient_id = r.device_id)\n"
    + """select known.message_id, known.known_device, cardio.sev, cardio.hr_residual, qt.qt_residual,
       move.steps_residual, thermal.skin_residual, eda.eda_residual, rules.failed_rules
from known join cardio using (message_id) join qt using (message_id) join move using (message_id)
     join thermal using (message_id) join eda using (message_id) join rules using (message_id)
""")
