"""Whole jobs: each loads the tables it needs from a folder of Parquet tables
(``<base>/<table>.parquet``) and returns the result with its published
columns. Every function takes ``(spark, base)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycolens.operators import fitting
from glycolens.operators import meals as ml
from glycolens.operators import metabolic as mb
from glycolens.operators import profiles as pr
from glycolens.operators import reports as rp
from glycolens.operators import scoring as sc
from glycolens.operators import timeseries as tsr
from glycolens.operators.cohort import write_cohort
from glycolens.operators.comparison import compare_simulation
from glycolens.operators.forecast import forecast_glucose
from glycolens.operators.groups import group_patients
from glycolens.operators.patterns import low_warning_patterns
from glycolens.operators.perturb import perturb_readings
from glycolens.operators.phases import activity_phases
from glycolens.operators.rhythm import daily_rhythm
from glycolens.operators.sensors import sensor_periods
from glycolens.operators.smoothing import smooth_glucose
from glycolens.session import fresh_dir
from glycolens.sources import archive, curated, payloads as pl, states as st
from glycolens.sources.replay import write_replay
from glycolens.sources.rollups import build_rollups, summarise_periods
from glycolens.sources.tables import load


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [load(spark, base, n) for n in names]


# --- Profiles and cohort -------------------------------------------------------

def cohort_summary_job(spark, base):
    (profiles,) = _t(spark, base, "profiles")
    return rp.cohort_summary(profiles)


def cohort_by_bmi_class_job(spark, base):
    readings, profiles = _t(spark, base, "readings", "profiles")
    return rp.cohort_by_bmi_class(readings, profiles)


def enrich_profiles_job(spark, base):
    (profiles,) = _t(spark, base, "profiles")
    return pr.enrich_profiles(profiles).select(*pr.ENRICHED_COLUMNS)


def audit_profile_ranges_job(spark, base):
    (profiles,) = _t(spark, base, "profiles")
    return pr.audit_profile_ranges(profiles)


def audit_reading_ranges_job(spark, base):
    readings, profiles = _t(spark, base, "readings", "profiles")
    return pr.audit_reading_ranges(readings, profiles)


def attach_profiles_job(spark, base):
    readings, profiles = _t(spark, base, "readings", "profiles")
    return pr.attach_profiles(readings, profiles).select(
        "message_id", "device_id", "ts", "glucose_mgdl", *pr.PROFILE_COLUMNS, "known_device")


def orphan_devices_job(spark, base):
    readings, profiles = _t(spark, base, "readings", "profiles")
    return pr.orphan_devices(readings, profiles)


# --- Reports ---------------------------------------------------------------------

def throughput_report_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return rp.throughput_report(readings)


def activity_mix_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return rp.activity_mix(readings)


def sensor_error_profile_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return rp.sensor_error_profile(readings)


def vitals_by_device_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return rp.vitals_by_device(readings)


def vitals_by_trend_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return rp.vitals_by_trend(readings)


def daily_glucose_summary_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return rp.daily_glucose_summary(readings)


def hrv_dropout_report_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return rp.hrv_dropout_report(readings)


def late_arrival_report_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return rp.late_arrival_report(readings)


def glucose_percentiles_approx_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return rp.glucose_percentiles_approx(readings)


def distinct_devices_approx_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return rp.distinct_devices_approx(readings)


def time_in_range_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return rp.time_in_range(readings)


def glucose_variability_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return rp.glucose_variability(readings)


def meal_response_job(spark, base):
    readings, meals = _t(spark, base, "readings", "meals")
    return rp.meal_response(readings, meals)


def daily_meal_flags_job(spark, base):
    (meals,) = _t(spark, base, "meals")
    return rp.daily_meal_flags(meals)


def meal_window_report_job(spark, base):
    (meals,) = _t(spark, base, "meals")
    return rp.meal_window_report(meals)


# --- Scoring ---------------------------------------------------------------------

def add_time_features_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return sc.add_time_features(readings).select(
        "message_id", "h", "is_weekend", "activity_hour", "drive", "dawn_rise",
        "dawn_resistance", "meal_window")


def label_activity_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return sc.label_activity(readings).select(
        "message_id", "device_id", "ts", "intensity", "estimated", "activity_mode")


def score_cardio_job(spark, base):
    readings, profiles = _t(spark, base, "readings", "profiles")
    return sc.score_cardio(readings, profiles).select(
        "message_id", "sev", "expected_hr", "hr_residual", "expected_hrv", "hrv_residual",
        "expected_resp", "resp_residual", "expected_spo2", "spo2_residual")


def score_cardio_legacy_job(spark, base):
    readings, profiles = _t(spark, base, "readings", "profiles")
    return sc.score_cardio_legacy(readings, profiles).select(
        "message_id", "expected_hr", "hr_residual", "expected_hrv", "hrv_residual",
        "eda_peak_flag")


def score_qt_job(spark, base):
    readings, profiles = _t(spark, base, "readings", "profiles")
    return sc.score_qt(readings, profiles).select(
        "message_id", "observed_qtc", "expected_qt", "qt_residual")


def score_movement_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return sc.score_movement(readings).select(
        "message_id", "expected_steps", "steps_residual", "expected_accel", "accel_residual")


def score_thermal_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return sc.score_thermal(readings).select(
        "message_id", "expected_core", "expected_skin", "skin_residual")


def score_eda_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return sc.score_eda(readings).select("message_id", "expected_eda", "eda_residual")


def audit_coherence_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return sc.audit_coherence(readings)


SCORE_HEADLINE = ["message_id", "known_device", "sev", "hr_residual", "qt_residual",
                  "steps_residual", "skin_residual", "eda_residual", "failed_rules"]


def score_readings_job(spark, base):
    readings, profiles = _t(spark, base, "readings", "profiles")
    df = sc.score_readings(readings, profiles)
    rest = [c for c in df.columns if c not in SCORE_HEADLINE]
    return df.select(*SCORE_HEADLINE, *rest)


def perturb_readings_job(spark, base, seed: int = 7):
    (readings,) = _t(spark, base, "readings")
    return perturb_readings(readings, seed).select(
        "message_id", "device_id", "ts", "glucose_mgdl", "heart_rate_bpm", "hrv_sdnn",
        "qt_interval_ms", "skin_temp_c", "eda_microsiemens")


# --- Time series -------------------------------------------------------------------

def trend_arrows_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return tsr.trend_arrows(readings).select("message_id", "device_id", "ts", "rate", "trend")


def trend_arrow_audit_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return tsr.trend_arrow_audit(readings)


def rolling_vitals_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return tsr.rolling_vitals(readings)


def fill_dropouts_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return tsr.fill_dropouts(readings)


def smooth_glucose_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return smooth_glucose(readings)


def activity_phases_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return activity_phases(readings)


def sensor_periods_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return sensor_periods(readings)


def low_warning_patterns_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return low_warning_patterns(readings)


def gap_report_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return tsr.gap_report(readings)


def dawn_glucose_report_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return tsr.dawn_glucose_report(readings)


def low_glucose_episodes_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return tsr.low_glucose_episodes(readings).select(
        "device_id", "start_minute", "end_minute", "minutes", "nadir", "peak_severity")


def stress_episodes_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return tsr.stress_episodes(readings).select(
        "device_id", "start_minute", "end_minute", "minutes", "peak_intensity")


def low_glucose_report_job(spark, base):
    readings, profiles = _t(spark, base, "readings", "profiles")
    return tsr.low_glucose_report(readings, profiles).select(
        "device_id", "episodes", "low_minutes", "longest", "nadir", "bmi_class", "max_hr")


def top_low_glucose_devices_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return tsr.top_low_glucose_devices(readings)


# --- Meals and doses -----------------------------------------------------------------

def first_meals_job(spark, base):
    (meals,) = _t(spark, base, "meals")
    return ml.first_meals(meals)


def attach_last_meal_job(spark, base):
    readings, meals = _t(spark, base, "readings", "meals")
    return ml.attach_last_meal(readings, meals)


def align_minutes_job(spark, base):
    readings, meals, doses = _t(spark, base, "readings", "meals", "doses")
    return ml.align_minutes(readings, meals, doses)


def audit_boluses_job(spark, base):
    readings, meals, doses = _t(spark, base, "readings", "meals", "doses")
    return ml.audit_boluses(readings, meals, doses)


def bolus_audit_summary_job(spark, base):
    readings, meals, doses = _t(spark, base, "readings", "meals", "doses")
    return ml.bolus_audit_summary(readings, meals, doses)


# --- Carried metabolic state -----------------------------------------------------------

def fatigue_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return mb.fatigue(readings)


def insulin_on_board_job(spark, base):
    readings, doses = _t(spark, base, "readings", "doses")
    return mb.insulin_on_board(readings, doses)


def insulin_on_board_legacy_job(spark, base):
    readings, doses = _t(spark, base, "readings", "doses")
    return mb.insulin_on_board_legacy(readings, doses).select("device_id", "minute", "iob")


def insulin_action_job(spark, base):
    readings, doses, profiles = _t(spark, base, "readings", "doses", "profiles")
    return mb.insulin_action(readings, doses, profiles).select(
        "device_id", "minute", "dose_sum", "action")


def carbs_on_board_job(spark, base):
    readings, meals = _t(spark, base, "readings", "meals")
    return mb.carbs_on_board(readings, meals).select(
        "device_id", "minute", "carbs_on_board", "absorbed")


def glucose_residuals_job(spark, base):
    readings, meals, doses, profiles = _t(spark, base, "readings", "meals", "doses", "profiles")
    return mb.glucose_residuals(readings, meals, doses, profiles)


def glucose_residuals_legacy_job(spark, base):
    readings, meals, doses, profiles = _t(spark, base, "readings", "meals", "doses", "profiles")
    return mb.glucose_residuals_legacy(readings, meals, doses, profiles)


# --- Payloads, curated tables and state ---------------------------------------------------

def decode_payloads_job(spark, base):
    (payloads,) = _t(spark, base, "payloads")
    return pl.decode_payloads(payloads)


def quarantine_payloads_job(spark, base):
    (payloads,) = _t(spark, base, "payloads")
    return pl.quarantine_payloads(payloads)


def ingest_payloads_job(spark, base):
    """Write the curated readings and quarantine tables, then return the
    curated table as written."""
    (payloads,) = _t(spark, base, "payloads")
    out = fresh_dir(spark, "ingest")
    pl.run_ingest(payloads, f"{out}/readings", f"{out}/quarantine")
    return pl.read_curated(spark, f"{out}/readings").select(*pl.CURATED_COLUMNS)


def waveform_summary_job(spark, base):
    (payloads,) = _t(spark, base, "payloads")
    return pl.waveform_summary(payloads)


def encode_payloads_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return pl.encode_payloads(readings)


def write_payloads_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return pl.write_payloads(readings, fresh_dir(spark, "payload-lines"))


def route_payloads_job(spark, base):
    readings, routes = _t(spark, base, "readings", "routes")
    return pl.write_routes(readings, routes, fresh_dir(spark, "routes"))


def latest_state_job(spark, base):
    (states,) = _t(spark, base, "states")
    return st.write_snapshot(states, fresh_dir(spark, "state-snapshot"))


def upgrade_states_job(spark, base):
    (states,) = _t(spark, base, "states")
    return st.upgrade_states(states)


def dedupe_readings_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return curated.dedupe_readings(readings)


def upsert_readings_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return curated.merge_in_arrival_order(readings, fresh_dir(spark, "readings"))


def compact_archive_job(spark, base):
    """Store the readings as a stream would leave them, in small files, and compact them."""
    (readings,) = _t(spark, base, "readings")
    path = fresh_dir(spark, "archive")
    archive.store_hourly(readings, path)
    before = archive.describe_archive(spark, path).select("day", F.col("files").alias("files_before"))
    archive.compact_archive(spark, path)
    after = archive.describe_archive(spark, path).withColumnRenamed("files", "files_after")
    return after.join(before, "day").select("day", "readings", "messages", "files_before", "files_after")


def build_vitals_rollups_job(spark, base):
    """Keep hourly summaries of the readings and answer for UTC weeks from them alone."""
    (readings,) = _t(spark, base, "readings")
    hours = build_rollups(readings, fresh_dir(spark, "vitals-rollups"))
    return summarise_periods(hours, week=F.date_trunc("week", "hour").cast("date"))


# --- Patients ------------------------------------------------------------------------

def seed_cohort_job(spark, base):
    return write_cohort(*_t(spark, base, "profiles", "states"), fresh_dir(spark, "cohort"))


def ambulatory_glucose_profile_job(spark, base, tz: str = "America/New_York"):
    (readings,) = _t(spark, base, "readings")
    return rp.ambulatory_glucose_profile(readings, tz)


def daily_rhythm_job(spark, base, tz: str = "America/New_York"):
    (readings,) = _t(spark, base, "readings")
    return daily_rhythm(readings, tz)


def group_patients_job(spark, base):
    (readings,) = _t(spark, base, "readings")
    return group_patients(readings, fresh_dir(spark, "group-centres"))


def compare_simulation_job(spark, base):
    """Take the bus messages as a simulator's output and compare them with the recorded readings."""
    payloads, readings = _t(spark, base, "payloads", "readings")
    return compare_simulation(pl.ingest_payloads(payloads), curated.dedupe_readings(readings))


def explain_low_episodes_job(spark, base):
    return fitting.explain_low_episodes(*_t(spark, base, "readings", "meals", "doses", "profiles"))


def calibrate_glucose_model_job(spark, base):
    return fitting.calibrate_glucose_model(*_t(spark, base, "readings", "meals", "doses", "profiles"))


def fit_insulin_curve_job(spark, base):
    return fitting.fit_insulin_curve(*_t(spark, base, "readings", "meals", "doses", "profiles"))


def forecast_glucose_job(spark, base):
    return forecast_glucose(*_t(spark, base, "readings", "meals", "doses", "profiles"))


def fit_bolus_settings_job(spark, base):
    return fitting.fit_bolus_settings(*_t(spark, base, "readings", "meals", "doses"))


def replay_payloads_job(spark, base):
    (payloads,) = _t(spark, base, "payloads")
    return write_replay(payloads, fresh_dir(spark, "replay"))
