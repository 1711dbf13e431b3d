"""Hand-worked cases at the formulas' thresholds, on small made-up rows.

All rows here are invented for the tests; none is real patient data.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from glycolens.functions import physiology as ph
from glycolens.operators import meals as ml
from glycolens.operators import profiles as pr
from glycolens.operators import scoring as sc
from glycolens.operators import timeseries as tsr
from glycolens.sources.tables import DOSES, MEALS, PROFILES, READINGS

T0 = dt.datetime(2025, 3, 4, 0, 0)  # a Tuesday


def readings(spark, rows):
    """Readings from dicts; unnamed columns are null. ``minute`` sets ts to
    T0 plus that many minutes."""
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        if "minute" in r:
            r["ts"] = T0 + dt.timedelta(minutes=r.pop("minute"))
        r.setdefault("message_id", f"m{i:04d}")
        r.setdefault("device_id", "cgm-test")
        r.setdefault("arrival_ts", r["ts"])
        out.append(tuple(r.get(f.name) for f in READINGS.fields))
    return spark.createDataFrame(out, READINGS)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_profile_derivations(spark):
    p = spark.createDataFrame([("p1", 50, "M", 200.0, 120.0, 60.0, 1.0, 1.0),
                               ("p2", 61, "F", 160.0, None, 60.0, 1.0, 1.0)], PROFILES)
    rows = by(pr.enrich_profiles(p).collect(), "patient_id")
    a = rows["p1"]
    assert a["bmi"] == pytest.approx(30.0)
    assert a["bmi_class"] == "Obese Class I" and a["is_obese"]
    assert a["max_hr"] == pytest.approx(173.0)
    assert a["expected_resting_hr"] == pytest.approx(70.0)
    assert a["insulin_sensitivity"] == pytest.approx(0.8)
    b = rows["p2"]
    assert b["bmi"] is None and b["bmi_class"] is None and b["insulin_sensitivity"] is None
    assert b["max_hr"] == pytest.approx(208 - 0.7 * 61)


def test_bmi_class_breaks_are_lower_inclusive(spark):
    df = spark.createDataFrame([(x,) for x in [18.4999, 18.5, 24.99, 25.0, 30.0, 35.0, 40.0]], "b double")
    got = [r[0] for r in df.select(ph.bmi_class("b")).collect()]
    assert got == ["Underweight", "Normal", "Normal", "Overweight", "Obese Class I",
                   "Obese Class II", "Obese Class III"]


def test_dawn_and_time_features(spark):
    r = readings(spark, [{"minute": h * 60} for h in (4, 5, 6, 8)])
    rows = sorted(sc.add_time_features(r).collect(), key=lambda x: x["ts"])
    assert [x["dawn_rise"] for x in rows] == pytest.approx([0.0, 0.0625, 0.125, 0.0])
    assert [x["dawn_resistance"] for x in rows] == pytest.approx([1.0, 1.15, 1.3, 1.0])
    assert [x["meal_window"] for x in rows] == [None, None, None, "breakfast"]
    assert not any(x["is_weekend"] for x in rows)


def test_weekend_shift(spark):
    saturday = dt.datetime(2025, 3, 8, 21, 0)
    r = readings(spark, [{"ts": saturday, "activity_intensity": 0.1}])
    row = sc.label_activity(r).join(sc.add_time_features(r), ["message_id", "device_id", "ts"]).first()
    assert row["is_weekend"] and row["activity_hour"] == pytest.approx(23.0)
    assert row["activity_mode"] == "SLEEP"


def test_cardio_qt_and_eda_example(spark):
    p = spark.createDataFrame([("cgm-test", 50, "M", 200.0, 120.0, 60.0, 1.0, 1.0)], PROFILES)
    r = readings(spark, [{"minute": 0, "activity_intensity": 0.5, "glucose_mgdl": 55,
                          "heart_rate_bpm": 92, "qt_interval_ms": 410}])
    cardio = sc.score_cardio(r, p).first()
    assert cardio["sev"] == pytest.approx(0.5)
    assert cardio["expected_hr"] == pytest.approx(130.0)
    assert cardio["expected_hrv"] == pytest.approx(26.25)
    qt = sc.score_qt(r, p).first()
    assert qt["expected_qt"] == pytest.approx(302.318, abs=1e-3)
    assert qt["observed_qtc"] == pytest.approx(507.69, abs=1e-2)
    assert sc.score_eda(r).first()["expected_eda"] == pytest.approx(7.5)
    assert sc.audit_coherence(r).first()["failed_rules"] == ["qtc"]


def test_cardio_without_profile_or_intensity(spark):
    p = spark.createDataFrame([], PROFILES)
    r = readings(spark, [{"minute": 0, "glucose_mgdl": 55, "heart_rate_bpm": 92}])
    row = sc.score_cardio(r, p).first()
    assert row["sev"] == pytest.approx(0.5)
    assert row["expected_hr"] is None and row["expected_hrv"] is None and row["hr_residual"] is None


def test_movement_examples(spark):
    r = readings(spark, [{"minute": k, "activity_intensity": i}
                         for k, i in enumerate([0.25, 0.45, 0.6, 0.7, 1.0, 0.1, 0.15])])
    rows = sorted(sc.score_movement(r).collect(), key=lambda x: x["message_id"])
    assert [x["expected_steps"] for x in rows] == [30, 80, 103, 123, 179, 0, 0]
    assert rows[5]["expected_accel"] == pytest.approx(0.05)
    assert rows[4]["expected_accel"] == pytest.approx(1.5)


def test_thermal_example(spark):
    r = readings(spark, [{"minute": 17 * 60, "activity_intensity": 0.5, "skin_temp_c": 34.0}])
    row = sc.score_thermal(r).first()
    assert row["expected_core"] == pytest.approx(37.5)
    assert row["expected_skin"] == pytest.approx(34.3)
    assert row["skin_residual"] == pytest.approx(-0.3)


def test_intensity_estimate_from_cadence(spark):
    r = readings(spark, [{"minute": 600 + k, "steps_per_minute": s}
                         for k, s in enumerate([5, 6, 30, 60, 103, 179, 400, None])])
    rows = sorted(sc.label_activity(r).collect(), key=lambda x: x["message_id"])
    assert [x["intensity"] for x in rows[:6]] == pytest.approx(
        [0.0, 0.17, 0.25, 0.35, 0.5 + 13 / 133, 0.8 + 29 / 150])
    assert rows[6]["intensity"] == pytest.approx(1.0) and rows[6]["estimated"]
    assert rows[7]["intensity"] is None and rows[7]["activity_mode"] is None


def test_coherence_rules_each_fire(spark):
    r = readings(spark, [
        {"minute": 0, "activity_intensity": 0.1, "heart_rate_bpm": 81, "steps_per_minute": 6, "accel_y_g": 0.31},
        {"minute": 1, "activity_intensity": 0.5, "heart_rate_bpm": 89, "steps_per_minute": 69, "accel_y_g": 0.49},
        {"minute": 2, "activity_intensity": 0.3, "heart_rate_bpm": 60, "qt_interval_ms": 230},
        {"minute": 3, "activity_intensity": None, "heart_rate_bpm": 0, "qt_interval_ms": 100},
    ])
    got = {x["message_id"]: x["failed_rules"] for x in sc.audit_coherence(r).collect()}
    assert got == {"m0000": ["rest_hr", "rest_steps", "rest_accel"],
                   "m0001": ["active_hr", "active_steps", "active_accel"],
                   "m0002": ["qtc"]}


def test_bolus_formula_rounds_half_to_even(spark):
    df = spark.createDataFrame([(60.0, 150), (60.0, None), (3.75, None), (11.25, None), (0.0, 90)],
                               "c double, g int")
    got = [r[0] for r in df.select(ph.formula_bolus("c", "g")).collect()]
    assert got == [5.0, 4.0, 0.0, 1.0, 0.0]
    half = spark.createDataFrame([(60.0, 112.5)], "c double, g double")
    assert half.select(ph.formula_bolus("c", "g")).first()[0] == 4.0


def test_bolus_audit_uses_glucose_before_the_meal(spark):
    r = readings(spark, [{"minute": 100, "glucose_mgdl": 150}, {"minute": 106, "glucose_mgdl": 300}])
    meals = spark.createDataFrame([("cgm-test", T0 + dt.timedelta(minutes=105), 60.0, "lunch"),
                                   ("cgm-test", T0 + dt.timedelta(minutes=105), 60.0, "lunch"),
                                   ("cgm-test", T0 + dt.timedelta(minutes=200), 30.0, "snack")], MEALS)
    doses = spark.createDataFrame([("cgm-test", T0 + dt.timedelta(minutes=105, seconds=20), 4.0)], DOSES)
    rows = by(ml.audit_boluses(r, meals, doses).collect(), "carbs")
    lunch = rows[60.0]
    assert lunch["glucose"] == 150 and lunch["formula_units"] == 5.0
    assert lunch["logged_units"] == 4.0 and not lunch["missed"] and lunch["error"] == -1.0
    snack = rows[30.0]
    assert snack["glucose"] is None and snack["formula_units"] == 2.0 and snack["missed"]


def test_trend_thresholds(spark):
    changes = [5.1, 5.0, 2.0, -2.0, -5.0, -5.1]
    rows, g = [{"minute": 0, "glucose_mgdl": 100}], 100.0
    for k, c in enumerate(changes, start=1):
        g += c * 10
        rows.append({"minute": 10 * k, "glucose_mgdl": int(round(g))})
    r = readings(spark, rows)
    got = sorted(tsr.trend_arrows(r).collect(), key=lambda x: x["ts"])
    assert got[0]["trend"] is None
    assert [x["trend"] for x in got[1:]] == ["RISING_QUICKLY", "RISING", "STABLE", "STABLE",
                                             "FALLING", "FALLING_QUICKLY"]


def test_action_weights():
    assert [ph.action_weight(a) for a in (0, 1, 45, 59)] == pytest.approx(
        [0.606531, 0.013538, 1.0, 0.646905], abs=1e-6)
    assert sum(ph.action_weight(a) for a in range(60)) == pytest.approx(31.877478, abs=1e-6)


def test_episodes_split_on_a_missing_minute(spark):
    r = readings(spark, [{"minute": 0, "glucose_mgdl": 60}, {"minute": 1, "glucose_mgdl": 50},
                         {"minute": 3, "glucose_mgdl": 65}, {"minute": 4, "glucose_mgdl": 0},
                         {"minute": 5, "glucose_mgdl": None}, {"minute": 6, "glucose_mgdl": 40},
                         {"minute": 7, "glucose_mgdl": 70}])
    got = sorted((x["minutes"], x["nadir"], x["peak_severity"])
                 for x in tsr.low_glucose_episodes(r).collect())
    assert got == [(1, 40, 1.0), (2, 0, 1.0), (2, 50, pytest.approx(2 / 3))]


def test_minute_series_keeps_latest_reading_and_first_arrival(spark):
    r = readings(spark, [
        {"message_id": "a", "ts": T0 + dt.timedelta(seconds=10), "glucose_mgdl": 60},
        {"message_id": "b", "ts": T0 + dt.timedelta(seconds=50), "glucose_mgdl": 61,
         "arrival_ts": T0 + dt.timedelta(minutes=1)},
        # A later copy of message b, carrying another value.
        {"message_id": "b", "ts": T0 + dt.timedelta(seconds=50), "glucose_mgdl": 99,
         "arrival_ts": T0 + dt.timedelta(hours=3)},
    ])
    ms = tsr.minute_series(r, ["glucose_mgdl"]).collect()
    assert len(ms) == 1 and ms[0]["message_id"] == "b" and ms[0]["glucose_mgdl"] == 61


def test_fill_dropouts_window(spark):
    r = readings(spark, [{"minute": 0, "glucose_mgdl": 100, "hrv_sdnn": 40.0},
                         {"minute": 5, "glucose_mgdl": None, "hrv_sdnn": None},
                         {"minute": 11, "glucose_mgdl": None, "hrv_sdnn": 30.0}])
    rows = sorted(tsr.fill_dropouts(r).collect(), key=lambda x: x["minute"])
    assert rows[1]["glucose_mgdl"] == 100 and rows[1]["filled"] == ["glucose_mgdl", "hrv_sdnn"]
    assert rows[2]["glucose_mgdl"] is None and rows[2]["filled"] == []


def test_last_meal_same_instant_counts(spark):
    r = readings(spark, [{"minute": 10}, {"minute": 30}, {"minute": 5}])
    meals = spark.createDataFrame([("cgm-test", T0 + dt.timedelta(minutes=10), None, None),
                                   ("other", T0, 10.0, None)], MEALS)
    got = {x["ts"]: x for x in ml.attach_last_meal(r, meals).collect()}
    assert got[T0 + dt.timedelta(minutes=10)]["minutes_since"] == 0.0
    assert got[T0 + dt.timedelta(minutes=30)]["minutes_since"] == 20.0
    assert got[T0 + dt.timedelta(minutes=5)]["last_meal_ts"] is None


def test_qtc_guard_for_zero_heart_rate(spark):
    df = spark.createDataFrame([(400, 0), (400, 60), (None, 60)], "qt int, hr int")
    got = [r[0] for r in df.select(ph.qtc("qt", "hr")).collect()]
    assert got[0] is None and got[1] == pytest.approx(400.0) and got[2] is None
    assert math.isclose(ph.action_weight(0), math.exp(-(15 ** 2) / 450))


def test_episode_across_two_midnights(spark):
    """A low run from 23:58 on day one to 00:01 on day three is one episode."""
    start = 1440 - 2
    minutes = list(range(start, 2 * 1440 + 2))
    r = readings(spark, [{"minute": m, "glucose_mgdl": 60} for m in minutes]
                 + [{"minute": 2 * 1440 + 2, "glucose_mgdl": 80}, {"minute": 2 * 1440 + 3, "glucose_mgdl": 50}])
    got = sorted((x["start_minute"], x["minutes"]) for x in tsr.low_glucose_episodes(r).collect())
    assert got == [(T0 + dt.timedelta(minutes=start), len(minutes)),
                   (T0 + dt.timedelta(minutes=2 * 1440 + 3), 1)]


def test_rolling_frame_and_gaps_across_midnight(spark):
    r = readings(spark, [{"minute": 1430, "glucose_mgdl": 100, "heart_rate_bpm": 60},
                         {"minute": 1439, "glucose_mgdl": 110},
                         {"minute": 1441, "glucose_mgdl": None, "heart_rate_bpm": 70},
                         {"minute": 1460, "glucose_mgdl": 130}])
    rolling = {x["minute"]: x for x in tsr.rolling_vitals(r).collect()}
    at = rolling[T0 + dt.timedelta(minutes=1441)]
    assert at["n"] == 3 and at["glucose_mean"] == pytest.approx(105.0) and at["hr_max"] == 70
    assert rolling[T0 + dt.timedelta(minutes=1460)]["n"] == 1
    filled = {x["minute"]: x for x in tsr.fill_dropouts(r).collect()}
    assert filled[T0 + dt.timedelta(minutes=1441)]["glucose_mgdl"] == 110
    gaps = sorted((x["gap_start"], x["missing"]) for x in tsr.gap_report(r).collect())
    assert gaps == [(T0 + dt.timedelta(minutes=1430), 8), (T0 + dt.timedelta(minutes=1439), 1),
                    (T0 + dt.timedelta(minutes=1441), 18)]


def test_rolling_frame_longer_than_a_day(spark):
    """A trailing frame of 2,000 minutes reaches back across two midnights."""
    r = readings(spark, [{"minute": 0, "glucose_mgdl": 100},
                         {"minute": 1439, "glucose_mgdl": 110},
                         {"minute": 1999, "glucose_mgdl": 120},
                         {"minute": 2880 + 500, "glucose_mgdl": 130}])
    got = {x["minute"]: x for x in tsr.rolling_vitals(r, minutes=2000).collect()}
    last = got[T0 + dt.timedelta(minutes=2880 + 500)]
    # The frame is minutes 1381..3380: the readings at 1439, 1999 and 3380.
    assert last["n"] == 3 and last["glucose_min"] == 110 and last["glucose_max"] == 130
    assert got[T0 + dt.timedelta(minutes=1999)]["n"] == 3


def test_episodes_match_brute_force(spark):
    """Low-glucose runs over made-up minute series: long runs across several
    midnights, days that open inside a run, gaps exactly at midnight and
    unflagged rows, against a plain loop over each device's minutes."""
    import random
    rng = random.Random(3)
    rows, want = [], []
    for dev in ("d1", "d2", "d3"):
        minutes, m = [], rng.randint(0, 50)
        while m < 5 * 1440:
            minutes.append(m)
            m += 1 if rng.random() < (0.9997 if dev == "d1" else 0.9) else rng.choice(
                [2, 3, 600, 1441])
        low = dev == "d1" or rng.random() < 0.5
        run, prev = None, None
        for m in minutes:
            if rng.random() < (0.0002 if dev == "d1" else 0.05):
                low = not low
            rows.append({"device_id": dev, "minute": m, "glucose_mgdl": 60 if low else 120,
                         "message_id": f"{dev}-{m}"})
            if low and run is not None and prev == m - 1:
                run[2], run[3] = m, run[3] + 1
            else:
                if run is not None:
                    want.append(tuple(run))
                run = [dev, m, m, 1] if low else None
            prev = m
        if run is not None:
            want.append(tuple(run))
    assert len(want) > 10 and any(b - a > 2 * 1440 for _, a, b, _ in want)
    got = sorted((x["device_id"], x["start_minute"], x["end_minute"], x["minutes"])
                 for x in tsr.low_glucose_episodes(readings(spark, rows)).collect())
    assert got == sorted((d, T0 + dt.timedelta(minutes=a), T0 + dt.timedelta(minutes=b), n)
                         for d, a, b, n in want)
