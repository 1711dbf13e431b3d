"""Fits per patient, causes of low episodes and forecasts, against plain recomputation."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from glycolens.operators import fitting
from glycolens.operators.forecast import forecast_glucose
from glycolens.plans import jobs
from glycolens.sources.tables import load


@pytest.fixture(scope="module")
def logs(spark, data_root):
    return [load(spark, f"{data_root}/odd", t) for t in ("readings", "meals", "doses", "profiles")]


def count_low_episodes(readings):
    from glycolens.operators.timeseries import low_glucose_episodes
    return low_glucose_episodes(readings).count()


def test_bolus_settings_of_made_up_meals(spark):
    """Meals and doses are made up: 1 unit per 10 g and per 40 mg/dL above 100."""
    def at(minute):
        return datetime(2025, 3, 3, 12, tzinfo=UTC) + timedelta(minutes=minute)

    cases = [(0, 50.0, 140), (300, 30.0, 180), (600, 80.0, 90)]
    meals = spark.createDataFrame([("a", at(m), c) for m, c, _ in cases], "device_id string, ts timestamp, carbs_grams double")
    doses = spark.createDataFrame(  # the last dose is too far from any meal
        [("a", at(m + 10), c / 10 + max(0, g - 100) / 40) for m, c, g in cases] + [("a", at(320), 9.0)],
        "device_id string, ts timestamp, bolus_units double")
    readings = spark.createDataFrame(
        [(f"m{m}", "a", at(m - 3), at(m - 3), g) for m, _, g in cases],
        "message_id string, device_id string, ts timestamp, arrival_ts timestamp, glucose_mgdl int")
    row = fitting.fit_bolus_settings(readings, meals, doses).first()
    assert (row.meals, row.rss) == (3, 0.0)
    assert row.units_per_gram == pytest.approx(0.1) and row.units_per_mgdl == pytest.approx(1 / 40)


def test_forecast_beats_no_change_and_ignores_the_future(spark, sf001):
    got = jobs.forecast_glucose_job(spark, sf001).toPandas()
    known = got.dropna(subset=["actual"])
    actual = known.actual.astype(float)
    assert got.predicted.between(40, 600).all() and len(known) > 1000
    assert ((known.predicted - actual) ** 2).mean() < 0.81 * ((known.glucose - actual) ** 2).mean()
    tables = [load(spark, sf001, t) for t in ("readings", "meals", "doses", "profiles")]
    cut = str(got.minute.max().normalize() - pd.Timedelta(hours=12))
    changed = tables[0].selectExpr("* except (glucose_mgdl)", f"if(ts > '{cut}', 200, glucose_mgdl) glucose_mgdl")
    again = forecast_glucose(changed, *tables[1:]).toPandas()
    both = got[got.minute < cut].merge(again, on=["device_id", "minute"])
    assert len(both) == (got.minute < cut).sum()
    assert np.allclose(both.predicted_x, both.predicted_y, atol=0.011)


def test_daily_rhythm_is_found(spark, logs):
    from glycolens.operators.rhythm import daily_rhythm
    start = datetime(2025, 3, 3, tzinfo=UTC)  # New York is five hours behind, four after 9 March
    rows = []
    for minute in range(0, 14 * 1440, 17):
        at = start + timedelta(minutes=minute)
        local = (minute / 60 - (5 if at < datetime(2025, 3, 9, 7, tzinfo=UTC) else 4)) % 24
        wave = float(100 + 10 * np.sin(2 * np.pi * local / 24 - 0.75 * np.pi))
        rows.append((f"m{minute}", "a", at, at, 0, 0 if minute % 2 else 60, wave, None, float("nan")))
    table = spark.createDataFrame(rows, "message_id string, device_id string, ts timestamp, arrival_ts timestamp, glucose_mgdl int, "
                                        "heart_rate_bpm int, hrv_sdnn double, resp_rate_rpm int, skin_temp_c double")
    got = {r.measure: r for r in daily_rhythm(table, "America/New_York").collect()}
    assert set(got) == {"heart_rate_bpm", "hrv_sdnn"} and got["hrv_sdnn"].hours == 24
    assert np.allclose([got["hrv_sdnn"][c] for c in ("base", "amplitude", "peak_hour")], [100, 10, 15])
    assert got["heart_rate_bpm"].base == pytest.approx(60) and got["heart_rate_bpm"].amplitude < 1e-6
    few = daily_rhythm(table.where("ts < '2025-03-03 08:00:00'"), "America/New_York").collect()
    assert {(r.hours, r.base) for r in few} == {(8, None)}


def test_comparison_of_distributions(spark, data_root):
    from glycolens.operators.comparison import SIGNALS, compare_simulation
    from glycolens.sources import payloads as pl
    from glycolens.sources.curated import dedupe_readings
    sides = [pl.ingest_payloads(load(spark, f"{data_root}/odd", "payloads")), dedupe_readings(load(spark, f"{data_root}/odd", "readings"))]
    got = {(r.measure, r.hour): r for r in compare_simulation(*sides).collect()}
    swapped = {(r.measure, r.hour): r.distance for r in compare_simulation(*sides[::-1]).collect()}
    frames = [side.select("ts", *SIGNALS).toPandas() for side in sides]
    keys = 0
    for measure in SIGNALS:
        for hour in range(24):
            a, b = (np.sort(f.loc[f.ts.dt.hour == hour, measure].dropna().to_numpy(float)) for f in frames)
            if not len(a) and not len(b):
                continue
            row, keys = got[measure, hour], keys + 1
            assert (row.simulated, row.recorded) == (len(a), len(b))
            if len(a) and len(b):
                at = np.concatenate([a, b])
                want = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
                assert row.distance == pytest.approx(want) == pytest.approx(swapped[measure, hour])
                assert row.simulated_mean == pytest.approx(a.mean()) and row.recorded_mean == pytest.approx(b.mean())
            else:
                assert row.distance is None
    assert keys == len(got)


def test_known_curve_is_found():
    draw = np.random.default_rng(3)
    curve = np.maximum(0, draw.normal(size=60))
    x = draw.random((500, 60)) * (draw.random((500, 60)) < 0.1)
    assert np.allclose(fitting.nonnegative_fit(x.T @ x, x.T @ (x @ curve)), curve)
    assert not fitting.nonnegative_fit(np.zeros((60, 60)), np.zeros(60)).any()
