"""Models over whole histories, each against a plain version on short made-up series."""

import math
import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from glycolens.operators import groups, sensors
from glycolens.operators.phases import MODES, activity_phases
from glycolens.operators.smoothing import smooth_glucose
from glycolens.operators.series import first_copies
from glycolens.sources.tables import load

MIDNIGHT = datetime(2025, 3, 4, tzinfo=UTC)
SCHEMA = ("message_id string, device_id string, ts timestamp, arrival_ts timestamp, glucose_mgdl int, "
          "activity_intensity double, steps_per_minute int")


def readings(spark, rows):
    """Made-up readings from (device, minute after midnight, glucose, intensity)."""
    full = [(f"m{i}", device, (at := MIDNIGHT + timedelta(minutes=minute)), at, glucose, intensity, None)
            for i, (device, minute, glucose, intensity) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def minutes_after(ts):
    return round((ts.replace(tzinfo=UTC) - MIDNIGHT).total_seconds() / 60)


def plain_smoother(measured):
    """Solve the least squares of one device at once."""
    first, last = min(measured), max(measured)
    size = last - first + 1
    a, b = np.zeros((size, size)), np.zeros(size)
    for t, (g, s) in measured.items():
        a[t - first, t - first] += 1 / s ** 2
        b[t - first] += g / s ** 2
    for t in range(size - 1):
        a[t:t + 2, t:t + 2] += np.array([[1, -1], [-1, 1]]) / 1.5 ** 2
    inverse = np.linalg.inv(a)
    return {first + t: (x, v) for t, (x, v) in enumerate(zip(inverse @ b, np.sqrt(np.diag(inverse))))}


def test_smoothed_glucose_example(spark):
    rows = smooth_glucose(readings(spark, [("a", 0, 100, None), ("a", 3, 106, 0.3)])).orderBy("minute").collect()
    assert np.allclose([r.estimate for r in rows], [101.2, 102.4, 103.6, 104.8])
    assert np.allclose([r.sd for r in rows], [1.3416, 1.6432, 1.6432, 1.3416], atol=1e-4)
    assert [r.measured for r in rows] == [100, None, None, 106]


def test_smoothed_glucose_equals_one_solve_over_midnights_and_gaps(spark):
    draw = random.Random(6)
    rows, want = [], {}
    for device, spread in (("a", 900), ("b", 3500), ("c", 1)):
        measured = {}
        for minute in sorted(draw.sample(range(-spread, spread), min(spread, 150))):
            glucose, intensity = draw.choice([0, 999, None, *range(80, 200)]), draw.choice([None, 0.05, 0.3, 0.9])
            rows.append((device, minute, glucose, intensity))
            if glucose and glucose <= 600:
                measured[minute] = glucose, {None: 1.5, 0.05: 0.5, 0.3: 1.5, 0.9: 3.0}[intensity]
        if measured:
            want |= {(device, t): found for t, found in plain_smoother(measured).items()}
    got = {(r.device_id, minutes_after(r.minute)): (r.estimate, r.sd) for r in smooth_glucose(readings(spark, rows)).collect()}
    assert got.keys() == want.keys()
    assert np.allclose([got[k] for k in want], list(want.values()), rtol=1e-8)


def test_smoothed_glucose_predicts_hidden_readings(spark, sf001):
    """On readings taken out before, the estimate beats the last value carried forward."""
    table = load(spark, sf001, "readings").where("device_id != 'cgm-00000000' and glucose_mgdl between 40 and 600")
    shown = table.where("crc32(message_id) % 10 > 0")
    hidden = table.where("crc32(message_id) % 10 = 0").selectExpr(
        "device_id", "date_trunc('minute', ts) as minute", "glucose_mgdl")
    rows = smooth_glucose(shown).join(hidden, ["device_id", "minute"]).where("measured is null").count()
    found = smooth_glucose(shown)
    found.createOrReplaceTempView("found")
    hidden.createOrReplaceTempView("hidden")
    errors = spark.sql("""
        with f as (select *, last(measured, true) over (partition by device_id, date(minute) order by minute) as carried from found)
        select avg(abs(estimate - glucose_mgdl)) as smooth, avg(abs(carried - glucose_mgdl)) as carried
        from f join hidden using (device_id, minute) where measured is null and carried is not null""").first()
    assert rows > 100 and errors.smooth < errors.carried


def plain_phases(series):
    """Cheapest phases of one stretch; the first in order among equals."""
    best = [[0] * 5 for _ in range(len(series) + 1)]  # best[t][m]: cost from t on, after phase m
    for t in reversed(range(len(series))):
        here = [best[t + 1][m] + (m != series[t]) for m in range(5)]
        best[t] = [min(here[n] + 5 * (n != m) for n in range(5)) for m in range(5)]
    out, last = [], None
    for t, mode in enumerate(series):
        cost = [best[t + 1][m] + (m != mode) + 5 * (last not in (None, m)) for m in range(5)]
        last = cost.index(min(cost))
        out.append(last)
    return out


def test_phases_equal_a_plain_search(spark):
    from glycolens.operators.scoring import label_activity
    draw = random.Random(8)
    rows = []
    for device in "abcd":
        minute, intensity = -1500, 0.1
        while minute < 1500:
            intensity = draw.choice([0.0, 0.2, 0.4, 0.7, 0.9]) if draw.random() < 0.2 else intensity
            rows.append((device, minute, 100, intensity))
            minute += draw.choice([1, 1, 1, 2, 5]) if draw.random() < 0.98 else draw.choice([60, 61, 2000])
    table = readings(spark, rows)
    modes = {(r.device_id, minutes_after(r.ts)): MODES.index(r.activity_mode) for r in label_activity(table).collect()}
    want = []
    for device in "abcd":
        minutes = sorted(m for d, m in modes if d == device)
        cuts = [0, *(i for i in range(1, len(minutes)) if minutes[i] - minutes[i - 1] > 60), len(minutes)]
        for stretch in (minutes[a:b] for a, b in zip(cuts, cuts[1:])):
            own = [modes[device, m] for m in stretch]
            phases, start = plain_phases(own), 0
            for i in range(1, len(own) + 1):
                if i == len(own) or phases[i] != phases[start]:
                    want.append((device, stretch[start], stretch[i - 1], MODES[phases[start]], i - start,
                                 sum(m == phases[start] for m in own[start:i])))
                    start = i
    got = [(r.device_id, minutes_after(r.start_minute), minutes_after(r.end_minute), r.phase, r.readings, r.agreeing)
           for r in activity_phases(table).collect()]
    assert sorted(got) == sorted(want)


def plain_cost(errors, cut_cost):
    """Least cost of periods of at least 5 errors, and the fewest cuts that give it."""
    n = len(errors)
    if n < 10:
        return float(((errors - errors.mean()) ** 2).sum()), 0
    best = [(-cut_cost, -1)] + [(math.inf, 0)] * n
    for end in range(5, n + 1):
        ways = [(best[a][0] + cut_cost + float(((errors[a:end] - errors[a:end].mean()) ** 2).sum()), best[a][1] + 1)
                for a in range(end - 4) if best[a][0] < math.inf]
        least = min(cost for cost, _ in ways)
        best[end] = min((w for w in ways if w[0] < least + 1e-7), key=lambda w: w[1])
    return best[n]


@pytest.mark.parametrize("every", [sensors.DECIDE_EVERY, 1])
def test_sensor_periods_cost_the_least(every):
    draw = np.random.default_rng(7)
    for round_ in range(150):
        steps = np.repeat(draw.integers(-20, 20, 8), draw.integers(1, 20, 8))[:draw.integers(1, 90)]
        errors = steps + np.round(draw.normal(size=len(steps)) * draw.choice([0, 2, 10]))
        price = 3 * math.log(len(errors)) * (np.diff(errors) ** 2).mean() / 2 if len(errors) > 1 else 0.0
        state, found = sensors.Periods(price), []
        for time, error in enumerate(errors.tolist()):
            state.add(time, error)
            if len(state.times) % every == 0:
                found += state.decided()
        found += state.finish()
        assert [t for a, b, *_ in found for t in range(a, b + 1)] == list(range(len(errors)))
        parts = [errors[a:b + 1] for a, b, *_ in found]
        assert all(len(p) == f[2] and np.isclose(p.mean(), f[3]) for p, f in zip(parts, found))
        cost = sum(float(((p - p.mean()) ** 2).sum()) for p in parts) + price * (len(parts) - 1)
        want, cuts = plain_cost(errors, price)
        assert np.isclose(cost, want, atol=1e-6) and len(parts) - 1 == cuts, round_


def test_sensor_shift_is_found_and_constant_bias_is_none(spark):
    draw = random.Random(9)
    rows = [(f"{d}{i}", d, at := MIDNIGHT + timedelta(hours=7 * i), at, 100 + draw.randrange(-3, 4) + (shift if i > 30 else 5), 100)
            for d, shift in (("drifts", 25), ("steady", 5)) for i in range(60)]
    table = spark.createDataFrame(rows, "message_id string, device_id string, ts timestamp, arrival_ts timestamp, "
                                        "glucose_mgdl int, reference_glucose_mgdl int")
    got = sensors.sensor_periods(table).orderBy("device_id", "period").collect()
    assert [(r.device_id, r.period, r.pairs) for r in got] == [("drifts", 1, 31), ("drifts", 2, 29), ("steady", 1, 60)]
    assert got[0]["shift"] is None and abs(got[1]["shift"] - 20) < 2
    assert got[1].start_ts.replace(tzinfo=UTC) == MIDNIGHT + timedelta(hours=7 * 31)


def test_groups_of_patients(spark, sf001, tmp_path):
    table = load(spark, sf001, "readings")
    got = groups.group_patients(table, f"{tmp_path}/centres").toPandas().sort_values("device_id")
    again = groups.group_patients(table.repartition(7), f"{tmp_path}/again").toPandas().sort_values("device_id")
    assert list(got.group_id) == list(again.group_id) and set(got.group_id) == {1, 2, 3, 4, 5}
    points = np.array(got.profile.tolist())
    centres = np.array([points[got.group_id == g].mean(0) for g in range(1, 6)])
    apart = np.sqrt(((points[:, None] - centres) ** 2).sum(2))
    assert np.allclose(apart.min(1), got.distance) and (apart.argmin(1) + 1 == got.group_id).all()
    assert (np.diff(centres.mean(1)) > 0).all()
    saved = spark.read.parquet(f"{tmp_path}/centres").orderBy("group_id").collect()
    assert np.allclose([r.centre for r in saved], centres)
    once = first_copies(table).where("glucose_mgdl between 40 and 600")
    device = got.iloc[0]
    mean = groups.minute_series(once, ["glucose_mgdl"]).where(F.col("device_id") == device.device_id).toPandas()
    hours = mean.groupby(mean.ts.dt.hour).glucose_mgdl.mean()
    assert np.allclose(device.profile, [hours.get(h, mean.glucose_mgdl.mean()) for h in range(24)])


def test_few_different_patients(spark, tmp_path):
    rows = [(d, m, g, None) for d, g in (("a", 100), ("b", 100), ("c", 150)) for m in range(0, 300, 50)]
    got = groups.group_patients(readings(spark, rows), f"{tmp_path}/centres").orderBy("device_id").collect()
    assert [(r.group_id, r.distance) for r in got] == [(1, 0), (1, 0), (2, 0)]


@pytest.mark.parametrize("job", [smooth_glucose, activity_phases])
def test_no_readings(spark, job):
    assert job(readings(spark, [])).count() == 0
