"""Queries whose result is approximate or random, checked against exact
computations and statistical bounds."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from glycolens.operators.perturb import perturb_readings
from glycolens.plans import jobs
from glycolens.sources.tables import load


def _readings(folder) -> pd.DataFrame:
    r = pq.read_table(os.path.join(folder, "readings.parquet")).to_pandas()
    return r.sort_values("arrival_ts", kind="stable").drop_duplicates("message_id")


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_percentiles_within_rank_bound(spark, data_root, which):
    folder = os.path.join(data_root, which)
    got = jobs.glucose_percentiles_approx_job(spark, folder).toPandas().set_index("device_id")
    r = _readings(folder)
    for device, values in r.dropna(subset=["glucose_mgdl"]).groupby("device_id")["glucose_mgdl"]:
        v = np.sort(values.to_numpy())
        n = len(v)
        row = got.loc[device]
        assert row["n"] == n
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            x = row[col]
            assert x in set(v)
            lo = np.searchsorted(v, x, side="left") + 1
            hi = np.searchsorted(v, x, side="right")
            target = q * n
            # Some rank the value holds lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (device, col, x, lo, hi, target)


@pytest.mark.parametrize("which", ["odd", "sf0.1"])
def test_distinct_devices_within_five_percent(spark, data_root, which):
    folder = os.path.join(data_root, which)
    got = jobs.distinct_devices_approx_job(spark, folder).toPandas().set_index("day")
    raw = pq.read_table(os.path.join(folder, "readings.parquet")).to_pandas()
    raw["day"] = raw["ts"].dt.tz_convert("UTC").dt.date
    exact = raw.groupby("day").agg(devices=("device_id", "nunique"), readings=("message_id", "size"))
    assert len(got) == len(exact)
    for day, row in exact.iterrows():
        assert got.loc[day, "readings"] == row["readings"]
        assert abs(got.loc[day, "devices"] - row["devices"]) <= 0.05 * row["devices"]


@pytest.fixture(scope="module")
def noisy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    readings = load(spark, folder, "readings")
    clean = _readings(folder).set_index("message_id")
    got = perturb_readings(readings, seed=11).toPandas().set_index("message_id")
    return clean, got.loc[clean.index]


def test_perturb_is_one_row_per_message_with_other_columns_unchanged(noisy):
    clean, got = noisy
    assert len(got) == len(clean)
    clean = clean.assign(ts=clean["ts"].dt.tz_convert("UTC").dt.tz_localize(None))
    for c in ["device_id", "ts", "spo2_pct", "trend_arrow", "steps_per_minute"]:
        same = (got[c] == clean[c]) | (got[c].isna() & clean[c].isna())
        assert same.all(), c


@pytest.mark.parametrize("column,sigma", [("skin_temp_c", 0.2), ("eda_microsiemens", 0.3),
                                          ("hrv_sdnn", 1.0)])
def test_perturb_fixed_noise(noisy, column, sigma):
    clean, got = noisy
    d = (got[column] - clean[column]).dropna()
    assert abs(d.std() - sigma) <= 0.1 * sigma
    assert abs(d.mean()) <= 0.05 * sigma


def test_perturb_band_noise_on_heart_rate(noisy):
    """Above 0.5 intensity the heart-rate noise has sigma 3 (integers are
    rounded, which adds variance 1/12)."""
    clean, got = noisy
    busy = clean["activity_intensity"] > 0.5
    d = (got["heart_rate_bpm"] - clean["heart_rate_bpm"])[busy].dropna()
    assert len(d) > 1000
    assert abs(d.std() - np.sqrt(9 + 1 / 12)) <= 0.1 * 3
    assert abs(d.mean()) <= 0.05 * 3


@pytest.mark.parametrize("column", ["hrv_sdnn", "qt_interval_ms"])
def test_perturb_dropouts(noisy, column):
    clean, got = noisy
    present = clean[column].notna()
    share = got[column][present].isna().mean()
    assert abs(share - 0.01) <= 0.002


def test_perturb_ignores_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    readings = load(spark, folder, "readings")
    a = perturb_readings(readings, seed=3)
    b = perturb_readings(readings.repartition(7, "device_id"), seed=3)
    diff = a.exceptAll(b).count() + b.exceptAll(a).count()
    assert diff == 0
    c = perturb_readings(readings, seed=4)
    assert c.join(a, "message_id").where(
        F.coalesce(c["skin_temp_c"] != a["skin_temp_c"], F.lit(False))).count() > 0
