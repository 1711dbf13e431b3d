"""Repeatable noisy copies of readings, for robustness tests of downstream
jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycolens.functions.noise import dropped, normal
from glycolens.operators.series import first_copies

# Noise standard deviations by column. Glucose and heart rate depend on the
# intensity band: 0.5 below 0.1, 3.0 above 0.5, else (or unknown) 1.5.
QUIET_SIGMA, BUSY_SIGMA, DEFAULT_SIGMA = 0.5, 3.0, 1.5
FIXED_SIGMA = {"hrv_sdnn": 1.0, "qt_interval_ms": 5.0, "skin_temp_c": 0.2, "eda_microsiemens": 0.3}
DROPOUT_COLUMNS = {"hrv_sdnn": 0.01, "qt_interval_ms": 0.01}
INTEGER_COLUMNS = {"glucose_mgdl", "heart_rate_bpm", "qt_interval_ms"}


def perturb_readings(readings: DataFrame, seed: int = 7) -> DataFrame:
    """One row per message with zero-mean normal noise added to glucose,
    heart rate, HRV, QT, skin temperature and EDA, and 1% dropouts of HRV and
    QT. Draws are hashed from (seed, message_id, column), so the same seed
    gives the same table on any partitioning. Integers round half to even."""
    r = first_copies(readings)
    i = F.col("activity_intensity")
    band_sigma = (F.when(i < 0.1, F.lit(QUIET_SIGMA)).when(i > 0.5, F.lit(BUSY_SIGMA))
                  .otherwise(F.lit(DEFAULT_SIGMA)))
    key = F.col("message_id")
    sigmas = {"glucose_mgdl": band_sigma, "heart_rate_bpm": band_sigma,
              **{c: F.lit(s) for c, s in FIXED_SIGMA.items()}}
    out = {}
    for c, sigma in sigmas.items():
        value = F.col(c) + sigma * normal(seed, key, c)
        if c in INTEGER_COLUMNS:
            value = F.bround(value, 0).cast("int")
        if c in DROPOUT_COLUMNS:
            value = F.when(~dropped(seed, key, c, DROPOUT_COLUMNS[c]), value)
        out[c] = value
    return r.withColumns(out)
