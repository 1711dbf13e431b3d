"""Daily rhythms of single patients."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycolens.operators.series import minute_series

MEASURES = {"glucose_mgdl": "glucose_mgdl between 40 and 600", "heart_rate_bpm": "heart_rate_bpm > 0",
            "hrv_sdnn": "true", "resp_rate_rpm": "true", "skin_temp_c": "true"}
FEWEST_HOURS = 12  # of the day, for a rhythm to be told


def daily_rhythm(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Fit a 24-hour wave to each patient's measures, by the clock of the time zone ``tz``:
    its middle (``base``), its ``amplitude`` and the hour at which it is highest.

    Spark sums the products of the wave's three terms per patient and measure; only these
    sums are solved. Measures seen in fewer than twelve hours of the day get no wave."""
    local = F.from_utc_timestamp("minute", tz)
    angle = 2 * np.pi / 24 * (F.hour(local) + F.minute(local) / F.lit(60.0))
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.when(F.expr(valid), F.col(name).cast("double")).alias("y"))
                       for name, valid in MEASURES.items()])
    rows = (minute_series(readings, list(MEASURES))
            .select("device_id", F.hour(local).alias("hour"), F.sin(angle).alias("s"), F.cos(angle).alias("c"),
                    F.inline(values))
            .where("y is not null and not isnan(y)"))
    terms = ["s", "c", "s * s", "s * c", "c * c", "y", "s * y", "c * y"]
    sums = rows.groupBy("device_id", "measure").agg(
        F.count("*").alias("readings"), F.size(F.collect_set("hour")).cast("long").alias("hours"),
        F.array(*[F.sum(F.expr(term)) for term in terms]).alias("sums"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            told = (batch["hours"] >= FEWEST_HOURS).to_numpy()
            wave = np.full((len(batch), 3), np.nan)
            if told.any():
                n = batch["readings"].to_numpy(float)[told]
                s, c, ss, sc, cc, *right = np.array(batch["sums"][told].tolist()).T
                products = np.array([[n, s, c], [s, ss, sc], [c, sc, cc]]).transpose(2, 0, 1)
                base, a, b = np.linalg.solve(products, np.array(right).T[:, :, None])[:, :, 0].T
                peak = np.arctan2(a, b) * 24 / (2 * np.pi) % 24
                wave[told] = np.column_stack([base, np.hypot(a, b), np.where(peak < 24, peak, 0)])
            yield batch.drop(columns="sums").assign(**{
                name: [None if np.isnan(v) else v for v in column]
                for name, column in zip(("base", "amplitude", "peak_hour"), wave.T)})

    return sums.mapInPandas(solve, "device_id string, measure string, readings long, hours long, "
                                   "base double, amplitude double, peak_hour double")
