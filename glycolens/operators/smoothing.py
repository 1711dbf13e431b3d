"""True glucose behind the sensor's: a smoother over a device's whole history."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycolens.functions.clock import minute_to_ts
from glycolens.operators.daygrid import MINUTES_PER_DAY, blocks, day_cells, fold_days, grids
from glycolens.operators.series import minute_series
from glycolens.session import materialize

STEP = 1.5  # usual change of true glucose in a minute, mg/dL
LINK = 1 / STEP ** 2
# Sensor noise by activity, mg/dL.
QUIET_NOISE, NOISE, ACTIVE_NOISE = 0.5, 1.5, 3.0

# What rows say about a glucose value x is kept as its precision P and its weighted sum S:
# the squared error they add is P x^2 - 2 S x, up to a constant.


def _day_summary(precision: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """What a day's measurements say about the minute before it (x) and its last minute (y):
    a x^2 + 2 b x y + c y^2 - 2 p x - 2 q y, per day."""
    days = len(precision)
    a, b, c = np.full(days, LINK), np.full(days, -LINK), np.full(days, LINK)
    p, q = np.zeros(days), np.zeros(days)
    for t in range(MINUTES_PER_DAY):
        if t:  # add the next minute and minimise over this one
            total = c + LINK
            a, p = a - b * b / total, p - b * q / total
            b, c, q = b * LINK / total, c * LINK / total, q * LINK / total
        c, q = c + precision[:, t], q + weighted[:, t]
    return np.stack([a, b, c, p, q])


def _between_days(days: np.ndarray) -> np.ndarray:
    """What all earlier days say about the minute before each day, and all later ones about its last."""
    out = np.zeros((len(days), 4))
    precision = weighted = 0.0
    for d, (a, b, c, p, q) in enumerate(days.tolist()):
        out[d, :2] = precision, weighted
        total = a + precision
        precision, weighted = c - b * b / total, q - b * (p + weighted) / total
    precision = weighted = 0.0
    for d, (a, b, c, p, q) in reversed(list(enumerate(days.tolist()))):
        out[d, 2:] = precision, weighted
        total = c + precision
        precision, weighted = a - b * b / total, p - b * (q + weighted) / total
    return out


def _solve_days(precision: np.ndarray, weighted: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimate and standard error of every minute of every day."""
    total, sums = np.zeros_like(precision), np.zeros_like(precision)
    p, s = around[0], around[1]
    for t in range(MINUTES_PER_DAY):
        share = LINK / (LINK + p)
        p, s = p * share + precision[:, t], s * share + weighted[:, t]
        total[:, t], sums[:, t] = p, s
    p, s = around[2], around[3]
    for t in reversed(range(MINUTES_PER_DAY)):
        total[:, t] += p
        sums[:, t] += s
        p, s = p + precision[:, t], s + weighted[:, t]
        share = LINK / (LINK + p)
        p, s = p * share, s * share
    with np.errstate(divide="ignore", invalid="ignore"):  # nothing known before the first measurement
        return sums / total, 1 / np.sqrt(total)


def smooth_glucose(readings: DataFrame) -> DataFrame:
    """The most likely true glucose of every minute between a device's first and last
    measured one, with its standard error.

    The estimates balance the measurements, by the sensor's noise at the activity of the
    minute, against the usual change from minute to minute, over the device's whole
    history. Fault codes, nulls and missing minutes are filled in."""
    i = F.col("activity_intensity")
    noise = F.when(i < 0.1, QUIET_NOISE).when(i > 0.5, ACTIVE_NOISE).otherwise(NOISE)
    measured = (minute_series(readings, ["glucose_mgdl", "activity_intensity"])
                .where("glucose_mgdl between 40 and 600")
                .select("device_id", "minute_no", F.col("glucose_mgdl").cast("double").alias("g"),
                        F.pow(noise, F.lit(-2.0)).alias("precision")))
    cells = materialize(day_cells(measured, ["g", "precision"]), "glucose-days")
    minute = F.col("day_no") * MINUTES_PER_DAY
    spans = cells.groupBy("device_id").agg(
        F.min(minute + F.col("cells")[0]["k"]).alias("first_no"),
        F.max(minute + F.element_at("cells", -1)["k"]).alias("last_no"))
    days = (spans.select("*", F.explode(F.sequence(F.floor(F.col("first_no") / MINUTES_PER_DAY),
                                                   F.floor(F.col("last_no") / MINUTES_PER_DAY))).alias("day_no"))
            .join(cells, ["device_id", "day_no"], "left"))
    parts = ["a", "b", "c", "p", "q"]

    def summarise(batches):
        for block in blocks(batches):
            g, precision = grids(block, g=0.0, precision=0.0)
            yield pa.RecordBatch.from_arrays(
                [block.column("device_id"), block.column("day_no"),
                 *map(pa.array, _day_summary(precision, precision * g))], ["device_id", "day_no", *parts])

    numbers = ", ".join(f"{name} double" for name in parts)
    summaries = (days.select("device_id", "day_no", "cells")
                 .mapInArrow(summarise, f"device_id string, day_no long, {numbers}"))
    sides = ["before_p", "before_s", "after_p", "after_s"]
    around = fold_days(summaries, parts, sides, _between_days)

    def solve(batches):
        for block in blocks(batches):
            g, precision = grids(block, g=np.nan, precision=0.0)
            known = np.array([block.column(name).to_numpy() for name in sides])
            estimate, error = _solve_days(precision, precision * np.nan_to_num(g), known)
            rows, k = np.nonzero(np.ones_like(g))
            minute_no = block.column("day_no").to_numpy()[rows] * MINUTES_PER_DAY + k
            inside = ((minute_no >= block.column("first_no").to_numpy()[rows])
                      & (minute_no <= block.column("last_no").to_numpy()[rows]))
            values = g[rows, k][inside]
            yield pa.RecordBatch.from_arrays(
                [block.column("device_id").take(pa.array(rows[inside])), pa.array(minute_no[inside]),
                 pa.array(values, mask=np.isnan(values)), pa.array(estimate[rows, k][inside]),
                 pa.array(error[rows, k][inside])], ["device_id", "minute_no", "measured", "estimate", "sd"])

    solved = days.join(around, ["device_id", "day_no"]).mapInArrow(
        solve, "device_id string, minute_no long, measured double, estimate double, sd double")
    return solved.select("device_id", minute_to_ts(F.col("minute_no")).alias("minute"),
                         F.col("measured").cast("int").alias("measured"), "estimate", "sd")
