"""Phases of activity: the modes of single readings without odd minutes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycolens.functions.clock import minute_to_ts
from glycolens.operators.daygrid import MINUTES_PER_DAY, blocks, day_cells, fold_days, grids
from glycolens.operators.scoring import label_activity
from glycolens.operators.series import carry_last, minute_series, previous_row
from glycolens.session import materialize

# In this order where two series of phases fit equally well.
MODES = ["SLEEP", "SEDENTARY", "WALKING", "RUNNING", "STRESS_EVENT"]
CHANGE = 5.0  # cost of a change of phase; a reading of another mode costs 1
APART = 60  # minutes without a reading after which phases start anew
ANY = len(MODES)  # nothing came before
PHASES = np.arange(len(MODES))


def _choices(later: np.ndarray, mode: np.ndarray) -> np.ndarray:
    """Cost of each phase at a reading and of the best way on from there."""
    return later + (PHASES != mode[:, None])


def _step_back(later: np.ndarray, mode: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Cost of the best way on after each phase at the reading before."""
    here = _choices(later, mode)
    best = np.minimum(here, here.min(1, keepdims=True) + change[:, None])
    return np.where((mode >= 0)[:, None], np.where(change[:, None] > 0, best, here.min(1, keepdims=True)), later)


def _day_costs(mode: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Least cost of a day between each phase before it (last axis) and each at its end."""
    out = []
    for end in PHASES:
        later = np.where(PHASES == end, 0.0, np.inf) + np.zeros((len(mode), 1))
        for t in reversed(range(MINUTES_PER_DAY)):
            later = _step_back(later, mode[:, t], change[:, t])
        out.append(later)
    return np.stack(out, 1)


def _later_costs(days: np.ndarray) -> np.ndarray:
    """Cost of the best way on after each phase at the end of each day."""
    out, later = np.zeros((len(days), len(MODES))), np.zeros(len(MODES))
    for d in reversed(range(len(days))):
        out[d] = later
        later = (days[d].reshape(len(MODES), len(MODES)) + later[:, None]).min(0)
        later = later - later.min()
    return out


def _decode(mode: np.ndarray, change: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Best phase of every reading, for each phase before the day: (day, phase before, minute)."""
    after = np.zeros((MINUTES_PER_DAY, *later.shape), np.float32)
    for t in reversed(range(MINUTES_PER_DAY)):
        after[t] = later
        later = _step_back(later, mode[:, t], change[:, t])
    phase = np.tile(np.arange(ANY + 1), (len(mode), 1))
    out = np.zeros((*phase.shape, MINUTES_PER_DAY), np.int8)
    for t in range(MINUTES_PER_DAY):
        moved = (PHASES != phase[:, :, None]) & (phase < ANY)[:, :, None]
        cost = _choices(after[t], mode[:, t])[:, None] + change[:, t, None, None] * moved
        phase = np.where((mode[:, t] >= 0)[:, None], cost.argmin(2), phase)
        out[:, :, t] = phase
    return out


def _phase_before(days: np.ndarray) -> np.ndarray:
    """Phase before each day, from its last phase after each phase before it."""
    out, phase = np.zeros((len(days), 1)), ANY
    for d, ends in enumerate(days.astype(int).tolist()):
        out[d], phase = phase, ends[phase]
    return out


def activity_phases(readings: DataFrame) -> DataFrame:
    """Phases of sleep, rest, walking, running and stress per device: start, end, readings
    and how many of them have the phase's own mode.

    Every reading gets the phase that makes its whole series cheapest, where a reading of
    another mode costs 1 and a change of phase 5. Gaps of over an hour start anew."""
    ms = minute_series(readings, ["activity_intensity", "steps_per_minute"])
    mode = F.array_position(F.array(*map(F.lit, MODES)), F.col("activity_mode")) - 1
    # Stored, as the search for previous readings takes the minutes in two branches.
    labelled = materialize(label_activity(ms, deduplicated=True).where("activity_mode is not null")
                           .select("device_id", "minute_no", mode.cast("double").alias("mode")), "activity-minutes")
    near = F.coalesce(F.col("minute_no") - F.col("before_no") <= APART, F.lit(False))
    linked = (previous_row(labelled, {"before_no": "minute_no"})
              .withColumn("change", F.when(near, CHANGE).otherwise(0.0)))
    cells = materialize(day_cells(linked, ["mode", "change"]), "activity-days")
    ways = [f"w{i}" for i in range(len(MODES) ** 2)]
    costs = [f"c{i}" for i in PHASES]
    ends = [f"e{i}" for i in range(ANY + 1)]

    def summarise(batches):
        for block in blocks(batches):
            ways_of_day = _day_costs(*grids(block, mode=-1.0, change=0.0)).reshape(block.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [block.column("device_id"), block.column("day_no"), *map(pa.array, ways_of_day.T)],
                ["device_id", "day_no", *ways])

    summaries = cells.mapInArrow(summarise, "device_id string, day_no long, "
                                 + ", ".join(f"{name} double" for name in ways))
    later = fold_days(summaries, ways, costs, _later_costs)

    def decode(batches):
        for block in blocks(batches):
            mode, change = grids(block, mode=-1.0, change=0.0)
            found = _decode(mode, change, np.stack([block.column(c).to_numpy() for c in costs], 1))
            # One digit per reading, for each phase before the day.
            texts = [[(path[known] + ord("0")).astype(np.uint8).tobytes().decode() for path in paths]
                     for paths, known in zip(found, mode >= 0)]
            yield pa.RecordBatch.from_arrays(
                [block.column("device_id"), block.column("day_no"), pa.array(texts, pa.list_(pa.string())),
                 *(pa.array(found[:, e, -1].astype(float)) for e in range(ANY + 1))],
                ["device_id", "day_no", "paths", *ends])

    decoded = materialize(cells.join(later, ["device_id", "day_no"]).mapInArrow(
        decode, "device_id string, day_no long, paths array<string>, "
                + ", ".join(f"{name} double" for name in ends)), "activity-paths")
    before = fold_days(decoded, ends, ["before"], _phase_before)
    rows = (cells.join(decoded.select("device_id", "day_no", "paths"), ["device_id", "day_no"])
            .join(before, ["device_id", "day_no"])
            .withColumn("before", F.col("before").cast("int"))
            # With the phase before the day in front, digit i + 1 is that of reading i.
            .withColumn("path", F.concat(F.col("before").cast("string"), F.col("paths")[F.col("before")]))
            .select("device_id", "day_no", "path", F.posexplode("cells").alias("i", "cell"))
            .select("device_id", (F.col("day_no") * MINUTES_PER_DAY + F.col("cell.k")).alias("minute_no"),
                    F.col("cell.mode").cast("int").alias("mode"), F.col("cell.change").alias("change"),
                    F.col("path").substr(F.col("i") + 1, F.lit(1)).cast("int").alias("last"),
                    F.col("path").substr(F.col("i") + 2, F.lit(1)).cast("int").alias("phase")))
    starts = F.when((F.col("change") == 0) | (F.col("phase") != F.col("last")), F.col("minute_no"))
    return (carry_last(rows, starts, "start_no").groupBy("device_id", "start_no", "phase")
            .agg(F.max("minute_no").alias("end_no"), F.count("*").alias("readings"),
                 F.count_if(F.col("mode") == F.col("phase")).alias("agreeing"))
            .select("device_id", minute_to_ts(F.col("start_no")).alias("start_minute"),
                    minute_to_ts(F.col("end_no")).alias("end_minute"),
                    F.array(*map(F.lit, MODES))[F.col("phase")].alias("phase"), "readings", "agreeing"))
