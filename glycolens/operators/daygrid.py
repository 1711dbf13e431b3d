"""Models over a device's whole history, computed day by day.

Some models link every minute of a device to all others, before and after it. They are
split at midnight: each device-day is reduced to a small summary, the summaries of a
device (one row per day) are combined in order, and with what reaches a day from both
sides its minutes are solved on their own. Tasks work on blocks of device-days, minute by
minute for all days of a block at once, so no task holds a device's history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
BLOCK_DAYS = 128


def day_cells(rows: DataFrame, values: list[str]) -> DataFrame:
    """One row per device-day of a minute series: ``cells``, in order, with the minute of the
    day ``k`` and the ``values`` of every row."""
    day = F.floor(F.col("minute_no") / MINUTES_PER_DAY).cast("long")
    k = F.pmod(F.col("minute_no"), F.lit(MINUTES_PER_DAY)).cast("int")
    return (rows.select("device_id", day.alias("day_no"), F.struct(k.alias("k"), *values).alias("cell"))
            .groupBy("device_id", "day_no").agg(F.sort_array(F.collect_list("cell")).alias("cells")))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches of device-days so that their grids stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_DAYS):
            yield batch.slice(at, BLOCK_DAYS)


def grids(block: pa.RecordBatch, **defaults: float) -> list[np.ndarray]:
    """Per value, an array of (day, minute of the day), with its default where a day has no cell."""
    cells = block.column("cells")
    sizes = pc.fill_null(pc.list_value_length(cells), 0).to_numpy(zero_copy_only=False)
    flat = cells.flatten()
    at = np.repeat(np.arange(len(cells)), sizes), pc.struct_field(flat, "k").to_numpy(zero_copy_only=False)
    out = []
    for name, default in defaults.items():
        grid = np.full((len(cells), MINUTES_PER_DAY), default)
        grid[at] = pc.struct_field(flat, name).to_numpy(zero_copy_only=False)
        out.append(grid)
    return out


def fold_days(days: DataFrame, columns: list[str], results: list[str],
              fold: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Combine a device's days in order. ``fold`` gets one row per day with the number
    ``columns`` and returns one row per day with the ``results``, all doubles."""
    kept = F.struct("day_no", F.array(*[F.col(c).cast("double") for c in columns]).alias("v"))
    per_device = days.groupBy("device_id").agg(F.sort_array(F.collect_list(kept)).alias("days"))

    def run(batches):
        for batch in batches:
            lists = batch.column("days")
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            flat = lists.flatten()
            values = pc.struct_field(flat, "v").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(columns))
            ends = np.cumsum(sizes)
            found = np.concatenate([fold(values[end - size:end]) for size, end in zip(sizes, ends)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("device_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                 pc.struct_field(flat, "day_no"), *map(pa.array, found.T.astype(float))],
                ["device_id", "day_no", *results])

    schema = "device_id string, day_no long, " + ", ".join(f"{name} double" for name in results)
    return per_device.where(F.size("days") > 0).mapInArrow(run, schema)
