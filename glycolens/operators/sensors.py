"""Drift and replacement of glucose sensors, seen against fingerstick references."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycolens.functions.clock import epoch_minute
from glycolens.operators.series import first_copies, previous_row
from glycolens.session import materialize

SHORTEST = 5  # pairs of a period
CUT_COST = 3.0  # in squared noise times the logarithm of the device's pairs
DECIDE_EVERY = 4096


class Periods:
    """The cheapest cuts of one device's errors, which come in time order.

    For every number of errors it keeps the least cost and the last cut that gives it. A
    cut stays a candidate while some mean exists for which no later cut is better, so
    few do. Periods are handed out as soon as all candidates share them, which keeps
    the memory at what is still open."""

    def __init__(self, cut_cost: float):
        self.cut_cost = cut_cost
        self.times: list = []
        # By number of open errors: sums of errors and squares, least cost, its cuts and its last cut.
        self.sums, self.squares = [0.0], [0.0]
        self.costs, self.cuts, self.last = [-cut_cost], [0], [0]
        self.open = np.zeros((7, 0))  # candidates: cut, sum, squares, cost, cuts, lowest and highest mean

    def add(self, time, error: float) -> None:
        self.times.append(time)
        self.sums.append(self.sums[-1] + error)
        self.squares.append(self.squares[-1] + error * error)
        now = len(self.times)
        self._admit(now - SHORTEST)
        if self.open.shape[1]:
            cut, total, squares, cost, cuts, *_ = self.open
            spread = self.squares[-1] - squares - (self.sums[-1] - total) ** 2 / (now - cut)
            costs = cost + self.cut_cost + np.maximum(spread, 0)
            near = costs <= costs.min() + 1e-9 * (1 + abs(costs.min()))
            best = np.flatnonzero(near)[cuts[near].argmin()]
            self.costs.append(float(costs[best]))
            self.cuts.append(int(cuts[best]) + 1)
            self.last.append(int(cut[best]))
        else:
            self.costs.append(np.inf)
            self.cuts.append(0)
            self.last.append(0)

    def _admit(self, at: int) -> None:
        """From now on a period may start after ``at`` errors."""
        if at < 0 or self.costs[at] == np.inf:
            return
        cut, total, squares, cost, _, low, high = self.open
        if len(cut):
            size = at - cut
            mean = (self.sums[at] - total) / size
            spread = np.maximum(self.squares[at] - squares - (self.sums[at] - total) ** 2 / size, 0)
            room = (self.costs[at] - cost - spread) / size
            reach = np.sqrt(np.maximum(room, 0)) + 1e-9
            low, high = np.maximum(low, mean - reach), np.minimum(high, mean + reach)
            self.open[5:] = low, high
            self.open = self.open[:, (room >= -1e-9 * (1 + abs(self.costs[at]))) & (low <= high)]
        new = [at, self.sums[at], self.squares[at], self.costs[at], self.cuts[at], -np.inf, np.inf]
        self.open = np.column_stack([self.open, new])

    def _chain(self, at: int) -> list[int]:
        """All cuts before ``at``, and itself, in order."""
        chain = [at]
        while chain[-1]:
            chain.append(self.last[chain[-1]])
        return chain[::-1]

    def _periods(self, cuts: list[int]) -> list[tuple]:
        return [(self.times[a], self.times[b - 1], b - a, (self.sums[b] - self.sums[a]) / (b - a))
                for a, b in zip(cuts, cuts[1:])]

    def decided(self) -> list[tuple]:
        """Start, end, pairs and mean error of the periods that no later error can change."""
        ends = {int(c) for c in self.open[0]} | set(range(max(0, len(self.times) - SHORTEST), len(self.times) + 1))
        chains = [self._chain(end) for end in ends if self.costs[end] < np.inf]
        shared = sorted(set.intersection(*map(set, chains)))
        found, cut = self._periods(shared), shared[-1]
        if cut:
            del self.times[:cut]
            for values in (self.sums, self.squares, self.costs, self.cuts, self.last):
                del values[:cut]
            self.last = [max(0, last - cut) for last in self.last]
            self.open[0] -= cut
        return found

    def finish(self) -> list[tuple]:
        return self._periods(self._chain(len(self.times)) if self.costs[-1] < np.inf else [0, len(self.times)])


def sensor_periods(readings: DataFrame) -> DataFrame:
    """Periods of steady offset between sensor and fingerstick glucose, per device.

    The cuts make the errors' squared distances from their period's mean, plus a price
    per cut that grows with the sensor's noise, least of all. Returns ``period`` (from 1),
    its first and last time, ``pairs``, ``bias`` and the ``shift`` from the period before.

    A device's pairs, about one reading in a hundred, run through one task in time
    order, which keeps only those whose period is still open."""
    pairs = (first_copies(readings, ["message_id", "device_id", "ts", "glucose_mgdl", "reference_glucose_mgdl"])
             .where("glucose_mgdl between 40 and 600 and reference_glucose_mgdl is not null")
             .select("device_id", "ts", "message_id", epoch_minute("ts").alias("minute_no"),
                     (F.col("glucose_mgdl") - F.col("reference_glucose_mgdl")).cast("double").alias("error")))
    linked = materialize(previous_row(pairs, {"before": "error"}, ("minute_no", "ts", "message_id")), "sensor-pairs")
    noise = linked.groupBy("device_id").agg(
        (CUT_COST * F.log(F.count("*")) * F.coalesce(F.avg(F.pow(F.col("error") - F.col("before"), F.lit(2))), F.lit(0.0))
         / 2).alias("cut_cost"))
    ordered = (linked.select("device_id", "ts", "message_id", "error").join(noise, "device_id")
               .repartition("device_id").sortWithinPartitions("device_id", "ts", "message_id")
               .select("device_id", "ts", "error", "cut_cost"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        device, state, count, bias, rows = None, None, 0, None, []

        def keep(periods: list[tuple]) -> None:
            nonlocal count, bias
            for start, end, pairs, mean in periods:
                count += 1
                rows.append((device, count, start, end, pairs, mean, None if bias is None else mean - bias))
                bias = mean

        def flush() -> pa.RecordBatch:
            found = list(zip(*rows)) or [()] * 7
            rows.clear()
            kinds = [pa.string(), pa.int32(), pa.timestamp("us", "UTC"), pa.timestamp("us", "UTC"), pa.int64(),
                     pa.float64(), pa.float64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(found, kinds)],
                ["device_id", "period", "start_ts", "end_ts", "pairs", "bias", "shift"])

        for batch in batches:
            times = batch.column("ts").cast(pa.int64())
            for name, time, error, price in zip(batch.column("device_id").to_pylist(), times.to_pylist(),
                                                batch.column("error").to_pylist(), batch.column("cut_cost").to_pylist()):
                if name != device or state is None:
                    if state:
                        keep(state.finish())
                    device, state, count, bias = name, Periods(price), 0, None
                state.add(time, error)
                if len(state.times) % DECIDE_EVERY == 0:
                    keep(state.decided())
            yield flush()
        if state:
            keep(state.finish())
            yield flush()

    return ordered.mapInArrow(cut, "device_id string, period int, start_ts timestamp, end_ts timestamp, "
                                   "pairs long, bias double, shift double")
