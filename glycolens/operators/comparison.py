"""How alike two sets of readings are, signal by signal and hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycolens.session import materialize

SIGNALS = ["heart_rate_bpm", "hrv_sdnn", "qt_interval_ms", "spo2_pct", "resp_rate_rpm", "glucose_mgdl",
           "steps_per_minute", "accel_y_g", "skin_temp_c", "eda_microsiemens"]
SLICES = 64


def compare_simulation(simulated: DataFrame, recorded: DataFrame) -> DataFrame:
    """Counts, means and greatest difference in distribution of every signal, per UTC hour of day.

    ``distance`` is the largest gap between the two sides' shares of values up to any number.
    Equal values are counted first; the running counts are then taken within slices of
    the values, so no task orders all values of an hour."""
    def values(side: DataFrame, name: str) -> DataFrame:
        signals = F.array(*[F.struct(F.lit(s).alias("measure"), F.col(s).cast("double").alias("value")) for s in SIGNALS])
        hour = F.floor(F.pmod(F.unix_seconds("ts"), F.lit(86400)) / 3600).cast("int")
        return (side.select(hour.alias("hour"), F.inline(signals)).where("value is not null")
                .select("*", *[F.lit(int(name == s)).alias(s) for s in ("simulated", "recorded")]))

    key, sides = ["measure", "hour"], ["simulated", "recorded"]
    counts = materialize(values(simulated, "simulated").unionByName(values(recorded, "recorded"))
                         .groupBy(*key, "value").agg(*[F.sum(s).alias(s) for s in sides]), "signal-values")
    totals = counts.groupBy(*key).agg(
        *[F.sum(s).alias(f"all_{s}") for s in sides],
        *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"{s}_mean") for s in sides],
        F.percentile_approx("value", [i / SLICES for i in range(1, SLICES)], 1000).alias("edges"))
    sliced = counts.join(totals, key).withColumn("slice", F.size(F.filter("edges", lambda e: e < F.col("value"))))
    within = Window.partitionBy(*key, "slice").orderBy("value")
    before = Window.partitionBy(*key).orderBy("slice")
    share = {s: F.col(s) / F.col(f"all_{s}") for s in sides}
    both = F.col("all_simulated") * F.col("all_recorded") > 0
    gap = F.when(both, share["simulated"] - share["recorded"])
    # The gap at the end of each value, first within its slice; a slice's total moves all later ones.
    gaps = (sliced.withColumn("gap", F.sum(gap).over(within)).groupBy(*key, "slice")
            .agg(F.max("gap").alias("high"), F.min("gap").alias("low"), F.max_by("gap", "value").alias("total")))
    start = F.sum("total").over(before) - F.col("total")
    distance = (gaps.withColumn("start", start).groupBy(*key)
                .agg(F.max(F.greatest(F.abs(F.col("start") + F.col("high")), F.abs(F.col("start") + F.col("low"))))
                     .alias("distance")))
    return (totals.join(distance, key)
            .select(*key, *[F.col(f"all_{s}").alias(s) for s in sides], *[f"{s}_mean" for s in sides], "distance"))

