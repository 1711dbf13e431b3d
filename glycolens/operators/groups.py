"""Groups of patients with alike typical glucose days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycolens.operators.series import minute_series
from glycolens.session import materialize

HOURS = 24
SAMPLE = 20_000  # profiles at most from which the first centres are found
STARTS = 60
CENTRES = "group_id int, centre array<double>"


def glucose_days(readings: DataFrame) -> DataFrame:
    """Each patient's ``profile``: mean valid glucose in every UTC hour of the day, or the
    overall mean in hours without readings."""
    hour = F.floor(F.pmod("minute_no", F.lit(1440)) / 60).cast("int")
    hours = (minute_series(readings, ["glucose_mgdl"]).where("glucose_mgdl between 40 and 600")
             .groupBy("device_id", hour.alias("hour")).agg(F.sum("glucose_mgdl").alias("s"), F.count("*").alias("n")))
    means = F.map_from_entries(F.collect_list(F.struct("hour", F.col("s") / F.col("n"))))
    return (hours.groupBy("device_id").agg(means.alias("means"), (F.sum("s") / F.sum("n")).alias("mean"))
            .select("device_id", F.array(*[F.coalesce(F.try_element_at("means", F.lit(h)), "mean")
                                           for h in range(HOURS)]).alias("profile")))


def _squared(centre: Column | list[float]) -> Column:
    """Squared distance of ``profile`` from a centre."""
    other = centre if isinstance(centre, Column) else F.array(*map(F.lit, centre))
    return F.aggregate(F.zip_with("profile", other, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)


def assign_groups(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Add the ``group_id`` (from 1) of the nearest centre and the ``distance`` from it."""
    nearest = F.array_min(F.array(*[F.struct(_squared(c).alias("d"), F.lit(i + 1).alias("i"))
                                    for i, c in enumerate(centres)]))
    return (profiles.withColumn("_near", nearest)
            .select("device_id", F.col("_near.i").alias("group_id"), F.sqrt("_near.d").alias("distance"), "profile"))


def first_centres(points: np.ndarray, k: int) -> np.ndarray:
    """The best of many fits to a sample, each from centres drawn far apart."""
    draw, best = np.random.default_rng(0), (np.inf, points[:k])
    for _ in range(STARTS):
        centres = points[[draw.integers(len(points))]]
        while len(centres) < k:
            far = ((points[:, None] - centres) ** 2).sum(2).min(1)
            centres = np.vstack([centres, points[draw.choice(len(points), p=far / far.sum())]])
        while True:
            squares = ((points[:, None] - centres) ** 2).sum(2)
            own = squares.argmin(1)
            if len(np.unique(own)) < k:
                break
            moved = np.array([points[own == i].mean(0) for i in range(k)])
            if np.allclose(moved, centres, rtol=0, atol=1e-12):
                best = min(best, (squares.min(1).sum(), centres), key=lambda b: b[0])
                break
            centres = moved
    return best[1]


def group_patients(readings: DataFrame, path: str, k: int = 5) -> DataFrame:
    """Divide patients into ``k`` groups by their typical glucose day, numbered by rising mean glucose.

    The first centres come from a bounded sample, chosen by hash; all profiles then move
    them until nobody changes groups. ``path`` gets the centres, from which
    ``assign_groups`` finds the group of new patients. Fewer different profiles than
    ``k`` make a group each."""
    spark = readings.sparkSession
    profiles = materialize(glucose_days(readings), "glucose-profiles")
    k = min(k, profiles.select("profile").distinct().limit(k).count())
    centres = np.zeros((0, HOURS))
    if k:
        sample = profiles.orderBy(F.xxhash64("device_id"), "device_id").limit(SAMPLE).select("profile").collect()
        points = np.array(sorted(r["profile"] for r in sample))
        centres = first_centres(points, min(k, len(np.unique(points, axis=0))))
    while len(centres):
        rows = (assign_groups(profiles, centres.tolist()).groupBy("group_id")
                .agg(F.array(*[F.avg(F.col("profile")[h]) for h in range(HOURS)]).alias("centre")).collect())
        moved = np.array([r["centre"] for r in sorted(rows, key=lambda r: r["group_id"])])
        same = moved.shape == centres.shape and np.allclose(moved, centres, rtol=0, atol=1e-9)
        centres = moved
        if same:
            break
    centres = sorted(centres.tolist(), key=np.mean)
    spark.createDataFrame(list(enumerate(centres, 1)), CENTRES).write.parquet(path)
    if not centres:
        return profiles.select("device_id", F.lit(0).alias("group_id"), F.lit(0.0).alias("distance"), "profile")
    return assign_groups(profiles, centres)
