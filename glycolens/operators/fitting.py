"""What moved a patient's glucose: causes of low episodes, and fits of each patient's
effects and bolus settings. Retrospective checks, not dosing advice.

A fit is a least-squares problem per device. Spark sums the products of its few
columns (with partial aggregation, so a busy device costs no more than others), and only
these sums, one row per device, reach the solver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycolens.functions import clock
from glycolens.functions import physiology as ph
from glycolens.operators.metabolic import (CARB_RISE, EXERCISE_UPTAKE, carbs_on_board,
                                           insulin_action, insulin_on_board)
from glycolens.operators.scoring import time_feature_columns
from glycolens.operators.series import looked_up, minute_series, per_device_minute
from glycolens.operators.timeseries import low_glucose_episodes, minute_before
from glycolens.session import materialize

VALID_GLUCOSE = "glucose_mgdl between 40 and 600"


def effect_terms(readings: DataFrame, meals: DataFrame, doses: DataFrame,
                 profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored minute series, and per reading of it what acts on glucose: carbs on
    board and absorbed, insulin action (and its dose sum), activity intensity and dawn terms."""
    ms = materialize(minute_series(readings, ["glucose_mgdl", "activity_intensity", "steps_per_minute"]),
                     "minute-series")
    dawn = {k: v for k, v in time_feature_columns("ts").items() if k.startswith("dawn_")}
    intensity = F.coalesce("activity_intensity", ph.intensity_from_steps("steps_per_minute"))
    key = ["device_id", "minute_no"]
    terms = (ms.withColumns(dawn | {"intensity": intensity})
             .join(carbs_on_board(readings, meals, ms).select(*key, "carbs_on_board", "absorbed"), key)
             .join(insulin_action(readings, doses, profiles, ms).select(*key, "dose_sum", "action"), key))
    return ms, terms


def glucose_changes(terms: DataFrame) -> DataFrame:
    """Minutes with valid glucose now and a minute before and known intensity, with the
    ``change`` between them that dawn leaves."""
    return (minute_before(terms, "glucose_mgdl", "g_prev")
            .where(f"{VALID_GLUCOSE} and g_prev between 40 and 600 and intensity is not null")
            .withColumn("change", F.col("glucose_mgdl") - F.col("g_prev") - F.col("dawn_rise")))


def explain_low_episodes(readings: DataFrame, meals: DataFrame, doses: DataFrame,
                         profiles: DataFrame, minutes: int = 60) -> DataFrame:
    """For each low-glucose episode, how much insulin and exercise lowered and food raised
    glucose in the ``minutes`` before it, in mg/dL, and which lowered it most.

    Each episode looks its minutes up with an equi-join."""
    ms, terms = effect_terms(readings, meals, doses, profiles)
    lows = (low_glucose_episodes(readings, ms).select("device_id", "start_minute", "minutes", "nadir")
            .withColumn("start_no", clock.epoch_minute("start_minute")))
    wanted = lows.select("device_id", "start_no", F.explode(F.sequence(
        F.col("start_no") - minutes, F.col("start_no") - 1)).alias("minute_no"))
    sums = (looked_up(wanted).join(terms, ["device_id", "minute_no"]).groupBy("device_id", "start_no")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum(F.col("action") / F.col("dawn_resistance")).alias("insulin_drop"),
                 F.sum(F.lit(EXERCISE_UPTAKE) * F.col("intensity")).alias("exercise_drop"),
                 F.sum(F.lit(CARB_RISE) * F.col("absorbed")).alias("carb_rise")))
    insulin, exercise = (F.coalesce(c, F.lit(0.0)) for c in ("insulin_drop", "exercise_drop"))
    cause = (F.when((insulin > 0) & (insulin >= exercise), F.lit("insulin"))
             .when(exercise > 0, F.lit("exercise")))
    return (lows.join(sums, ["device_id", "start_no"], "left")
            .select("device_id", "start_minute", "minutes", "nadir",
                    F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
                    "insulin_drop", "exercise_drop", "carb_rise", cause.alias("main_cause")))


def _solve(sums: np.ndarray) -> np.ndarray:
    """Least-squares coefficients from the matrix of product sums of (columns, target)."""
    xx, xy = sums[:-1, :-1], sums[:-1, -1]
    scale = np.sqrt(np.where(np.diag(xx) > 0, np.diag(xx), 1.0))
    return np.linalg.pinv(xx / np.outer(scale, scale), rcond=1e-13, hermitian=True) @ (xy / scale) / scale


def _squared_error(sums: np.ndarray, coefficients: np.ndarray) -> float:
    weights = np.append(-coefficients, 1.0)
    return max(0.0, float(weights @ sums @ weights))


def fit_per_device(rows: DataFrame, columns: dict[str, Column], target: Column,
                   defaults: list[Column], count: str, digits: int) -> DataFrame:
    """Fit ``target`` as a sum of effects times ``columns``, without intercept, per device.

    Returns the effects under the names of ``columns``, the number of rows as ``count``, the
    summed squared error ``rss`` and ``default_rss``, that of the ``defaults`` (null where one
    of them is). Where several sets of effects fit equally well, it takes the smallest."""
    names = list(columns)
    values = [*columns.values(), target]
    size = len(values)
    products = [F.sum(F.col("v")[i] * F.col("v")[j]).alias(f"s{i}_{j}")
                for i in range(size) for j in range(i, size)]
    sums = (rows.select("device_id", F.array(*[v.cast("double") for v in values]).alias("v"),
                        F.array(*[d.cast("double") for d in defaults]).alias("d"))
            .groupBy("device_id").agg(F.count(F.lit(1)).alias(count), F.first("d").alias("d"), *products))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.to_dict("records"):
                matrix = np.array([[row[f"s{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)])
                effects = _solve(matrix)
                default = np.array(row["d"], dtype=float)
                default_rss = None if np.isnan(default).any() else round(_squared_error(matrix, default), digits)
                found.append([row["device_id"], row[count], *effects,
                              round(_squared_error(matrix, effects), digits), default_rss])
            yield pd.DataFrame(found, columns=["device_id", count, *names, "rss", "default_rss"])

    effects = ", ".join(f"{name} double" for name in names)
    return sums.mapInPandas(solve, f"device_id string, {count} long, {effects}, rss double, default_rss double")


def calibrate_glucose_model(readings: DataFrame, meals: DataFrame, doses: DataFrame,
                            profiles: DataFrame) -> DataFrame:
    """Fit each patient's carb, insulin, basal and exercise effects to the observed glucose
    changes between neighbouring minutes, and compare with the model's defaults."""
    ms, terms = effect_terms(readings, meals, doses, profiles)
    changes = glucose_changes(terms)
    basal = insulin_on_board(readings, doses, ms).select(
        "device_id", (clock.epoch_minute("minute") + 1).alias("minute_no"), "basal")
    p = profiles.select(F.col("patient_id").alias("device_id"), F.col("insulin_sensitivity_factor").alias("s"))
    used = changes.join(basal, ["device_id", "minute_no"]).join(p, "device_id", "left")
    columns = {"carb_effect": F.col("absorbed"),
               "insulin_effect": -F.col("dose_sum") / F.col("dawn_resistance"),
               "basal_effect": -F.col("basal") / F.col("dawn_resistance"),
               "exercise_effect": -F.col("intensity")}
    defaults = [F.lit(CARB_RISE), 2.5 * F.col("s"), 1.5 * F.col("s"), F.lit(EXERCISE_UPTAKE)]
    return fit_per_device(used, columns, F.col("change"), defaults, "minutes", 3)


def nonnegative_fit(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The weights, none negative, with the least squared error, from the columns' summed
    products with each other and with the target.

    Weights leave zero one at a time, the most promising first; when the fit of those
    that did makes one negative, it goes back to zero."""
    weights, free = np.zeros(len(targets)), np.zeros(len(targets), bool)
    for _ in range(10 * len(targets)):
        gain = np.where(free, -np.inf, targets - products @ weights)
        if gain.max(initial=-np.inf) <= 1e-11 * np.abs(targets).max():
            break
        free[gain.argmax()] = True
        while True:
            wanted = np.zeros(len(targets))
            wanted[free] = np.linalg.lstsq(products[np.ix_(free, free)], targets[free], rcond=1e-13)[0]
            low = free & (wanted <= 0)
            if not low.any():
                break
            step = (weights[low] / (weights[low] - wanted[low] + 1e-300)).min()
            weights = weights + step * (wanted - weights)
            free &= ~(low & (weights <= 1e-14 * weights.max()))
            weights[~free] = 0
        weights = wanted
    return weights


def fit_insulin_curve(readings: DataFrame, meals: DataFrame, doses: DataFrame, profiles: DataFrame) -> DataFrame:
    """How strongly a unit of insulin lowers each patient's glucose in every minute of the
    hour after it, in mg/dL.

    The curve explains what food, exercise and dawn leave of the glucose changes, with
    no negative weights. Only minutes within an hour of a dose enter the products of its
    60 columns, and only their sums per device reach the solver. ``default_rss`` is the
    squared error with the model's fixed curve."""
    _, terms = effect_terms(readings, meals, doses, profiles)
    left = F.col("change") - F.lit(CARB_RISE) * F.col("absorbed") + F.lit(EXERCISE_UPTAKE) * F.col("intensity")
    used = materialize(glucose_changes(terms).select("device_id", "minute_no", "dawn_resistance", left.alias("y")),
                       "glucose-changes")
    taken = per_device_minute(doses.where("bolus_units is not null"), "bolus_units", "units")
    age = F.explode(F.sequence(F.lit(0), F.lit(ph.ACTION_WINDOW - 1))).alias("age")
    acting = (looked_up(taken.select("device_id", "minute_no", "units", age)
                        .select("device_id", (F.col("minute_no") + F.col("age")).alias("minute_no"), "age", "units"))
              .join(used, ["device_id", "minute_no"])
              .select("device_id", "minute_no", "y", "age", (F.col("units") / F.col("dawn_resistance")).alias("u"))
              .groupBy("device_id", "minute_no", "y").agg(F.collect_list(F.struct("age", "u")).alias("doses")))
    one = acting.select("device_id", "y", "doses", F.explode("doses").alias("a"))
    products = (one.select("device_id", F.col("a.age").alias("i"), F.explode("doses").alias("b"), "a")
                .groupBy("device_id", "i", F.col("b.age").alias("j"))
                .agg(F.sum(F.col("a.u") * F.col("b.u")).alias("s")))
    targets = (one.groupBy("device_id", F.col("a.age").alias("i"))
               .agg(F.sum(-F.col("a.u") * F.col("y")).alias("s")).withColumn("j", F.lit(-1)))
    sums = (products.unionByName(targets).groupBy("device_id")
            .agg(F.collect_list(F.struct("i", "j", "s")).alias("sums")))
    p = profiles.select(F.col("patient_id").alias("device_id"),
                        F.expr("if(insulin_sensitivity_factor >= 0, insulin_sensitivity_factor, null)").alias("s"))
    totals = used.groupBy("device_id").agg(F.count("*").alias("minutes"), F.sum(F.col("y") * F.col("y")).alias("yy"))
    size = ph.ACTION_WINDOW
    default = 2.5 * np.array([ph.action_weight(a) for a in range(size)])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples():
                matrix = np.zeros((size, size + 1))
                for entry in row.sums if row.sums is not None else []:
                    matrix[entry["i"], entry["j"]] = entry["s"]  # the target's column is the last

                def error(curve: np.ndarray) -> float:
                    return max(0.0, row.yy - 2 * curve @ matrix[:, -1] + curve @ matrix[:, :-1] @ curve)

                curve = nonnegative_fit(matrix[:, :-1], matrix[:, -1])
                found.append((row.device_id, row.minutes, curve, error(curve),
                              None if pd.isna(row.s) else error(default * row.s)))
            yield pd.DataFrame(found, columns=["device_id", "minutes", "curve", "rss", "default_rss"])

    return totals.join(sums, "device_id", "left").join(p, "device_id", "left").mapInPandas(
        solve, "device_id string, minutes long, curve array<double>, rss double, default_rss double")


DOSE_REACH = 15  # minutes between a dose and the meal it belongs to
GLUCOSE_BEFORE = 5  # minutes before a meal in which its glucose is looked up
GLUCOSE_TARGET = 100.0


def fit_bolus_settings(readings: DataFrame, meals: DataFrame, doses: DataFrame) -> DataFrame:
    """Estimate each patient's insulin per gram of carbs and per mg/dL above target from the
    logged meals, their doses and the glucose before them."""
    meal = per_device_minute(meals.where("carbs_grams > 0"), "carbs_grams", "carbs").drop("rows")
    dose = per_device_minute(doses.where("bolus_units > 0"), "bolus_units", "units").drop("rows")
    near = dose.select("device_id", "units", F.col("minute_no").alias("dose_no"), F.explode(F.sequence(
        F.col("minute_no") - DOSE_REACH, F.col("minute_no") + DOSE_REACH)).alias("minute_no"))
    distance = F.struct(F.abs(F.col("minute_no") - F.col("dose_no")), "minute_no")
    taken = (looked_up(near).join(meal, ["device_id", "minute_no"]).groupBy("device_id", "dose_no", "units")
             .agg(F.min_by("minute_no", distance).alias("minute_no"))
             .groupBy("device_id", "minute_no").agg(F.sum("units").alias("units")))
    glucose = (minute_series(readings, ["glucose_mgdl"]).where(VALID_GLUCOSE)
               .select("device_id", F.col("minute_no").alias("seen_no"), "glucose_mgdl"))
    before = (looked_up(meal.select("device_id", "minute_no", F.explode(F.sequence(
                  F.col("minute_no") - GLUCOSE_BEFORE, F.col("minute_no") - 1)).alias("seen_no")))
              .join(glucose, ["device_id", "seen_no"]).groupBy("device_id", "minute_no")
              .agg(F.max_by("glucose_mgdl", "seen_no").alias("g")))
    used = meal.join(taken, ["device_id", "minute_no"]).join(before, ["device_id", "minute_no"])
    columns = {"units_per_gram": F.col("carbs"),
               "units_per_mgdl": F.greatest(F.lit(0.0), F.col("g") - F.lit(GLUCOSE_TARGET))}
    return fit_per_device(used, columns, F.col("units"), [F.lit(1 / 15), F.lit(1 / 50)], "meals", 6)
