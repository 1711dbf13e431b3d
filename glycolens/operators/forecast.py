"""Glucose forecasts 30 minutes ahead, learned from earlier weeks: a linear model of the
latest glucose, its trend, food, insulin and exercise, and the time of day."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycolens.functions import clock
from glycolens.operators.fitting import VALID_GLUCOSE, effect_terms
from glycolens.operators.metabolic import insulin_on_board
from glycolens.operators.series import MINUTES_PER_DAY, with_day_buckets
from glycolens.session import fresh_dir, materialize

AHEAD = 30  # minutes
TEST_DAYS = 14
TRAILS = [5, 15, 60]  # minutes of the trailing means
SLOT_MINUTES = 30  # the time of day counts in slots of this length
FEATURES = ["glucose", *[f"above_mean_{n}" for n in TRAILS], "carbs_on_board", "absorbed", "dose_sum",
            "rapid", "intensity"]


def forecast_inputs(readings: DataFrame, meals: DataFrame, doses: DataFrame,
                    profiles: DataFrame) -> DataFrame:
    """Per valid minute-series reading what is known at its minute, and ``actual``, the glucose
    30 minutes later where there is one."""
    ms, terms = effect_terms(readings, meals, doses, profiles)
    key = ["device_id", "minute_no"]
    valid = ms.where(VALID_GLUCOSE).select(*key, F.col("glucose_mgdl").alias("glucose"))
    trail = Window.partitionBy("device_id", "_bucket").orderBy("minute_no")
    means = (with_day_buckets(valid, max(TRAILS))
             .withColumns({f"above_mean_{n}": F.col("glucose") - F.avg("glucose").over(trail.rangeBetween(-n, 0))
                           for n in TRAILS})
             .where("_own").drop("_own", "_bucket"))
    later = valid.select("device_id", (F.col("minute_no") - AHEAD).alias("minute_no"),
                         F.col("glucose").alias("actual"))
    pool = insulin_on_board(readings, doses, ms).select(
        "device_id", clock.epoch_minute("minute").alias("minute_no"), "rapid")
    slot = F.floor(F.col("minute_no") % MINUTES_PER_DAY / SLOT_MINUTES).cast("int")
    return (means.join(terms.select(*key, "minute", "carbs_on_board", "absorbed", "dose_sum", "intensity"), key)
            .join(pool, key).join(later, key, "left")
            .withColumns({"slot": slot, "intensity": F.coalesce("intensity", F.lit(0.0))}))


def train(inputs: DataFrame, path: str) -> None:
    """Fit the expected change of glucose (one pass over the rows that have an ``actual``) and
    save the model to ``path``."""
    rows = inputs.where("actual is not null").withColumn(
        "change", (F.col("actual") - F.col("glucose")).cast("double"))
    slots = OneHotEncoder(inputCol="slot", outputCol="time_of_day", handleInvalid="keep")
    features = VectorAssembler(inputCols=[*FEATURES, "time_of_day"], outputCol="features")
    fit = LinearRegression(labelCol="change", predictionCol="predicted_change", solver="normal",
                           regParam=0.001)
    Pipeline(stages=[slots, features, fit]).fit(rows).save(path)


def score(inputs: DataFrame, path: str) -> DataFrame:
    """Add ``predicted``, the glucose expected 30 minutes later, by a saved model."""
    predicted = F.round(F.col("glucose") + F.col("predicted_change"), 2)
    return PipelineModel.load(path).transform(inputs).withColumn(
        "predicted", F.least(F.greatest(predicted, F.lit(40.0)), F.lit(600.0)))


def forecast_glucose(readings: DataFrame, meals: DataFrame, doses: DataFrame, profiles: DataFrame,
                     path: str | None = None) -> DataFrame:
    """Forecast every valid reading of the last 14 UTC dates with a model learned from what
    was measured before them, saved to ``path``. Without earlier readings to learn from,
    glucose is expected to stay as it is."""
    inputs = materialize(forecast_inputs(readings, meals, doses, profiles), "forecast-inputs")
    path = path or fresh_dir(readings.sparkSession, "forecast-model")
    last = inputs.agg(F.max("minute_no")).first()[0] or 0
    start = (last // MINUTES_PER_DAY - TEST_DAYS + 1) * MINUTES_PER_DAY
    earlier = inputs.where((F.col("minute_no") < start - AHEAD) & F.col("actual").isNotNull())
    test = inputs.where(F.col("minute_no") >= start)
    if earlier.isEmpty():
        scored = test.withColumn("predicted", F.col("glucose").cast("double"))
    else:
        train(earlier, path)
        scored = score(test, path)
    return scored.select("device_id", "minute", "glucose", "predicted", "actual")
