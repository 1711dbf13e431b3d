"""Schemas of the telemetry tables and their loaders.

Every table is read with an explicit schema, so that a job never depends on
inference, and only the columns a job selects are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READING_MEASURES = [
    ("heart_rate_bpm", T.IntegerType()),
    ("hrv_sdnn", T.DoubleType()),
    ("qt_interval_ms", T.IntegerType()),
    ("spo2_pct", T.DoubleType()),
    ("resp_rate_rpm", T.IntegerType()),
    ("glucose_mgdl", T.IntegerType()),
    ("trend_arrow", T.StringType()),
    ("steps_per_minute", T.IntegerType()),
    ("accel_y_g", T.DoubleType()),
    ("skin_temp_c", T.DoubleType()),
    ("eda_microsiemens", T.DoubleType()),
]

READINGS = T.StructType(
    [T.StructField("message_id", T.StringType()),
     T.StructField("device_id", T.StringType()),
     T.StructField("ts", T.TimestampType()),
     T.StructField("arrival_ts", T.TimestampType())]
    + [T.StructField(n, t) for n, t in READING_MEASURES]
    + [T.StructField("activity_intensity", T.DoubleType()),
       T.StructField("reference_glucose_mgdl", T.IntegerType())])

PAYLOADS = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("publish_ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PROFILES = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("height_cm", T.DoubleType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("resting_hr_baseline", T.DoubleType()),
    T.StructField("insulin_sensitivity_factor", T.DoubleType()),
    T.StructField("cgm_noise_factor", T.DoubleType()),
])

MEALS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("carbs_grams", T.DoubleType()),
    T.StructField("meal_name", T.StringType()),
])

DOSES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("bolus_units", T.DoubleType()),
])

STATES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("tick", T.LongType()),
    T.StructField("activity_mode", T.StringType()),
    T.StructField("activity_intensity", T.DoubleType()),
    T.StructField("cumulative_fatigue", T.DoubleType()),
    T.StructField("glucose_true_mgdl", T.DoubleType()),
    T.StructField("insulin_on_board_units", T.DoubleType()),
    T.StructField("carbs_in_stomach_grams", T.DoubleType()),
    T.StructField("insulin_rapid_acting_units", T.DoubleType()),
    T.StructField("insulin_basal_units", T.DoubleType()),
    T.StructField("meal_flags_date", T.DateType()),
    T.StructField("breakfast_eaten", T.BooleanType()),
    T.StructField("lunch_eaten", T.BooleanType()),
    T.StructField("dinner_eaten", T.BooleanType()),
    T.StructField("last_meal_ts", T.TimestampType()),
])

ROUTES = T.StructType([
    T.StructField("route_name", T.StringType()),
    T.StructField("match_field", T.StringType()),
    T.StructField("match_value", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])

SCHEMAS = {
    "readings": READINGS,
    "payloads": PAYLOADS,
    "profiles": PROFILES,
    "meals": MEALS,
    "doses": DOSES,
    "states": STATES,
    "routes": ROUTES,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark._jsc.hadoopConfiguration()).exists(there)


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def load_stream(spark: SparkSession, base: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream (new files are new data)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        # A table stored as one file: watch its folder for that file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)
