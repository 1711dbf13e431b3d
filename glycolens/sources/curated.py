"""The curated readings table: first arrivals and merges keyed by
(device_id, ts)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glycolens.functions import clock
from glycolens.operators.series import first_copies
from glycolens.session import fresh_dir, materialize
from glycolens.sources.tables import READINGS, path_exists

# The curated readings table as written, with its date partition column.
CURATED_READINGS = T.StructType(READINGS.fields + [T.StructField("event_date", T.DateType())])


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Each received message once, from its first arrival; columns unchanged."""
    return first_copies(readings)


def latest_per_key(df: DataFrame) -> DataFrame:
    """One row per (device_id, ts): the latest arrival_ts, ties broken by the
    greatest message_id. Associative, so merging batches in any grouping gives
    the same table."""
    w = Window.partitionBy("device_id", "ts").orderBy(
        F.col("arrival_ts").desc(), F.col("message_id").desc())
    return (df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n"))


def upsert_readings(readings: DataFrame) -> DataFrame:
    """The curated table after merging all readings: per (device_id, ts) the
    reading with the latest arrival_ts, ties by the greatest message_id."""
    return latest_per_key(readings)


def merge_dates(batch: DataFrame, table_path: str, schema: T.StructType,
                reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``batch`` into a table partitioned by ``event_date``.

    Only the dates the batch touches (their list is bounded by the calendar) are
    read, united with the batch, passed through ``reduce`` and rewritten. They are
    staged in a fresh folder first, because a Spark job cannot overwrite the files
    it is reading. ``reduce`` leaves the rows of a date together, in few partitions, so
    they go from there to few files without another shuffle.
    """
    spark = batch.sparkSession
    dates = [r[0] for r in batch.select("event_date").distinct().collect()]
    if path_exists(spark, table_path):
        stored = spark.read.schema(schema).parquet(table_path)
        batch = stored.where(F.col("event_date").isin(dates)).unionByName(batch)
    merged = materialize(reduce(batch), "merged-dates")
    (merged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table_path))


def merge_batch(batch: DataFrame, table_path: str) -> None:
    """Merge one batch of readings into the curated table at ``table_path``.
    Merging the same batch again leaves the table unchanged."""
    batch = batch.select(*READINGS.fieldNames()).withColumn("event_date", clock.utc_date("ts"))
    # Ranges of ts hold all rows of a key, and of few dates: one shuffle serves both.
    merge_dates(batch, table_path, CURATED_READINGS, lambda rows: latest_per_key(rows.repartitionByRange("ts")))


def arrival_batches(readings: DataFrame, days: int) -> Iterator[tuple[int, DataFrame]]:
    """Readings in batches of ``days`` days of arrival, with the first epoch day of each.

    They are stored once by batch, so each batch reads its own files only."""
    spark, path = readings.sparkSession, fresh_dir(readings.sparkSession, "arrival-batches")
    first = F.floor(clock.epoch_day("arrival_ts") / days) * days
    readings.withColumn("first_day", first).write.partitionBy("first_day").parquet(path)
    schema = T.StructType([*readings.schema.fields, T.StructField("first_day", T.LongType())])
    stored = spark.read.schema(schema).parquet(path)
    for (day,) in stored.select("first_day").distinct().orderBy("first_day").collect():
        yield day, stored.where(F.col("first_day") == day).drop("first_day")


def merge_in_arrival_order(readings: DataFrame, table_path: str, days: int = 14) -> DataFrame:
    """Merge readings into the curated table, one batch per ``days`` days of arrival,
    and return the table."""
    for _, batch in arrival_batches(readings, days):
        merge_batch(batch, table_path)
    if not path_exists(readings.sparkSession, table_path):
        return readings
    return (readings.sparkSession.read.schema(CURATED_READINGS).parquet(table_path)
            .select(*READINGS.fieldNames()))


DEDUPE_READINGS_SQL = """
select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1
"""

UPSERT_READINGS_SQL = """
select * from readings
qualify row_number() over (partition by device_id, ts order by arrival_ts desc, message_id desc) = 1
"""
