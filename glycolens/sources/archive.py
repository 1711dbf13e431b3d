"""The archive of received readings, and its compaction.

A stream leaves small files, one folder per hour of arrival. Compaction rewrites whole days
into few large files beside them. A day changes hands in one step: a small file that
names the day's new folder and the hour folders it replaces. Readers follow these
files, so at any moment, also after an interrupted run, they see every row once.
Replaced folders stay until your storage's lifecycle rules remove them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycolens.functions.clock import utc_date
from glycolens.sources.tables import READINGS, path_exists

ROWS_PER_FILE = 5_000_000
HOUR = "yyyy-MM-dd-HH"


def store_hourly(readings: DataFrame, path: str) -> None:
    """Add readings to the archive as a stream does, in a folder per UTC hour of arrival."""
    hour = F.date_format(F.convert_timezone(None, F.lit("UTC"), "arrival_ts"), HOUR)
    readings.withColumn("hour", hour).write.mode("append").partitionBy("hour").parquet(f"{path}/hours")


def _folders(spark: SparkSession, path: str) -> list:
    """Hadoop file statuses below ``path``, none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    there = spark._jvm.org.apache.hadoop.fs.Path(path)
    return list(there.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(there))


def archive_folders(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The hour folders that are still in use, and the day folders that replaced others."""
    days, replaced = [], set()
    for row in (spark.read.text(f"{path}/replaced").collect() if _folders(spark, f"{path}/replaced") else []):
        step = json.loads(row["value"])
        days += step["days"]
        replaced |= set(step["hours"])
    hours = [f.getPath().getName() for f in _folders(spark, f"{path}/hours") if f.isDirectory()]
    return sorted(set(hours) - replaced), sorted(days)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All readings of the archive, copies included."""
    hours, days = archive_folders(spark, path)
    folders = [f"{path}/hours/{name}" for name in hours] + [f"{path}/{name}" for name in days]
    return spark.read.schema(READINGS).parquet(*folders) if folders else spark.createDataFrame([], READINGS)


def describe_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rows, messages and data files per UTC date of arrival."""
    return (read_archive(spark, path).select("*", F.input_file_name().alias("file"))
            .groupBy(utc_date("arrival_ts").alias("day"))
            .agg(F.count("*").alias("readings"), F.count_distinct("message_id").alias("messages"),
                 F.count_distinct("file").alias("files")))


def _publish(spark: SparkSession, path: str, step: dict) -> None:
    """Write ``step`` under another name and rename it, so that readers see all of it or nothing."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    name = f"{uuid.uuid4().hex}.json"
    part, whole = hadoop(f"{path}/replaced/_{name}"), hadoop(f"{path}/replaced/{name}")
    files = part.getFileSystem(spark._jsc.hadoopConfiguration())
    out = files.create(part)
    out.write(bytearray(json.dumps(step).encode()))
    out.close()
    if not files.rename(part, whole):
        raise OSError(f"could not publish {whole.toString()}")


def compact_archive(spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite the archive's hour folders as one folder per UTC date of arrival, with few files.

    Run it for hours that get no more rows. The new files' rows are counted per date
    before they replace the old ones; a difference leaves the archive as it was."""
    hours, _ = archive_folders(spark, path)
    if not hours:
        return
    old = spark.read.schema(READINGS).parquet(*[f"{path}/hours/{name}" for name in hours])
    old = old.withColumn("day", utc_date("arrival_ts"))
    before = {r["day"]: (r["n"], r["files"]) for r in old.groupBy("day").agg(
        F.count("*").alias("n"), F.count_distinct("_metadata.file_path").alias("files")).collect()}
    sizes = spark.createDataFrame([(day, min(files, -(-n // rows_per_file))) for day, (n, files) in before.items()],
                                  "day date, parts long")
    folder = f"days-{uuid.uuid4().hex}"
    part = F.pmod(F.xxhash64("message_id", "arrival_ts"), "parts")
    (old.join(F.broadcast(sizes), "day").withColumn("part", part).repartition("day", "part")
     .drop("part", "parts").write.partitionBy("day").parquet(f"{path}/{folder}"))
    new = spark.read.schema(READINGS).parquet(f"{path}/{folder}").groupBy(utc_date("arrival_ts").alias("day")).count()
    after = {r["day"]: r["count"] for r in new.collect()}
    if after != {day: n for day, (n, _) in before.items()}:
        raise RuntimeError(f"{path}/{folder} differs from the rows it should replace")
    _publish(spark, path, {"days": [f"{folder}/day={day}" for day in after], "hours": hours})
