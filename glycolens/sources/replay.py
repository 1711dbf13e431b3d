"""Replay archives: raw bus messages rebuilt as clean wire messages in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycolens.session import materialize
from glycolens.sources.payloads import encode_body, first_copy_of_message, valid_readings


def number_rows(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 1 to n without gaps in ``order``.

    The rows are sorted over all tasks and stored with their task and place in it; the
    tasks' row counts, one row each, then give where every task starts."""
    placed = materialize(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), name)
    task = F.shiftright("_place", 33)
    starts = (placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
              .select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_start")))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("_task", task).join(starts, "_task")
            .withColumn(name, F.col("_start") + place + 1).drop("_task", "_start", "_place"))


def replay_payloads(payloads: DataFrame) -> DataFrame:
    """One clean wire message per valid message_id (its first copy), waveforms included,
    numbered by ``seq`` in order of ``ts`` and message_id."""
    first = first_copy_of_message(valid_readings(payloads, waveforms=True))
    body = F.when(F.col("has_waveforms"), encode_body(waveforms=True)).otherwise(encode_body())
    return (number_rows(first.select("message_id", "ts", body.alias("body")), ["ts", "message_id"], "seq")
            .select("seq", "message_id", "ts", "body"))


def write_replay(payloads: DataFrame, path: str) -> DataFrame:
    """Write the messages so that the files in name order replay them by ``seq``."""
    messages = replay_payloads(payloads)
    messages.orderBy("seq").write.mode("overwrite").parquet(path)
    return payloads.sparkSession.read.schema(messages.schema).parquet(path)
