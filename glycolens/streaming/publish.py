"""Delivery of wire messages to a configured sink, with a log of what failed."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glycolens.streaming.deliveries import epoch_path

# Where messages go: a Spark data source with its options (``{"format": "kafka",
# "kafka.bootstrap.servers": ..., "topic": ...}`` or ``{"format": "json", "path": ...}``), a
# function that sends one message (id and body), or None for the console.
Sink = dict | Callable[[str, str], None] | None

MESSAGES = T.StructType([T.StructField("message_id", T.StringType()),
                         T.StructField("arrival_ts", T.TimestampType()),
                         T.StructField("body", T.StringType())])
LOG = T.StructType(MESSAGES.fields + [T.StructField("error", T.StringType())])
ATTEMPTS = 3


def _send_each(send: Callable[[str, str], None]):
    """Send messages one by one inside the tasks; ``error`` tells what failed for good."""
    def attempt(message_id: str, body: str) -> str | None:
        for left in reversed(range(ATTEMPTS)):
            try:
                send(message_id, body)
                return None
            except Exception as error:  # whatever the caller's publisher raises
                if not left:
                    return f"{type(error).__name__}: {error}"

    def send_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            errors = [attempt(*row) for row in zip(batch["message_id"], batch["body"])]
            yield batch.assign(error=pd.Series(errors, index=batch.index, dtype=object))
    return send_batches


def _write(messages: DataFrame, options: dict, epoch_id: int) -> str | None:
    """Write a batch to a data source, a folder sink into the batch's own folder. Returns
    the error of the last attempt, or None."""
    options = dict(options)
    fmt = options.pop("format")
    if "path" in options:
        writer = messages.write.mode("overwrite")
        options["path"] = epoch_path(options["path"], epoch_id)
    else:
        writer = messages.select(F.col("message_id").alias("key"), F.col("body").alias("value")).write
        writer = writer.mode("append")
    for left in reversed(range(ATTEMPTS)):
        try:
            writer.format(fmt).options(**options).save()
            return None
        except (PySparkException, Py4JError) as error:
            if not left:
                return str(error).splitlines()[0]


def deliver(messages: DataFrame, sink: Sink, log: str, epoch_id: int) -> DataFrame:
    """Deliver one batch, retrying failures, write every message with its error to the
    folder ``log`` and return that log."""
    spark = messages.sparkSession
    if callable(sink):
        logged = messages.mapInPandas(_send_each(sink), LOG)
        logged.write.mode("overwrite").option("compression", "zstd").parquet(log)
        return spark.read.schema(LOG).parquet(log)
    error = None
    if sink is None:
        for row in messages.select("body").toLocalIterator():
            print(row["body"])
    else:
        error = _write(messages, sink, epoch_id)
    messages.withColumn("error", F.lit(error).cast("string")).write.mode("overwrite").option("compression", "zstd").parquet(log)
    return spark.read.schema(LOG).parquet(log)


def resend(failed: DataFrame, sink: Sink, log: str, number: int) -> DataFrame:
    """Deliver the messages of a log that failed. ``number`` names the folder of this
    attempt in a folder sink and must not be that of a batch."""
    return deliver(failed.where(F.col("error").isNotNull()).drop("error"), sink, log, number)
