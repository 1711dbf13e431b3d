"""Repeats of a message across the batches of a stream.

A bus delivers messages more than once. A copy is dropped when a copy of the same
message was kept at most 15 minutes before it. Within a micro-batch copies are
compared in time order, whatever order the files came in; what was kept in the last
minutes of earlier batches is stored next to the stream's checkpoint, one folder per
batch. A replayed batch reads the same folder again and so keeps the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycolens.sources.tables import path_exists

REPEAT_WINDOW = "15 minutes"


def epoch_path(table: str, epoch_id: int) -> str:
    """Folder of one micro-batch; writing it again replaces it."""
    return f"{table.rstrip('/')}/epoch={epoch_id:012d}"


def _keep(kept: Column, copy: Column, time: str) -> Column:
    """Append ``copy`` unless one of ``kept`` is at most the window older."""
    window = F.expr(f"interval {REPEAT_WINDOW}")
    last = F.element_at(kept, -1)
    first = (F.size(kept) == 0) | ~copy["new"]
    return F.when(first, F.concat(kept, F.array(copy))).when(
        copy[time] > last[time] + window, F.concat(kept, F.array(copy))).otherwise(kept)


def drop_repeats(batch: DataFrame, earlier: DataFrame | None, time: str, tie: str) -> DataFrame:
    """Rows of ``batch`` that do not repeat a kept one.

    Copies of a message are taken in order of ``time``; at the same time those kept by
    earlier batches come first, then it goes by ``tie``. ``earlier`` holds the
    ``message_id`` and ``time`` of rows kept by earlier batches."""
    rows = batch.withColumn("new", F.lit(True))
    if earlier is not None:
        rows = rows.unionByName(earlier.select("message_id", time).withColumn("new", F.lit(False)),
                                allowMissingColumns=True)
    order = list(dict.fromkeys([time, "new", tie]))
    copy = F.struct(*order, *[c for c in batch.columns if c not in order])
    copies = rows.groupBy("message_id").agg(F.array_sort(F.collect_list(copy)).alias("copies"))
    kept = F.aggregate("copies", F.slice("copies", 1, 0), lambda acc, x: _keep(acc, x, time))
    return (copies.select(F.inline(F.filter(kept, lambda x: x["new"])))
            .select(*batch.columns))


def keep_new_messages(batch: DataFrame, epoch_id: int, state: str, time: str, tie: str,
                      store: Callable[[DataFrame], DataFrame]) -> None:
    """Drop repeats from one micro-batch, hand the rest to ``store``, which writes them
    and returns the written table, and remember the newest of them in ``state``."""
    spark = batch.sparkSession
    before = epoch_path(state, epoch_id - 1)
    earlier = spark.read.parquet(before) if path_exists(spark, before) else None
    kept = store(drop_repeats(batch, earlier, time, tie)).select("message_id", time)
    if earlier is not None:
        kept = kept.unionByName(earlier)
    newest = F.timestamp_micros(F.lit(kept.agg(F.max(F.unix_micros(time))).first()[0]).cast("long"))
    recent = kept.where(F.col(time) >= newest - F.expr(f"interval {REPEAT_WINDOW}"))
    recent.write.mode("overwrite").parquet(epoch_path(state, epoch_id))
