"""Bounded, repeatable samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


SPARE = 4


def _hash() -> Column:
    """Hash of the id as a number from 0 to 1."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)


def sample_ids(rows: DataFrame, most: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``most`` ids, chosen by hash, so that any split of the rows gives the same.

    Only the rows with the smallest hashes, a few times as many as asked for, are
    sorted, so the work after the scan doesn't grow with the table."""
    ids = rows.select(F.col(id_col).alias("doc_id")).where("doc_id is not null")
    share = SPARE * most / max(1, ids.count())
    return ids.where(_hash() < share).orderBy(_hash(), "doc_id").limit(most).distinct()


def sample_by_class(rows: DataFrame, class_col: str, most: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``most`` ids of every class, chosen in the same way, with their rank in the class.

    The counts, one row per class, are broadcast, so no class is gathered in one task."""
    order = Window.partitionBy("class").orderBy(_hash(), "doc_id")
    ids = rows.select(F.col(id_col).alias("doc_id"), F.col(class_col).alias("class")).dropna()
    counts = ids.groupBy("class").agg((F.lit(float(SPARE * most)) / F.count("*")).alias("share"))
    return (ids.join(F.broadcast(counts), "class").where(_hash() < F.col("share")).drop("share")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .dropDuplicates(["doc_id"]))
