"""Stored intermediates read back with their schema and rows, empty or not."""

from pyspark.sql import functions as F

from glycolens.session import materialize


def _fields(df):
    return [(f.name, f.dataType) for f in df.schema.fields]  # Parquet reads all as nullable


def test_materialize_round_trip(spark):
    df = spark.range(50).select(F.col("id"), (F.col("id") * 1.5).alias("x"),
                                F.timestamp_seconds(F.col("id") * 60).alias("minute"))
    back = materialize(df, "round-trip")
    assert _fields(back) == _fields(df)
    assert sorted(back.collect()) == sorted(df.collect())


def test_materialize_empty(spark):
    df = spark.range(10).where(F.col("id") < 0).withColumn("x", F.lit(1.0))
    back = materialize(df, "empty")
    assert _fields(back) == _fields(df) and back.count() == 0
