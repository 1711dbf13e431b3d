"""Carried model state snapshots: the newest state per device and the
migration of legacy rows to the two-pool schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycolens.sources.tables import STATES

STATE_COLUMNS = [f.name for f in STATES.fields]

# Defaults for missing state values: glucose (mg/dL), carbs (g), insulin (U).
DEFAULT_GLUCOSE = 110.0
DEFAULT_CARBS = 0.0
DEFAULT_INSULIN = 0.5
# Split of a legacy single pool into rapid-acting and basal insulin.
LEGACY_RAPID_SHARE = 0.9
LEGACY_BASAL_SHARE = 0.1
# Fill-in for a missing pool when the other one is present.
DEFAULT_BASAL = 0.4
DEFAULT_RAPID = 0.1


def latest_state(states: DataFrame) -> DataFrame:
    """The row with the greatest ts per device, all columns unchanged.

    ``max_by`` over a struct is a partial aggregation: each task keeps one
    candidate per device before the shuffle, so a device with many snapshots
    costs no more than one row per task."""
    others = [c for c in states.columns if c != "device_id"]
    return (states.groupBy("device_id")
            .agg(F.max_by(F.struct(*others), F.col("ts")).alias("_s"))
            .select("device_id", *[F.col(f"_s.{c}").alias(c) for c in others]))


def version_path(table: str, number: int) -> str:
    """Folder of one version of a snapshot table."""
    return f"{table.rstrip('/')}/v{number:012d}"


def latest_version(spark: SparkSession, table: str) -> int | None:
    """Number of the newest complete version of a snapshot table."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(table).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path(table)):
        return None
    done = [entry.getPath().getName() for entry in files.listStatus(path(table))
            if entry.isDirectory() and files.exists(path(entry.getPath(), "_SUCCESS"))]
    return int(max(done)[1:]) if done else None


def read_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version: one carried state per device."""
    number = latest_version(spark, table)
    return None if number is None else spark.read.schema(STATES).parquet(version_path(table, number))


def write_snapshot(states: DataFrame, table: str) -> DataFrame:
    """Replace the snapshot table by the latest state per device and return it.

    Every snapshot is a new version folder, which counts only once Spark has
    marked it complete. If a write fails, readers keep the version before."""
    spark = states.sparkSession
    number = latest_version(spark, table)
    (latest_state(states).write.mode("overwrite")
     .parquet(version_path(table, 0 if number is None else number + 1)))
    return read_snapshot(spark, table)


def upgrade_states(states: DataFrame) -> DataFrame:
    """Migrate mixed legacy and current state rows to the two-pool schema.

    Missing glucose, carbs and insulin get defaults; a legacy row (no pool)
    splits its insulin 90% rapid-acting and 10% basal; a row with one pool
    gets the default for the other; the total is then recomputed."""
    rapid, basal = F.col("insulin_rapid_acting_units"), F.col("insulin_basal_units")
    iob = F.coalesce(F.col("insulin_on_board_units"), F.lit(DEFAULT_INSULIN))
    legacy = rapid.isNull() & basal.isNull()
    new_rapid = (F.when(legacy, F.lit(LEGACY_RAPID_SHARE) * iob)
                 .otherwise(F.coalesce(rapid, F.lit(DEFAULT_RAPID))))
    new_basal = (F.when(legacy, F.lit(LEGACY_BASAL_SHARE) * iob)
                 .otherwise(F.coalesce(basal, F.lit(DEFAULT_BASAL))))
    # All new values are computed from the input row in one step, so that no
    # expression sees a column another one has already replaced.
    return (states.distinct()
            .withColumns({
                "legacy": legacy,
                "glucose_true_mgdl": F.coalesce("glucose_true_mgdl", F.lit(DEFAULT_GLUCOSE)),
                "carbs_in_stomach_grams": F.coalesce("carbs_in_stomach_grams", F.lit(DEFAULT_CARBS)),
                "insulin_rapid_acting_units": new_rapid,
                "insulin_basal_units": new_basal,
                "insulin_on_board_units": new_rapid + new_basal,
            })
            .select(*STATE_COLUMNS, "legacy"))


LATEST_STATE_SQL = """
select * from states qualify row_number() over (partition by device_id order by ts desc) = 1
"""

UPGRADE_STATES_SQL = """
with s as (select distinct * from states),
x as (select *, insulin_rapid_acting_units is null and insulin_basal_units is null as legacy,
             coalesce(insulin_on_board_units, 0.5) as iob from s),
y as (select * exclude (insulin_rapid_acting_units, insulin_basal_units, glucose_true_mgdl, carbs_in_stomach_grams,
                        insulin_on_board_units),
             coalesce(glucose_true_mgdl, 110.0) as glucose_true_mgdl,
             coalesce(carbs_in_stomach_grams, 0.0) as carbs_in_stomach_grams,
             case when legacy then 0.9 * iob else coalesce(insulin_rapid_acting_units, 0.1) end as insulin_rapid_acting_units,
             case when legacy then 0.1 * iob else coalesce(insulin_basal_units, 0.4) end as insulin_basal_units
      from x)
select device_id, ts, tick, activity_mode, activity_intensity, cumulative_fatigue, glucose_true_mgdl,
       insulin_rapid_acting_units + insulin_basal_units as insulin_on_board_units, carbs_in_stomach_grams,
       insulin_rapid_acting_units, insulin_basal_units, meal_flags_date, breakfast_eaten, lunch_eaten,
       dinner_eaten, last_meal_ts, legacy
from y
"""
