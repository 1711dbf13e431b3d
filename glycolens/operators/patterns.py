"""Glucose patterns that come before lows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycolens.functions import physiology as ph
from glycolens.operators.series import MINUTES_PER_DAY, minute_series
from glycolens.session import materialize

STEPS = (15, 10, 5, 0)  # minutes before a case at which its pattern looks
AHEAD = 30


def low_warning_patterns(readings: DataFrame) -> DataFrame:
    """How often a low follows within 30 minutes, by glucose level and the trends of the last 15.

    Every reading is put into words once (its level and three trends), and the words are
    counted over all patients, so no two readings are compared. ``lift`` is the share of
    lows after a pattern against that after any."""
    ms = (minute_series(readings, ["glucose_mgdl"]).where("glucose_mgdl between 40 and 600")
          .select("device_id", "minute_no", F.col("glucose_mgdl").alias("g")))

    def day(shift: int) -> F.Column:
        return F.floor((F.col("minute_no") + shift) / MINUTES_PER_DAY)

    # A reading also stands in the day before or after where that day's cases look at it.
    days = ms.withColumn("day", F.explode(F.array_distinct(F.array(day(0), day(STEPS[0]), day(-AHEAD)))))
    order = Window.partitionBy("device_id", "day").orderBy("minute_no")
    seen = {f"g{k}": F.first("g").over(order.rangeBetween(-k, -k)) for k in STEPS[:-1]}
    cases = (days.withColumns(seen | {"g0": F.col("g"), "next": F.min("g").over(order.rangeBetween(1, AHEAD))})
             .where((F.col("day") == day(0)) & (F.col("g") >= ph.LOW_GLUCOSE))
             .dropna(subset=[*seen, "next"]))
    trends = [ph.trend_arrow((F.col(f"g{b}") - F.col(f"g{a}")) / float(a - b)) for a, b in zip(STEPS, STEPS[1:])]
    level = (F.floor(F.col("g") / 10) * 10).cast("int")
    counts = materialize(
        cases.groupBy(level.alias("level"), F.concat_ws(",", *trends).alias("pattern"))
        .agg(F.count("*").alias("cases"), F.count_distinct("device_id").alias("devices"),
             F.count_if(F.col("next") < ph.LOW_GLUCOSE).alias("followed")), "pattern-counts")
    overall = counts.agg(F.sum("followed") / F.sum("cases")).first()[0]
    lift = F.col("share") / overall if overall else F.lit(None).cast("double")
    return counts.withColumn("share", F.col("followed") / F.col("cases")).withColumn("lift", lift)


LOW_WARNING_PATTERNS_SQL = """
with r as (select * from readings qualify row_number() over (partition by message_id order by arrival_ts) = 1),
ms as (select device_id, floor(epoch(ts) / 60)::bigint as m, glucose_mgdl as g from r
       qualify row_number() over (partition by device_id, floor(epoch(ts) / 60) order by ts desc, message_id desc) = 1),
v as (select * from ms where g between 40 and 600),
c as (select a.device_id, a.g, (b.g - e.g) / 5.0 as t1, (d.g - b.g) / 5.0 as t2, (a.g - d.g) / 5.0 as t3,
             (select min(n.g) from v n where n.device_id = a.device_id and n.m between a.m + 1 and a.m + 30) as next
      from v a join v d on d.device_id = a.device_id and d.m = a.m - 5
      join v b on b.device_id = a.device_id and b.m = a.m - 10
      join v e on e.device_id = a.device_id and e.m = a.m - 15
      where a.g >= 70),
w as (select device_id, (g // 10 * 10)::int as level, next, list_aggregate(list_transform([t1, t2, t3], lambda x:
        case when x > 5 then 'RISING_QUICKLY' when x > 2 then 'RISING' when x < -5 then 'FALLING_QUICKLY'
             when x < -2 then 'FALLING' else 'STABLE' end), 'string_agg', ',') as pattern
      from c where next is not null)
select level, pattern, count(*) as cases, count(distinct device_id) as devices, count(*) filter (next < 70) as followed,
       count(*) filter (next < 70) / count(*) as share,
       share / nullif((select count(*) filter (next < 70) / count(*) from w), 0) as lift
from w group by 1, 2
"""
