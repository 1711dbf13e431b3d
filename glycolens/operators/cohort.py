"""Start cohorts for a patient simulator, from real profiles and carried states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycolens.functions import physiology as ph
from glycolens.operators.profiles import PROFILE_BOUNDS
from glycolens.sources.states import latest_state, upgrade_states

REQUIRED = ["age", "height_cm", "weight_kg", "resting_hr_baseline", "cgm_noise_factor"]
GENDERS = {"m": "M", "male": "M", "f": "F", "female": "F"}

# State of a patient without a snapshot.
START_STATE = {"tick": 0, "activity_mode": "SLEEP", "activity_intensity": 0.0, "cumulative_fatigue": 0.0,
               "glucose_true_mgdl": 105.0, "carbs_in_stomach_grams": 0.0,
               "insulin_rapid_acting_units": 0.1, "insulin_basal_units": 0.4,
               "breakfast_eaten": False, "lunch_eaten": False, "dinner_eaten": False}
COHORT_COLUMNS = ["patient_id", "age", "gender", "height_cm", "weight_kg", "resting_hr_baseline",
                  "insulin_sensitivity_factor", "cgm_noise_factor", "restored", "state_ts", "tick",
                  "activity_mode", "activity_intensity", "cumulative_fatigue", "glucose_true_mgdl",
                  "carbs_in_stomach_grams", "insulin_rapid_acting_units", "insulin_basal_units",
                  "meal_flags_date", "breakfast_eaten", "lunch_eaten", "dinner_eaten", "last_meal_ts"]


def check_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with a clean ``gender`` and ``reasons``: why a profile cannot start a
    simulation (missing or implausible values); empty for a usable one."""
    gender = F.create_map(*[F.lit(x) for pair in GENDERS.items() for x in pair])[
        F.lower(F.trim("gender"))]
    missing = [F.when(F.col(c).isNull(), F.lit(f"{c} missing")) for c in REQUIRED]
    outside = [F.when((F.col(c) < low) | (F.col(c) > high), F.lit(f"{c} out of range"))
               for c, low, high in PROFILE_BOUNDS]
    unknown = F.when(F.col("clean_gender").isNull(), F.lit("gender unknown"))
    return (profiles.withColumns({"bmi": ph.bmi("weight_kg", "height_cm"), "clean_gender": gender})
            .withColumn("reasons", F.array_compact(F.array(unknown, *missing, *outside))))


def seed_cohort(profiles: DataFrame, states: DataFrame) -> DataFrame:
    """One row per usable profile: the cleaned profile and the newest carried state of
    the patient, or the start state where there is none (``restored`` is false)."""
    usable = (check_profiles(profiles).where(F.size("reasons") == 0)
              .withColumns({"gender": F.col("clean_gender"), "insulin_sensitivity_factor": F.coalesce(
                  "insulin_sensitivity_factor", ph.insulin_sensitivity("bmi", "age"))}))
    newest = (upgrade_states(latest_state(states))
              .withColumnsRenamed({"device_id": "patient_id", "ts": "state_ts"})
              .withColumn("_found", F.lit(True)))
    # A snapshot has all its values but the activity, so the start values fill those two
    # and the whole state of patients without a snapshot.
    filled = {name: F.coalesce(name, F.lit(value)) for name, value in START_STATE.items()}
    return (usable.join(newest, "patient_id", "left")
            .withColumns(filled | {"restored": F.coalesce("_found", F.lit(False))})
            .select(*COHORT_COLUMNS))


def write_cohort(profiles: DataFrame, states: DataFrame, path: str) -> DataFrame:
    """Write the cohort to ``<path>/cohort`` and unusable profiles with all their reasons
    to ``<path>/quarantine``; return the cohort as written."""
    cohort = seed_cohort(profiles, states)
    cohort.write.mode("overwrite").parquet(f"{path}/cohort")
    (check_profiles(profiles).where(F.size("reasons") > 0).select(*profiles.columns, "reasons")
     .write.mode("overwrite").parquet(f"{path}/quarantine"))
    return profiles.sparkSession.read.schema(cohort.schema).parquet(f"{path}/cohort")


SEED_COHORT_SQL = """
with p as (select *, weight_kg / ((height_cm / 100.0) * (height_cm / 100.0)) as bmi,
                  case when lower(trim(gender)) in ('m', 'male') then 'M'
                       when lower(trim(gender)) in ('f', 'female') then 'F' end as sex from profiles),
s as (select *, insulin_rapid_acting_units as r, insulin_basal_units as b, coalesce(insulin_on_board_units, 0.5) as iob
      from states qualify row_number() over (partition by device_id order by ts desc) = 1)
select patient_id, age, sex as gender, height_cm, weight_kg, resting_hr_baseline,
       coalesce(insulin_sensitivity_factor, least(greatest(1 - 0.02::double * greatest(0, bmi - 25)
                - 0.005::double * greatest(0, age - 30), 0.1), 1.5)) as insulin_sensitivity_factor,
       cgm_noise_factor, device_id is not null as restored, ts as state_ts, coalesce(tick, 0) as tick,
       coalesce(activity_mode, 'SLEEP') as activity_mode, coalesce(activity_intensity, 0) as activity_intensity,
       coalesce(cumulative_fatigue, 0) as cumulative_fatigue,
       case when device_id is null then 105 else coalesce(glucose_true_mgdl, 110) end as glucose_true_mgdl,
       coalesce(carbs_in_stomach_grams, 0) as carbs_in_stomach_grams,
       case when device_id is null then 0.1 when r is null and b is null then 0.9::double * iob
            else coalesce(r, 0.1) end as insulin_rapid_acting_units,
       case when device_id is null then 0.4 when r is null and b is null then 0.1::double * iob
            else coalesce(b, 0.4) end as insulin_basal_units,
       meal_flags_date, coalesce(breakfast_eaten, false) as breakfast_eaten, coalesce(lunch_eaten, false) as lunch_eaten,
       coalesce(dinner_eaten, false) as dinner_eaten, last_meal_ts
from p left join s on device_id = patient_id
where sex is not null and age between 18 and 85 and height_cm between 140 and 210 and weight_kg between 35 and 250
  and bmi between 16 and 50 and resting_hr_baseline between 40 and 100 and cgm_noise_factor between 0.5 and 2
"""
