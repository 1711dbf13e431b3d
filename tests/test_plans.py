"""Physical plans of the batch jobs: no row-at-a-time Python UDF, no window
without a partition key, no cartesian or nested-loop join, and no shuffle into
one partition except the final merge of a global aggregate (one partial row
per task)."""

import inspect
import os
import re

import pytest

from glycolens.operators import phases
from glycolens.plans import jobs
from glycolens.session import materialize

JOBS = sorted((n, f) for n, f in inspect.getmembers(jobs, inspect.isfunction) if n.endswith("_job"))
GLOBAL_AGGREGATES = {"cohort_summary_job"}


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_shape(spark, data_root, name, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython", plan)
    assert not re.search(r"Window \[[^\n]*\], \[\]", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in GLOBAL_AGGREGATES:
        assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [jobs.decode_payloads_job, jobs.quarantine_payloads_job, jobs.waveform_summary_job])
def test_bodies_are_parsed_once(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_activity_phases_read_the_readings_once(spark, data_root, monkeypatch):
    plans = []

    def store(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, name)
    monkeypatch.setattr(phases, "materialize", store)
    found = jobs.activity_phases_job(spark, os.path.join(data_root, "sf0.001"))
    plans.append(found._jdf.queryExecution().optimizedPlan().toString())
    assert sum(plan.count("Relation [message_id") for plan in plans) == 1


@pytest.mark.parametrize("job", [jobs.explain_low_episodes_job, jobs.meal_response_job, jobs.audit_boluses_job,
                                 jobs.fit_bolus_settings_job, jobs.fit_insulin_curve_job])
def test_exploded_minutes_do_not_pass_through_the_driver(spark, data_root, job):
    found = job(spark, os.path.join(data_root, "sf0.001"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    for part in plan.split("BroadcastExchange")[1:]:
        assert "Generate explode" not in re.split(r"ShuffleQueryStage|Exchange|Join", part)[0]
