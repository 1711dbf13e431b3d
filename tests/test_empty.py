"""Every batch and stream job runs on tables that exist but hold no rows,
returning no rows (a global summary returns its one row of zero counts)."""

import inspect

import pytest

from glycolens.plans import jobs
from glycolens.sources.tables import SCHEMAS
from glycolens.streaming import jobs as stream_jobs

JOBS = sorted((n, f) for m in (jobs, stream_jobs)
              for n, f in inspect.getmembers(m, inspect.isfunction) if n.endswith("_job"))
ONE_ROW = {"cohort_summary_job"}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_on_empty_tables(spark, empty_tables, name, job):
    rows = job(spark, empty_tables).collect()
    assert len(rows) == (1 if name in ONE_ROW else 0)
