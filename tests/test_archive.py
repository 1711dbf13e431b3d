"""Compaction of the readings archive."""

import pytest
from pyspark.sql import functions as F

from glycolens.plans import jobs
from glycolens.sources import archive
from glycolens.sources.tables import load


def test_compaction_keeps_every_row(spark, odd, tmp_path, monkeypatch):
    table, path = load(spark, odd, "readings"), str(tmp_path / "archive")
    table = table.where("arrival_ts < '2025-03-20'")
    archive.store_hourly(table.where("arrival_ts < '2025-03-10 12:00:00'"), path)

    def same():
        stored = archive.read_archive(spark, path)
        want = table.where(F.col("arrival_ts") < last)
        return stored.exceptAll(want).count() == want.exceptAll(stored).count() == 0

    last = "2025-03-10 12:00:00"
    assert same()
    with monkeypatch.context() as broken:  # a run that stops before it publishes changes nothing
        broken.setattr(archive, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.compact_archive(spark, path)
    assert same()
    archive.compact_archive(spark, path)
    assert same() and archive.archive_folders(spark, path)[0] == []
    archive.store_hourly(table.where("arrival_ts >= '2025-03-10 12:00:00'"), path)
    last = "2025-03-20"
    assert same()
    archive.compact_archive(spark, path, rows_per_file=50)
    archive.compact_archive(spark, path)
    assert same()


def test_job_counts_files(spark, odd):
    rows = jobs.compact_archive_job(spark, odd).collect()
    table = load(spark, odd, "readings")
    assert sum(r.readings for r in rows) == table.count() and len(rows) == table.select(F.to_date("arrival_ts")).distinct().count()
    assert all(1 <= r.files_after <= r.files_before for r in rows) and any(r.files_after < r.files_before for r in rows)
