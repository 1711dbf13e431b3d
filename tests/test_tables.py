"""Tables that jobs keep: merging, rerunning, failing and reading back."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from glycolens.operators import scoring
from glycolens.session import materialize
from glycolens.sources import curated, payloads, states
from glycolens.sources.tables import PAYLOADS, READINGS, STATES, load

DAY = dt.datetime(2025, 3, 3, 10)


def message(offset, name, minute=0, published=0):
    """A made-up bus message."""
    body = {"meta": {"message_id": name, "device_id": "cgm-1",
                     "timestamp": (DAY + dt.timedelta(minutes=minute)).isoformat() + "Z"}}
    return offset, DAY + dt.timedelta(seconds=published), json.dumps(body)


def test_ingest_keeps_earlier_slices(spark, tmp_path):
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    first = spark.createDataFrame([message(2, "m2", 1, 9), (3, DAY, "broken")], PAYLOADS)
    second = spark.createDataFrame([message(1, "m1"), message(4, "m2", 1, 5), (5, DAY, "[]")], PAYLOADS)
    for part in (first, second, second, first):
        payloads.run_ingest(part, good, bad)
    rows = payloads.read_curated(spark, good).select("message_id", "msg_offset").collect()
    assert sorted(map(tuple, rows)) == [("m1", 1), ("m2", 4)]
    assert sorted(r[0] for r in spark.read.parquet(bad).select("msg_offset").collect()) == [3, 5]


@pytest.mark.parametrize("body, valid", [
    ('{"a": 1}', True), ('\n {"a": 1} \n', True), ('{"a": 1, "a": 2}', True), ('{"a": 1} xyz', False),
    ('{"a": 1} {"b": 2}', False), ('{"a": 1}, {"b": 2}', False), ("[1]", False), ("", False), (None, False),
    ('{"a": 1', False), ('"{}"', False)])
def test_body_is_one_object(spark, body, valid):
    row = payloads.parse_bodies(spark.createDataFrame([(1, DAY, body)], PAYLOADS)).first()
    assert row["is_object"] is valid


@pytest.mark.parametrize("wave, want", [
    ("[1, 0.5, null]", [1.0, 0.5, None]), ('["0.5", "1"]', None), ("[true, 2]", None), ("3", None), ("[]", [])])
def test_waveforms_hold_numbers(spark, wave, want):
    body = '{"waveform_snapshots": {"ecg_short_window": %s}}' % wave
    row = payloads.decode_payloads(spark.createDataFrame([(1, DAY, body)], PAYLOADS)).first()
    assert row["ecg_short_window"] == want


def test_console_gets_every_message(spark, sf001, capsys):
    readings = load(spark, sf001, "readings").limit(90)
    payloads.write_payloads(readings)
    assert len(capsys.readouterr().out.splitlines()) == readings.select("message_id").distinct().count()


def test_routes_have_their_own_folders(spark, sf001, tmp_path):
    readings, routes = load(spark, sf001, "readings"), load(spark, sf001, "routes")
    back = payloads.write_routes(readings, routes, str(tmp_path / "routes"))
    want = payloads.route_payloads(readings, routes)
    assert back.exceptAll(want).count() == want.exceptAll(back).count() == 0
    for name, many in want.groupBy("route_name").count().collect():
        assert spark.read.parquet(str(tmp_path / "routes" / f"route_name={name}")).count() == many


def test_merging_in_batches_equals_merging_at_once(spark, sf001, tmp_path):
    readings, path = load(spark, sf001, "readings"), str(tmp_path / "table")
    want = curated.upsert_readings(readings).distinct()
    for _ in range(2):
        got = curated.merge_in_arrival_order(readings, path, days=28)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0
    files = list((tmp_path / "table").glob("event_date=*/*.parquet"))
    assert len(files) <= 2 * len(list((tmp_path / "table").glob("event_date=*")))


def test_a_merge_shuffles_its_rows_once(spark, sf001, tmp_path, monkeypatch):
    plans = []

    def store(rows, name):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return materialize(rows, name)
    monkeypatch.setattr(curated, "materialize", store)
    for _ in range(2):
        curated.merge_batch(load(spark, sf001, "readings"), str(tmp_path / "table"))
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_failed_snapshot_leaves_the_old_one(spark, sf001, tmp_path):
    rows, path = load(spark, sf001, "states"), str(tmp_path / "snapshot")
    states.write_snapshot(rows, path)
    broken = rows.withColumn("device_id", F.when(F.col("tick") >= 0, F.raise_error(F.lit("made to fail"))
                                                 .cast("string")))
    with pytest.raises(Exception, match="made to fail"):
        states.write_snapshot(broken.select(*STATES.fieldNames()), path)
    assert states.read_snapshot(spark, path).exceptAll(states.latest_state(rows)).count() == 0
    assert states.read_snapshot(spark, path).count() == rows.select("device_id").distinct().count()


def reading(ts, intensity=None):
    row = dict.fromkeys(READINGS.fieldNames())
    return row | {"message_id": str(ts), "device_id": "d", "ts": ts, "arrival_ts": ts,
                  "activity_intensity": intensity}


def test_late_weekend_hours_wrap(spark):
    row = scoring.add_time_features(spark.createDataFrame(
        [reading(dt.datetime(2025, 3, 8, 23))], READINGS)).first()
    assert row["activity_hour"] == pytest.approx(1)
