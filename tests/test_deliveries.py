"""Streams over messages: repeats, restarts, sinks and replay files."""

import json
import os
from datetime import UTC, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import Row

from glycolens.sources import payloads as pl
from glycolens.sources import replay
from glycolens.sources.tables import load, load_stream
from glycolens.streaming import jobs as streams
from glycolens.streaming import publish

START = datetime(2025, 3, 3, 12, tzinfo=UTC)


def _message(offset, message_id, minute, glucose=100):
    """A made-up bus message."""
    body = {"meta": {"message_id": message_id, "device_id": "a", "timestamp": "2025-03-03T12:00:00Z"},
            "metabolics": {"glucose_mgdl": glucose}}
    return offset, START + timedelta(minutes=minute), json.dumps(body)


def _add_file(spark, folder, name, rows):
    """One Parquet file in a stream's folder, later names with later times."""
    frame = pd.DataFrame(rows, columns=["msg_offset", "publish_ts", "body"])
    frame["publish_ts"] = frame["publish_ts"].astype("datetime64[us, UTC]")
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/part-{name}.parquet"
    frame.to_parquet(path)
    os.utime(path, (1_700_000_000 + name, 1_700_000_000 + name))


def test_ingest_keeps_the_earliest_copy_over_files_and_restarts(spark, tmp_path):
    bus, out = f"{tmp_path}/payloads.parquet", f"{tmp_path}/out"

    def run(files=None):
        streams.start_ingest(load_stream(spark, str(tmp_path), "payloads", files), f"{out}/readings",
                             f"{out}/quarantine", f"{out}/checkpoint", available_now=True)
        return sorted(r.msg_offset for r in pl.read_curated(spark, f"{out}/readings").collect())

    filler = [_message(100 + i, f"f{i}", 0) for i in range(300)]
    _add_file(spark, bus, 1, [_message(1, "x", 0), _message(2, "y", 1)])
    _add_file(spark, bus, 2, [*filler, _message(3, "x", 5), _message(4, "y", 17), (5, START, "{broken")])
    kept = [1, 2, 4, *range(100, 400)]  # 3 repeats 1; 4 comes 16 minutes after 2
    assert run() == kept
    assert run() == kept
    _add_file(spark, bus, 3, [_message(6, "y", 20), _message(7, "z", 20)])
    _add_file(spark, bus, 4, [_message(8, "z", 21), _message(9, "y", 33)])
    assert run(files=1) == sorted([*kept, 7, 9])  # 6 and 8 repeat messages of earlier batches
    assert [r.msg_offset for r in spark.read.parquet(f"{out}/quarantine").collect()] == [5]


MESSAGES = [("a", START, "{}"), ("b", START, "{}")]


def test_failed_deliveries_are_kept_and_sent_again(spark, tmp_path):
    messages = spark.createDataFrame(MESSAGES, publish.MESSAGES)
    sent = str(tmp_path)

    def send(message_id, body):
        with open(f"{sent}/{message_id}", "a") as file:
            file.write("x")
        if message_id == "b" and not os.path.exists(f"{sent}/open"):
            raise ConnectionError("closed")

    log = {r.message_id: r.error for r in publish.deliver(messages, send, f"{sent}/log", 0).collect()}
    assert log == {"a": None, "b": "ConnectionError: closed"}
    assert os.path.getsize(f"{sent}/b") == publish.ATTEMPTS
    open(f"{sent}/open", "w").close()
    again = publish.resend(spark.read.parquet(f"{sent}/log"), send, f"{sent}/log2", 1).collect()
    assert [(r.message_id, r.error) for r in again] == [("b", None)]


def test_sinks_by_configuration(spark, tmp_path, capsys):
    messages = spark.createDataFrame(MESSAGES, publish.MESSAGES)
    publish.deliver(messages, None, f"{tmp_path}/log0", 0)
    assert capsys.readouterr().out.count("{}") == 2
    publish.deliver(messages, {"format": "json", "path": f"{tmp_path}/out"}, f"{tmp_path}/log1", 0)
    assert spark.read.json(f"{tmp_path}/out").count() == 2
    failed = publish.deliver(messages, {"format": "no-such-source"}, f"{tmp_path}/log2", 0)
    assert failed.where("error is not null").count() == 2


def test_publish_stream_delivers_first_arrivals(spark, odd):
    got = streams.stream_publish_payloads_job(spark, odd)
    first = pl.first_arrivals(load(spark, odd, "readings"))
    want = first.select("message_id", "arrival_ts", pl.encode_body().alias("body"))
    assert want.exceptAll(got).count() == 0
    assert got.groupBy("message_id", "arrival_ts").count().where("count > 1").count() == 0


def _readings_in_files(spark, folder, base):
    """Sixty readings that arrive within ten minutes, in files that repeat the last ones of the file before."""
    readings = load(spark, base, "readings")
    table = [Row(**r.asDict() | {"arrival_ts": START + timedelta(seconds=10 * i)})
             for i, r in enumerate(readings.dropDuplicates(["message_id"]).orderBy("message_id").limit(60).collect())]
    os.makedirs(f"{folder}/readings.parquet")
    for name, rows in enumerate([table[:40], table[30:], table[50:]]):
        spark.createDataFrame(rows, readings.schema).coalesce(1).write.parquet(f"{folder}/{name}")
        part, = (f for f in os.listdir(f"{folder}/{name}") if f.endswith(".parquet"))
        os.rename(f"{folder}/{name}/{part}", path := f"{folder}/readings.parquet/{name}.parquet")
        os.utime(path, (1_700_000_000 + name, 1_700_000_000 + name))
    return table


def test_copies_in_later_batches_are_not_published_again(spark, odd, tmp_path):
    table = _readings_in_files(spark, str(tmp_path), odd)
    stream = load_stream(spark, str(tmp_path), "readings", 1)
    streams.start_publish(stream, f"{tmp_path}/log", f"{tmp_path}/checkpoint",
                          {"format": "parquet", "path": f"{tmp_path}/out"}, available_now=True)
    sent = [r.message_id for r in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert len(os.listdir(f"{tmp_path}/log")) >= 3
    assert sorted(sent) == sorted({r.message_id for r in table})


def test_routes_of_a_stream_equal_those_of_the_table(spark, odd, tmp_path):
    table = load(spark, odd, "readings")
    routes = load(spark, odd, "routes")
    first = pl.match_routes(pl.first_arrivals(table), routes)
    got = streams.stream_route_payloads_job(spark, odd)
    assert first.count() and first.exceptAll(got.select(*first.columns)).count() == 0
    assert got.groupBy("route_name", "message_id", "arrival_ts").count().where("count > 1").count() == 0
    _readings_in_files(spark, str(tmp_path), odd)

    def run():
        streams.start_routes(load_stream(spark, str(tmp_path), "readings", 1), routes, f"{tmp_path}/log", f"{tmp_path}/checkpoint",
                             lambda name: {"format": "parquet", "path": f"{tmp_path}/out/{streams.folder_name(name)}"}, True)
        return streams.read_routed(routes, f"{tmp_path}/out")
    small = load(spark, str(tmp_path), "readings")
    want = pl.match_routes(pl.first_arrivals(small), routes)
    for _ in range(2):  # a restart adds nothing
        got = run().select(*want.columns)
        assert want.exceptAll(got).count() == got.exceptAll(want).count() == 0


@pytest.mark.parametrize("job", [streams.stream_publish_payloads_job, streams.stream_route_payloads_job])
def test_repeats_are_dropped_once_for_all_sinks(spark, odd, monkeypatch, job):
    plans = []

    def deliver(messages, *rest):
        plans.append(messages._jdf.queryExecution().executedPlan().toString())
        return publish.deliver(messages, *rest)
    monkeypatch.setattr(streams, "deliver", deliver)
    assert job(spark, odd).count() and plans
    assert not [plan for plan in plans if "Aggregate" in plan or "InMemoryTableScan" in plan]


def test_health_of_every_batch(spark, tmp_path, caplog, monkeypatch):
    bus, out = f"{tmp_path}/payloads.parquet", f"{tmp_path}/out"

    def run():
        streams.start_ingest(load_stream(spark, str(tmp_path), "payloads", 1), f"{out}/readings", f"{out}/quarantine",
                             f"{out}/checkpoint", True, f"{out}/health")
        return [tuple(r)[:5] for r in spark.read.schema(streams.HEALTH).parquet(f"{out}/health").orderBy("batch").collect()]

    _add_file(spark, bus, 1, [_message(1, "x", 0), (2, START, "{broken"), _message(3, "x", 1)])
    _add_file(spark, bus, 2, [(4, START, "")])
    assert run() == [(0, 1, 3, 3, 1), (1, 4, 4, 1, 1)]
    monkeypatch.setattr(streams, "TRIGGER_SECONDS", 0)
    _add_file(spark, bus, 3, [_message(5, "y", 2)])
    assert run() == [(0, 1, 3, 3, 1), (1, 4, 4, 1, 1), (2, 5, 5, 1, 0)]
    assert "ingest batch 2 took" in caplog.text


@pytest.fixture(scope="module")
def replayed(spark, odd, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("replay") / "messages")
    return replay.write_replay(load(spark, odd, "payloads"), path), path


def test_replay_files_are_in_order(spark, replayed):
    messages, path = replayed
    files = [pd.read_parquet(f"{path}/{f}") for f in sorted(os.listdir(path)) if f.endswith(".parquet")]
    rows = pd.concat(files)
    assert list(rows.seq) == list(range(1, len(rows) + 1))
    assert list(zip(rows.ts, rows.message_id)) == sorted(zip(rows.ts, rows.message_id))


def test_replay_decodes_to_the_same_values(spark, odd, replayed):
    messages, _ = replayed
    archive = load(spark, odd, "payloads")
    again = messages.selectExpr("seq as msg_offset", "ts as publish_ts", "body")
    columns = [c for c in pl.decode_payloads(archive).columns if c != "msg_offset"]
    kept = archive.join(pl.ingest_payloads(archive).select("msg_offset"), "msg_offset")
    old, new = (pl.decode_payloads(p).select(*columns) for p in (kept, again))
    assert old.exceptAll(new).count() == 0 and new.count() == old.count()
    assert replay.replay_payloads(again).select("body").exceptAll(messages.select("body")).count() == 0
