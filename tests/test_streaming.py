"""Streams against their batch counterparts.

The tables are copied, sorted by event time and split into several files, so
a file stream reads them over several micro-batches with nothing late; every
row a stream emits must then equal the batch result for the same key.
"""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from conftest import assert_same
from glycolens.sources.tables import DOSES, MEALS, READINGS, load, load_stream
from glycolens.streaming import jobs as streams
from glycolens.streaming.features import start_features


def _split_sorted(src: str, dst: str, table: str, order: str, parts: int) -> None:
    data = pq.read_table(os.path.join(src, f"{table}.parquet")).sort_by(order)
    folder = os.path.join(dst, f"{table}.parquet")
    os.makedirs(folder)
    size = -(-data.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        # A file stream takes new files in modification-time order; files
        # written within one clock tick would otherwise be read in any order.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def sorted_tables(tmp_path_factory, data_root):
    """The odd tables sorted by ts; readings in six files, logs in three."""
    dst = str(tmp_path_factory.mktemp("sorted"))
    src = os.path.join(data_root, "odd")
    _split_sorted(src, dst, "readings", "ts", 6)
    _split_sorted(src, dst, "meals", "ts", 3)
    _split_sorted(src, dst, "doses", "ts", 3)
    pq.write_table(pq.read_table(os.path.join(src, "profiles.parquet")),
                   os.path.join(dst, "profiles.parquet"))
    return dst


def test_features_resume_after_restart(spark, sorted_tables, tmp_path):
    """Stopping after part of the input and restarting from the checkpoint
    gives the same rows as one uninterrupted run, none repeated."""
    base = sorted_tables
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    staged = tmp_path / "staged"
    for t in ("readings", "meals", "doses"):
        (staged / f"{t}.parquet").mkdir(parents=True)
    names = {t: sorted(os.listdir(os.path.join(base, f"{t}.parquet"))) for t in ("readings", "meals", "doses")}

    def run():
        start_features(load_stream(spark, str(staged), "readings", 1),
                       load_stream(spark, str(staged), "meals", 1),
                       load_stream(spark, str(staged), "doses", 1), load(spark, base, "profiles"),
                       out, cp, available_now=True)

    def stage(t, name):
        os.link(os.path.join(base, f"{t}.parquet", name), staged / f"{t}.parquet" / name)

    for t in names:
        for name in names[t][: len(names[t]) // 2]:
            stage(t, name)
    run()
    first = spark.read.parquet(out).count()
    for t in names:
        for name in names[t][len(names[t]) // 2:]:
            stage(t, name)
    run()
    resumed = spark.read.parquet(out)
    assert first < resumed.count()
    assert resumed.groupBy("device_id", "minute").count().where("count > 1").count() == 0
    whole_out, whole_cp = str(tmp_path / "whole"), str(tmp_path / "whole_cp")
    start_features(load_stream(spark, base, "readings", 1), load_stream(spark, base, "meals", 1),
                   load_stream(spark, base, "doses", 1), load(spark, base, "profiles"),
                   whole_out, whole_cp, available_now=True)
    whole = spark.read.parquet(whole_out)
    cols = ["device_id", "minute", "fatigue", "rapid", "basal", "carbs_on_board", "dose_sum"]
    common = whole.join(resumed.select("device_id", "minute"), ["device_id", "minute"])
    assert common.count() == resumed.count()
    assert_same(resumed.select(*cols).toPandas(), common.select(*cols).toPandas(), rel=1e-9)


def test_idle_devices_leave_the_feature_state(spark, tmp_path):
    """Three made-up devices: one sends all the time, one returns after 40 days, one never does."""
    start = dt.datetime(2025, 3, 4, 12, 0)
    hours = [0, 40 * 24, 40 * 24 + 1, 40 * 24 + 2, 40 * 24 + 3]
    senders = [("steady", "returns", "gone"), ("steady",), ("steady",), ("steady", "returns"), ("steady",)]
    for table, schema in (("readings", READINGS), ("meals", MEALS), ("doses", DOSES)):
        (tmp_path / f"{table}.parquet").mkdir()
        for i, (hour, devices) in enumerate(zip(hours, senders)):
            ts = start + dt.timedelta(hours=hour)
            rows = [{"message_id": f"{device}-{i}", "device_id": device, "ts": ts, "arrival_ts": ts,
                     "glucose_mgdl": 100 + i, "activity_intensity": 0.5} for device in devices]
            path = tmp_path / f"{table}.parquet" / f"part-{i}.parquet"
            pq.write_table(spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows],
                                                 schema).toArrow(), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    profiles = spark.createDataFrame([("steady", 1.0)], "patient_id string, insulin_sensitivity_factor double")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    start_features(*(load_stream(spark, str(tmp_path), t, 1) for t in ("readings", "meals", "doses")), profiles,
                   out, cp, available_now=True)

    got = {(x["device_id"], x["glucose_mgdl"]): x for x in spark.read.parquet(out).collect()}
    assert set(got) == {("steady", 100), ("steady", 101), ("steady", 102), ("steady", 103),
                        ("returns", 100), ("returns", 103), ("gone", 100)}
    assert got["steady", 103]["rate"] == pytest.approx(1 / 60)
    assert got["steady", 103]["trend"] == "STABLE"
    first, again = got["returns", 100], got["returns", 103]
    assert again["rate"] is None and again["trend"] is None
    assert (again["rapid"], again["basal"], again["fatigue"]) == (first["rapid"], first["basal"], first["fatigue"])

    operator = (spark.read.format("state-metadata").load(cp)
                .where("operatorName like 'transformWithState%'").first()["operatorId"])
    kept = (spark.read.format("statestore").option("operatorId", operator).option("stateVarName", "models")
            .load(cp).select("key.device_id").collect())
    assert {x["device_id"] for x in kept} == {"steady", "returns"}


def _rows(df, cols):
    return df.select(*cols).toPandas()


def test_throughput_stream_equals_batch(spark, data_root):
    from glycolens.plans import jobs
    base = os.path.join(data_root, "odd")
    cols = ["minute", "messages", "devices", "max_delay_s", "delayed"]
    assert_same(_rows(streams.stream_throughput_job(spark, base), cols),
                _rows(jobs.throughput_report_job(spark, base), cols))


def test_latest_state_stream_equals_batch(spark, sorted_tables, data_root, tmp_path):
    """Snapshots merged batch by batch, in an order where older snapshots
    arrive after newer ones, end equal to the batch snapshot."""
    from glycolens.sources.states import latest_state
    src = os.path.join(data_root, "odd")
    data = pq.read_table(os.path.join(src, "states.parquet")).sort_by([("ts", "descending")])
    folder = tmp_path / "states.parquet"
    folder.mkdir()
    size = -(-data.num_rows // 4)
    for i in range(4):
        pq.write_table(data.slice(i * size, size), str(folder / f"part-{i:03d}.parquet"))
    streams.start_latest_state(load_stream(spark, str(tmp_path), "states", 1),
                               str(tmp_path / "snap"), str(tmp_path / "cp"), available_now=True)
    got = streams.read_snapshot(spark, str(tmp_path / "snap"))
    want = latest_state(load(spark, src, "states"))
    cols = want.columns
    assert_same(_rows(got, cols), _rows(want, cols))


def test_vitals_windows_match_batch(spark, data_root):
    """With the table read in one micro-batch nothing is late: every emitted
    window equals the batch aggregate, and only the last open windows are
    held back."""
    from pyspark.sql import functions as F
    from glycolens.operators.series import first_copies
    base = os.path.join(data_root, "odd")
    got = streams.stream_vitals_job(spark, base)
    r = first_copies(load(spark, base, "readings"))
    g = F.col("glucose_mgdl")
    want = (r.groupBy("device_id", F.window("ts", "5 minutes").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg(g).alias("glucose_mean"),
                 F.avg("heart_rate_bpm").alias("hr_mean"), F.min(g).alias("glucose_min"),
                 F.max(g).alias("glucose_max")))
    cols = want.columns
    emitted = want.join(got.select("device_id", "window_start"), ["device_id", "window_start"])
    assert_same(_rows(got, cols), _rows(emitted, cols))
    last = r.agg(F.max("ts")).first()[0]
    held = want.where(F.col("window_start") > F.lit(last) - F.expr("interval 25 minutes"))
    assert got.count() >= want.count() - held.count()


def test_episode_stream_matches_batch(spark, data_root):
    from glycolens.operators import timeseries as tsr
    base = os.path.join(data_root, "odd")
    got = streams.stream_episodes_job(spark, base)
    want = tsr.low_glucose_episodes(load(spark, base, "readings"))
    cols = ["device_id", "start_minute", "end_minute", "minutes", "nadir"]
    emitted = want.join(got.select("device_id", "start_minute"), ["device_id", "start_minute"])
    assert got.count() == emitted.count()
    assert_same(_rows(got, cols), _rows(emitted, cols))
    assert got.count() >= want.count() - 25


def _run_in_two_parts(source: str, staged, table: str, run) -> None:
    """Run a stream over the first half of a table's files, then, restarted, over all."""
    names = sorted(os.listdir(os.path.join(source, f"{table}.parquet")))
    (staged / f"{table}.parquet").mkdir(parents=True)
    for part in (names[:len(names) // 2], names[len(names) // 2:]):
        for name in part:
            os.link(os.path.join(source, f"{table}.parquet", name), staged / f"{table}.parquet" / name)
        run()


@pytest.mark.parametrize("kind", ["vitals", "episodes"])
def test_windows_resume_after_restart(spark, sorted_tables, tmp_path, kind):
    """Over several micro-batches and a restart, every emitted row equals the batch
    result and none repeats."""
    from pyspark.sql import functions as F
    from glycolens.operators import timeseries as tsr
    from glycolens.operators.series import first_copies
    out, staged = str(tmp_path / "out"), tmp_path / "staged"

    def run():
        readings = load_stream(spark, str(staged), "readings", 1)
        rows = (streams.vitals_windows(readings, "5 minutes") if kind == "vitals"
                else streams.low_glucose_alerts(readings))
        (rows.writeStream.format("parquet").option("path", out).trigger(availableNow=True)
         .option("checkpointLocation", str(tmp_path / "cp")).start().awaitTermination())

    _run_in_two_parts(sorted_tables, staged, "readings", run)
    readings = load(spark, sorted_tables, "readings")
    if kind == "vitals":
        key = ["device_id", "window_start"]
        want = (first_copies(readings)
                .groupBy("device_id", F.window("ts", "5 minutes").start.alias("window_start"))
                .agg(F.count(F.lit(1)).alias("readings"), F.avg("glucose_mgdl").alias("glucose_mean")))
    else:
        key = ["device_id", "start_minute"]
        want = tsr.low_glucose_episodes(readings).select(*key, "end_minute", "minutes", "nadir")
    got = spark.read.parquet(out)
    assert got.groupBy(*key).count().where("count > 1").count() == 0
    assert got.count() > 0.9 * want.count()
    assert_same(_rows(got, want.columns), _rows(want.join(got.select(*key), key), want.columns))


def test_latest_state_resumes_after_restart(spark, data_root, tmp_path):
    from glycolens.sources.states import latest_state
    src = os.path.join(data_root, "odd")
    _split_sorted(src, str(tmp_path / "split"), "states", "ts", 4)
    target = str(tmp_path / "snap")
    _run_in_two_parts(str(tmp_path / "split"), tmp_path / "staged", "states", lambda: streams.start_latest_state(
        load_stream(spark, str(tmp_path / "staged"), "states", 1), target, str(tmp_path / "cp"),
        available_now=True))
    want = latest_state(load(spark, src, "states"))
    assert_same(_rows(streams.read_snapshot(spark, target), want.columns), _rows(want, want.columns))


def test_coherence_stream_matches_batch(spark, data_root):
    from glycolens.operators.scoring import audit_coherence
    base = os.path.join(data_root, "odd")
    got = streams.stream_coherence_alerts_job(spark, base).dropDuplicates(["message_id"])
    want = audit_coherence(load(spark, base, "readings"))
    cols = ["message_id", "device_id", "ts", "failed_rules"]
    assert_same(_rows(got, cols), _rows(want, cols))


def test_ingest_stream_keeps_every_message(spark, data_root):
    from glycolens.plans import jobs
    base = os.path.join(data_root, "odd")
    got = streams.stream_ingest_payloads_job(spark, base)
    want = jobs.ingest_payloads_job(spark, base)
    assert got.select("message_id").distinct().count() == want.count()
    decoded = jobs.decode_payloads_job(spark, base)
    cols = ["msg_offset", "message_id", "device_id", "ts", "glucose_mgdl", "heart_rate_bpm"]
    same = decoded.join(got.select("msg_offset"), "msg_offset")
    assert_same(_rows(got, cols), _rows(same, cols))


def test_scores_stream_matches_ingest(spark, data_root):
    from glycolens.operators.scoring import score_deduplicated
    base = os.path.join(data_root, "odd")
    got = streams.stream_scores_job(spark, base)
    ingested = streams.stream_ingest_payloads_job(spark, base)
    assert got.count() == ingested.count()
    full = load(spark, base, "payloads")
    from glycolens.sources.payloads import valid_readings
    want = score_deduplicated(valid_readings(full), load(spark, base, "profiles")).join(
        got.select("msg_offset"), "msg_offset")
    cols = ["msg_offset", "message_id", "known_device", "sev", "hr_residual", "failed_rules"]
    assert_same(_rows(got, cols), _rows(want, cols))


def test_sliding_vitals_match_batch(spark, data_root):
    from pyspark.sql import functions as F
    from glycolens.operators.series import first_copies
    base = os.path.join(data_root, "odd")
    got = streams.stream_vitals_sliding_job(spark, base)
    r = first_copies(load(spark, base, "readings"))
    want = (r.groupBy("device_id", F.window("ts", "15 minutes", "5 minutes").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("glucose_mgdl").alias("glucose_mean"),
                 F.avg("heart_rate_bpm").alias("hr_mean")))
    cols = want.columns
    emitted = want.join(got.select("device_id", "window_start"), ["device_id", "window_start"])
    assert got.count() == emitted.count()
    assert_same(_rows(got, cols), _rows(emitted, cols))
    last = r.agg(F.max("ts")).first()[0]
    held = want.where(F.col("window_start") > F.lit(last) - F.expr("interval 35 minutes"))
    assert got.count() >= want.count() - held.count()


def test_combine_keeps_what_the_step_keeps():
    """The map-side combine before the stateful step changes nothing the
    step keeps: per device-minute the same reading and the same log sums.
    Events are made up: several readings a minute, tied times, copies with
    later arrivals, and null or non-positive log amounts."""
    import random

    import pandas as pd

    from glycolens.streaming import features as ft

    rng = random.Random(5)
    rows = []
    for n in range(3000):
        dev = rng.choice(["a", "b", "c"])
        us = (1_000 + rng.randint(0, 40)) * ft.US_PER_MINUTE + rng.choice([0, 5, 5, 59_999_999])
        kind = rng.choice([ft.READING] * 4 + [ft.MEAL, ft.DOSE])
        if kind == ft.READING:
            rows.append((dev, kind, f"m{rng.randint(0, 400)}", rng.choice([None, 80, 120]),
                         rng.choice([None, 0.2]), None, us + rng.randint(0, 3) * 1000, us))
        else:
            rows.append((dev, kind, None, None, None, rng.choice([None, -2.0, 0.0, 1.5, 30.0]),
                         None, us))
    pdf = pd.DataFrame(rows, columns=["device_id", "kind", "message_id", "glucose_mgdl",
                                      "activity_intensity", "amount", "arrival_us", "us"])
    pdf["ts"] = pd.to_datetime(pdf["us"], unit="us")

    def kept(frames):
        bufs = {}
        for frame in frames:
            for dev, part in frame.groupby("device_id"):
                ft._merge_rows(bufs.setdefault(dev, {}), part.reset_index(drop=True))
        return {dev: {k: v for k, v in buf.items()
                      if v["r"] is not None or v["c"] or v["u"] or v["d"]}
                for dev, buf in bufs.items()}

    combined = [f for i in range(0, len(pdf), 700) for f in ft._combine(pdf.iloc[i:i + 700])]
    assert sum(len(f) for f in combined) < len(pdf) / 2
    assert kept(combined) == kept([pdf])
