"""Payload jobs against a plain-Python decoding of the same bodies, and
encoding against decoding (an exact round trip)."""

import datetime as dt
import json
import math
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from conftest import assert_same
from glycolens.plans import jobs
from glycolens.sources import payloads as pl
from glycolens.sources.tables import load

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
FIELDS = {"vitals": pl.VITALS, "metabolics": pl.METABOLICS, "wearable": pl.WEARABLE}
INTS = {"heart_rate_bpm", "qt_interval_ms", "resp_rate_rpm", "glucose_mgdl", "steps_per_minute"}


def py_object(body):
    if body is None or not body.lstrip().startswith("{"):
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _get(obj, group, name):
    g = obj.get(group)
    return g.get(name) if isinstance(g, dict) else None


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def py_value(obj, group, name):
    v = _get(obj, group, name)
    if name == "trend_arrow":
        return v if isinstance(v, str) else None
    if not _number(v):
        return None
    if name in INTS:
        return int(v) if float(v).is_integer() and -2**31 <= v < 2**31 else None
    return float(v)


def py_ts(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    head, frac, zone = re.match(r"^(.{19})(\.\d+)?(.*)$", text).groups()
    frac = (frac or ".0")[:7].ljust(7, "0")
    zone = "+00:00" if zone == "Z" else zone
    stamp = dt.datetime.fromisoformat(head + frac + zone).astimezone(dt.timezone.utc)
    return pd.Timestamp(stamp.replace(tzinfo=None))


def py_decode(payloads: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for off, body in zip(payloads["msg_offset"], payloads["body"]):
        obj = py_object(body)
        if obj is None:
            continue
        meta = obj.get("meta") if isinstance(obj.get("meta"), dict) else {}
        row = {"msg_offset": off,
               "message_id": meta.get("message_id") if isinstance(meta.get("message_id"), str) else None,
               "device_id": meta.get("device_id") if isinstance(meta.get("device_id"), str) else None,
               "ts": py_ts(meta.get("timestamp"))}
        for group, names in FIELDS.items():
            for n in names:
                row[n] = py_value(obj, group, n)
        waves = obj.get("waveform_snapshots")
        for w in pl.WAVEFORMS:
            arr = waves.get(w) if isinstance(waves, dict) else None
            ok = isinstance(arr, list) and all(_number(x) for x in arr)
            row[w] = [float(x) for x in arr] if ok else None
        row["has_waveforms"] = isinstance(waves, dict)
        rows.append(row)
    return pd.DataFrame(rows)


def py_reason(body):
    obj = py_object(body)
    if obj is None:
        return "malformed"
    meta = obj.get("meta") if isinstance(obj.get("meta"), dict) else {}
    mid, dev = meta.get("message_id"), meta.get("device_id")
    if not (isinstance(mid, str) and mid and isinstance(dev, str) and dev
            and py_ts(meta.get("timestamp")) is not None):
        return "missing_key"
    return None


# Made-up message bodies covering the decoding rules; not real device data.
EDGE_BODIES = [
    '{"meta":{"message_id":"m1","timestamp":"2025-03-03T01:02:03.5+01:00","device_id":"cgm-1"},'
    '"vitals":{"heart_rate_bpm":"72","hrv_sdnn":40},"metabolics":{"glucose_mgdl":101.0,"trend_arrow":" rising"}}',
    '{"meta":{"message_id":7,"timestamp":"2025-03-03T00:00:00Z","device_id":"cgm-1"}}',
    '{"meta":{"message_id":"m2","timestamp":"2025-03-03 00:00:00","device_id":"cgm-1"}}',
    '{"meta":{"message_id":"m3","timestamp":"2025-03-03T00:00:00Z","device_id":""}}',
    '{"meta":{"message_id":"m4","timestamp":"2025-03-03T00:00:00Z","device_id":"cgm-2"},"vitals":[1],'
    '"wearable":{"steps_per_minute":12.5,"accel_y_g":true},"extra":{"x":1}}',
    '{"meta":{"message_id":"m5","timestamp":"2025-03-03T00:00:00Z","device_id":"cgm-2"},'
    '"waveform_snapshots":{"ecg_short_window":[0.5,-1,2],"eda_short_window":"oops"}}',
    '{"meta":{"message_id":"m6","timestamp":"2025-03-03T00:00:00Z","device_id":"cgm-2"},"waveform_snapshots":null}',
    "[1, 2]", "null", "", "   ", '{"meta": {"message_id": "m7", "timest', "{}", None,
]


@pytest.fixture(scope="module")
def edge_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    table = pd.DataFrame({"msg_offset": range(len(EDGE_BODIES)),
                          "publish_ts": pd.Timestamp("2025-03-03 00:00:00"),
                          "body": EDGE_BODIES})
    table["msg_offset"] = table["msg_offset"].astype("int64")
    table["publish_ts"] = table["publish_ts"].astype("datetime64[us]")
    table.to_parquet(os.path.join(folder, "payloads.parquet"))
    return str(folder)


def _payloads(folder):
    return pq.read_table(os.path.join(folder, "payloads.parquet")).to_pandas()


@pytest.mark.parametrize("which", ["odd", "sf0.01", "edge"])
def test_decode_matches_python(spark, data_root, edge_folder, which):
    folder = edge_folder if which == "edge" else os.path.join(data_root, which)
    want = py_decode(_payloads(folder)).drop(columns=["has_waveforms"])
    got = jobs.decode_payloads_job(spark, folder).toPandas()
    assert_same(got, want, rel=1e-12)


@pytest.mark.parametrize("which", ["odd", "sf0.01", "edge"])
def test_quarantine_matches_python(spark, data_root, edge_folder, which):
    folder = edge_folder if which == "edge" else os.path.join(data_root, which)
    raw = _payloads(folder)
    raw["reason"] = [py_reason(b) for b in raw["body"]]
    want = raw[raw["reason"].notna()][["msg_offset", "publish_ts", "reason", "body"]]
    got = jobs.quarantine_payloads_job(spark, folder).toPandas()
    assert_same(got, want)


@pytest.mark.parametrize("which", ["odd", "edge"])
def test_ingest_matches_python(spark, data_root, edge_folder, which):
    folder = edge_folder if which == "edge" else os.path.join(data_root, which)
    raw = _payloads(folder)
    valid = raw[[py_reason(b) is None for b in raw["body"]]]
    decoded = py_decode(valid).merge(valid[["msg_offset", "publish_ts"]], on="msg_offset")
    want = (decoded.sort_values(["publish_ts", "msg_offset"])
            .drop_duplicates("message_id", keep="first"))
    got = jobs.ingest_payloads_job(spark, folder).toPandas()
    assert_same(got, want[pl.CURATED_COLUMNS], rel=1e-12)


def test_ingest_rerun_adds_nothing(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    payloads = load(spark, base, "payloads")
    curated, quarantine = str(tmp_path / "readings"), str(tmp_path / "quarantine")
    pl.run_ingest(payloads, curated, quarantine)
    first = spark.read.parquet(curated).count()
    pl.run_ingest(payloads, curated, quarantine)
    assert spark.read.parquet(curated).count() == first
    assert spark.read.parquet(curated).select("message_id").distinct().count() == first


def test_waveform_summary_matches_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    decoded = py_decode(_payloads(folder))
    rows = []
    for _, r in decoded[decoded["has_waveforms"]].iterrows():
        row = {"msg_offset": r["msg_offset"], "message_id": r["message_id"]}
        for w, prefix in [("ecg_short_window", "ecg"), ("eda_short_window", "eda")]:
            arr = r[w]
            ok = isinstance(arr, list)
            row[f"{prefix}_n"] = len(arr) if ok else None
            row[f"{prefix}_mean"] = sum(arr) / len(arr) if ok and arr else None
            row[f"{prefix}_min"] = min(arr) if ok and arr else None
            row[f"{prefix}_max"] = max(arr) if ok and arr else None
        rows.append(row)
    got = jobs.waveform_summary_job(spark, folder).toPandas()
    assert len(rows) > 0
    assert_same(got, pd.DataFrame(rows), rel=1e-9)


def _readings_values(df: pd.DataFrame) -> pd.DataFrame:
    return df[["message_id", "device_id", "ts", *pl.VITALS, *pl.METABOLICS, *pl.WEARABLE]]


def test_encode_round_trip(spark, data_root):
    """Decoding each encoded body gives back the reading's values."""
    folder = os.path.join(data_root, "odd")
    encoded = jobs.encode_payloads_job(spark, folder)
    readings = load(spark, folder, "readings").distinct()
    assert encoded.count() == readings.count()
    back = pl.decode_payloads(encoded.withColumn("msg_offset", encoded["arrival_ts"].cast("long"))
                              .withColumnRenamed("arrival_ts", "publish_ts"))
    got = back.drop("msg_offset", "ecg_short_window", "eda_short_window").distinct().toPandas()
    want = _readings_values(readings.toPandas()).drop_duplicates()
    assert_same(got, want, rel=0)
    sample = json.loads(encoded.first()["body"])
    assert set(sample) == {"meta", "vitals", "metabolics", "wearable"}
    assert set(sample["vitals"]) == set(pl.VITALS)


def test_encode_writes_nulls_and_offsets(spark):
    """Null values are written as JSON null and times carry +00:00."""
    # A made-up reading with a fractional second and null measures.
    schema = ", ".join(["message_id string", "device_id string", "ts timestamp", "arrival_ts timestamp"]
                       + [f"{n} double" for n in pl.VITALS + pl.WEARABLE]
                       + ["glucose_mgdl int", "trend_arrow string"])
    values = ("m", "cgm-x", dt.datetime(2025, 3, 3, 1, 2, 3, 450000), dt.datetime(2025, 3, 3, 1, 2, 4))
    row = spark.createDataFrame([values + (None,) * (len(pl.VITALS) + len(pl.WEARABLE) + 2)], schema)
    body = json.loads(pl.encode_payloads(row).first()["body"])
    assert body["meta"]["timestamp"] == "2025-03-03T01:02:03.450000+00:00"
    assert body["vitals"]["hrv_sdnn"] is None and body["metabolics"]["trend_arrow"] is None
    whole = row.withColumn("ts", row["arrival_ts"])
    assert json.loads(pl.encode_payloads(whole).first()["body"])["meta"]["timestamp"] == \
        "2025-03-03T01:02:04+00:00"


def test_written_lines_take_a_small_part_of_their_text(spark, sf001, tmp_path):
    back = pl.write_payloads(load(spark, sf001, "readings"), str(tmp_path / "lines"))
    text = back.selectExpr("sum(octet_length(body))").first()[0]
    assert 0 < sum(f.stat().st_size for f in tmp_path.glob("lines/event_date=*/part-*")) < text / 3


def test_write_payloads_reads_back_each_message_once(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    readings = load(spark, folder, "readings")
    out = str(tmp_path / "lines")
    back = pl.write_payloads(readings, out)
    dedup = readings.dropDuplicates(["message_id"]).count()
    assert back.count() == dedup
    assert back.select("message_id").distinct().count() == dedup
    dates = sorted(d.name for d in os.scandir(out) if d.name.startswith("event_date="))
    assert len(dates) > 1
    # A rerun over one day replaces that day only.
    one_day = readings.where("ts < timestamp'2025-03-04 00:00:00'")
    pl.write_payloads(one_day, out)
    assert pl.read_payload_lines(spark, out).count() == dedup
    first = back.where("event_date = date'2025-03-10'").first()
    if first is not None:
        assert json.loads(first["body"])["meta"]["message_id"] == first["message_id"]


def test_route_payloads_match_python(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = jobs.route_payloads_job(spark, folder).toPandas()
    readings = pq.read_table(os.path.join(folder, "readings.parquet")).to_pandas()
    first = readings.sort_values("arrival_ts", kind="stable").drop_duplicates("message_id")
    routes = pq.read_table(os.path.join(folder, "routes.parquet")).to_pylist()
    want = []
    for rec in first.to_dict("records"):
        for route in routes:
            value = rec[route["match_field"]]
            if value is None or (isinstance(value, float) and math.isnan(value)):
                continue
            if route["match_field"] == "trend_arrow":
                value = value.strip().upper()
            if value == route["match_value"]:
                want.append((route["route_name"], rec["message_id"], route["fields"], rec))
    assert len(got) == len(want)
    index = {(r, m): json.loads(p) for r, m, p in zip(got["route_name"], got["message_id"], got["payload"])}
    for route_name, mid, fields, rec in want:
        payload = index[(route_name, mid)]
        assert list(payload) == list(fields)
        for f in fields:
            v = rec[f]
            if isinstance(v, pd.Timestamp):
                assert py_ts(payload[f]) == v.tz_convert("UTC").tz_localize(None)
            elif v is None or (isinstance(v, float) and math.isnan(v)):
                assert payload[f] is None
            else:
                assert payload[f] == pytest.approx(v) if isinstance(v, float) else payload[f] == v
