"""Device messages on the bus: decoding, quarantine, curation, encoding,
publishing and routing.

A message body is a JSON object with four groups (``meta``, ``vitals``,
``metabolics``, ``wearable``) and optional ``waveform_snapshots``. Each body
is parsed once into a VARIANT (``try_parse_json``, on the JVM); every field is
then read by path and kept only when its JSON type fits the column: a number
for numeric columns (a whole number for integer columns), a string for text,
an array of numbers for waveforms. A missing group or field, a JSON null or a
value of another type gives null for that field alone; unknown fields are
ignored.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glycolens.functions import clock
from glycolens.sources.curated import merge_dates
from glycolens.sources.tables import READING_MEASURES, path_exists

VITALS = ["heart_rate_bpm", "hrv_sdnn", "qt_interval_ms", "spo2_pct", "resp_rate_rpm"]
METABOLICS = ["glucose_mgdl", "trend_arrow"]
WEARABLE = ["steps_per_minute", "accel_y_g", "skin_temp_c", "eda_microsiemens"]
GROUPS = {"vitals": VITALS, "metabolics": METABOLICS, "wearable": WEARABLE}
_TYPES = dict(READING_MEASURES)
WAVEFORMS = ["ecg_short_window", "eda_short_window"]

_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# The parsed body; null when the body is not valid JSON.
BODY = "_v"


def _json_type(path: str) -> Column:
    """Type name of the JSON value at ``path`` (null when absent)."""
    return F.schema_of_variant(F.variant_get(F.col(BODY), path, "variant"))


def json_string(path: str) -> Column:
    return F.when(_json_type(path) == "STRING", F.variant_get(F.col(BODY), path, "string"))


def json_double(path: str) -> Column:
    return F.when(_json_type(path).rlike(_NUMBER), F.try_variant_get(F.col(BODY), path, "double"))


def json_int(path: str) -> Column:
    """A whole JSON number within the integer range; null otherwise."""
    d = json_double(path)
    return F.when(d == F.floor(d), F.try_variant_get(F.col(BODY), path, "int"))


def json_number_array(path: str) -> Column:
    """An array of numbers (nulls allowed); null when it holds anything else."""
    numbers = _json_type(path).rlike(r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL|VOID)[^A-Z]*>$")
    return F.when(numbers, F.try_variant_get(F.col(BODY), path, "array<double>"))


def json_is_object(path: str) -> Column:
    return F.try_variant_get(F.col(BODY), path, "map<string,variant>").isNotNull()


def json_field(group: str, name: str) -> Column:
    path = f"$.{group}.{name}"
    t = _TYPES[name]
    if isinstance(t, T.StringType):
        return json_string(path)
    if isinstance(t, T.IntegerType):
        return json_int(path)
    return json_double(path)


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add the parsed body and ``is_object`` (the body is one JSON object:
    not null, empty, truncated, an array, a bare value or followed by more).

    The parser stops after the first value, so the body is parsed as the only
    element of an array: anything after the object then breaks the array or
    adds an element. Of repeated field names the last one counts."""
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    closed = F.rtrim(F.col("body"), F.lit(" \t\r\n")).endswith("}")
    single = F.when(closed, F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))))
    rest = F.variant_get(F.col("_single"), "$[1]", "variant")
    is_object = F.schema_of_variant(F.col(BODY)).startswith("OBJECT") & rest.isNull()
    # Filters on parsed fields would move below a plain projection and parse every body
    # again. They don't pass a generator, here one that makes a single row.
    return (payloads.select("*", F.inline(F.array(F.struct(single.alias("_single")))))
            .withColumn(BODY, F.variant_get(F.col("_single"), "$[0]", "variant"))
            .withColumn("is_object", F.coalesce(is_object, F.lit(False))).drop("_single"))


def _flat_columns() -> list:
    return [json_field(g, n).alias(n) for g, names in GROUPS.items() for n in names]


def _waveform_columns() -> list:
    return [json_number_array(f"$.waveform_snapshots.{w}").alias(w) for w in WAVEFORMS]


def _meta_columns() -> list:
    return [json_string("$.meta.message_id").alias("message_id"),
            json_string("$.meta.device_id").alias("device_id"),
            clock.parse_iso_with_offset(json_string("$.meta.timestamp")).alias("ts")]


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Flatten every body that parses as a JSON object into reading columns,
    keeping the waveform arrays; no deduplication and no key check."""
    return (parse_bodies(payloads).where("is_object")
            .select("msg_offset", *_meta_columns(), *_flat_columns(), *_waveform_columns()))


def with_validity(payloads: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid message, 'malformed' when the body is
    not one JSON object, 'missing_key' when message_id, device_id or an ISO
    timestamp with offset is absent, null, empty or unparseable."""
    p = parse_bodies(payloads)
    mid, dev = json_string("$.meta.message_id"), json_string("$.meta.device_id")
    ts = clock.parse_iso_with_offset(json_string("$.meta.timestamp"))
    keyed = (mid.isNotNull() & (F.length(mid) > 0) & dev.isNotNull() & (F.length(dev) > 0)
             & ts.isNotNull())
    reason = (F.when(~F.col("is_object"), F.lit("malformed"))
              .when(~F.coalesce(keyed, F.lit(False)), F.lit("missing_key")))
    return p.withColumn("reason", reason)


def quarantine_payloads(payloads: DataFrame) -> DataFrame:
    """Every message that cannot become a reading, with the reason and the
    body unchanged; republished copies are each listed."""
    return (with_validity(payloads).where(F.col("reason").isNotNull())
            .select("msg_offset", "publish_ts", "reason", "body"))


CURATED_COLUMNS = (["message_id", "device_id", "ts", "publish_ts", "msg_offset"]
                   + VITALS + METABOLICS + WEARABLE + ["has_waveforms"])

# The curated readings table as written, with its date partition column.
CURATED = T.StructType(
    [T.StructField("message_id", T.StringType()), T.StructField("device_id", T.StringType()),
     T.StructField("ts", T.TimestampType()), T.StructField("publish_ts", T.TimestampType()),
     T.StructField("msg_offset", T.LongType())]
    + [T.StructField(n, _TYPES[n]) for n in VITALS + METABOLICS + WEARABLE]
    + [T.StructField("has_waveforms", T.BooleanType()), T.StructField("event_date", T.DateType())])


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated readings table (an empty one too) with its schema."""
    return spark.read.schema(CURATED).parquet(path)


def _curated_columns() -> list:
    return [*_meta_columns(), "publish_ts", "msg_offset", *_flat_columns(),
            json_is_object("$.waveform_snapshots").alias("has_waveforms")]


def valid_readings(payloads: DataFrame, waveforms: bool = False) -> DataFrame:
    """Decoded valid messages (all copies), with their offset, publish time
    and whether they carry waveforms; on request with the waveforms too."""
    return (with_validity(payloads).where(F.col("reason").isNull())
            .select(*_curated_columns(), *(_waveform_columns() if waveforms else [])))


def decode_with_reason(payloads: DataFrame) -> DataFrame:
    """Every message decoded, with the ``reason`` it is invalid for (null when valid) and
    its body if it is invalid: one parse for the curated rows and the quarantine."""
    return with_validity(payloads).select(
        *_curated_columns(), "reason",
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"))


def invalid_messages(decoded: DataFrame) -> DataFrame:
    """The quarantine rows of ``decode_with_reason``."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("msg_offset", "publish_ts", "reason", "body"))


def ingest_payloads(payloads: DataFrame) -> DataFrame:
    """Curated readings from raw messages: valid messages only, one row per
    message_id (earliest publish_ts, then smallest msg_offset)."""
    return first_copy_of_message(valid_readings(payloads)).select(*CURATED_COLUMNS)


def first_copy_of_message(readings: DataFrame) -> DataFrame:
    """One row per message_id: earliest publish_ts, then smallest msg_offset."""
    w = Window.partitionBy("message_id").orderBy("publish_ts", "msg_offset")
    return readings.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def run_ingest(payloads: DataFrame, curated_path: str, quarantine_path: str) -> None:
    """Merge messages into the curated readings (partitioned by UTC date of ts)
    and the quarantine table.

    Rows stored earlier stay: a date that this run touches is merged with its
    stored rows by message_id (the earliest copy wins), and invalid messages are
    added unless their offset is already there. So slices can come one after the
    other, and a rerun, also after a stop between the two writes, loses and repeats
    nothing.

    Each body is parsed once: the decoded columns, with the raw body kept only
    for invalid messages, are persisted (memory, spilling to disk) for the two
    writes and released when both are done; a lost block is recomputed from
    the input."""
    prepared = decode_with_reason(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        curated = (prepared.where(F.col("reason").isNull())
                   .select(*CURATED_COLUMNS).withColumn("event_date", clock.utc_date("ts")))
        merge_dates(curated, curated_path, CURATED,
                    lambda rows: first_copy_of_message(rows).hint("rebalance", "event_date"))
        invalid = invalid_messages(prepared)
        if path_exists(payloads.sparkSession, quarantine_path):
            stored = payloads.sparkSession.read.schema(invalid.schema).parquet(quarantine_path)
            invalid = invalid.join(stored.select("msg_offset"), "msg_offset", "left_anti")
        invalid.write.mode("append").parquet(quarantine_path)
    finally:
        prepared.unpersist()


def waveform_summary(payloads: DataFrame) -> DataFrame:
    """Sample count, mean, minimum and maximum of the ECG and EDA waveform
    snapshots of each parseable message that carries them."""
    d = (parse_bodies(payloads).where("is_object")
         .where(json_is_object("$.waveform_snapshots"))
         .select("msg_offset", json_string("$.meta.message_id").alias("message_id"),
                 *_waveform_columns()))

    def stats(name: str, prefix: str) -> list:
        arr = F.col(name)
        total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
        count = F.size(F.filter(arr, lambda x: x.isNotNull()))
        return [F.when(arr.isNotNull(), F.size(arr)).alias(f"{prefix}_n"),
                F.when(arr.isNotNull() & (count > 0), total / count).alias(f"{prefix}_mean"),
                F.array_min(arr).alias(f"{prefix}_min"),
                F.array_max(arr).alias(f"{prefix}_max")]

    return d.select("msg_offset", "message_id",
                    *stats("ecg_short_window", "ecg"), *stats("eda_short_window", "eda"))


def payload_struct(waveforms: bool = False) -> F.Column:
    """The nested wire payload of a flat reading row, on request with its waveforms."""
    snapshots = [F.struct(*WAVEFORMS).alias("waveform_snapshots")] if waveforms else []
    return F.struct(
        F.struct(F.col("message_id"), clock.iso_utc("ts").alias("timestamp"),
                 F.col("device_id")).alias("meta"),
        F.struct(*[F.col(n) for n in VITALS]).alias("vitals"),
        F.struct(*[F.col(n) for n in METABOLICS]).alias("metabolics"),
        F.struct(*[F.col(n) for n in WEARABLE]).alias("wearable"), *snapshots)


def encode_body(waveforms: bool = False) -> F.Column:
    """UTF-8 JSON text of the wire payload; nulls are written, not omitted."""
    return F.to_json(payload_struct(waveforms), {"ignoreNullFields": "false"})


def encode_payloads(readings: DataFrame) -> DataFrame:
    """One JSON wire payload per distinct readings row."""
    return readings.distinct().select("message_id", "arrival_ts", encode_body().alias("body"))


def first_arrivals(readings: DataFrame) -> DataFrame:
    from glycolens.operators.series import first_copies
    return first_copies(readings)


def write_payloads(readings: DataFrame, path: str | None = None, fmt: str = "text",
                   compression: str = "gzip") -> DataFrame | None:
    """Publish each message once (its first arrival) as JSON lines in folder
    partitions ``event_date=YYYY-MM-DD`` (UTC date of ts).

    Only the dates present are replaced (dynamic partition overwrite), so a
    rerun over the same readings leaves other dates alone. Lines repeat all field
    names, so their files are compressed to a small part of the text (``compression``
    is a codec of Spark's text files, or none). Without ``path``
    the lines go to the console. Returns the written lines read back.
    """
    first = first_arrivals(readings).withColumn("event_date", clock.utc_date("ts"))
    if path is not None:  # few files per date, whatever the number of shuffle partitions
        first = first.hint("rebalance", "event_date")
    lines = first.select("event_date", "message_id", encode_body().alias("body"))
    if path is None:
        for line in lines.select("body").toLocalIterator():
            print(line["body"])
        return None
    spark = readings.sparkSession
    if fmt == "text":
        (lines.select("event_date", "body").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("compression", compression)
         .partitionBy("event_date").text(path))
        return read_payload_lines(spark, path)
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").format(fmt).save(path))
    return spark.read.format(fmt).load(path)


def read_payload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON-lines payload folder back: message_id, event_date, body."""
    raw = spark.read.text(path).withColumnRenamed("value", "body")
    if "event_date" not in raw.columns:  # an empty folder has no date partitions
        raw = raw.withColumn("event_date", F.lit(None).cast("date"))
    return raw.select(
        F.get_json_object("body", "$.meta.message_id").alias("message_id"),
        F.col("event_date").cast("date").alias("event_date"), "body")


def _json_value(c: F.Column) -> F.Column:
    """JSON text of one value (``null`` for null)."""
    j = F.to_json(F.array(c))
    return j.substr(F.lit(2), F.length(j) - 2)


def route_payloads(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Fan each message (first arrival) out to every route it matches; each
    route carries its own column subset as a JSON object."""
    return match_routes(first_arrivals(readings), routes).select("route_name", "message_id", "payload")


def match_routes(r: DataFrame, routes: DataFrame) -> DataFrame:
    """Every reading once per route that it matches, with the route's payload.

    Matching is an equi-join on (match_field, match value) against the small
    routes table, so only matching pairs are produced.
    """
    types = dict(r.dtypes)
    keyed = r.select("*", F.explode(F.array(
        F.struct(F.lit("trend_arrow").alias("f"), F.upper(F.trim("trend_arrow")).alias("v")),
        F.struct(F.lit("device_id").alias("f"), F.col("device_id").alias("v")))).alias("_key"))
    matched = keyed.join(routes, (F.col("_key.f") == routes["match_field"])
                         & (F.col("_key.v") == routes["match_value"]))
    values = F.create_map(*[x for c in r.columns for x in (
        F.lit(c), _json_value(clock.iso_utc(c) if types[c] == "timestamp" else F.col(c)))])
    entries = F.transform(F.col("fields"), lambda k: F.concat(
        F.lit('"'), k, F.lit('":'), F.coalesce(values[k], F.lit("null"))))
    payload = F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))
    return matched.select("route_name", "message_id", "arrival_ts", payload.alias("payload"))


def write_routes(readings: DataFrame, routes: DataFrame, path: str) -> DataFrame:
    """Write each route's messages to its own folder ``route_name=<name>`` below
    ``path`` and return all of them read back."""
    routed = route_payloads(readings, routes)
    (routed.hint("rebalance", "route_name").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("route_name").parquet(path))
    return readings.sparkSession.read.schema(routed.schema).parquet(path).select(*routed.columns)
