"""Packing tokenised documents into fixed-length training sequences.

Items longer than a third of a sequence fit at most twice into one, so the
longest is matched with the longest partner that still fits; shorter items then
go, longest first, into the tightest gap that holds them. Only lengths matter
for this, and there are at most ``capacity`` different ones: the plan is made
from the histogram of lengths, whatever the number of documents, and applied to
the items by their rank within their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycolens.llm.arrow import byte_slices
from glycolens.session import materialize

# Split pattern of the byte-level vocabulary, as its tokenizer defines it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SEPARATOR_ID = 2
_encoders: dict[str, object] = {}


def _encoder(path: str, ranks: bytes):
    """The byte-level encoder, built once per Python worker."""
    if path not in _encoders:
        import tiktoken

        merges = {base64.b64decode(piece): int(rank)
                  for piece, rank in map(bytes.split, ranks.splitlines())}
        _encoders[path] = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=merges,
                                            special_tokens={END_OF_TEXT: len(merges)})
    return _encoders[path]


def cut_points(length: int, capacity: int) -> list[int]:
    """Start of every piece and the end: full pieces, after a shorter first one."""
    first = length % capacity or capacity
    return [0, *range(first, length + 1, capacity)]


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 1024, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every document plus one separator, cut into pieces of at most ``capacity``.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        from pyspark import TaskContext

        encoder, seen, part = _encoder(ranks_path, ranks), defaultdict(int), TaskContext.get().partitionId()
        for some in byte_slices(batches, "text"):
            rows = []
            for row, text in enumerate(some.column("text").to_pylist()):
                ids = np.append(encoder.encode_to_numpy(text, allowed_special="all"),
                                SEPARATOR_ID).astype("<u4")
                points = cut_points(len(ids), capacity)
                for piece, (start, end) in enumerate(zip(points, points[1:])):
                    raw = ids[start:end].tobytes()
                    rows.append((row, piece, start, end - start, zlib.crc32(raw),
                                 seen[end - start], raw if with_ids else None))
                    seen[end - start] += 1
            row, piece, start, length, crc, nth, raw = zip(*rows)
            arrays = [some.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                      *(pa.array(x, pa.int64()) for x in (start, length, crc, nth)),
                      pa.array([part] * len(rows), pa.int32()), pa.array(raw, pa.binary())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "part", "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    out = source.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, "
                                 "ids_crc32 long, nth long, part int, ids binary")
    return out if with_ids else out.drop("ids")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Place ``counts[length]`` items of every length into sequences.

    Returns runs ``(length, first rank, first sequence, offset)``: the items of
    a length from that rank on go into consecutive sequences from that one on,
    up to the length's next run.
    """
    left = defaultdict(int, counts)
    used: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> [(first sequence, how many)]
    runs, sequences = [], 0

    def put(length: int, first: int, many: int, offset: int) -> None:
        runs.append((length, used[length], first, offset))
        used[length] += many
        left[length] -= many

    for length in range(capacity, capacity // 3, -1):  # two at most share a sequence
        while left[length]:
            mate = next((m for m in range(min(length, capacity - length), capacity // 3, -1)
                         if left[m] > (m == length)), None)
            many = left[length] if mate is None else (
                left[length] // 2 if mate == length else min(left[length], left[mate]))
            put(length, sequences, many, 0)
            if mate is not None:
                put(mate, sequences, many, length)
            gaps[capacity - length - (mate or 0)].append((sequences, many))
            sequences += many
    for length in range(capacity // 3, 0, -1):  # the tightest gap that holds it
        while left[length]:
            gap = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            if gap is None:
                many = -(-left[length] // (capacity // length))
                gaps[gap := capacity].append((sequences, many))
                sequences += many
            first, room = gaps[gap].pop()
            many = min(room, left[length])
            put(length, first, many, capacity - gap)
            if room > many:
                gaps[gap].append((first + many, room - many))
            gaps[gap - length].append((first, many))
    return runs


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 1024, with_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start`` (its document's tokens
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its
    place there, without gaps from 0), and with ``with_ids`` the token ids as
    little-endian unsigned 32-bit numbers. Every document ends with one
    separator token, so a null or empty text is a piece of length 1. Only
    documents longer than a sequence are cut. Repeated rows are packed each.

    The pieces are stored once below the shared checkpoint folder. The driver
    sees one count per length; everything else stays distributed.
    """
    pieces = materialize(token_pieces(docs, ranks_path, capacity, with_ids, id_col, text_col),
                         "token-pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    totals = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()
    runs = defaultdict(list)
    for length, *run in plan_sequences({row["length"]: row["n"] for row in totals}, capacity):
        runs[length].append(tuple(run))
    plan = docs.sparkSession.createDataFrame(
        sorted(runs.items()), "length long, runs array<struct<first: long, sequence: long, offset: long>>")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    rank = F.col("base") + F.col("nth")
    run = F.element_at(F.filter("runs", lambda r: r["first"] <= rank), -1)
    return (pieces.join(base, ["part", "length"]).join(F.broadcast(plan), "length")
            .withColumn("rank", rank).withColumn("run", run)
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("run.sequence") + F.col("rank") - F.col("run.first")).alias("sequence_id"),
                    "run.offset", *(["ids"] if with_ids else [])))


def pack_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Pack the ``documents`` table with the vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(f"{base}/documents.parquet"), path)
