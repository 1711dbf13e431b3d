"""Removing long strings that occur earlier in the corpus, with suffix arrays.

A string of the full length can only repeat where two texts share a snippet: the
strings around one anchor. The anchor of a string is its 20-byte piece with the
smallest hash, so equal strings have equal anchors and every string belongs to
exactly one snippet. Snippets with the same anchor meet in one bucket. There, equal
snippets are one string with several places, and the different ones are sorted by a
suffix array, in which equal strings are neighbours. As equal strings lie alike
around their anchor, the array is built over blocks of four bytes counted from there;
the few bytes left over at a string's ends are compared afterwards. All places of a
string but the earliest are then cut from their documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glycolens.llm.arrow import byte_slices
from glycolens.llm.suffixes import suffix_array
from glycolens.session import materialize

ANCHOR = 20
BLOCK = 4
SORTED_BYTES = 128 << 10
MOST_SNIPPETS = 2000
_codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def anchors(raw: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Of every snippet of a text: anchor hash, first start, number of starts, and the
    bytes between the first start and the anchor."""
    if len(raw) < length:
        return (np.zeros(0, np.int64),) * 4
    grams, width = _codes[np.frombuffer(raw, np.uint8)], 1
    with np.errstate(over="ignore"):
        done, done_width = None, 0
        while True:  # hashes of 20 bytes from those of 1, 2, 4, ... bytes
            if ANCHOR & width:
                factor = np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64))
                done = grams if done is None else (
                    done[:len(grams) - done_width] * factor + grams[done_width:])
                done_width += width
            if width * 2 > ANCHOR:
                break
            factor = np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64))
            grams = grams[:-width] * factor + grams[width:]
            width *= 2
        grams = (done ^ (done >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    window = length - ANCHOR + 1
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if window > span:
        least = np.minimum(least[:len(least) - (window - span)], least[window - span:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return (grams[at[first]].view(np.int64), first, np.diff(np.append(first, len(at))),
            at[first] - first)


def snippets(docs: DataFrame, length: int) -> DataFrame:
    """All snippets: anchor, hash of the snippet, document, first start, number of starts.

    Of equal snippets within a slice of documents only the earliest stays open;
    the others are already known to be ``repeated``, and a row holds as many of them as
    follow each other.
    """
    def find(batches):
        digest = xxhash.xxh3_64_intdigest
        for part in byte_slices(batches, "text"):
            part = part.filter(pc.is_valid(part.column("doc_id")))
            found = []
            for row in pc.sort_indices(part.column("doc_id")).to_pylist():
                raw = part.column("text")[row].as_py().encode()
                key, start, many, anchor = anchors(raw, length)
                if len(key):
                    ends, view = (start + many + length - 1).tolist(), memoryview(raw)
                    own = np.fromiter((digest(view[a:b]) for a, b in zip(start.tolist(), ends)),
                                      np.uint64, len(key))
                    found.append((key, own.view(np.int64), np.full(len(key), row), start, many, anchor))
            if not found:
                continue
            key, own, row, start, many, anchor = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((np.arange(len(key)), own, key))
            again = np.zeros(len(key), dtype=bool)
            again[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (own[order[1:]] == own[order[:-1]])
            if pc.count_distinct(part.column("doc_id")).as_py() < part.num_rows:
                again[:] = False  # rows that share an id don't repeat each other
            # Repeated snippets that follow each other in a document become one.
            follows = again[1:] & again[:-1] & (row[1:] == row[:-1])
            first = np.flatnonzero(np.append(True, ~follows))
            many = np.add.reduceat(many, first)
            key, own, row, start, anchor, again = (x[first] for x in (key, own, row, start, anchor, again))
            ids = part.column("doc_id").take(pa.array(row))
            # Spread the repeated ones, which need no bucket.
            key = np.where(again, own ^ (row * 1_000_003 + start), key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(own), ids, pa.array(start.astype(np.int32)),
                 pa.array(many.astype(np.int32)), pa.array(anchor.astype(np.int32)), pa.array(again)],
                ["key", "own", "doc_id", "start", "many", "anchor", "repeated"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"key long, own long, doc_id {id_type}, start int, many int, anchor int, "
                                "repeated boolean")


def parts_to_sort(rows: list[tuple], length: int) -> list[tuple]:
    """Of the different snippets of whole buckets, the parts that can hold a repeated string.

    Every string has at least half of its other bytes before its anchor or behind it. Those
    with that half before it can only repeat where another snippet has the same half there,
    and the others only where the half behind it is the same.
    """
    half = (length - ANCHOR + 1) // 2
    before = [text[max(anchor - half, 0):anchor + ANCHOR] for *_, anchor, text in rows]
    behind = [text[anchor:anchor + ANCHOR + half] for *_, anchor, text in rows]
    places_before, places_behind = Counter(before), Counter(behind)
    parts = []
    for (doc_id, start, many, anchor, text), left, right in zip(rows, before, behind):
        split = min(max(anchor - half + 1, 0), many)  # starts with that half before the anchor
        first = 0 if places_before[left] > 1 else split
        last = many if places_behind[right] > 1 else split
        if first < last:
            parts.append((doc_id, start + first, last - first, anchor - first, text[first:last + length - 1]))
    return parts


def repeated_starts(texts: list[bytes], places: np.ndarray, many: np.ndarray, shift: np.ndarray,
                    length: int) -> np.ndarray:
    """For all starts of all snippets in turn, whether the string there has an earlier place.

    ``places`` orders the snippets' first starts; the next start's place is one more.
    """
    inner = length // BLOCK - 1  # whole blocks in every string, wherever it starts
    whole = [(len(text) - skip) // BLOCK for text, skip in zip(texts, shift.tolist())]
    blocks = np.frombuffer(b"".join(text[skip:skip + n * BLOCK] for text, skip, n in
                                    zip(texts, shift.tolist(), whole)), "<u4")
    each = lambda values: np.repeat(values, many)
    inside = np.arange(many.sum()) - each(np.cumsum(many) - many)
    before = (each(shift) - inside) % BLOCK  # bytes of the string before its first whole block
    at = each(np.cumsum([0, *whole[:-1]])) + (inside + before - each(shift)) // BLOCK

    used = np.zeros(len(blocks), dtype=bool)
    used[at] = True
    ranked = suffix_array(blocks)
    ranked = ranked[used[ranked]]
    strings = np.lib.stride_tricks.sliding_window_view(blocks, inner)
    new = np.ones(len(ranked), dtype=bool)
    new[1:] = (strings[ranked[1:]] != strings[ranked[:-1]]).any(1)
    same = np.zeros(len(blocks), dtype=np.int64)
    same[ranked] = np.cumsum(new)

    data = np.frombuffer(b"".join(texts), np.uint8)
    start = each(np.cumsum([0, *map(len, texts[:-1])])) + inside
    ends = np.zeros(len(start), dtype=np.int64)
    for i in range(length - inner * BLOCK):  # the bytes before and after the whole blocks
        ends = ends << 8 | data[start + i + np.where(i < before, 0, inner * BLOCK)]
    place, string = each(places) + inside, same[at] * BLOCK + before
    order = np.lexsort((place, ends, string))
    again = (string[order[1:]] == string[order[:-1]]) & (ends[order[1:]] == ends[order[:-1]])
    first = place[order][np.maximum.accumulate(np.where(np.append(True, ~again), np.arange(len(order)), 0))]
    out = np.zeros(len(order), dtype=bool)
    out[order] = place[order] > first
    return out


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last index of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _sort_buckets(length: int):
    """Arrow function over snippets in order of bucket and place: repeated spans."""
    def spans(held: list[tuple]):
        if not (parts := parts_to_sort(held, length)):
            return
        ids, start, many, anchor, texts = zip(*parts)
        start, many, anchor = (np.array(x, np.int64) for x in (start, many, anchor))
        place = {i: n for n, i in enumerate(sorted(set(ids)))}
        places = np.fromiter((place[i] for i in ids), np.int64, len(ids)) * (1 << 32) + start
        flags, at = repeated_starts(texts, places, many, anchor % BLOCK, length), 0
        for i, first, n in zip(ids, start.tolist(), many.tolist()):
            for a, b in zip(*runs(flags[at:at + n])):
                yield i, first + int(a), first + int(b) + length - 1
            at += n

    def apply(batches):
        held: list[tuple] = []
        size, last, alone = 0, None, None
        for batch in batches:
            out = []
            for row in zip(*(batch.column(n).to_pylist() for n in
                             ("key", "doc_id", "start", "many", "anchor", "text", "single"))):
                key, doc_id, start, many, anchor, text, single = row
                if single:  # buckets of one string, of any size: all but the first place repeat it
                    if alone == (key, text):
                        out.append((doc_id, start, start + length))
                    else:
                        alone = key, text
                    continue
                if key != last and size >= SORTED_BYTES:
                    out += spans(held)
                    held, size = [], 0
                held.append((doc_id, start, many, anchor, text))
                size, last = size + len(text), key
            if out:
                yield _spans_batch(out, batch.schema.field("doc_id").type)
        if held and (out := list(spans(held))):
            yield _spans_batch(out, batch.schema.field("doc_id").type)

    return apply


def _spans_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    ids, start, end = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(start, pa.int32()),
                                       pa.array(end, pa.int32())], ["doc_id", "start", "end"])


def _cut_snippets(length: int):
    """Arrow function that takes the asked snippets out of their documents' texts."""
    def apply(batches):
        asked_for = (batch.filter(pc.is_valid(batch.column("asked"))) for batch in batches)
        for part in byte_slices(asked_for, "text", 2 << 20):
            out = []
            for doc_id, text, asked in zip(*(part.column(n).to_pylist() for n in ("doc_id", "text", "asked"))):
                raw = text.encode()
                for ask in asked:
                    key, start, many = ask["key"], ask["start"], ask["many"]
                    if ask["variants"] <= MOST_SNIPPETS:
                        out.append((key, doc_id, start, many, ask["anchor"],
                                    raw[start:start + many + length - 1], False))
                        continue
                    for at in range(start, start + many):  # too many for a bucket: one per string
                        own = raw[at:at + length]
                        out.append((xxhash.xxh3_64_intdigest(own) - (1 << 63), doc_id, at, 1, 0, own, True))
            if out:
                key, ids, start, many, anchor, text, single = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.int64()), pa.array(ids, part.schema.field("doc_id").type),
                     *(pa.array(x, pa.int32()) for x in (start, many, anchor)), pa.array(text, pa.binary()),
                     pa.array(single)], ["key", "doc_id", "start", "many", "anchor", "text", "single"])

    return apply


def _remove(whole_characters: bool):
    """Arrow function that cuts the union of all spans from every text."""
    def apply(batches):
        for part in byte_slices(batches, "text"):
            kept, removed = [], []
            for text, spans in zip(part.column("text").to_pylist(), part.column("found").to_pylist()):
                raw = text.encode()
                if spans:
                    edges = np.zeros(len(raw) + 1, dtype=np.int32)
                    for key, by in (("start", 1), ("end", -1)):
                        np.add.at(edges, [span[key] for span in spans], by)
                    gone = np.cumsum(edges[:-1]) > 0
                    data = np.frombuffer(raw, np.uint8)
                    if whole_characters:  # keep every character that is not wholly covered
                        character = np.cumsum((data & 0xC0) != 0x80) - 1
                        gone = ~np.bincount(character, ~gone).astype(bool)[character]
                    raw = data[~gone].tobytes()
                    spans = [{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in runs(gone)))]
                kept.append(raw)
                removed.append(spans or [])
            keep = [n for n in part.schema.names if n not in ("text", "found")]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(n) for n in keep), pa.array(kept, pa.binary()), pa.array(removed, kind)],
                [*keep, "kept", "removed"])

    return apply


def remove_repeats(docs: DataFrame, length: int = 100, whole_characters: bool = False,
                   carry: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same one;
    overlaps count, and all strings are judged on the input. Returns ``doc_id, kept``
    (the remaining bytes) and ``removed`` (the cut runs as byte spans). With
    ``whole_characters`` a character stays unless all its bytes are covered, so that
    ``kept`` is valid UTF-8. Columns named in ``carry`` come along in the struct
    ``carried``. A null text is an empty one. Rows without an id are kept
    as they are and repeat nothing; ids are meant to be unique, and exact copies of a
    row, id included, get the same result instead of repeating each other.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                         *([F.struct(*carry).alias("carried")] if carry else []))
    by_key = Window.partitionBy("key")
    in_order = by_key.orderBy("own", "doc_id", "start")
    earlier = F.first(F.struct("doc_id", "start")).over(Window.partitionBy("key", "own").orderBy("doc_id", "start"))
    new = F.coalesce(F.lag("own").over(in_order) != F.col("own"), F.lit(True))
    shared = materialize(
        snippets(source.select("doc_id", "text"), length).withColumn("new", new)
        .withColumn("variants", F.sum(F.col("new").cast("int")).over(by_key))
        .withColumn("repeated", F.col("repeated") | (earlier < F.struct("doc_id", "start")))
        .where("repeated or variants > 1")
        .select("key", "doc_id", "start", "many", "anchor", "repeated", "new", "variants"), "shared-snippets")

    by_id = source.repartition("doc_id")
    asked = (shared.where("not repeated and new and variants > 1").groupBy("doc_id")
             .agg(F.collect_list(F.struct("key", "start", "many", "anchor", "variants")).alias("asked")))
    id_type = source.schema["doc_id"].dataType.simpleString()
    # A left join, like the last one: Spark would filter the ids for an inner join, and then
    # read and shuffle the texts once for each of the two.
    sorted_spans = (by_id.join(asked, "doc_id", "left").mapInArrow(
        _cut_snippets(length), f"key long, doc_id {id_type}, start int, many int, anchor int, "
                               "text binary, single boolean")
        .repartition("key").sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(_sort_buckets(length), f"doc_id {id_type}, start int, end int"))
    known = shared.where("repeated").select("doc_id", "start", (F.col("start") + F.col("many") + (length - 1)).alias("end"))
    spans = known.unionByName(sorted_spans).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("found"))
    kept = T.StructType([field for field in source.schema if field.name != "text"]
                        + [T.StructField("kept", T.BinaryType())])
    removed = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                        T.StructField("end", T.IntegerType())]))
    return by_id.join(spans, "doc_id", "left").mapInArrow(_remove(whole_characters), kept.add("removed", removed))


def remove_repeats_job(spark: SparkSession, base: str) -> DataFrame:
    """What is left of the ``documents`` table without strings of 100 bytes seen before."""
    cut = remove_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select("doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
