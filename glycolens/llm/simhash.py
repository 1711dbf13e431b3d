"""Near copies by SimHash fingerprints that differ in few bits.

Cut the 64 bits into a ring of segments. If two fingerprints differ in at most t
bits, then from some segment on, every chain of l segments differs in at most
l * t / segments bits (the pigeonring principle). The first segments of that chain
must be equal, so they serve as a key; the longer chains are checked before the
whole distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycolens.llm.arrow import byte_slices
from glycolens.llm.graph import connected_components
from glycolens.session import materialize

SEED = 42
SEGMENTS = 5
LARGEST_BUCKET = 4096


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the word shingles, as a signed 64-bit number; 0 without words."""
    words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle:
        starts, ends = starts[:len(words) - shingle + 1], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())),
                         np.uint64, len(starts))
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, simhash`` of every whole text."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def hashed(batches):
        for part in byte_slices(batches, "text"):
            values = [fingerprint(text, shingle) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values, pa.int64())],
                                             ["doc_id", "simhash"])

    return source.mapInArrow(hashed, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, simhash long")


def ring(segments: int) -> list[tuple[int, int]]:
    """First bit and width of every segment."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def bucket_links(members: np.ndarray, start: int, most: int, segments: int) -> list[tuple[int, int]]:
    """Links that connect what is near within one bucket: each to its group's first member."""
    spans = ring(segments)
    order = [spans[(start + i) % segments] for i in range(segments)]
    near = np.zeros((len(members), len(members)), dtype=bool)
    for at in range(0, len(members), 256):
        differ = members[at:at + 256, None] ^ members[None, :]
        sums, fits = np.zeros(differ.shape, np.uint8), np.ones(differ.shape, bool)
        for length, (bit, width) in enumerate(order, 1):
            sums += np.bitwise_count(differ >> np.uint64(bit) & np.uint64((1 << width) - 1))
            fits &= sums <= length * most // segments
        near[at:at + 256] = fits
    near |= near.T
    label = np.arange(len(members))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            break
        label = new
    values = members.view(np.int64)
    return [(int(values[i]), int(values[root])) for i, root in enumerate(label) if i != root]


def midpoint_links(members: np.ndarray, start: int, most: int, segments: int) -> list[tuple[int, int]]:
    """Links for a bucket of any size, one row at a time: each fingerprint to all values
    that differ in half the allowed bits outside the key. Two that share one are near.
    An odd bit is left over: then each is also linked to the values one bit further
    away that another member reaches, for which all members are needed at once."""
    from itertools import combinations

    spans = ring(segments)
    free = [bit for i in range(exact_segments(most, segments), segments)
            for first, width in [spans[(start + i) % segments]] for bit in range(first, first + width)]
    flips = np.array([sum(1 << bit for bit in some) for n in range(1, most // 2 + 1)
                      for some in combinations(free, n)], dtype=np.uint64)
    pairs = np.repeat(members, len(flips)), (members[:, None] ^ flips[None, :]).ravel()
    links = list(zip(pairs[0].view(np.int64).tolist(), pairs[1].view(np.int64).tolist()))
    if most % 2:
        reached = np.unique(np.concatenate([members, pairs[1]]))
        for some in combinations(free, most // 2 + 1):
            further = members ^ np.uint64(sum(1 << bit for bit in some))
            at = np.minimum(np.searchsorted(reached, further), len(reached) - 1)
            met = reached[at] == further
            links += zip(members[met].view(np.int64).tolist(), further[met].view(np.int64).tolist())
    return links


def exact_segments(most: int, segments: int) -> int:
    """Segments at the start of the chain that must be equal."""
    return next(n for n in range(segments) if (n + 1) * most // segments)


def near_links(values: DataFrame, most: int = 2, segments: int = SEGMENTS,
               largest: int = LARGEST_BUCKET) -> DataFrame:
    """Edges ``a, b`` that connect distinct fingerprints within ``most`` bits.

    Not every near pair gets an edge, but all near pairs end up connected, and
    nothing else does.
    """
    spans, equal = ring(segments), exact_segments(most, segments)
    keys = []
    for start in range(segments):
        key = F.lit(start).cast("long")
        for i in range(equal):
            bit, width = spans[(start + i) % segments]
            part = F.shiftrightunsigned("simhash", bit).bitwiseAND(F.lit((1 << width) - 1))
            key = F.shiftleft(key, width).bitwiseOR(part)
        keys.append(F.struct(F.lit(start).alias("start"), key.alias("key")))

    def link(batches):
        held, held_key, large = np.zeros(0, np.uint64), None, False

        def closed(members, key):
            if len(members) > largest:
                return midpoint_links(members, key[0], most, segments)
            return bucket_links(members, key[0], most, segments) if len(members) > 1 else []

        for batch in batches:
            if not batch.num_rows:
                continue
            start, key, value = (batch.column(i).to_numpy() for i in range(3))
            cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(start) != 0)) + 1
            edges = []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(key)]):
                if held_key != (now := (int(start[a]), int(key[a]))):
                    if len(held) > 1:
                        edges += closed(held, held_key)
                    held, held_key, large = np.zeros(0, np.uint64), now, False
                held = np.concatenate([held, value[a:b].view(np.uint64)]) if len(held) else value[a:b].view(np.uint64)
                if most % 2 == 0 and (large or len(held) > largest):
                    edges += midpoint_links(held, now[0], most, segments)
                    held, large = held[:0], True
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*edges)], ["a", "b"])
        if len(held) > 1 and (edges := closed(held, held_key)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*edges)], ["a", "b"])

    return (values.select("simhash", F.explode(F.array(*keys)).alias("k"))
            .select("k.start", "k.key", "simhash").repartition("start", "key")
            .sortWithinPartitions("start", "key").mapInArrow(link, "a long, b long"))


def near_copies(docs: DataFrame, shingle: int = 3, most: int = 2, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are connected by differences of at most ``most`` bits.

    One row per document: ``doc_id, simhash`` and ``component_id``, the smallest
    doc_id of its group. Only distinct fingerprints are compared, so exact copies
    cost nothing more. Texts that are null, empty or without words have fingerprint
    0 and are linked like any other. Repeated rows stay.
    """
    hashed = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = materialize(hashed.groupBy("simhash").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    roots = connected_components(near_links(classes.select("simhash"), most))
    rooted = (classes.join(roots, classes["simhash"] == roots["node"], "left")
              .select("simhash", "first", F.coalesce("root", "simhash").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("simhash", "component_id")
    return hashed.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def near_copies_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies in the ``documents`` table, fingerprints as 16 hex digits."""
    found = near_copies(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                        "component_id")
