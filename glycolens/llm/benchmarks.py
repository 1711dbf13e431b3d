"""Finding benchmark items inside documents, small edits included.

An item may differ from its copy by some number of single-character edits. Cut
into one more piece than that, it leaves at least one piece untouched. All pieces
are searched at once, and around every hit the whole item is compared with the
text by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycolens.llm.arrow import byte_slices
from glycolens.session import materialize

EDIT_SHARE = 0.06
ITEMS_AT_ONCE = 100_000


def normalise(text: str | None) -> str:
    """Lower case, single spaces."""
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def letter_masks(item: str) -> dict[str, int]:
    """For each character, a number with the bits of its places in the item."""
    masks: dict[str, int] = defaultdict(int)
    for place, letter in enumerate(item):
        masks[letter] |= 1 << place
    return dict(masks)


def best_distance(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Least edits between the item and any part of ``text``, and where that part ends."""
    full, top = (1 << length) - 1, 1 << length - 1
    up, down, now, best = full, 0, length, (length, 0)
    for end, letter in enumerate(text, 1):
        equal = masks.get(letter, 0)
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(across | up)), up & across
        now += 1 if more & top else -1 if less & top else 0
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(vertical | more)), more & vertical
        if now < best[0]:
            best = (now, end)
    return best


class Finder:
    """Searches texts for all items."""

    def __init__(self, items: dict[int, str], edit_share: float):
        self.items, places = {}, defaultdict(list)
        for key, item in items.items():
            errors = int(len(item) * edit_share)
            self.items[key] = (len(item), errors, letter_masks(item))
            for offset, piece in pieces(item, errors):
                places[piece].append((key, offset, len(piece)))
        self.search = ahocorasick.Automaton()
        for piece, where in places.items():
            self.search.add_word(piece, where)
        self.search.make_automaton()

    def __call__(self, text: str) -> list[tuple[int, int]]:
        """Items found, with their least number of edits."""
        starts = defaultdict(set)
        for end, where in self.search.iter(text):
            for key, offset, size in where:
                starts[key].add(end + 1 - size - offset)
        found = []
        for key, where in starts.items():
            length, errors, masks = self.items[key]
            best, at = errors + 1, sorted(where)
            while at and best:
                stop = next((i for i in range(1, len(at)) if at[i] - at[i - 1] > length), len(at))
                part = text[max(0, at[0] - errors):at[stop - 1] + length + errors]
                best, at = min(best, best_distance(masks, length, part)[0]), at[stop:]
            if best <= errors:
                found.append((key, best))
        return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
                         id_col: str = "doc_id", text_col: str = "text",
                         items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Every document and the benchmark items that it contains.

    ``benchmark`` has ``item_id`` and ``text``. An item counts as contained if some
    part of the whole text differs from it by at most ``edit_share`` of its length in
    single-character edits, letter case and runs of white space aside. Returns
    ``doc_id, item_id, edits``, one row per pair. Null or empty texts and items match
    nothing; items with equal text are all reported; repeated document rows are
    searched each. A benchmark of any size is dealt by hash into slices of about
    ``items_at_once`` items. Each slice in turn is sent to every task and searched in
    all documents, and its matches are stored; the documents are not shuffled.
    """
    items = benchmark.select("item_id", "text").distinct()
    slices = max(1, -(-items.count() // items_at_once))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(slices))
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return reduce(DataFrame.unionByName, (
        materialize(_search(source, items.where(number == i), edit_share), "benchmark-matches")
        for i in range(slices)))


def _search(source: DataFrame, items: DataFrame, edit_share: float) -> DataFrame:
    """All matches of one slice of items."""
    same = defaultdict(set)
    for row in items.collect():
        same[normalise(row["text"])].add(row["item_id"])
    same.pop("", None)
    texts = dict(enumerate(sorted(same)))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def find(batches):
        finder = Finder(texts, edit_share) if texts else None
        for part in byte_slices(batches, "text"):
            out = [(row, item, edits) for row, text in enumerate(part.column("text").to_pylist())
                   for key, edits in (finder(normalise(text)) if finder else ())
                   for item in sorted(same[texts[key]], key=str)]
            if out:
                row, item, edits = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(item), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "edits"])

    item_type = items.schema["item_id"].dataType.simpleString()
    return source.mapInArrow(find, f"doc_id {id_type}, item_id {item_type}, edits int")


def find_benchmark_items_job(spark: SparkSession, base: str) -> DataFrame:
    """Items of the ``benchmark`` table inside the ``documents`` table."""
    return find_benchmark_items(spark.read.parquet(f"{base}/documents.parquet"),
                                spark.read.parquet(f"{base}/benchmark.parquet"))
