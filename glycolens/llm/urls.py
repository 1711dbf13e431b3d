"""URL rules applied through Bloom filter cascades.

A rule names a host (with all its subdomains) and the start of a path. A URL can
only match a rule whose text equals one of its keys: a suffix of its host plus the
start of its path. A cascade tells for every key of the corpus whether it is
listed, without a join: its first filter encodes the listed keys, the second one
those other keys of the corpus that the first lets through, the third the listed
keys that the second lets through, and so on until nothing is left. For a key of
the corpus the answer is exact.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

URL = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Parts of the sites that the rules cover; the longest matching rule decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MOST_RULES = 1_000_000


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    found = URL.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


class Bloom:
    """A Bloom filter for ``keys`` that lets through about ``rate`` of all others."""

    def __init__(self, keys: Iterable[str], rate: float, seed: int):
        keys = list(keys)
        self.size = max(64, math.ceil(-len(keys) * math.log(rate) / math.log(2) ** 2))
        self.hashes = max(1, round(-math.log2(rate)))
        self.seed = seed
        bits = np.zeros(self.size, dtype=bool)
        for key in keys:
            bits[self._places(key)] = True
        self.bits = np.packbits(bits, bitorder="little").tobytes()

    def _places(self, key: str) -> list[int]:
        both = xxhash.xxh3_128_intdigest(key.encode(), self.seed)
        first, step = both >> 64, (both & (1 << 64) - 1) | 1
        return [(first + i * step) % self.size for i in range(self.hashes)]

    def __contains__(self, key: str) -> bool:
        return all(self.bits[p >> 3] >> (p & 7) & 1 for p in self._places(key))


class Cascade:
    """Exact membership of the corpus's keys in a list."""

    def __init__(self, levels: list[Bloom]):
        self.levels = levels

    def __contains__(self, key: str) -> bool:
        for depth, level in enumerate(self.levels):
            if key not in level:
                return depth % 2 == 1
        return len(self.levels) % 2 == 1


def build_cascade(first: Bloom, listed: set[str], others: set[str]) -> Cascade:
    """Levels after the first, for the other keys that it lets through."""
    levels, inside, outside = [first], others, listed
    while inside:
        levels.append(Bloom(inside, 0.5, len(levels)))
        inside, outside = {key for key in outside if key in levels[-1]}, inside
    return Cascade(levels)


class Keys:
    """The keys of a URL that could be rules, the longest first."""

    def __init__(self, rules: Iterable[str]):
        hosts, _, paths = zip(*(rule.partition("/") for rule in rules))
        self.longest = max(map(len, hosts))
        self.path_lengths = sorted({len(path) + 1 for path in paths}, reverse=True)

    def __call__(self, host: str, path: str) -> list[str]:
        starts = [0] + [m.end() for m in re.finditer(r"\.", host)]
        suffixes = [host[s:] for s in starts if len(host) - s <= self.longest]
        return sorted((s + path[:n] for s in suffixes for n in self.path_lengths
                       if n <= len(path) and path[0] == "/"), key=len, reverse=True)


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict of the longest matching rule for every URL.

    ``rules`` maps a rule such as ``example.com/de/`` to its verdict. Returns the
    page's id, ``host, path, rule`` (null if none matches) and ``verdict``
    (``default`` if none matches). A null URL or one without ``://`` has an empty
    host and path and matches nothing. Repeated rows are judged each. The rules,
    at most a million, are held by the driver; each first filter is sized so that
    it lets through about as many other keys as are listed.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} are supported")
    source = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    id_type = source.schema["page_id"].dataType.simpleString()
    listed = {v: {rule for rule, verdict in rules.items() if verdict == v} for v in sorted(set(rules.values()))}
    cascades: dict[str, Cascade] = {}
    if rules:
        keys = Keys(rules)
        urls = max(1, source.select(F.approx_count_distinct("url")).first()[0])
        rates = {v: min(0.5, max(1e-9, len(own) / (8 * urls))) for v, own in listed.items()}
        first = {v: Bloom(own, rates[v], 0) for v, own in listed.items()}

        def passing(batches):
            for batch in batches:
                found = {(v, key) for url in set(batch.column("url").to_pylist())
                         for key in keys(*split_url(url)) for v in first
                         if key in first[v] and key not in listed[v]}
                if found:
                    verdicts, others = zip(*sorted(found))
                    yield pa.RecordBatch.from_arrays([pa.array(verdicts), pa.array(others)], ["verdict", "key"])

        others = source.select("url").mapInArrow(passing, "verdict string, key string").distinct().collect()
        cascades = {v: build_cascade(first[v], listed[v], {r["key"] for r in others if r["verdict"] == v})
                    for v in listed}

    def judge(batches):
        for batch in batches:
            out = []
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule, verdict = next(((key, v) for key in (keys(host, path) if cascades else ())
                                      for v in cascades if key in cascades[v]), (None, default))
                out.append((host, path, rule, verdict))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(x, pa.string()) for x in zip(*out))]
                if out else [batch.column("page_id"), *[pa.array([], pa.string())] * 4],
                ["page_id", "host", "path", "rule", "verdict"])

    return source.mapInArrow(judge, f"page_id {id_type}, host string, path string, rule string, verdict string")


def judge_urls_job(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts for the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{base}/pages.parquet"), RULES)
