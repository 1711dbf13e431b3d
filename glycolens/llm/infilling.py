"""Rearranging documents for fill-in-the-middle training.

A document is cut into prefix, middle and suffix at the ends of its lines, and the
middle moves behind the suffix, so that a model learns to write what belongs between
two given parts. Marks before each part make the original text recoverable.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glycolens.llm.arrow import byte_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINES = regex.compile(r"([^\n]*\n|[^\n]+)*")
MATCH_CHARS = 1_000_000


def line_ends(text: str) -> np.ndarray:
    """End of every line of ``text``; the last line may lack its line break.

    One match of the repeated line keeps the end of every repetition. The captures
    of a match take memory, so a text of over ``MATCH_CHARS`` characters is matched
    in stretches, each up to the next line break.
    """
    ends, start = [np.zeros(0, np.int64)], 0
    while start < len(text):
        stop = text.find("\n", start + MATCH_CHARS) + 1 or len(text)
        ends.append(np.array(LINES.fullmatch(text, start, stop).ends(1), np.int64))
        start = stop
    return np.concatenate(ends)


def rearrange(text: str, draws: tuple[int, int, int, int], percent: int, spm_percent: int) -> tuple:
    """Lines, form, characters of prefix and middle, and the rearranged text."""
    ends = line_ends(text)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= percent:
        return len(ends), "plain", None, None, text
    first, second = sorted(draw % (len(ends) + 1) for draw in draws[:2])
    start, stop = (int(ends[k - 1]) if k else 0 for k in (first, second))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if draws[3] % 100 < spm_percent:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return len(ends), form, start, stop - start, output


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange ``percent`` of the documents, ``spm_percent`` of them suffix first.

    Returns ``doc_id``, ``n`` (lines), ``form`` (``psm``, ``spm`` or ``plain``),
    ``prefix_chars``, ``middle_chars`` and ``output``, the text to train on. The cuts
    and the form follow from the seed and the id alone, so repeated rows come out
    alike and a rerun gives the same. Empty and null texts, and texts that hold one of
    the marks, stay plain. A null id counts as an empty one. No shuffle.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                         F.sha2(name, 256).alias("hash"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for part in byte_slices(batches, "text"):
            rows = [rearrange(text, tuple(int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)), percent, spm_percent)
                    for text, digest in zip(part.column("text").to_pylist(), part.column("hash").to_pylist())]
            columns = [pa.array(values, kind) for values, kind in zip(
                zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *columns],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return source.mapInArrow(cut, f"doc_id {id_type}, n long, form string, prefix_chars long, "
                                  "middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(F.col(form) == "psm", F.concat(first, middle, second))
            .when(F.col(form) == "spm", F.concat(second, middle, first))
            .otherwise(F.col(output)))


def fill_in_middle_job(spark: SparkSession, base: str) -> DataFrame:
    """Rearrange the ``documents`` table; hashes of the output and of the text restored from it."""
    out = fill_in_middle(spark.read.parquet(f"{base}/documents.parquet"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(), 256).alias("restored_sha256"))
