"""Token counts of whole texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycolens.llm.arrow import byte_slices, sums

MEMO_WORDS = 1_000_000
ENCODE_BYTES = 1 << 20
_counters: dict[str, object] = {}


class _JsonCounter:
    """Counts tokens with the ``tokenizers`` library.

    A tokenizer whose model marks word ends drops white space, so no token
    crosses it: every text is cut there, each distinct word is encoded once and
    its length is remembered. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        import json

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = bool(json.loads(definition)["model"].get("end_of_word_suffix"))
        self.known: dict[str, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        """Lengths only, in batches of about ``ENCODE_BYTES``."""
        out, batch, size = [], [], 0
        for text in texts:
            batch.append(text)
            size += len(text) + 16
            if size >= ENCODE_BYTES:
                out += map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))
                batch, size = [], 0
        return out + [len(e) for e in
                      self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if not self.by_word:
            return np.array(self._encode(texts.to_pylist()), dtype=np.int64)
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > MEMO_WORDS:
            self.known.clear()
        new = [w for w in distinct if w not in self.known]
        self.known.update(zip(new, self._encode(new)))
        lengths = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        offsets = words.offsets.to_numpy()
        return sums(lengths[coded.indices.to_numpy()], offsets - offsets[0])


class _PieceCounter:
    """Counts tokens with the ``sentencepiece`` library."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return np.array([len(ids) for ids in
                         self.processor.encode(texts.to_pylist(), num_threads=1)], dtype=np.int64)


def _counter(path: str, content: bytes):
    """The counter of a vocabulary, built once per Python worker."""
    if path not in _counters:
        _counters[path] = (_PieceCounter(content) if path.endswith(".model")
                           else _JsonCounter(content.decode()))
    return _counters[path]


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has over ``limit`` tokens.

    ``tokenizer_path`` is a ``tokenizers`` JSON file or a ``sentencepiece``
    model; the driver reads it and sends it along. No begin, end or other
    special tokens are added. A null or empty text counts 0 bytes and 0 tokens;
    repeated rows are counted each. No shuffle.
    """
    with open(tokenizer_path, "rb") as file:
        content = file.read()

    def count(batches):
        counter = _counter(tokenizer_path, content)
        for part in byte_slices(batches, "text"):
            text = part.column("text")
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pc.cast(pc.binary_length(text), pa.int64()),
                 pa.array(counter(text))], ["doc_id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of the ``documents`` table with the vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(spark.read.parquet(f"{base}/documents.parquet"), path)
