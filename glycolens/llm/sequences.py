"""Token ids on disk as fixed-length sequences in Arrow files.

The tokens of a corpus form one long row that is cut into sequences of equal length.
Every task writes its stretch as an Arrow file of fixed-size lists, one list of token
ids and one mask a sequence, so a training process maps the file into memory and reads
any sequence in place. A second small file tells where each document starts. The store
is a Spark data source: tasks write files of their own, and only a commit that names
them makes them part of the store, so repeated and lost tasks leave no trace in it.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

from glycolens.llm.packing import token_pieces
from glycolens.session import fresh_dir

FORMAT = "token_sequences"
CONTENTS = "contents.json"
LENGTH = 1024  # tokens of a sequence
BATCH_ROWS = 256  # sequences of a record batch; all batches of a file but the last are full
READ_TOKENS = 1 << 21
WHOLE = 1 << 40  # no document has so many tokens


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class SequenceFile:
    """Random access to the sequences of one file, without copying them."""

    def __init__(self, path: str):
        files, name = _open(path)
        local = isinstance(files, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(name) if local else files.open_input_file(name))
        self.length = self._file.schema.field("ids").type.list_size
        self.batches = self._file.num_record_batches
        self._last: tuple[int, pa.RecordBatch | None] = (-1, None)

    def __len__(self) -> int:
        return (self.batches and (self.batches - 1) * BATCH_ROWS + self._batch(self.batches - 1).num_rows)

    def _batch(self, at: int) -> pa.RecordBatch:
        if self._last[0] != at:
            self._last = at, self._file.get_batch(at)
        return self._last[1]

    def __getitem__(self, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Token ids and mask (false for padding) of one sequence."""
        batch, at = self._batch(row // BATCH_ROWS), row % BATCH_ROWS * self.length
        return (batch.column("ids").values.to_numpy()[at:at + self.length],
                batch.column("mask").values[at:at + self.length])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The token ids from ``start`` up to ``stop``, across sequences."""
        size = BATCH_ROWS * self.length
        return np.concatenate([
            self._batch(at).column("ids").values.to_numpy()[max(0, start - at * size):stop - at * size]
            for at in range(start // size, -(-stop // size))])


@dataclass
class Shard(WriterCommitMessage):
    """The files that one task wrote."""

    part: int
    sequences: str
    documents: str
    n_documents: int
    n_tokens: int


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, length: int, small: bool, id_type: str):
        self.path, self.length, self.small, self.id_type = path, length, small, id_type

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Shard:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        shard = Shard(part, f"{name}.arrow", f"{name}-documents.arrow", 0, 0)
        files, root = _open(self.path)
        files.create_dir(root, recursive=True)
        kind = np.uint16 if self.small else np.uint32
        lists = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), self.length)),
                           ("mask", pa.list_(pa.bool_(), self.length))])
        full, rest = BATCH_ROWS * self.length, np.zeros(0, kind)

        def batch(ids: np.ndarray) -> pa.RecordBatch:
            padded = np.zeros(-(-len(ids) // self.length) * self.length, kind)
            padded[:len(ids)] = ids
            mask = np.arange(len(padded)) < len(ids)
            return pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (padded, mask)],
                schema=lists)

        with files.open_output_stream(f"{root}/{shard.sequences}") as out, pa.ipc.new_file(out, lists) as sequences:
            index, where = None, None
            for rows in iterator:
                if index is None:
                    fields = pa.schema([("doc_id", rows.schema.field("doc_id").type), ("start", pa.int64()),
                                        ("n_tokens", pa.int64())])
                    where = files.open_output_stream(f"{root}/{shard.documents}")
                    index = pa.ipc.new_file(where, fields)
                texts = rows.column("ids").to_pylist()
                sizes = np.array([len(raw) // 4 for raw in texts], np.int64)
                starts = shard.n_tokens + np.cumsum(sizes) - sizes
                index.write_batch(pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(starts), pa.array(sizes)], schema=fields))
                rest = np.concatenate([rest, np.frombuffer(b"".join(texts), "<u4").astype(kind)])
                for at in range(0, len(rest) - full + 1, full):
                    sequences.write_batch(batch(rest[at:at + full]))
                rest = rest[len(rest) // full * full:]
                shard.n_documents += len(sizes)
                shard.n_tokens += int(sizes.sum())
            if len(rest):
                sequences.write_batch(batch(rest))
            if index is not None:
                index.close()
                where.close()
        return shard

    def commit(self, messages: list[Shard | None]) -> None:
        shards = sorted((m for m in messages if m and m.n_documents), key=lambda m: m.part)
        files, root = _open(self.path)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{CONTENTS}") as out:
            out.write(json.dumps({"length": self.length, "id_type": self.id_type,
                                  "shards": [asdict(s) for s in shards]}).encode())

    def abort(self, messages: list[Shard | None]) -> None:
        """Files without a commit are never read."""


@dataclass
class _Stretch(InputPartition):
    """One shard and the tokens before it."""

    sequences: str
    documents: str
    before: int


class _Reader(DataSourceReader):
    def __init__(self, path: str, shards: list[dict]):
        self.path, self.shards = path, shards

    def partitions(self) -> list[_Stretch]:
        before = np.cumsum([0] + [s["n_tokens"] for s in self.shards])
        return [_Stretch(s["sequences"], s["documents"], int(n)) for s, n in zip(self.shards, before)]

    def read(self, partition: _Stretch | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an empty store
            return
        sequences = SequenceFile(f"{self.path}/{partition.sequences}")
        files, root = _open(self.path)
        with files.open_input_file(f"{root}/{partition.documents}") as file:
            index = pa.ipc.open_file(file)
            for rows in map(index.get_batch, range(index.num_record_batches)):
                starts, sizes = (rows.column(name).to_numpy() for name in ("start", "n_tokens"))
                first = 0
                while first < len(sizes):  # about READ_TOKENS at a time
                    most = starts[first] + READ_TOKENS
                    last = max(first + 1, int(np.searchsorted(starts + sizes, most, side="right")))
                    ids = [sequences.tokens(a, a + n).astype("<u4").tobytes()
                           for a, n in zip(starts[first:last].tolist(), sizes[first:last].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").slice(first, last - first), pa.array(starts[first:last] + partition.before),
                         pa.array(sizes[first:last]), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first = last


class TokenSequences(DataSource):
    """Spark data source ``token_sequences``.

    Option ``length`` sets the tokens of a sequence, and ``vocabulary`` the number of
    different ids: up to 65,536 are stored in 16 bits, more in 32. It takes the columns ``doc_id, ids`` and returns ``doc_id, start, n_tokens, ids``, where
    ``start`` counts the tokens of all documents before. Writing again with mode
    ``overwrite`` replaces the contents; mode ``append`` needs an empty folder.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def _contents(self) -> dict | None:
        files, root = _open(self.options["path"])
        if files.get_file_info(f"{root}/{CONTENTS}").type == fs.FileType.NotFound:
            return None
        with files.open_input_stream(f"{root}/{CONTENTS}") as file:
            return json.loads(file.read())

    def schema(self) -> str:
        return f"doc_id {self._contents()['id_type']}, start long, n_tokens long, ids binary"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self.options["path"], self._contents()["shards"])

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if not overwrite and self._contents():
            raise ValueError("the folder already holds token sequences")
        return _Writer(self.options["path"], int(self.options.get("length", LENGTH)),
                       int(self.options.get("vocabulary", 1 << 32)) <= 1 << 16, schema["doc_id"].dataType.simpleString())


def write_sequences(docs: DataFrame, ranks_path: str, path: str, length: int = LENGTH,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the token ids of all documents below ``path``, in ascending order of their ids.

    Returns the store read back: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers). Every document
    ends with one separator token; a null or empty text has that alone. Documents
    without an id come first, and repeated rows stay. No documents make an empty store.
    """
    spark = docs.sparkSession
    spark.dataSource.register(TokenSequences)
    with open(ranks_path, "rb") as file:
        vocabulary = sum(1 for _ in file) + 1  # and the end of text
    ordered = docs.select(id_col, text_col).orderBy(id_col, F.xxhash64(text_col))
    (token_pieces(ordered, ranks_path, WHOLE, True, id_col, text_col).select("doc_id", "ids")
     .write.format(FORMAT).mode("append").options(length=length, vocabulary=vocabulary).save(path))
    return spark.read.format(FORMAT).load(path)


def write_sequences_job(spark: SparkSession, base: str) -> DataFrame:
    """Store the ``documents`` table with the vocabulary in TOKENIZER_DIR; checksums of the stored ids."""
    stored = write_sequences(spark.read.parquet(f"{base}/documents.parquet"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
                             fresh_dir(spark, "token-sequences"))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
