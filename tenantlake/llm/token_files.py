"""Token ids in Arrow files of equally long sequences.

A file holds record batches of ``ids`` and ``mask`` (false: padding), both
fixed-size lists, so that a reader that maps the file gets any sequence
without copying or decoding. ``pieces`` says which documents a sequence
holds: id, place within the document and length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tenantlake.llm.files import filesystem, new_file
from tenantlake.llm.hashing import text_slices
from tenantlake.llm.storage import cores, written
from tenantlake.llm.tokens import encoder, shared_tokenizer
from tenantlake.session import run_dir

SEQUENCES = 256  # in a record batch


def file_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    piece = pa.struct([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int32())])
    return pa.schema([
        ("ids", pa.list_(pa.field("item", id_type, False), length)),
        ("mask", pa.list_(pa.field("item", pa.bool_(), False), length)), ("pieces", pa.list_(piece)),
    ])


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, length: int = 2048,
                      id: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes the ids of every whole text, each followed by ``end_id``, in
    ascending order of ``id`` (nulls first), and returns the files in their
    order: ``path``, ``n_ids`` and ``start``, the ids in all files before.

    ``tokenizer`` is a tokenizer's JSON. A null text is an empty one. Documents
    follow each other without padding; only a file's last sequence is padded.
    """
    spark = documents.sparkSession
    given = documents.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    folder, shared = run_dir(spark, "token-files"), shared_tokenizer(spark, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        end = np.array([end_id], encode.dtype).tobytes()
        file = None
        for batch in batches:
            for i, texts in text_slices(batch["text"], 1 << 23):
                if file is None:
                    file = _Writer(folder, length, encode.dtype)
                for key, ids in zip(batch["id"].slice(i, len(texts)).to_pylist(), encode.encode(texts.to_pylist()), strict=True):
                    file.add(key, np.frombuffer(ids + end, encode.dtype))
        if file is not None:
            file.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [file.uri], "n_ids": [file.n_ids]})

    ordered = given.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = written(ordered.mapInArrow(write, "part long, path string, n_ids long"), "token-file-list")
    before = F.sum("n_ids").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    return files.select("path", "n_ids", F.coalesce(before, F.lit(0)).alias("start"))


class _Writer:
    def __init__(self, folder: str, length: int, dtype: np.dtype):
        self.uri, system, path = new_file(folder, ".arrow")
        self.schema = file_schema(length, pa.from_numpy_dtype(dtype))
        self._sink = system.open_output_stream(path, compression=None)
        self._file = pa.ipc.new_file(self._sink, self.schema)
        self._ids, self._pieces = np.zeros((SEQUENCES, length), dtype), [[] for _ in range(SEQUENCES)]
        self._at, self.n_ids = 0, 0

    def add(self, key: int | None, ids: np.ndarray) -> None:
        flat, length, start = self._ids.reshape(-1), self._ids.shape[1], 0
        while start < len(ids):
            n = min(len(ids) - start, length - self._at % length)
            flat[self._at : self._at + n] = ids[start : start + n]
            self._pieces[self._at // length].append({"id": key, "start": start, "length": n})
            self._at, start = self._at + n, start + n
            if self._at == len(flat):
                self._flush()
        self.n_ids += len(ids)

    def _flush(self) -> None:
        length = self._ids.shape[1]
        n = -(-self._at // length)
        self._ids.reshape(-1)[self._at :] = 0
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x[: n * length]), type=self.schema.field(i).type)
                 for i, x in enumerate((self._ids.reshape(-1), np.arange(n * length) < self._at))]
        self._file.write_batch(pa.RecordBatch.from_arrays(
            [*lists, pa.array(self._pieces[:n], self.schema.field("pieces").type)], schema=self.schema))
        self._at, self._pieces = 0, [[] for _ in range(SEQUENCES)]

    def close(self) -> None:
        if self._at:
            self._flush()
        self._file.close()
        self._sink.close()


def read_documents(files: DataFrame) -> DataFrame:
    """Each document as the files hold it: ``id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` of its ids as little-endian
    unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in batches:
            for uri, at in zip(listed["path"].to_pylist(), listed["start"].to_pylist(), strict=True):
                system, path = filesystem(uri)
                rows = []
                with system.open_input_file(path) as source:
                    file = pa.ipc.open_file(source)
                    for k in range(file.num_record_batches):
                        batch = file.get_batch(k)
                        ids, length = batch["ids"].flatten().to_numpy(), batch["ids"].type.list_size
                        for i, pieces in enumerate(batch["pieces"].to_pylist()):
                            place = i * length
                            for piece in pieces:
                                data = ids[place : place + piece["length"]].astype("<u4").tobytes()
                                if piece["start"] == 0:
                                    rows.append([piece["id"], at, 0, 0])
                                rows[-1][2:] = rows[-1][2] + piece["length"], zlib.crc32(data, rows[-1][3])
                                place, at = place + piece["length"], at + piece["length"]
                        if len(rows) > 10_000:
                            yield _documents(rows[:-1])
                            rows = rows[-1:]
                if rows:
                    yield _documents(rows)

    return files.repartition(cores(files.sparkSession) * 4).mapInArrow(
        read, "id long, start long, n_tokens long, ids_crc32 long")


def _documents(rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], ["id", "start", "n_tokens", "ids_crc32"])
