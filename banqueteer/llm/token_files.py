"""Token ids as Arrow stream files of equal-length sequences, and reading documents back from them."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from banqueteer.llm.shared import stored, text_batches
from banqueteer.llm.tokens import encoder, tokenizer_json
from banqueteer.sources.sinks import new_location

#: Sequences in one record batch of a token file.
ROWS = 512
_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
FILES = "part int, path string, n_tokens long, n_docs long"


def sequence_schema(length: int, dtype: np.dtype) -> pa.Schema:
    """Fixed-size lists of ids and of a mask that is false on the padding after a file's last token."""
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])


def _sequences(ids: np.ndarray, schema: pa.Schema, length: int) -> pa.RecordBatch:
    padded = np.zeros(-(-len(ids) // length) * length, ids.dtype)
    padded[:len(ids)] = ids
    mask = pa.array(np.arange(len(padded)) < len(ids))
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(x, length) for x in (pa.array(padded), mask)], schema=schema)


def _writing(definition: str, folder: str, length: int, end_id: int):
    """Write one task's documents, in the order they come, as a token file and an index file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(definition)
        dtype = np.dtype("u2" if code.tokenizer.get_vocab_size() <= 1 << 16 else "u4")
        store, root = fs.FileSystem.from_uri(folder)
        # A repeated task writes files of its own; readers use those that the finished task has named.
        path = f"{root}/{uuid.uuid4().hex}"
        schema, block = sequence_schema(length, dtype), ROWS * length
        end, waiting, held, start, docs = np.array([end_id], dtype), [], 0, 0, 0
        with (store.open_output_stream(f"{path}.ids") as a, store.open_output_stream(f"{path}.docs") as b,
              pa.ipc.new_stream(a, schema) as tokens, pa.ipc.new_stream(b, _INDEX) as index):
            for batch in batches:
                sizes = []
                for text in batch[1].to_pylist():
                    ids = np.frombuffer(code.encode(text), "<u4").astype(dtype)
                    waiting += (ids, end)
                    sizes.append(len(ids) + 1)
                    held += len(ids) + 1
                    if held >= block:
                        ids = np.concatenate(waiting)
                        full = held - held % block
                        for i in range(0, full, block):
                            tokens.write_batch(_sequences(ids[i:i + block], schema, length))
                        waiting, held = [ids[full:]], held - full
                ends = start + np.cumsum(sizes, dtype=np.int64)
                index.write_batch(pa.RecordBatch.from_arrays(
                    [batch[0], pa.array(ends - sizes), pa.array(sizes, pa.int64())], schema=_INDEX))
                start, docs = start + sum(sizes), docs + len(sizes)
            if held:
                tokens.write_batch(_sequences(np.concatenate(waiting), schema, length))
        if docs:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_tokens": start, "n_docs": docs}],
                                             schema=pa.schema([("part", pa.int32()), ("path", pa.string()),
                                                               ("n_tokens", pa.int64()), ("n_docs", pa.int64())]))

    return write


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      length: int = 1024, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Tokenise every document and write the ids under ``folder``, in ascending doc_id order.

    ``folder`` is a new folder that all executors reach, as a path or URI. Each
    file holds a range of doc_ids as an Arrow stream of equal-length sequences
    and masks, so sequence i of a file is found by arithmetic and mapped without
    copying; a second stream beside it says where each document begins. Returns
    the list of files: ``part`` (their order), ``path`` without its ending,
    ``n_tokens`` and ``n_docs``.

    A null or empty text is written as ``end_id`` alone. Null doc_ids come
    first; rows that repeat a doc_id stand together, ordered by text.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = text_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(_writing(tokenizer_json(tokenizer), folder, length, end_id), FILES), "token-files")


def _token_runs(reader: pa.RecordBatchReader) -> Iterator[np.ndarray]:
    for batch in reader:
        ids, mask = (batch.column(i).flatten() for i in (0, 1))
        yield ids.to_numpy()[:mask.true_count]


def _reading(folder: str):
    """Each document's checksum and place, from the files alone."""
    out = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path, base in ((r["path"], r["base"]) for b in batches for r in b.to_pylist()):
            with store.open_input_file(f"{path}.ids") as a, store.open_input_file(f"{path}.docs") as b:
                runs, have = _token_runs(pa.ipc.open_stream(a)), np.empty(0, np.uint16)
                for index in pa.ipc.open_stream(b):
                    sums = []
                    for n in index["n_tokens"].to_pylist():
                        crc = 0
                        while n > len(have):
                            crc, n = zlib.crc32(have.astype("<u4"), crc), n - len(have)
                            have = next(runs)
                        sums.append(zlib.crc32(have[:n].astype("<u4"), crc))
                        have = have[n:]
                    starts = pa.array(index["start"].to_numpy() + base)
                    yield pa.RecordBatch.from_arrays(
                        [index["doc_id"], starts, index["n_tokens"], pa.array(sums, pa.int64())], schema=out)

    return read


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The documents of the files that ``write_token_files`` listed.

    Returns ``doc_id``, ``start`` (ids of all documents before it, over all
    files), ``n_tokens`` with the end id, and ``ids_crc32``, the unsigned CRC-32
    of its ids as little-endian 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.select("part", "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    spread = placed.repartition(max(1, files.count()))
    return spread.mapInArrow(_reading(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_folder(spark) -> str:
    """A new folder for token files in the cluster's shared working space."""
    return new_location(spark, "tokens")
