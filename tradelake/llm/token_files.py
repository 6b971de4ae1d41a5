"""Token ids in flat binary files, written and read in document order.

A folder holds, for each range of documents, ``<name>.tokens`` (the ids of all
its documents, flat little-endian unsigned integers of two or four bytes),
``<name>.offsets`` (one 64-bit offset more than documents, counted in ids) and
``<name>.docs`` (64-bit document ids, NULL as the smallest one). The Parquet
table ``manifest`` lists the files in document order with the number of ids
before each, so the position of any document is one addition.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tradelake.llm.batches import small_batches, texts_of
from tradelake.llm.byte_bpe import read_tokenizer, shared_encoder

MANIFEST = "position long, name string, documents long, tokens long, width long"
NULL_ID = np.iinfo(np.int64).min


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder; local files are memory-mapped on reading."""
    store, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(store, fs.LocalFileSystem) else store), path


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the files under ``folder``; returns the manifest.

    Documents are range-partitioned by id, so each task writes one run of the
    corpus. A task that runs again writes files of another name, and only those
    of the finished attempt are listed. The driver sees one row per file.
    NULL texts are empty; documents with equal ids are ordered by text; an empty
    table gives an empty manifest. Other columns are not read.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, path = _store(folder)
        name, ids, lengths = uuid.uuid4().hex, [], []
        with store.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in small_batches(batches):
                ids.append(batch.column(0).cast(pa.int64()).fill_null(int(NULL_ID)).to_numpy(zero_copy_only=False))
                for tokens in encoder.encode(texts_of(batch.column(1))):
                    out.write(tokens + end)
                    lengths.append((len(tokens) + len(end)) // encoder.dtype.itemsize)
        offsets = np.cumsum([0, *lengths], dtype="<u8")
        for ending, values in (("offsets", offsets), ("docs", np.concatenate([np.empty(0, "<i8"), *ids]).astype("<i8"))):
            with store.open_output_stream(f"{path}/{name}.{ending}") as out:
                out.write(values.tobytes())
        row = (TaskContext.get().partitionId(), name, len(lengths), int(offsets[-1]), encoder.dtype.itemsize)
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["position", "name", "documents", "tokens", "width"])

    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    ordered = documents.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    files = sorted(row for row in ordered.mapInArrow(write, MANIFEST).collect() if row.documents)
    bases = accumulate((row.tokens for row in files), initial=0)
    rows = [(*row, base) for row, base in zip(files, bases)]
    manifest = spark.createDataFrame(rows, f"{MANIFEST}, base long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, piece_ids: int = 1 << 24) -> DataFrame:
    """Every document of a folder of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit ids, as binary). One task reads one file at a time, in pieces of at
    most 1000 documents and ``piece_ids`` ids; a longer document is a piece of its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            whole = {}
            for ending, dtype in (("offsets", "<u8"), ("docs", "<i8")):
                with store.open_input_file(f"{path}/{file['name']}.{ending}") as source:
                    whole[ending] = np.frombuffer(source.read_buffer(), dtype).astype(np.int64)
            offsets, docs, width = whole["offsets"], whole["docs"], file["width"]
            with store.open_input_file(f"{path}/{file['name']}.tokens") as source:
                end = 0
                while end < len(docs):
                    i, limit = end, offsets[end] + piece_ids
                    end = min(i + 1000, max(i + 1, int(np.searchsorted(offsets, limit, "right")) - 1))
                    at = offsets[i : end + 1]
                    source.seek(int(at[0]) * width)
                    tokens = np.frombuffer(source.read_buffer(int(at[-1] - at[0]) * width), f"<u{width}").astype("<u4")
                    cuts = pa.array((at - at[0]) * 4, pa.int64()).buffers()[1]
                    ids = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, cuts, pa.py_buffer(tokens)]).cast(pa.binary())
                    doc_id = pa.array(docs[i:end], mask=docs[i:end] == NULL_ID)
                    yield pa.RecordBatch.from_arrays(
                        [doc_id, pa.array(at[:-1] + file["base"]), pa.array(np.diff(at)), ids], ["doc_id", "start", "n_tokens", "ids"]
                    )

    manifest = spark.read.parquet(f"{folder}/manifest")
    tasks = max(1, manifest.count())
    return manifest.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
