"""Packing of documents into training sequences of equal length and similar attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tradelake.llm.batches import small_batches, texts_of
from tradelake.llm.byte_bpe import read_tokenizer, shared_encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def attention_cost(length: np.ndarray | int, linear: float = 1.0, quadratic: float = 1 / 512) -> np.ndarray | float:
    """Estimated cost of one piece: a term for each token and one for each pair of its tokens."""
    return linear * length + quadratic * length * length


def assign(lengths: np.ndarray, capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Place documents into sequences; returns (document, start, length, sequence, offset) rows and the number of sequences.

    Full sequences are cut from long documents first. What is left goes, in
    descending length, to the sequence of lowest cost that has room for it; a
    rest that fits nowhere is cut to fill the sequences of lowest cost. The
    sequences have room for exactly the ids there are: all have ``capacity``,
    but for the last few, whose lengths are powers of two, so nothing is padded.
    """
    full = lengths // capacity
    pieces = []
    for document in np.flatnonzero(full).tolist():
        for k in range(int(full[document])):
            pieces.append((document, k * capacity, capacity, len(pieces), 0))
    first, rest = len(pieces), lengths - full * capacity
    count, left = divmod(int(rest.sum()), capacity)
    size = np.array([capacity] * count + [1 << b for b in range(left.bit_length()) if left >> b & 1], dtype=np.int64)
    room, cost = size.copy(), np.zeros(len(size))
    for document in np.argsort(-rest, kind="stable").tolist():
        start, length = int(full[document]) * capacity, int(rest[document])
        while length:
            fits = room >= length
            open_ = fits if fits.any() else room > 0
            to = int(np.where(open_, cost, np.inf).argmin())
            part = min(length, int(room[to]))
            pieces.append((document, start, part, first + to, int(size[to] - room[to])))
            room[to] -= part
            cost[to] += attention_cost(part)
            start, length = start + part, length - part
    return pieces, first + len(size)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    group_tokens: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and pack all ids into sequences of at most ``capacity`` ids.

    One row per piece of a document: where it starts in the document, its
    length and ids (little-endian unsigned 32-bit, as binary), the document's
    length, and its sequence and offset there. Each task packs its own documents
    in groups of about ``group_tokens`` ids, so no row is shuffled and memory is
    bounded by a group and the longest document. Sequences are shorter than
    ``capacity`` only at a power of two, a few in each group.

    NULL texts are empty and have the end id only; repeated rows are packed each
    by itself; an empty table gives no pieces; other columns are not read.
    ``capacity`` must be a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    tokenizer = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        sequences = TaskContext.get().partitionId() << 40
        doc_ids: list[int | None] = []
        ids: list[bytes] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequences
            lengths = np.array([len(x) for x in ids], dtype=np.int64) // encoder.dtype.itemsize
            pieces, used = assign(lengths, capacity)
            for i in range(0, len(pieces), 5000):
                document, start, length, sequence, offset = map(list, zip(*pieces[i : i + 5000]))
                tokens = [
                    np.frombuffer(ids[d], encoder.dtype, n, s * encoder.dtype.itemsize).astype("<u4").tobytes()
                    for d, s, n in zip(document, start, length)
                ]
                columns = [
                    pa.array([doc_ids[d] for d in document], pa.int64()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(tokens, pa.binary()),
                    pa.array(lengths[document]),
                    pa.array(np.array(sequence) + sequences),
                    pa.array(offset, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])
            sequences += used
            doc_ids.clear()
            ids.clear()

        held = 0
        for batch in small_batches(batches):
            doc_ids += batch.column(0).to_pylist()
            new = [tokens + end for tokens in encoder.encode(texts_of(batch.column(1)))]
            ids += new
            held += sum(map(len, new)) // encoder.dtype.itemsize
            if held >= group_tokens:
                yield from flush()
                held = 0
        if ids:
            yield from flush()

    return documents.select(id_col, text_col).mapInArrow(pack, PIECES)
