"""Removal of lines that many documents share."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.batches import small_batches, texts_of
from tradelake.runtime import reliable_checkpoint

SPACE = b" \t\n\x0b\x0c\r"
KEY = ["hi", "lo", "doc", "row", "line"]
FOUND = "hi long, lo long, doc long, row long, line int, state string"
SORTED = np.dtype([(name, "<i8") for name in KEY])


def row_key(text: str) -> int:
    """Tells apart rows that carry the same document id."""
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def line_keys(documents: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` characters: a 128-bit hash of the key, its document and
    its number. The key is the line without white space (ASCII) at its ends, A-Z in lower case."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            docs, rows, lines, hashes = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                row = row_key(text)
                for number, line in enumerate(text.encode().split(b"\n")):
                    key = line.strip(SPACE).lower()
                    if len(key) >= min_chars and (min_chars <= 1 or len(key.decode()) >= min_chars):
                        docs.append(-(1 << 63) if doc is None else doc)
                        rows.append(row)
                        lines.append(number)
                        hashes.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
            columns = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(docs, pa.int64()), pa.array(rows, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int32())], KEY)

    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(keys, ", ".join(FOUND.split(", ")[:5]))


def _judge(min_docs: int, spared: list[str]):
    """A task's verdict on its sorted lines: ``drop``, or ``open`` where the run of equal keys touches an edge of the
    partition and may go on in the next one.

    Lines that equal their run's first in all ``spared`` columns stay; with none, no line does.
    Only the lines of a run's first ``min_docs`` documents are held until the
    run ends; whatever follows them is surely dropped and goes out at once.
    """

    def told(lines: np.ndarray, state: str) -> pa.RecordBatch:
        columns = [pa.array(lines[name]) for name in KEY[:4]] + [pa.array(lines["line"].astype(np.int32))]
        return pa.RecordBatch.from_arrays([*columns, pa.array([state] * len(lines), pa.string())], [*KEY, "state"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first_run = np.empty(0, SORTED), True
        for batch in batches:
            new = np.empty(batch.num_rows, SORTED)
            for name in KEY:
                new[name] = batch.column(name).to_numpy(zero_copy_only=False)
            lines = np.concatenate([held, new])
            if not len(lines):
                continue
            opens = np.r_[True, (lines["hi"][1:] != lines["hi"][:-1]) | (lines["lo"][1:] != lines["lo"][:-1])]
            run, starts = np.cumsum(opens) - 1, np.flatnonzero(opens)
            nth = np.cumsum(opens | np.r_[True, lines["doc"][1:] != lines["doc"][:-1]])
            nth -= nth[starts][run] - 1  # 1 in the first document of a run
            late, last = nth > min_docs, run == len(starts) - 1
            edge = (run == 0) & first_run
            drop = (np.maximum.reduceat(nth, starts) >= min_docs)[run]
            if spared:  # a repeated row has the same first line twice
                drop &= np.any([lines[name] != lines[name][starts][run] for name in spared], axis=0)
            yield told(lines[late | (drop & ~last & ~edge)], "drop")
            yield told(lines[edge & ~last & ~late], "open")
            held, first_run = lines[last & ~late], first_run and len(starts) == 1
        yield told(held, "open")

    return judge


def repeated_lines(
    documents: DataFrame,
    min_docs: int = 2,
    min_chars: int = 1,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_first: bool = False,
) -> DataFrame:
    """The lines to drop, as one compressed bitmap per document: ``doc`` (its id), ``row`` (hash of its text) and
    ``keep`` (a zlib-compressed bitmap, little bit order, 1 for lines that stay; lines beyond its end stay).

    A line is dropped when its key is found in at least ``min_docs`` documents;
    with ``keep_first`` its first occurrence in document order stays, with ``whole_first``
    all occurrences in that first document. Line hashes are
    range-partitioned and sorted by hash, document and line, and each task
    reads them as a stream. A very common line spreads over many partitions:
    only the few lines at partition edges are compared across them.
    """
    spared = ["doc", "row"] if whole_first else ["doc", "row", "line"] if keep_first else []
    lines = line_keys(documents, id_col, text_col, min_chars)
    judged = lines.repartitionByRange(*KEY).sortWithinPartitions(*KEY).mapInArrow(_judge(min_docs, spared), FOUND)
    judged = reliable_checkpoint(judged)
    open_ = judged.where("state = 'open'")
    runs = open_.groupBy("hi", "lo").agg(F.count_distinct("doc").alias("docs"), F.min(F.struct("doc", "row", "line")).alias("first"))
    settled = open_.join(runs.where(F.col("docs") >= min_docs), ["hi", "lo"])
    if spared:
        settled = settled.where(F.struct(*spared) != F.struct(*(F.col(f"first.{name}") for name in spared)))
    dropped = judged.where("state = 'drop'").select("doc", "row", "line").union(settled.select("doc", "row", "line"))

    @F.arrow_udf("binary")
    def bitmap(numbers: pa.Array) -> pa.Array:
        maps = []
        for lines in numbers:
            gone = lines.values.to_numpy()
            bits = np.ones(int(gone.max()) // 8 * 8 + 8, np.uint8)
            bits[gone] = 0
            maps.append(zlib.compress(np.packbits(bits, bitorder="little").tobytes()))
        return pa.array(maps, pa.binary())

    return dropped.groupBy("doc", "row").agg(F.collect_list("line").alias("lines")).select("doc", "row", bitmap("lines").alias("keep"))


def kept_lines(text: str, keep: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, how many lines it had and how many were dropped."""
    lines = text.split("\n")
    if keep is None:
        return text, len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")[: len(lines)]
    gone = set(np.flatnonzero(bits == 0).tolist())
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(lines), len(gone)


def drop_repeated_lines(
    documents: DataFrame,
    min_docs: int = 2,
    min_chars: int = 1,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_first: bool = False,
) -> DataFrame:
    """Every document with its repeated lines taken out of ``text_col``, and two more columns, ``n_lines`` (before
    dropping) and ``n_dropped``.

    See :func:`repeated_lines` for what is dropped. NULL and empty texts have
    one empty line and come back as empty texts. Rows with equal ids count as one
    document, but each keeps its own lines; rows that repeat in full are alike. Other columns pass through; columns
    named ``n_lines`` or ``n_dropped`` are replaced.
    """
    maps = repeated_lines(documents, min_docs, min_chars, keep_first, id_col, text_col, whole_first)

    @F.arrow_udf("long")
    def keyed(texts: pa.Array) -> pa.Array:
        return pa.array([row_key(text) for text in texts_of(texts)], pa.int64())

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def applied(texts: pa.Array, keeps: pa.Array) -> pa.Array:
        rows = [kept_lines(text, keep) for text, keep in zip(texts_of(texts), keeps.to_pylist())]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["text", "n_lines", "n_dropped"]
        )

    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    rows = documents.select(F.struct(*names).alias("own"), keyed(text_col).alias("row"))
    doc = F.coalesce(F.col(f"own.{id_col}").cast("long"), F.lit(-(1 << 63)))
    joined = rows.withColumn("doc", doc).join(maps, ["doc", "row"], "left")
    done = joined.select("own", applied(f"own.{text_col}", "keep").alias("new"))
    own = [F.col("new.text").alias(c) if c == text_col else F.col(f"own.{c}") for c in names]
    return done.select(*own, "new.n_lines", "new.n_dropped")
