"""Pipe-delimited files read by several tasks each, with quoted line breaks intact.

A file is cut at line breaks into ranges of bytes. Whether such a break ends a row or lies inside a quoted field depends on
everything before it, so each range is first read for how it leaves off after either beginning; chained from the start of
the file, these say how every range begins. Then each range yields the rows that start in it, the last one read to its end
wherever that lies. A task holds one range, or the longest row if that is longer.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.runtime import shuffle_partitions, spread_files

RANGE_BYTES = 64 << 20
_STEP = 1 << 20
_BOM = b"\xef\xbb\xbf"
# A quote opens a quoted field only where a field starts; elsewhere it is text.
_OPENING = re.compile(rb'(?<![^|\r\n])"')

RANGES = "file_id long, source_path string, start long, stop long, alone boolean"
ENDINGS = "file_id long, start long, after_row boolean, after_quote boolean"

# How each range of a file begins, from how the ranges before it leave off.
_BEGINNINGS = """
aggregate(
  ranges,
  named_struct('quoted', false, 'begun', CAST(array() AS array<struct<start: bigint, quoted: boolean>>)),
  (file, r) -> named_struct(
    'quoted', if(file.quoted, r.after_quote, r.after_row),
    'begun', concat(file.begun, array(named_struct('start', r.start, 'quoted', file.quoted)))),
  file -> file.begun)
"""


def records(data: bytes) -> Iterator[list[str]]:
    """Rows of UTF-8 text, blank lines as empty ones. Other encodings and broken quoting raise, also an open quote."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(io.BytesIO(data), encoding="utf-8", newline="")
    return csv.reader(text, delimiter="|", quotechar='"', strict=True)


def _after_quoted(data: bytes, at: int) -> int | None:
    """The place behind the quoted field that ``at`` lies in, or None if it does not end here."""
    while (quote := data.find(b'"', at)) >= 0:
        if data[quote + 1 : quote + 2] != b'"':
            return quote + 1
        at = quote + 2
    return None


def ends_quoted(data: bytes, quoted: bool) -> bool:
    """Whether a quoted field is open after ``data``, if one was (``quoted``) or was not open before."""
    at: int | None = 0
    while True:
        if quoted:
            at = _after_quoted(data, at)
            if at is None:
                return True
        opening = _OPENING.search(data, at)
        if opening is None:
            return False
        at, quoted = opening.end(), True


def first_row(data: bytes, quoted: bool) -> int | None:
    """The place behind the first line break that ends a row, or None if there is none."""
    at: int | None = 0
    while True:
        if quoted:
            at = _after_quoted(data, at)
            if at is None:
                return None
        line_break = data.find(b"\n", at)
        opening = _OPENING.search(data, at, line_break if line_break >= 0 else len(data))
        if opening is None:
            return line_break + 1 if line_break >= 0 else None
        at, quoted = opening.end(), True


def _open(path: str):
    from tradelake.plans.landing import file_system

    folder, name = path.rsplit("/", 1)
    store, base = file_system(folder)
    return store.open_input_file(f"{base}/{name}")


def _line_start(source, at: int) -> int:
    """The first place from ``at`` on where a line starts, or the end of the file."""
    if at == 0:
        return 0
    at -= 1
    source.seek(at)
    while block := source.read(_STEP):
        found = block.find(b"\n")
        if found >= 0:
            return at + found + 1
        at += len(block)
    return at


def lines_between(source, start: int, stop: int) -> tuple[int, int, bytes]:
    """The lines that start between two places of a file, with the places where the first starts and the last ends."""
    first, last = _line_start(source, start), _line_start(source, stop)
    source.seek(first)
    data = source.read(last - first)
    return first, last, data.removeprefix(_BOM) if first == 0 else data


def rows_between(source, start: int, stop: int, quoted: bool) -> Iterator[tuple[int, list[str]]]:
    """The rows that start between two places of a file, numbered in the order of the file."""
    first, last, data = lines_between(source, start, stop)
    if start:
        # Every range but the first starts behind a line break, which ended a row unless it was quoted.
        begin = first_row(data, True) if quoted else 0
        data = b"" if begin is None else data[begin:]
    if not data:
        return
    parts = [data]
    open_quote = ends_quoted(data, False)
    while open_quote:
        end_of_step = _line_start(source, last + _STEP)
        source.seek(last)
        more = source.read(end_of_step - last)
        if not more:
            break
        end = first_row(more, True)
        parts.append(more if end is None else more[:end])
        open_quote = end is None and ends_quoted(more, True)
        last = end_of_step
    for number, record in enumerate(records(b"".join(parts))):
        if record:
            yield first + number, record


def _ranges(rows: Iterable, range_bytes: int) -> Iterator[tuple]:
    for row in rows:
        try:
            with _open(row.source_path) as source:
                size = source.size()
        except OSError:
            size = 0  # reading the range will say what is wrong
        for start in range(0, max(size, 1), range_bytes):
            yield row.file_id, row.source_path, start, min(start + range_bytes, size), size <= range_bytes


def _endings(rows: Iterable) -> Iterator[tuple]:
    for row in rows:
        with _open(row.source_path) as source:
            _, _, data = lines_between(source, row.start, row.stop)
        yield row.file_id, row.start, ends_quoted(data, False), ends_quoted(data, True)


def _rows(rows: Iterable, unreadable: int) -> Iterator[tuple]:
    for row in rows:
        try:
            with _open(row.source_path) as source:
                for number, cells in rows_between(source, row.start, row.stop, row.quoted):
                    yield row.file_id, number, cells
        except (OSError, ValueError, csv.Error) as failure:
            yield row.file_id, unreadable, [str(failure)]


def delimited_rows(files: DataFrame, schema, unreadable: int, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Numbered rows of the files at ``source_path``; a range that cannot be read gives a row numbered ``unreadable``."""
    spark = files.sparkSession
    tasks = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    listed = spread_files(files.select("file_id", "source_path")).rdd.mapPartitions(lambda rows: _ranges(rows, range_bytes))
    ranges = spark.createDataFrame(listed, RANGES)
    shared = ranges.where("NOT alone").repartition(tasks, "file_id", "start")
    endings = spark.createDataFrame(shared.rdd.mapPartitions(_endings), ENDINGS)
    in_order = F.array_sort(F.collect_list(F.struct("start", "after_row", "after_quote")))
    chained = endings.groupBy("file_id").agg(in_order.alias("ranges")).select("file_id", F.inline(F.expr(_BEGINNINGS)))
    begun = ranges.join(chained, ["file_id", "start"], "left").withColumn("quoted", F.coalesce("quoted", F.lit(False)))
    return spark.createDataFrame(begun.repartition(tasks, "file_id", "start").rdd.mapPartitions(lambda rows: _rows(rows, unreadable)), schema, verifySchema=False)
