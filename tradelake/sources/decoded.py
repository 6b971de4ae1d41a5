"""Deliveries decoded from file bytes.

When the loader works on a real incoming folder, the header cells and lines
come from the delivered files themselves: the first sheet of each workbook
and each pipe-delimited text file. A workbook is decoded by one task; a large
delimited file that is read from its path is shared by several. The result has the same shape as the
pre-decoded tables, so every job runs unchanged on it.
"""

from __future__ import annotations

import codecs
import csv
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tradelake.functions.text import normalise_header
from tradelake.runtime import broadcast_if_small, reliable_checkpoint, spread_files
from tradelake.schema import RAW_COLUMNS
from tradelake.sources.byte_ranges import RANGE_BYTES, delimited_rows, records
from tradelake.sources.tables import Deliveries
from tradelake.sources.workbook import decode_workbook, workbook_sheet_names

DECODED_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("row_number", LongType()),
        StructField("cells", ArrayType(StringType())),
    ]
)


SHEETS, UNREADABLE = -1, -2  # row numbers of the rows that describe a file


def _decode(rows: Iterable) -> Iterator[tuple]:
    from tradelake.plans.landing import read_source_chunks

    for row in rows:
        name = (row.source_name or "").lower()
        try:
            content = b"".join(read_source_chunks(row))
            if name.endswith(".xlsx"):
                sheets = workbook_sheet_names(content)
                if sheets is None:
                    raise ValueError("not a workbook")
                yield (row.file_id, SHEETS, sheets)
                for _, _, _, number, cells, error in decode_workbook(str(row.file_id), content, True, None):
                    if error is not None:
                        raise ValueError(error)
                    if number is not None:
                        yield (row.file_id, number, cells)
            elif name.endswith(".csv"):
                for number, cells in enumerate(records(content.removeprefix(codecs.BOM_UTF8))):
                    if cells:
                        yield (row.file_id, number, cells)
        except (OSError, ValueError, csv.Error) as failure:
            yield (row.file_id, UNREADABLE, [str(failure)])


def deliveries_from_files(files: DataFrame, range_bytes: int = RANGE_BYTES) -> Deliveries:
    """Header cells and lines decoded from the ``content`` of each file.

    ``files`` has the file-table shape (file_id, source_name, ..., content);
    a NULL content is read from ``source_path`` by the decoding tasks, that of a
    delimited file in ranges of ``range_bytes``.
    The returned files carry the sheet names read from each workbook (NULL
    for an unreadable workbook and for other files). A file that fails at any
    point is among the ``unreadable`` ones and has no headers, lines or sheet
    names, so none of it is loaded. The decoded rows are checkpointed, so each
    file is decoded once. Lines are matched to column names by the normalised
    header (first position wins when names repeat). Empty text is NULL, and so
    are columns that a file lacks.
    """
    spark = files.sparkSession
    by_range = F.col("content").isNull() & F.coalesce(F.lower("source_name").endswith(".csv"), F.lit(False))
    whole = spread_files(files.where(~by_range).select("file_id", "source_name", "source_path", "content"))
    decoded_all = reliable_checkpoint(
        spark.createDataFrame(whole.rdd.mapPartitions(_decode), DECODED_SCHEMA, verifySchema=False).union(
            delimited_rows(files.where(by_range), DECODED_SCHEMA, UNREADABLE, range_bytes)
        )
    )
    # What is known of each file is small, so the lines themselves are joined to it where they are.
    per_file = decoded_all.groupBy("file_id").agg(
        F.min(F.when(F.col("row_number") >= 0, F.col("row_number"))).alias("_header_row"),
        F.max(F.col("row_number") == UNREADABLE).alias("_unreadable"),
    )
    per_file = reliable_checkpoint(per_file)
    unreadable = per_file.where("_unreadable").select("file_id")
    readable = broadcast_if_small(per_file.where("NOT _unreadable").select("file_id", "_header_row"))
    described = reliable_checkpoint(
        decoded_all.join(readable, "file_id").where((F.col("row_number") == SHEETS) | (F.col("row_number") == F.col("_header_row")))
    )
    sheets = described.where(F.col("row_number") == SHEETS).select("file_id", F.col("cells").alias("_sheets"))
    header_rows = described.where(F.col("row_number") >= 0)
    headers = header_rows.select("file_id", F.posexplode("cells").alias("_p", "header")).select(
        "file_id", (F.col("_p") + 1).cast("int").alias("position"), "header"
    )
    names = header_rows.select("file_id", "_header_row", F.transform("cells", lambda c: normalise_header(c)).alias("_names"))
    data = decoded_all.join(broadcast_if_small(names), "file_id").where(F.col("row_number") > F.col("_header_row"))

    def column(name: str) -> F.Column:
        position = F.array_position("_names", F.lit(name))
        return F.when(position > 0, F.nullif(F.try_element_at("cells", position.cast("int")), F.lit(""))).alias(name)

    lines = data.select("file_id", *[column(c) for c in RAW_COLUMNS])
    with_sheets = files.join(sheets, "file_id", "left").withColumn("sheet_names", F.col("_sheets")).drop("_sheets")
    return Deliveries(files=with_sheets.select(*files.columns), headers=headers, lines=lines, unreadable=unreadable)


def landed_files(bronze_root: str, files: DataFrame) -> DataFrame:
    """The landed copies of files (file_id, source_name, ingest_month) in the file-table shape, to be read from their paths."""
    path = F.concat(F.lit(f"{bronze_root}/ingest_month="), "ingest_month", F.lit("/"), "source_name")
    return files.select(
        "file_id",
        "source_name",
        path.alias("source_path"),
        F.lit(None).cast("binary").alias("content"),
        F.lit(None).cast("array<string>").alias("sheet_names"),
    )
