"""Reading the delivery tables.

A delivery folder is described by three tables:

* ``incoming_files``: one row per file seen in the incoming folder (id, name,
  path, modification and arrival time, bytes, sheet names of a readable
  workbook);
* ``file_headers``: the header cells of each data file, by position;
* ``declaration_lines``: the data rows read from each data file, as text.

Decoders that turn landed workbooks or delimited files into these shapes live
in :mod:`tradelake.sources.decoded` and :mod:`tradelake.sources.workbook`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.schema import RAW_COLUMNS

FILE_COLUMNS = ("file_id", "source_name", "source_path", "modified_ts", "arrival_ts", "content", "sheet_names")


@dataclass(frozen=True)
class Deliveries:
    """The delivered files with their header cells and decoded lines, and the ids of files that could not be decoded."""

    files: DataFrame
    headers: DataFrame
    lines: DataFrame | None
    unreadable: DataFrame | None = None


def read_deliveries(spark: SparkSession, folder: str) -> Deliveries:
    """Lazily read the three delivery tables stored as Parquet under ``folder``."""
    files = spark.read.parquet(f"{folder}/incoming_files.parquet").select(*FILE_COLUMNS)
    headers = spark.read.parquet(f"{folder}/file_headers.parquet").select("file_id", "position", "header")
    lines = spark.read.parquet(f"{folder}/declaration_lines.parquet").select(
        "file_id", *[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS]
    )
    return Deliveries(files=files, headers=headers, lines=lines)
