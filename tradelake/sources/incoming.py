"""The incoming folder: listing, periods, fingerprints and first deliveries.

All functions take the file table (one row per file seen in the folder) and
return DataFrames; none of them reads file bytes except the fingerprints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.hashing import file_digest
from tradelake.functions.periods import file_period
from tradelake.functions.text import normalise_header

# Fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# File suffixes the folder listing picks up, compared without case.
LISTED_SUFFIXES = (".xlsx", ".csv", ".parquet")


def name_from_path(path: F.Column) -> F.Column:
    """Base name of a path exactly as written (never URL-decoded)."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def is_listed(path: F.Column, incoming_dir: str) -> F.Column:
    """True for a file lying directly in ``incoming_dir`` with a data suffix.

    A local path reported with a ``file:`` scheme matches the same folder
    given without one.
    """
    folder = incoming_dir.rstrip("/") + "/"
    if not folder.startswith("file:"):
        path = F.regexp_replace(path, r"^file:(//)?", "")
    name = name_from_path(path)
    direct = path.startswith(folder) & ~F.substring(path, len(folder) + 1, 1 << 20).contains("/")
    suffix = F.lower(name)
    return direct & F.coalesce(
        suffix.endswith(LISTED_SUFFIXES[0]) | suffix.endswith(LISTED_SUFFIXES[1]) | suffix.endswith(LISTED_SUFFIXES[2]),
        F.lit(False),
    )


def list_incoming_files(files: DataFrame, incoming_dir: str) -> DataFrame:
    """Candidate data files directly in the incoming folder, sorted by path.

    Zero-byte files and names starting with ``_`` or ``~$`` are listed too;
    other suffixes and files in sub-folders are not.
    """
    return (
        files.where(is_listed(F.col("source_path"), incoming_dir))
        .select("file_id", "source_path", name_from_path(F.col("source_path")).alias("source_name"))
        .orderBy("source_path", "file_id")
    )


def file_periods(files: DataFrame) -> DataFrame:
    """Reporting period read from each file name, or why the name is rejected."""
    return files.select("file_id", file_period(F.col("source_name")).alias("p")).select("file_id", "p.*")


def file_fingerprints(files: DataFrame) -> DataFrame:
    """SHA-256 digest and byte size of every file."""
    return files.select(
        "file_id",
        file_digest(F.col("content")).alias("checksum_sha256"),
        F.length("content").cast("long").alias("size_bytes"),
    )


def header_names(headers: DataFrame) -> DataFrame:
    """Normalised column name of each header cell and whether it collides.

    A name collides when another position of the same file normalises to the
    same name; loading jobs reject such files. Repeated header rows are copies
    and are kept once.
    """
    cells = headers.select("file_id", "position", "header").dropDuplicates(["file_id", "position"])
    named = cells.withColumn("column_name", normalise_header(F.col("header")))
    same = Window.partitionBy("file_id", "column_name")
    return named.select(
        "file_id",
        "position",
        "column_name",
        (F.col("column_name").isNotNull() & (F.count(F.lit(1)).over(same) > 1)).alias("collides"),
    )


def colliding_files(headers: DataFrame) -> DataFrame:
    """Ids of files whose normalised header names collide."""
    return header_names(headers).where("collides").select("file_id").distinct()


def file_catalog(files: DataFrame, headers: DataFrame, incoming_dir: str) -> DataFrame:
    """One row per file with everything the loading jobs decide about it.

    Columns: file_id, source_name (from the path), source_path, arrival_ts,
    modified_ts, listed, year, month, yyyymm, friendly_label, reject_reason,
    accepted (listed with a valid name), unseen (no earlier accepted delivery
    of the same name), sheets_error (accepted workbook that cannot be read),
    header_collision, counted (its lines belong in silver).

    Unseen is decided by arrival time within each name, never by the
    modification time; the file table is small (one row per delivery), so
    the per-name window is cheap.
    """
    collisions = colliding_files(headers).withColumn("header_collision", F.lit(True))
    base = files.select(
        "file_id",
        name_from_path(F.col("source_path")).alias("source_name"),
        "source_path",
        "arrival_ts",
        "modified_ts",
        F.col("sheet_names").isNull().alias("_no_sheets"),
        is_listed(F.col("source_path"), incoming_dir).alias("listed"),
    )
    with_period = base.select("*", file_period(F.col("source_name")).alias("p")).select(
        *[c for c in base.columns], "p.*"
    )
    accepted = F.col("listed") & F.col("reject_reason").isNull()
    by_name = Window.partitionBy("source_name")
    first_accepted = F.min(F.when(accepted, F.col("arrival_ts"))).over(by_name)
    catalog = (
        with_period.withColumn("accepted", accepted)
        .withColumn("unseen", F.col("listed") & (first_accepted.isNull() | (F.col("arrival_ts") <= first_accepted)))
        .withColumn("sheets_error", accepted & F.lower("source_name").endswith(".xlsx") & F.col("_no_sheets"))
        .join(collisions, "file_id", "left")
        .withColumn("header_collision", F.coalesce("header_collision", F.lit(False)))
    )
    counted = F.col("accepted") & F.col("unseen") & ~F.col("sheets_error") & ~F.col("header_collision")
    return catalog.withColumn("counted", counted).drop("_no_sheets")


def unseen_files(catalog: DataFrame) -> DataFrame:
    """Listed files whose name was not already accepted in an earlier delivery."""
    return catalog.where("listed AND unseen").select("file_id", "source_name", "arrival_ts")


def counted_files(catalog: DataFrame) -> DataFrame:
    """Files whose lines form silver, with their reporting period."""
    return catalog.where("counted").select("file_id", F.col("yyyymm").alias("ingest_month"))


def checksum_duplicate_files(files: DataFrame, incoming_dir: str) -> DataFrame:
    """Listed files whose bytes equal those of a file delivered under another name.

    Groups are formed by content digest; a group is reported when it holds at
    least two distinct names. Each member row carries the group size and the
    earliest-arriving member (smallest id on a tie). The per-digest summary
    is an aggregate (partial aggregation absorbs a group of many copies), then
    joined back to the members.
    """
    listed = files.where(is_listed(F.col("source_path"), incoming_dir)).select(
        "file_id",
        name_from_path(F.col("source_path")).alias("source_name"),
        "arrival_ts",
        file_digest(F.col("content")).alias("checksum_sha256"),
    )
    groups = (
        listed.groupBy("checksum_sha256")
        .agg(
            F.count(F.lit(1)).alias("group_files"),
            F.count_distinct("source_name").alias("names"),
            F.min(F.struct("arrival_ts", "file_id")).alias("first"),
        )
        .where(F.col("names") >= 2)
        .select("checksum_sha256", "group_files", F.col("first.file_id").alias("first_file_id"))
    )
    return listed.join(groups, "checksum_sha256").select(
        "file_id", "source_name", "checksum_sha256", "group_files", "first_file_id"
    )


# Longer than the time since 1970: modification times never decide what a stream reads.
ANY_AGE = "100000d"


def _folder_records(files: DataFrame) -> DataFrame:
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        name_from_path(F.col("path")).alias("source_name"),
        F.col("path").alias("source_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_ts"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrival_ts"),
        "content",
        F.lit(None).cast("array<string>").alias("sheet_names"),
    )


def incoming_folder_stream(spark: SparkSession, incoming_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of file records for files appearing in the incoming folder.

    The file source remembers which paths it has seen in its checkpoint;
    ``maxFileAge`` spans all dates a file can carry, so a file is never dropped
    for its age. Producers must move complete files into the folder.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _folder_records(reader.load(incoming_dir))
