"""Landing new files in bronze and recording them in the manifest.

Bytes are written by executors, one file at a time, to a hidden temporary
name beside the destination and then moved into place, so readers never see
a partial file; the landed bytes are read back and fingerprinted. The
manifest is written last, after every copy succeeded, one partition per
batch, so rerunning a batch replaces its records instead of adding copies.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tradelake.functions.hashing import file_digest
from tradelake.plans.storage import Lake, read_table
from tradelake.plans.tables import LEDGER_SCHEMA, MANIFEST_SCHEMA
from tradelake.runtime import reliable_checkpoint, spread_files

LANDED_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("dest_path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("checksum_sha256", StringType()),
    ]
)

_CHUNK = 8 << 20


def file_system(root: str):
    """pyarrow file system and base path of a folder or file (local, HDFS, S3, GCS)."""
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    if root.startswith("/"):
        return pafs.LocalFileSystem(), root
    return pafs.FileSystem.from_uri(root)


def read_source_chunks(row) -> Iterator[bytes]:
    """The file's bytes: from the row when present, else streamed from ``source_path``.

    A source that no longer exists raises, so a vanished file is an error.
    """
    if row.content is not None:
        yield bytes(row.content)
        return
    folder, name = row.source_path.rsplit("/", 1)  # a name may hold characters that no URI does
    fs, path = file_system(folder)
    with fs.open_input_stream(f"{path}/{name}") as source:
        while chunk := source.read(_CHUNK):
            yield chunk


def _land_rows(root: str, rows: Iterable) -> Iterator[tuple]:
    fs, base = file_system(root)
    for row in rows:
        relative_dir = f"bronze/ingest_month={row.yyyymm}"
        folder = f"{base}/{relative_dir}"
        fs.create_dir(folder, recursive=True)
        dest = f"{folder}/{row.source_name}"
        temporary = f"{folder}/.{uuid.uuid4().hex}.landing"
        with fs.open_output_stream(temporary) as out:
            for chunk in read_source_chunks(row):
                out.write(chunk)
        fs.move(temporary, dest)
        digest, size = hashlib.sha256(), 0
        with fs.open_input_stream(dest) as landed:
            while chunk := landed.read(_CHUNK):
                digest.update(chunk)
                size += len(chunk)
        yield (row.file_id, f"{relative_dir}/{row.source_name}", size, digest.hexdigest())


def land_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Copy each file's bytes to ``bronze/ingest_month=<yyyymm>/<source_name>``.

    ``files`` carries file_id, yyyymm, source_name, source_path and content.
    When content is NULL (a folder listed without bytes), the executor streams
    the file from ``source_path`` in chunks, so no file's bytes pass through
    Spark rows. Landing the same name again replaces the earlier copy. Rows are handled one at a
    time inside each task (a file's bytes are never batched with others),
    and the result is checkpointed so the copies run exactly once per call.
    Returns file_id, dest_path (relative to the lake root), size_bytes and
    checksum_sha256 of the landed bytes.
    """
    root = lake.root
    spark = files.sparkSession
    landed = spread_files(files.select("file_id", "yyyymm", "source_name", "source_path", "content")).rdd.mapPartitions(
        lambda rows: _land_rows(root, rows)
    )
    return reliable_checkpoint(spark.createDataFrame(landed, LANDED_SCHEMA))


def _fingerprint_rows(rows: Iterable) -> Iterator[tuple]:
    for row in rows:
        digest, size = hashlib.sha256(), 0
        for chunk in read_source_chunks(row):
            digest.update(chunk)
            size += len(chunk)
        yield (row.file_id, None, size, digest.hexdigest())


def fingerprint_files(files: DataFrame) -> DataFrame:
    """SHA-256 and size of files that are recorded but not landed (rejected ones).

    Bytes carried in the row are hashed by Spark's built-in ``sha2``; rows
    without bytes are streamed from ``source_path`` on an executor. The
    result has the landing shape with a NULL dest_path.
    """
    spark = files.sparkSession
    in_rows = files.where(F.col("content").isNotNull()).select(
        "file_id",
        F.lit(None).cast("string").alias("dest_path"),
        F.length("content").cast("long").alias("size_bytes"),
        file_digest(F.col("content")).alias("checksum_sha256"),
    )
    by_path = files.where(F.col("content").isNull()).select("file_id", "source_path", "content")
    if by_path.limit(1).count() == 0:
        return in_rows
    streamed = spark.createDataFrame(spread_files(by_path).rdd.mapPartitions(_fingerprint_rows), LANDED_SCHEMA)
    return in_rows.unionByName(streamed)


def read_manifest(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.manifest, MANIFEST_SCHEMA)


def new_listed_files(catalog: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed files not yet recorded and whose name was not accepted earlier.

    Within the batch, the catalog's ``unseen`` flag keeps the first accepted
    delivery of each name; against earlier batches, the manifest's accepted
    names and recorded file ids decide. Modification time never decides.
    """
    known_ids = manifest.select("file_id")
    accepted_names = manifest.where(F.col("reject_reason").isNull()).select("source_name").distinct()
    return (
        catalog.where("listed AND unseen")
        .join(known_ids, "file_id", "left_anti")
        .join(accepted_names, "source_name", "left_anti")
    )


def manifest_rows(new_files: DataFrame, files: DataFrame, landed: DataFrame, batch_id: str, run_ts: dt.datetime) -> DataFrame:
    """One manifest record per new listed file, accepted or rejected.

    ``landed`` describes every new file's bytes: landed copies for accepted
    files, source fingerprints (no destination) for rejected ones.
    """
    rows = new_files.join(files.select("file_id", "sheet_names"), "file_id").join(landed, "file_id", "left")
    return rows.select(
        "file_id",
        "source_name",
        "source_path",
        "dest_path",
        "year",
        "month",
        "yyyymm",
        "friendly_label",
        "reject_reason",
        "checksum_sha256",
        "size_bytes",
        "sheets_error",
        "header_collision",
        F.transform("sheet_names", lambda name: F.struct(name.alias("sheet_name"), F.lit(None).cast("long").alias("sample_rows"))).alias("sheets"),
        F.when(F.col("sheets_error"), "unreadable").when(F.col("header_collision"), "header_collision").alias("problem"),
        F.col("arrival_ts").cast("timestamp").alias("arrival_ts"),
        F.lit(run_ts).cast("timestamp").alias("ingest_ts"),
        F.lit(batch_id).alias("batch_id"),
    )


def _write_batch(rows: DataFrame, path: str) -> None:
    """Write a batch's rows, replacing that batch's earlier ones."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def write_manifest(rows: DataFrame, lake: Lake) -> None:
    """Record a batch's manifest rows."""
    _write_batch(rows, lake.manifest)


def decisions(files: DataFrame, reload: bool, batch_id: str, run_ts: dt.datetime) -> DataFrame:
    """Ledger rows by which these deliveries stand for their names from now on.

    ``files`` holds accepted files with file_id, source_name, yyyymm, sheets_error and header_collision. A delivery
    that cannot be read stands too, so its name has no lines.
    """
    return files.select(
        "source_name",
        F.col("yyyymm").alias("ingest_month"),
        "file_id",
        (~F.col("sheets_error") & ~F.col("header_collision")).alias("counts"),
        F.lit(reload).alias("reload"),
        F.lit(run_ts).cast("timestamp").alias("decided_ts"),
        F.lit(batch_id).alias("batch_id"),
    )


def read_ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_table(spark, lake.ledger, LEDGER_SCHEMA)


def write_ledger(rows: DataFrame, lake: Lake) -> None:
    """Append a batch's decisions; no earlier batch's are changed."""
    _write_batch(rows, lake.ledger)


def standing_files(ledger: DataFrame) -> DataFrame:
    """The deliveries whose lines belong in silver: file_id, source_name and ingest_month.

    Of each name the latest decision holds. A reload outranks every first load, whenever that ran, so neither a late
    file of the month nor a batch that runs again undoes a correction.
    """
    rank = F.struct("reload", "decided_ts")
    latest = ledger.groupBy("source_name").agg(F.max(rank).alias("latest"))
    standing = ledger.join(latest, "source_name").where((rank == F.col("latest")) & F.col("counts"))
    return standing.select("file_id", "source_name", "ingest_month")
