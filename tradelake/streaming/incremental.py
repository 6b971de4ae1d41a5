"""Incremental loads driven by Structured Streaming.

The stream carries file records (the ``incoming_files`` shape) in arrival
order. Each micro-batch goes through ``foreachBatch``, which is
at-least-once: a batch may run again after a stop. Every write of a batch is
therefore keyed by its epoch and replaces, never appends, and the stream's
checkpoint records which batches completed. A restart resumes from the
checkpoint and redoes a half-finished batch completely.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradelake.plans import batch
from tradelake.plans.storage import Lake
from tradelake.sources.decoded import deliveries_from_files
from tradelake.sources.incoming import ANY_AGE
from tradelake.sources.tables import Deliveries

StageHook = Callable[[str, str], None]


def file_stream(spark: SparkSession, feed_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream of file records dropped as Parquet files into ``feed_dir``.

    The file source takes files oldest first; ``files_per_batch`` bounds how
    many drops one micro-batch takes.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def incremental_load(
    files: DataFrame,
    headers: DataFrame | None,
    lines: DataFrame | None,
    lake: Lake,
    checkpoint: str,
    incoming_dir: str,
    on_stage: StageHook | None = None,
) -> None:
    """Keep bronze, silver, quality and gold current as files stream in.

    Each micro-batch is one batch load (see :func:`tradelake.plans.batch.load`)
    under the batch id ``e<epoch>``: new files are landed, the months they
    touch are rebuilt from all their counted files, quality and the report
    tables are refreshed for those months only, and the manifest is written
    last. A first delivery of a name wins; later deliveries are never new.
    Runs until the stream has no more input (``availableNow``).

    For a real incoming folder pass ``headers=None, lines=None``: each
    batch's sheet names and header cells are decoded from its files' bytes,
    and a touched month's lines from its landed bronze files.
    """

    def handle(batch_df: DataFrame, epoch_id: int) -> None:
        records = batch_df.persist()
        try:
            if headers is None:
                decoded = deliveries_from_files(records)
                batch_files, batch_headers = decoded.files, decoded.headers
            else:
                batch_files, batch_headers = records, headers
            batch.load(
                Deliveries(files=batch_files, headers=batch_headers, lines=lines),
                lake,
                incoming_dir,
                batch_id=f"e{epoch_id:09d}",
                on_stage=on_stage,
                quarantine=False,
            )
        finally:
            records.unpersist()

    _run(files, handle, checkpoint)
