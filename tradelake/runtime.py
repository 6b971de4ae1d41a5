"""Session-level helpers: the shared checkpoint folder and small-side joins."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    A cluster names a shared folder in ``spark.checkpoint.dir``; it is used as
    is. Only a session without one (a local test run) gets a fresh folder of
    its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradelake-checkpoints-"))
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where two jobs must see exactly the same rows in the same partitions
    (a recomputed range partitioning may sample differently), and to keep
    iterative jobs' plans short. Survives the loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread_files(files: DataFrame) -> DataFrame:
    """Deal file records out by id, so that many tasks copy or decode them.

    The number of partitions is given, as adaptive execution would otherwise merge such
    small records into one task.
    """
    spark = files.sparkSession
    return files.repartition(max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism), "file_id")


# Row bound for broadcasting a per-file table (one row per delivered file, a few
# dozen bytes each): a million rows stay well under executor memory.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count proves it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows. Beyond the bound the frame is
    returned unmarked, and the planner joins by shuffle with adaptive skew
    handling. Used for per-file tables joined to lines, whose size statistics
    are often unknown (checkpointed or derived frames), which could otherwise
    lead Spark to broadcast the large side instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
