"""Global ranks and running totals without a single-partition window.

A window ordered over a whole table moves every row into one task. Here the
rows are range-partitioned on the sort key instead; each partition's count
and sum become offsets (one row per partition, so broadcasting them is safe),
and a window per partition adds the offsets. The range-partitioned rows are
checkpointed so that the offsets and the final pass see identical partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.runtime import reliable_checkpoint, shuffle_partitions

_PART = "_range_part"


def _range_partitioned(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    n = partitions or shuffle_partitions(df.sparkSession)
    spread = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    return reliable_checkpoint(spread)


def rank_with_running_total(
    df: DataFrame, order: list[Column], value: str, partitions: int | None = None
) -> DataFrame:
    """Add ``rank`` (1.., all distinct, in ``order``), ``running_total``
    (sum of ``value`` through this rank) and ``grand_total`` to every row.

    ``value`` should be a decimal column so that running totals are exact.
    """
    spread = _range_partitioned(df, order, partitions)
    stats = spread.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("s"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        _PART,
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.sum("s").over(before).alias("sum_before"),
        F.sum("s").over(Window.partitionBy()).alias("grand_total"),
    )
    within = Window.partitionBy(_PART).orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = spread.join(F.broadcast(offsets), _PART)
    zero = F.lit(0).cast(df.schema[value].dataType)
    return joined.select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(within)).cast("int").alias("rank"),
        (F.coalesce(F.col("sum_before"), zero) + F.coalesce(F.sum(value).over(running), zero)).alias("running_total"),
        "grand_total",
    )


def max_of_strictly_earlier(
    df: DataFrame, order_key: str, value: str, partitions: int | None = None
) -> DataFrame:
    """Add ``earlier_max``: the greatest ``value`` among rows whose numeric
    ``order_key`` is strictly smaller (ties excluded); NULL when none.

    Rows with equal keys fall into the same range partition, so a range frame
    within the partition plus the maxima of earlier partitions is exact.
    """
    spread = _range_partitioned(df, [F.col(order_key)], partitions)
    stats = spread.groupBy(_PART).agg(F.max(value).alias("m"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(_PART, F.max("m").over(before).alias("max_before"))
    earlier = Window.partitionBy(_PART).orderBy(order_key).rangeBetween(Window.unboundedPreceding, -1)
    joined = spread.join(F.broadcast(offsets), _PART)
    return joined.select(
        *df.columns, F.greatest(F.col("max_before"), F.max(value).over(earlier)).alias("earlier_max")
    )


def group_medians(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """The exact median of ``value`` per ``group``, as ``median``: the mean of the two middle values of an even number.

    Equal values are counted first, so a frequent one is a single row. The counts
    are range-partitioned by group and value, so one large group spreads over
    many tasks; the broadcast offsets are one row per partition and group in it.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    spread = _range_partitioned(counts, [F.col(group), F.col(value)], partitions)
    stats = spread.groupBy(_PART, group).agg(F.sum("n").alias("part_n"))
    same = Window.partitionBy(group)
    before = same.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        _PART, group, F.coalesce(F.sum("part_n").over(before), F.lit(0)).alias("before"), F.sum("part_n").over(same).alias("total")
    )
    within = Window.partitionBy(_PART, group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = spread.join(F.broadcast(offsets), [_PART, group]).withColumn("upto", F.col("before") + F.sum("n").over(within))

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("upto") >= position) & (F.col("upto") - F.col("n") < position), F.col(value)))

    return placed.groupBy(group).agg(((at(F.expr("(total + 1) div 2")) + at(F.expr("total div 2 + 1"))) / 2).alias("median"))
