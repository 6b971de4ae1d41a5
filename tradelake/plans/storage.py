"""Lake layout and table writes.

Every table lives under one root folder. Month-partitioned tables are written
with dynamic partition overwrite, so a job replaces exactly the months it
rebuilt; a month that a rebuild leaves without rows is cleared with Spark's
static partition overwrite through a transient catalog entry (the catalog
entry is dropped afterwards; the data folder is external and stays).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.runtime import checkpoint_dir
from tradelake.schema import PERIOD


@dataclass(frozen=True)
class Lake:
    """Paths of the lake's tables under ``root``."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def quality(self) -> str:
        return f"{self.root}/quality"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def runs(self, job: str) -> str:
        return f"{self.root}/runs/{job}"


def scratch_lake(spark: SparkSession, name: str) -> Lake:
    """A fresh lake folder under the session's shared checkpoint folder."""
    return Lake(f"{checkpoint_dir(spark)}/lakes/{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lake table with its declared schema; a missing table reads as empty.

    The declared schema keeps partition values such as ``ingest_month`` as text.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# Month files that one task keeps open when it writes rows as it reads them; rows of further months are sorted first.
OPEN_MONTHS = 100


@contextmanager
def open_month_files(spark: SparkSession) -> Iterator[None]:
    """Let writes keep a file open for each month, so that Spark need not sort a task's rows by month (and spill them)."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, OPEN_MONTHS)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_months(
    df: DataFrame,
    path: str,
    partition: str = PERIOD,
    order: list = (),
    max_records_per_file: int = 5_000_000,
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    gather: bool = True,
) -> set[str]:
    """Replace the partitions present in ``df``; other partitions stay untouched. Each file is sorted by ``order``.

    A rebalance hint lets adaptive execution split a heavy month across
    several files and merge small ones, instead of one task per month. The
    partitions written are observed during the write itself (no second pass
    over ``df``) and returned. Columns that ``finish`` adds to the rows are computed
    behind the shuffle, so they are not sent through it.

    Without ``gather`` no row is shuffled: each task writes the rows it reads, one file per month among them and in no
    given order. That suits large tables read in large splits; rows in many small tasks would make many small files.
    """
    seen = Observation(f"partitions-{uuid.uuid4().hex[:8]}")
    observed = df.observe(seen, F.collect_set(F.col(partition).cast("string")).alias("values"))
    rows = observed.hint("rebalance", partition).sortWithinPartitions(partition, *order) if gather else observed
    writer = (
        finish(rows)
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition)
    )
    with nullcontext() if gather else open_month_files(df.sparkSession):
        writer.parquet(path)
    try:
        return set(seen.get.get("values") or [])
    except Exception:
        # An input Spark proves empty at planning time runs no job, so nothing was observed.
        return {r[0] for r in df.select(F.col(partition).cast("string")).distinct().collect()}


def clear_months(spark: SparkSession, path: str, schema: StructType, months: list[str], partition: str = PERIOD) -> None:
    """Empty the given partitions of a partitioned Parquet table.

    Spark's static partition overwrite with no rows replaces a partition by
    nothing; the table is registered in the session catalog only for the
    duration of the statement, as an external table over ``path``.
    """
    if not months or not path_exists(spark, path):
        return
    name = f"tradelake_clear_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in schema.fields if f.name != partition]
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*data_cols, schema[partition]])
    spark.sql(f"CREATE TABLE {name} ({cols_ddl}) USING parquet PARTITIONED BY (`{partition}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        empty = f"{name}_rows"
        spark.createDataFrame([], StructType(data_cols)).createOrReplaceTempView(empty)
        select = ", ".join(f"`{f.name}`" for f in data_cols)
        for month in months:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition}` = '{month}') SELECT {select} FROM {empty}")
        spark.catalog.dropTempView(empty)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_months(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    schema: StructType,
    months: list[str],
    partition: str = PERIOD,
    order: list = (),
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    gather: bool = True,
) -> None:
    """Make ``months`` of the table hold exactly the rows of ``df``, with the columns that ``finish`` adds to them.

    Months with rows are rewritten by dynamic overwrite; months left without
    rows are cleared. The list of months is small (calendar-bounded).
    """
    written = write_months(df, path, partition, order, finish=finish, gather=gather)
    stale = [m for m in months if m not in written and path_exists(spark, f"{path}/{partition}={m}")]
    clear_months(spark, path, schema, stale, partition)


def read_month(spark: SparkSession, path: str, schema: StructType, month: str, partition: str = PERIOD) -> DataFrame:
    """One month of a month-partitioned table; the filter prunes partitions at listing time."""
    return read_table(spark, path, schema).where(F.col(partition) == F.lit(month))


def load_gold_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame | None]:
    """The stored report tables, lazily; a table that was never written is None,
    so an analysis that needs it can be skipped."""
    from tradelake.plans.tables import (
        DESTINATION_MONTH_SCHEMA,
        DIM_COUNTRY_SCHEMA,
        DIM_EXPORTER_SCHEMA,
        DIM_PRODUCT_SCHEMA,
        EXPORTER_MONTH_SCHEMA,
        MONTHLY_TOTALS_SCHEMA,
    )

    schemas = {
        "monthly_totals": MONTHLY_TOTALS_SCHEMA,
        "exporter_month_totals": EXPORTER_MONTH_SCHEMA,
        "destination_month_totals": DESTINATION_MONTH_SCHEMA,
        "dim_exporter": DIM_EXPORTER_SCHEMA,
        "dim_country": DIM_COUNTRY_SCHEMA,
        "dim_product": DIM_PRODUCT_SCHEMA,
    }
    return {
        name: spark.read.schema(schema).parquet(lake.gold(name)) if path_exists(spark, lake.gold(name)) else None
        for name, schema in schemas.items()
    }
