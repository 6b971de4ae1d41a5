"""Monthly totals and quality reports kept current while the lines of newly arriving files stream in.

A file name counts once: the first accepted delivery stands, later ones are ignored. Which delivery that is lives in keyed
streaming state, so a batch reads the lines of its own files and nothing else. Lines are added up inside the tasks that read
them; only small sums reach the state, and a file with a third of all lines is no burden for one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tradelake.functions.money import money
from tradelake.functions.numbers import strict_number
from tradelake.functions.periods import file_period
from tradelake.functions.text import normalise_header
from tradelake.operators import quality
from tradelake.plans.storage import read_table
from tradelake.runtime import broadcast_if_small
from tradelake.schema import PERIOD, RAW_COLUMNS
from tradelake.sources.incoming import ANY_AGE, is_listed, name_from_path
from tradelake.sources.tables import Deliveries

DELIVERED_LINES = (
    "file_id long, source_path string, arrival_ts timestamp_ntz, sheet_names array<string>, header_cells array<string>, "
    f"is_line boolean, {', '.join(f'{c} string' for c in RAW_COLUMNS)}"
)
COUNTS = ("rows", "null_valorfob", "negative_valorfob", "null_nit_exportador")
SUMS = f"{', '.join(f'{c} long' for c in COUNTS)}, total decimal(38,4)"
FILE = "file_id long, source_path string, arrival long, sheet_names array<string>, header_cells array<string>"
PARTIAL = f"{FILE}, is_file boolean, bucket int, numero_serie string, {SUMS}"
STANDING = f"{PERIOD} string, numero_serie string, {SUMS}"
PARTS = f"{STANDING}, epoch long"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def delivered_lines(d: Deliveries) -> DataFrame:
    """The lines of all files, each with what is known of its file. A file without lines has one row that is no line."""
    cells = d.headers.dropDuplicates(["file_id", "position"]).groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "header"))), lambda c: c["header"]).alias("header_cells")
    )
    files = d.files.select("file_id", "source_path", "arrival_ts", "sheet_names").join(cells, "file_id", "left")
    # Files go to the lines, which are many more and stay where they are.
    lines = d.lines.withColumn("is_line", F.lit(True)).join(broadcast_if_small(files), "file_id")
    empty = files.join(d.lines.select("file_id").distinct(), "file_id", "left_anti").withColumn("is_line", F.lit(False))
    rows = lines.unionByName(empty, allowMissingColumns=True)
    return rows.select(*(c.split()[0] for c in DELIVERED_LINES.split(", ")))


def delivered_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream of the delivered lines that are dropped as Parquet files into a folder."""
    return spark.readStream.schema(DELIVERED_LINES).option("maxFileAge", ANY_AGE).parquet(folder)


def _measured(rows: DataFrame, buckets: int) -> DataFrame:
    """What each line adds to the reports of its month, with its file as delivered."""
    usd = strict_number(F.col("valor_fob_usd"))
    return rows.select(
        "file_id",
        "source_path",
        F.unix_micros(F.col("arrival_ts").cast("timestamp")).alias("arrival"),
        "sheet_names",
        "header_cells",
        F.lit(False).alias("is_file"),
        F.pmod(F.xxhash64("numero_serie"), F.lit(buckets)).cast("int").alias("bucket"),
        "numero_serie",
        F.col("is_line").cast("long").alias("rows"),
        (F.col("is_line") & usd.isNull()).cast("long").alias("null_valorfob"),
        F.coalesce(usd < 0, F.lit(False)).cast("long").alias("negative_valorfob"),
        (F.col("is_line") & (F.coalesce("nit_exportador", F.lit("")) == "")).cast("long").alias("null_nit_exportador"),
        money(usd).cast("decimal(38,4)").alias("total"),
    )


def _add_up(buckets: int) -> Callable:
    """Adds up lines of the same file and serial number, batch by batch. Each file also has a row of its own in every
    bucket, as all of them must know which delivery came first. Only these rows keep the sheet names and header cells."""
    names = [c.split()[0] for c in PARTIAL.split(", ")]
    sums = names[names.index("rows") :]
    keys = ["file_id", "source_path", "arrival", "bucket", "numero_serie"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            summed = table.select([*keys, *sums]).group_by(keys).aggregate([(c, "sum") for c in sums]).rename_columns([*keys, *sums])
            place = pa.table({"file_id": table["file_id"], "place": pa.array(range(len(table)))})
            files = table.take(place.group_by("file_id").aggregate([("place", "min")])["place_min"]).select([c.split()[0] for c in FILE.split(", ")])
            marks = [files.append_column("bucket", pa.array([bucket] * len(files), pa.int32())) for bucket in range(buckets)]
            for part, is_file in ((summed, False), *((mark, True) for mark in marks)):
                part = part.append_column("is_file", pa.array([is_file] * len(part)))
                for c in set(names) - set(part.column_names):
                    kind = batch.schema.field(c).type
                    part = part.append_column(c, pa.array([0] * len(part), kind) if c in COUNTS else pa.nulls(len(part), kind))
                yield from part.select(names).cast(batch.schema).to_batches()

    return add_up


def _judged(sums: DataFrame, incoming_dir: str) -> DataFrame:
    """The sums of listed files by name; the row of a file also has its period, and whether its lines can count."""
    name = name_from_path(F.col("source_path"))
    names = F.filter(F.transform("header_cells", normalise_header), lambda c: c.isNotNull())
    collides = F.coalesce(F.size(F.array_distinct(names)) < F.size(names), F.lit(False))
    unreadable = F.lower(name).endswith(".xlsx") & F.col("sheet_names").isNull()
    file = F.when(F.col("is_file"), F.struct(file_period(name).alias("p"), (~collides & ~unreadable).alias("counts")))
    read = sums.where(is_listed(F.col("source_path"), incoming_dir)).withColumn("source_name", name).withColumn("file", file)
    kept = read.where("NOT is_file OR file.p.reject_reason IS NULL")
    return kept.select(
        "source_name", "bucket", "file_id", "arrival", "is_file", "file.counts", F.col("file.p.yyyymm").alias(PERIOD), "numero_serie", *COUNTS, "total"
    )


class FirstDelivery(StatefulProcessor):
    """Lets through the sums of the first delivery of each file name, and remembers when that arrived."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", "arrival long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        sums = pd.concat(list(rows))
        files = sums[sums["is_file"]].drop_duplicates("file_id")
        if files.empty:  # the name was rejected
            return
        if not self.first.exists():
            self.first.update((int(files["arrival"].min()),))
        (arrival,) = self.first.get()
        standing = files.loc[(files["arrival"] == arrival) & files["counts"].astype(bool), ["file_id", PERIOD]]
        lines = sums[~sums["is_file"] & (sums["rows"] > 0)].drop(columns=PERIOD)
        yield lines.merge(standing, on="file_id")[[c.split()[0] for c in STANDING.split(", ")]]


def keep_month_sums(
    lines: DataFrame, state_dir: str, checkpoint: str, incoming_dir: str, buckets: int = 8, on_batch: Callable[[int], None] | None = None
) -> None:
    """Read the stream of delivered lines until it has no more input, and add its sums to ``state_dir``.

    Deliveries must stream in the order of arrival; a batch may hold many, and a file may be spread over several batches.
    Every batch writes its sums under its own number and replaces them when it runs again after a stop. With the
    checkpoint, which also holds the state, no line is lost or counted twice. ``on_batch`` is called once they are written.
    """
    spark = lines.sparkSession

    def write(batch: DataFrame, epoch: int) -> None:
        sums = batch.groupBy(PERIOD, "numero_serie").agg(*(F.sum(c).alias(c) for c in (*COUNTS, "total")))
        sums.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch").parquet(f"{state_dir}/sums")
        if on_batch:
            on_batch(epoch)

    partial = _measured(lines, buckets).mapInArrow(_add_up(buckets), PARTIAL)
    standing = _judged(partial, incoming_dir).groupBy("source_name", "bucket").transformWithStateInPandas(FirstDelivery(), STANDING, "Append", "None")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the store that keyed state needs
    try:
        query = standing.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def _sums(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_table(spark, f"{state_dir}/sums", spark.createDataFrame([], PARTS).schema)


def current_monthly_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Lines and total FOB value of every month, as of the last batch."""
    return _sums(spark, state_dir).groupBy(PERIOD).agg(
        F.sum("rows").alias("lines"), F.sum("total").cast("double").alias("total_fob_usd")
    )


def current_quality_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The quality report of every month, as of the last batch; exact, as the sums are kept for each serial number."""
    merged = _sums(spark, state_dir).groupBy(PERIOD, "numero_serie").agg(*(F.sum(c).alias(c) for c in COUNTS))
    return quality.quality_from_serial_counts(merged)
