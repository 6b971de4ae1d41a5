"""Chat logs as training text: longest snapshot of each conversation, rendered turn by turn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.runtime import reliable_checkpoint

PRIME = (1 << 127) - 1
BASE = int.from_bytes(hashlib.md5(b"turn").digest(), "big") % PRIME
PREFIXES = "conv_id long, part long, opens boolean, n long, before binary, hash binary"


def _bytes(value: int) -> bytes:
    return value.to_bytes(16, "big")


def _number(value: bytes) -> int:
    return int.from_bytes(value, "big")


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """Per turn: ``conv_id``, its place ``n`` in the conversation, and rolling 127-bit hashes of the turns ``before``
    it and up to it (``hash``).

    Turns are range-partitioned by conversation and turn, so even a conversation
    with most of the rows spreads over tasks. A task hashes what it has; where a
    conversation began in an earlier partition, its hash so far is brought in by
    one multiplication. The driver sees one row per partition.
    """
    content = F.md5(F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}))
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), content.alias("content"))
    ordered = turns.repartitionByRange("conv_id", "turn", "content").sortWithinPartitions("conv_id", "turn", "content")

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, conversation, started, opens, n, value = TaskContext.get().partitionId(), None, False, True, 0, 0
        for batch in batches:
            rows = []
            for conv_id, content in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if started and conv_id != conversation:
                    opens, n, value = False, 0, 0
                conversation, started, before = conv_id, True, value
                n, value = n + 1, (value * BASE + int(content, 16) + 1) % PRIME
                rows.append((conv_id, part, opens, n, _bytes(before), _bytes(value)))
            if rows:
                types = (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PREFIXES.split(", ")])

    local = reliable_checkpoint(ordered.mapInArrow(roll, PREFIXES))
    ends = local.groupBy("part").agg(
        F.max_by(F.struct("conv_id", "n", "hash"), F.struct(F.col("conv_id").isNotNull(), "conv_id", "n")).alias("last"),
        F.min_by(F.struct("conv_id"), F.struct(F.col("conv_id").isNotNull(), "conv_id", "n")).alias("first"),
        F.every("opens").alias("single"),
    )
    carried, last = {}, None
    for row in sorted(ends.collect(), key=lambda row: row.part):
        n, value = (last[1], last[2]) if last and last[0] == row.first.conv_id else (0, 0)
        carried[row.part] = (n, value)
        n, value = (n, value) if row.single else (0, 0)
        last = (row.last.conv_id, n + row.last.n, (value * pow(BASE, row.last.n, PRIME) + _number(row.last.hash)) % PRIME)
    crossing = {part: state for part, state in carried.items() if state[0]}

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                n, value = crossing.get(row["part"], (0, 0)) if row["opens"] else (0, 0)
                if n:
                    for name, turns in (("before", row["n"] - 1), ("hash", row["n"])):
                        row[name] = _bytes((value * pow(BASE, turns, PRIME) + _number(row[name])) % PRIME)
                    row["n"] += n
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    joined = local.mapInArrow(join_up, PREFIXES) if crossing else local
    return joined.select("conv_id", "n", "before", "hash")


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Ids of the conversations that no longer one begins with; of equal conversations, the smallest id. ``copies``
    says how many were equal, ``n`` how many turns each has."""
    prefixes = turn_prefixes(conversations)
    whole = prefixes.groupBy("conv_id").agg(F.max("n").alias("n"), F.max_by("hash", "n").alias("hash"))
    distinct = whole.groupBy("n", "hash").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    continued = prefixes.where("n > 1").select((F.col("n") - 1).alias("n"), F.col("before").alias("hash")).distinct()
    return distinct.join(continued, ["n", "hash"], "left_anti").select("conv_id", "copies", "n")


def _in_parts(rows: DataFrame, turns: int) -> DataFrame:
    """Add ``part``: the row's place in its conversation, by turn, role and text, divided by ``turns``.

    Rows are range-partitioned, so a long conversation spreads over tasks; how many of its rows lie in earlier
    partitions is added to the place in the own one. Range bounds hold the beginning of a text only.
    """
    spread = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(50)))
    ordered = spread.sortWithinPartitions("conv_id", "turn", "role", "text")
    numbered = reliable_checkpoint(ordered.withColumn("row", F.monotonically_increasing_id()))
    task = F.shiftright("row", 33)
    runs = numbered.groupBy(task.alias("task"), F.col("conv_id").alias("conv")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("task", "conv", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("start"))
    joined = numbered.join(starts, (task == F.col("task")) & F.col("conv_id").eqNullSafe(F.col("conv")))
    return joined.select(*rows.columns, F.floor((F.col("row") - F.col("start")) / turns).alias("part"))


def render_conversations(
    conversations: DataFrame, before_role: str = "<|im_start|>", after_role: str = "\n", after_text: str = "<|im_end|>\n", turns: int = 1000
) -> DataFrame:
    """Training text of the maximal conversations: ``conv_id``, ``part``, ``n_turns`` and ``text``.

    Logs often hold a snapshot after every turn; only the longest of them is
    rendered. A conversation of more than ``turns`` turns comes in
    several parts, so that no row grows without bound. Turns are in order of
    ``turn``, then role and text. A NULL role or text is rendered as empty text;
    a NULL ``turn`` comes first, a NULL ``conv_id`` is a conversation as any
    other. Repeated rows are repeated turns. Other columns are not read.
    """
    kept = reliable_checkpoint(maximal_conversations(conversations).select(F.col("conv_id").alias("kept"), "n"))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")

    def chosen(which: Column) -> DataFrame:
        return rows.join(kept.where(which), F.col("conv_id").eqNullSafe(F.col("kept")), "left_semi")

    short = chosen(F.col("n") <= turns).withColumn("part", F.lit(0).cast("long"))
    parts = short.union(_in_parts(chosen(F.col("n") > turns), turns))
    grouped = parts.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    pieces = F.transform(
        "turns",
        lambda t: F.concat(
            F.lit(before_role), F.coalesce(t.role, F.lit("")), F.lit(after_role), F.coalesce(t.text, F.lit("")), F.lit(after_text)
        ),
    )
    return grouped.select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join(pieces, "").alias("text"))
