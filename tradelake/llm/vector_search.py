"""Approximate nearest neighbours over sharded neighbour graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.vector_graph import NONE, VectorGraph
from tradelake.runtime import reliable_checkpoint

SHARD = "ids binary, vectors binary, edges binary, size long"
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(``vec_id``, ``vector`` of doubles) without NULL or zero vectors and those with NULL or non-finite components."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def build_shards(vectors: DataFrame, shard_rows: int = 8192) -> DataFrame:
    """A graph index of all ``vectors`` (``vec_id``, ``vector``), one row per shard of about ``shard_rows`` or less,
    kept in the shared checkpoint folder. Shards hold vectors of one length each."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list[int], list[np.ndarray]]] = {}

        def shard(ids: list[int], rows: list[np.ndarray]) -> pa.RecordBatch:
            matrix = np.array(rows)
            graph = VectorGraph(matrix)
            values = (np.array(ids, "<i8").tobytes(), matrix.astype("<f8").tobytes(), graph.edges.tobytes(), matrix.shape[1])
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["ids", "vectors", "edges", "size"])

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                row = vector.values.to_numpy()
                ids, rows = held.setdefault(len(row), ([], []))
                ids.append(vec_id)
                rows.append(row)
                if len(ids) == shard_rows:
                    yield shard(*held.pop(len(row)))
        for ids, rows in held.values():
            yield shard(ids, rows)

    tasks = max(1, -(-vectors.count() * 5 // (4 * shard_rows)))  # a little room, as rows are dealt by hash
    return reliable_checkpoint(vectors.repartition(tasks, "vec_id").mapInArrow(build, SHARD))


def nearest_vectors(
    table: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 96,
    shard_rows: int = 8192,
    query_block: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The nearest rows of ``table`` found for each row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id; a query's own id is no candidate; vectors of another length than
    the query's are none either. Every vector is indexed in one of many shards,
    each with its own graph; a beam search of ``beam`` points queries every shard, and the best
    of all are merged. Of equal vectors only the k + 1 smallest ids can be
    among the nearest, so the others are left out of the graphs. Queries
    go to the tasks in blocks of about ``query_block`` rows, and the driver holds one block at a time. NULL ids and
    unusable vectors take no part (see :func:`usable_vectors`); a repeated row counts once.
    """
    rows = usable_vectors(table, id_col, vector_col)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vector")
    shards = build_shards(reliable_checkpoint(distinct.dropDuplicates(["vec_id", "vector"])), shard_rows)
    asked = reliable_checkpoint(usable_vectors(queries, id_col, vector_col).dropDuplicates(["vec_id"]))
    blocks = -(-asked.count() // query_block)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))
    results = shards.sparkSession.createDataFrame([], FOUND)
    for number in range(blocks):
        found = shards.mapInArrow(_search(asked.where(block == number).collect(), k, beam), FOUND)
        results = results.union(reliable_checkpoint(found))
        del found  # with its queries, before the next block comes
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(rows: list, k: int, beam: int):
    wanted: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size in {len(row.vector) for row in rows}:
        own = [row for row in rows if len(row.vector) == size]
        wanted[size] = (np.array([row.vec_id for row in own]), np.array([row.vector for row in own]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            if shard["size"] not in wanted:
                continue
            ids = np.frombuffer(shard["ids"], "<i8")
            vectors = np.frombuffer(shard["vectors"], "<f8").reshape(len(ids), -1)
            graph = VectorGraph(vectors, np.frombuffer(shard["edges"], np.int32).reshape(len(ids), -1))
            query_ids, points = wanted[shard["size"]]
            for start in range(0, len(points), 256):
                own, asked = query_ids[start : start + 256], points[start : start + 256]
                found = graph.search(asked, beam)
                score = np.sqrt(((vectors[found] - asked[:, None, :]) ** 2).sum(axis=2))
                score[(found == NONE) | (ids[found] == own[:, None])] = np.inf
                best = np.lexsort((ids[found], score), axis=1)[:, :k]
                score, near = np.take_along_axis(score, best, 1), ids[np.take_along_axis(found, best, 1)]
                real = np.isfinite(score)
                columns = [np.broadcast_to(own[:, None], real.shape)[real], near[real], score[real]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return search
