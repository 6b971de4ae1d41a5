"""Exact nearest neighbours of binary codes by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.batches import small_batches
from tradelake.runtime import reliable_checkpoint, shuffle_partitions

SEGMENTS, WIDTH = 4, 16
TASK_ROWS = 10_000  # fewer codes are not worth a task of their own
FOUND = "query_id long, vec_id long, distance long"


def sign_code(embedding: str | Column, seed: int = 7) -> Column:
    """64-bit code of a vector: the signs of its products with 64 fixed random directions.

    NULL and zero vectors and those with NULL or non-finite components have no code.
    """

    @F.arrow_udf("long")
    def coded(vectors: pa.Array) -> pa.Array:
        codes = []
        for vector in vectors:
            values = vector.values.to_numpy(zero_copy_only=False).astype(float) if vector.is_valid and len(vector) else np.zeros(1)
            if not np.isfinite(values).all() or not values.any():
                codes.append(None)
                continue
            if len(values) not in directions:
                directions[len(values)] = np.random.default_rng(seed).normal(size=(len(values), 64))
            codes.append(int(np.packbits(values @ directions[len(values)] > 0, bitorder="little").view("<i8")[0]))
        return pa.array(codes, pa.int64())

    directions: dict[int, np.ndarray] = {}
    return coded(embedding)


class SegmentIndex:
    """Codes of one shard, found by the value of each of their four 16-bit segments."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes.view(np.uint64)
        segments = self.codes.view("<u2").reshape(-1, SEGMENTS)
        self.order = np.argsort(segments, axis=0, kind="stable")
        self.starts = [np.searchsorted(np.sort(segments[:, s]), np.arange((1 << WIDTH) + 1)) for s in range(SEGMENTS)]

    def nearest(self, query_id: int, code: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows nearest to a code, but for the query's own, ties to the smaller id.

        Buckets are opened in rings: after all segment values that differ in up
        to r bits, every code within 4r + 3 bits has been seen. The search ends when
        the k-th distance found lies within that.
        """
        query = np.array([code]).view(np.uint64)
        seen = np.zeros(len(self.ids), bool)
        rows, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius in range(WIDTH + 1):
            opened = []
            for s, value in enumerate(query.view("<u2").astype(np.int64)):
                values = value ^ RINGS[radius]
                starts, ends = self.starts[s][values], self.starts[s][values + 1]
                opened += [self.order[a:b, s] for a, b in zip(starts[ends > starts], ends[ends > starts])]
            new = np.unique(np.concatenate([*opened, np.empty(0, np.int64)]))
            new = new[~seen[new] & (self.ids[new] != query_id)]
            seen[new] = True
            rows = np.r_[rows, new]
            distances = np.r_[distances, np.bitwise_count(self.codes[new] ^ query).astype(np.int64)]
            best = np.lexsort((self.ids[rows], distances))[:k]
            rows_left, distances_left = rows[best], distances[best]
            if len(best) == k and distances_left[-1] <= SEGMENTS * (radius + 1) - 1:
                break
            rows, distances = rows_left, distances_left
        return self.ids[rows_left], distances_left


RINGS = [np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), r)], np.int64) for r in range(WIDTH + 1)]


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 1_000_000, query_block: int = 50_000
) -> DataFrame:
    """Exactly the ``k`` nearest rows of ``codes`` for each row of ``queries``, both (``vec_id``, ``code``):
    ``query_id``, ``rank``, ``vec_id``, ``distance`` in bits; ties go to the smaller id, a query's own id takes no part.

    The codes are dealt evenly to tasks, which index them in shards of at most
    ``shard_rows`` and answer all queries; the best of all shards are merged. The number of tasks
    follows the number of codes.
    Queries go to the tasks in blocks of at most about ``query_block`` rows of 16
    bytes, and the driver holds one block at a time. Of equal codes only the k + 1 smallest ids can be among the nearest, so the others
    are left out of the index. Rows without a code or id take no part; with fewer rows than
    ``k``, all are returned; repeated rows are returned once each.
    """
    valid = "vec_id IS NOT NULL AND code IS NOT NULL"
    copies = Window.partitionBy("code").orderBy("vec_id")
    rows = codes.where(valid).select("vec_id", "code").distinct()
    indexed = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    index = reliable_checkpoint(indexed.select("vec_id", "code"))
    rows_held = index.count()
    tasks = max(-(-rows_held // shard_rows), min(shuffle_partitions(index.sparkSession), -(-rows_held // TASK_ROWS)), 1)
    dealt = reliable_checkpoint(index.repartition(tasks, "vec_id"))
    asked = reliable_checkpoint(queries.where(valid).select("vec_id", "code").distinct())
    blocks = -(-asked.count() // query_block)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))
    results = dealt.sparkSession.createDataFrame([], FOUND)
    for number in range(blocks):
        found = dealt.mapInArrow(_search(asked.where(block == number).collect(), k, shard_rows), FOUND)
        results = results.union(reliable_checkpoint(found))
        del found  # with its queries, before the next block comes
    nearest = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    ranked = results.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "distance")


def _search(queries: list, k: int, shard_rows: int):
    wanted = [(row.vec_id, row.code) for row in queries]

    def answers(ids: list[np.ndarray], codes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        index = SegmentIndex(np.concatenate(ids), np.concatenate(codes))
        for start in range(0, len(wanted), 1000):
            asked = wanted[start : start + 1000]
            found = [index.nearest(query_id, code, k) for query_id, code in asked]
            query_ids = np.repeat([query_id for query_id, _ in asked], [len(f[0]) for f in found])
            columns = [query_ids, np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "distance"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, codes, held = [], [], 0
        for batch in small_batches(batches, shard_rows):
            if held + batch.num_rows > shard_rows and held:
                yield from answers(ids, codes)
                ids, codes, held = [], [], 0
            ids.append(batch.column(0).to_numpy())
            codes.append(batch.column(1).to_numpy())
            held += batch.num_rows
        if held:
            yield from answers(ids, codes)

    return search
