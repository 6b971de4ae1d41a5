"""Vector searches and chat rendering against plain versions, over small made-up tables with odd rows."""

import numpy as np
import pytest

from tradelake.llm.chat import render_conversations
from tradelake.llm.hamming_search import nearest_codes, sign_code
from tradelake.llm.vector_graph import VectorGraph
from tradelake.llm.vector_search import nearest_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.normal(size=16).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(40)]  # many copies of one vector
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [None] * 16), (3003, [float("nan")] * 16), (None, rows[1][1]), rows[3], (3004, [])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), dict(rows)


def test_nearest_codes_are_exact(vectors):
    table, _ = vectors
    codes = table.select("vec_id", sign_code("embedding").alias("code"))
    queries = codes.where("vec_id % 100 = 0")
    got = [tuple(r) for r in nearest_codes(codes, queries, k=5, shard_rows=400, query_block=7).collect()]
    known = dict(r for r in map(tuple, codes.collect()) if None not in r)
    want = []
    for query, code in known.items():
        if query % 100 == 0:
            near = sorted(((code ^ c) & (1 << 64) - 1).bit_count() * 10**6 + i for i, c in known.items() if i != query)[:5]
            want += [(query, rank, n % 10**6, n // 10**6) for rank, n in enumerate(near, 1)]
    assert sorted(got) == sorted(want)


def test_nearest_vectors(vectors):
    table, rows = vectors
    got = nearest_vectors(table, table.where("vec_id % 100 = 0"), k=10, shard_rows=500, query_block=7).collect()
    ids, matrix = np.array(list(rows)), np.array(list(rows.values()))
    hits = total = 0
    for query in (i for i in rows if i % 100 == 0):
        distance = np.sqrt(((matrix - rows[query]) ** 2).sum(axis=1))
        near = [i for i in ids[np.lexsort((ids, distance))].tolist() if i != query][:10]
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        assert all(abs(r.score - np.linalg.norm(np.subtract(rows[r.vec_id], rows[query]))) < 1e-12 for r in own)
        hits, total = hits + len({r.vec_id for r in own} & set(near)), total + 10
    assert hits / total > 0.95


@pytest.mark.parametrize("place, size", [(10_000.0, 1.0), (0.0, 1e30), (0.0, 1e-30), (-3e6, 1.0)])
def test_graph_finds_neighbours_of_vectors_at_any_place_and_size(place, size):
    random = np.random.default_rng(4)
    points = place + size * random.normal(size=(2000, 16))
    points[7] = 1e9 * size  # one far from all others
    asked = np.concatenate([points[::100], points[:1] * 1e12])
    found = VectorGraph(points).search(asked, 96)
    hits = 0
    for point, ids in zip(asked, found):
        near = np.argsort(((points - point) ** 2).sum(axis=1), kind="stable")[:10]
        hits += len(set(near.tolist()) & set(ids.tolist()))
    assert hits >= 0.95 * 10 * len(asked)


def test_searches_of_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    for table, count in ((few, 2), (few.where("false"), 0)):
        assert nearest_vectors(table, table, k=10).count() == count
        codes = table.select("vec_id", sign_code("embedding").alias("code"))
        assert nearest_codes(codes, codes, k=10).count() == count


def test_results_hold_no_queries(vectors):
    table = vectors[0].where("vec_id < 300")
    codes = table.select("vec_id", sign_code("embedding").alias("code"))
    for found in (nearest_vectors(table, table, k=2, query_block=150), nearest_codes(codes, codes, k=2, query_block=150)):
        assert "MapInArrow" not in found._jdf.queryExecution().toString()


def test_only_the_longest_snapshot_is_rendered(spark):
    # Made-up chat turns.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")]
    rows = [(length, turn, *talk[turn]) for length in (1, 2, 3, 4) for turn in range(length)]
    rows += [(5, turn, *talk[turn]) for turn in range(4)]  # the same again
    rows += [(6, 0, "user", "hi"), (6, 1, "assistant", "no"), (None, 0, "user", "no id"), (7, None, None, "no turn")]
    rows += [(8, turn, "user", str(turn)) for turn in range(2500)]  # longer than a part, and than a partition
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {(r.conv_id, r.part): (r.n_turns, r.text) for r in render_conversations(table, "<", ">", "|").collect()}
    long = {(8, part): "".join(f"<user>{t}|" for t in range(part * 1000, min(2500, part * 1000 + 1000))) for part in range(3)}
    assert {key: text for key, (_, text) in got.items()} == {
        (4, 0): "<user>hi|<assistant>hello|<user>|<assistant>bye|",
        (6, 0): "<user>hi|<assistant>no|",
        (None, 0): "<user>no id|",
        (7, 0): "<>no turn|",
        **long,
    }
    assert render_conversations(table.where("false")).count() == 0


def test_parts_are_cut_by_place_not_by_turn(spark):
    # Made-up chat turns: without an id or turn, with one turn number for all, and all alike.
    rows = [(None, None, "user", f"{i:04}") for i in range(2500)] + [(1, 7, "user", f"{i:04}") for i in range(1200)] + [(2, 0, "user", "ok")] * 1001
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {(r.conv_id, r.part): (r.n_turns, r.text) for r in render_conversations(table, "", "", "|").collect()}
    assert {key: n for key, (n, _) in got.items()} == {
        (None, 0): 1000, (None, 1): 1000, (None, 2): 500, (1, 0): 1000, (1, 1): 200, (2, 0): 1000, (2, 1): 1
    }
    for conversation, n in ((None, 2500), (1, 1200)):
        text = "".join(got[key][1] for key in sorted((k for k in got if k[0] == conversation), key=lambda k: k[1]))
        assert text == "".join(f"user{i:04}|" for i in range(n))
