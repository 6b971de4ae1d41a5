"""Periodic runs against a search of all periods at all places, over small made-up texts."""

import numpy as np
import pytest

from tradelake.llm.runs import PRIME, collapse_runs, inverse_transform, runs_of_texts, transform


def plain_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_words, 2 * period):
                found.setdefault((start, length), period)  # periods rise, so the first one is the smallest
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def made_up_texts() -> list[str]:
    random = np.random.default_rng(7)
    texts = ["", " \n ", "one", "a " * 400, "a b " * 100 + "c " * 30, "x y z w v u t " * 2, "no run here at all"]
    for letters in (2, 3, 30):
        texts += [" ".join(random.choice(list("abcdefghijklmnopqrstuvwxyzABCD")[:letters], size)) for size in (11, 60, 300)]
    for period in (1, 2, 5, 6, 7, 13, 14, 15, 31, 100, 333):
        unit = [f"w{i}" for i in random.integers(0, 500, period)]
        before = [f"v{i}" for i in range(int(random.integers(0, 40)))]
        texts.append(" ".join([*before, *(unit * 20)[: int(max(12, period * random.uniform(2, 3.5)))], *before]))
    return texts


@pytest.mark.parametrize("min_words", [1, 12, 40])
def test_runs_equal_those_of_a_plain_search(min_words):
    texts = made_up_texts()
    sizes, counts, runs, kept = runs_of_texts(texts, min_words)
    ends = np.cumsum(counts)
    for text, size, count, end, collapsed in zip(texts, sizes, counts, ends, kept):
        want = plain_runs(text.split(), min_words)
        assert [tuple(r) for r in runs[end - count : end].tolist()] == want
        assert size == len(text.split()) and collapsed == plain_collapse(text.split(), want)


def test_sums_beyond_the_prime_are_checked_word_by_word():
    unit = [f"w{i}" for i in range(9000)]  # 9000 squared times a block of 4096 words is far beyond the prime
    words = ["start", *unit, *unit, *unit[:77], "end"]
    _, _, runs, kept = runs_of_texts([" ".join(words)], 12)
    assert runs.tolist() == [[1, 18077, 9000]] and kept == [" ".join(["start", *unit, "end"])]


@pytest.mark.parametrize("size", [4, 8, 512])
def test_transform_multiplies_polynomials(size):
    random = np.random.default_rng(size)
    a, b = random.integers(0, PRIME, (2, 3, size)).astype(np.uint64)
    product = inverse_transform(transform(a) * transform(b) % np.uint64(PRIME))
    for row in range(3):
        want = [sum(int(a[row, i]) * int(b[row, k - i]) for i in range(size)) % PRIME for k in range(size)]
        assert product[row].tolist() == want


def test_runs_in_a_table(spark):
    rows = [(1, "so it goes " * 9 + "on"), (1, None), (None, ""), (2, "word"), (2, "word")]
    table = spark.createDataFrame([(i, text, "x") for i, text in rows], "id long, text string, runs string").repartition(3)
    got = table.select("id", collapse_runs("text").alias("r")).select("id", "r.n_words", "r.runs", "r.text").collect()
    want = [(1, 28, [(0, 27, 3)], "so it goes on"), (1, 0, [], ""), (None, 0, [], ""), (2, 1, [], "word"), (2, 1, [], "word")]
    assert sorted(repr((r.id, r.n_words, [tuple(x) for x in r.runs], r.text)) for r in got) == sorted(map(repr, want))
    assert table.where("false").select(collapse_runs("text")).count() == 0
