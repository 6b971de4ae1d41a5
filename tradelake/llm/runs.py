"""Stretches of text that repeat with a period, found by convolution of word blocks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tradelake.llm.batches import texts_of

PRIME, ROOT = 998244353, 3  # 119 * 2**23 + 1 and a generator: there are transforms of up to 2**23 values
LONGEST_TRANSFORM = 1 << 23
CELLS = 1 << 18  # values transformed at once, which bounds the memory of working copies

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
COLLAPSED = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("text", StringType())])


def _reduced(values: np.ndarray) -> np.ndarray:
    """The remainders of products; dividing by a constant is faster than numpy's remainder."""
    return values - values // np.uint64(PRIME) * np.uint64(PRIME)


def _wrapped(values: np.ndarray) -> np.ndarray:
    """The remainders of sums below twice the prime: the smaller one, as a negative number wraps to a huge one."""
    return np.minimum(values, values - np.uint64(PRIME))


@cache
def _powers(order: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of this order."""
    root = pow(ROOT, (PRIME - 1) // order, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < order // 2:
        powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, its values in an order that ``inverse_transform`` expects."""
    shape, width = rows.shape, rows.shape[1]
    while width > 1:
        pairs = rows.reshape(-1, 2, width // 2)
        rows = np.empty_like(pairs)
        rows[:, 0] = _wrapped(pairs[:, 0] + pairs[:, 1])
        rows[:, 1] = _reduced((pairs[:, 0] + np.uint64(PRIME) - pairs[:, 1]) * _powers(width, False))
        width //= 2
    return rows.reshape(shape)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    shape, width = rows.shape, 2
    while width <= shape[1]:
        pairs = rows.reshape(-1, 2, width // 2)
        second = _reduced(pairs[:, 1] * _powers(width, True))
        rows = np.empty_like(pairs)
        rows[:, 0] = _wrapped(pairs[:, 0] + second)
        rows[:, 1] = _wrapped(pairs[:, 0] + np.uint64(PRIME) - second)
        width *= 2
    return _reduced(rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)))


def occurrences(ranks: np.ndarray, starts: np.ndarray, block: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of words occur again ``nearest`` to ``nearest + 2 * block - 1`` words further on: starts and distances.

    A block equals another one if their squared differences add up to zero. The sums are taken modulo the prime for all
    distances at once: both sums of squares, less twice the convolution. They are exact while they are below the prime.
    """
    squares = np.concatenate([[0], np.cumsum(ranks * ranks % PRIME)])
    found = []
    for own in np.array_split(starts[:, None], -(-len(starts) * 4 * block // CELLS)):
        blocks, windows = np.zeros((2, len(own), 4 * block), np.uint64)
        blocks[:, -np.arange(block)] = ranks[own + np.arange(block)]  # backwards, so that the convolution compares
        windows[:, : 3 * block - 1] = ranks[own + nearest + np.arange(3 * block - 1)]
        products = inverse_transform(_reduced(transform(blocks) * transform(windows)))[:, : 2 * block].astype(np.int64)
        there = own + nearest + np.arange(2 * block)
        sums = squares[own + block] - squares[own] + squares[there + block] - squares[there]
        row, column = np.nonzero((sums - 2 * products) % PRIME == 0)
        found.append((own[row, 0], column + nearest))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _equal_words(words: np.ndarray, at: np.ndarray, distance: np.ndarray, most: int, step: int) -> np.ndarray:
    """From ``at`` on in steps of 1 or -1, how many words in a row, at ``most``, equal the one ``distance`` further on."""
    reach, going = np.zeros(len(at), np.int64), np.arange(len(at))
    done, width = 0, min(4, most)
    while len(going) and width:
        places = (at[going] + step * done)[:, None] + step * np.arange(width)
        differs = words[places] != words[places + distance[going, None]]
        length = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        reach[going] += length
        going, done = going[length == width], done + width
        width = min(2 * width, most - done, CELLS // max(1, len(going)) + 1)
    return reach


def find_runs(words: np.ndarray, sizes: np.ndarray, min_words: int) -> np.ndarray:
    """All periodic runs of several texts, as rows (start, length, period) in order.

    ``words`` holds the words of all texts one after the other, each as the last place where its text has it; ``sizes``
    are the texts' numbers of words. A run of period q holds a block of B words that starts at a multiple of B and
    occurs again q words further on, if B is a power of two and q at least 2B - 1. So blocks of each size are sought in
    the window that follows them, and the distances found are seeds. Neighbouring blocks with the same distance lie in one
    stretch, which goes on for less than a block at either end. A block is passed over if one of its words does not
    occur again that far on.
    """
    n, longest = len(words), int(sizes.max(initial=0))
    ends = np.repeat(np.cumsum(sizes), sizes)
    begins = ends - np.repeat(sizes, sizes)
    is_last = np.zeros(n, np.int64)
    is_last[words] = 1
    seen = np.concatenate([[0], np.cumsum(is_last)])
    ranks, distinct = seen[words + 1] - seen[begins], seen[ends] - seen[begins]
    padding = np.zeros(4 * longest + 8, np.int64)
    ranks, padded = np.concatenate([ranks, padding]), np.concatenate([words, padding - 1])
    runs = [np.empty((0, 3), np.int64)]
    block, nearest = 1, 1
    while 2 * nearest <= longest:
        gone = np.concatenate([[0], np.cumsum(words - np.arange(n) < nearest)])
        starts = np.arange(0, n - block + 1, block)
        starts = starts[(gone[starts + block] == gone[starts]) & (starts + nearest + block <= ends[starts])]
        if len(starts):
            at, distance = occurrences(ranks, starts, block, nearest)
            right = at + distance + block <= ends[at]
            unsure = np.flatnonzero(right & (distinct[at] ** 2 * block >= PRIME))  # the sum may be a multiple of the prime
            right[unsure] = _equal_words(padded, at[unsure], distance[unsure], block, 1) == block
            at, distance = at[right], distance[right]
            order = np.lexsort((at, distance))
            at, distance = at[order], distance[order]
            breaks = np.flatnonzero((np.diff(at) != block) | (np.diff(distance) != 0))
            first, last = at[np.append(0, breaks + 1)[: len(at)]], at[np.append(breaks, -1)[: len(at)]] + block
            distance = distance[np.append(0, breaks + 1)[: len(at)]]
            first = first - _equal_words(padded, first - 1, distance, block, -1)
            last = last + _equal_words(padded, last, distance, block, 1) + distance
            whole = last - first >= np.maximum(min_words, 2 * distance)
            runs.append(np.stack([first, last - first, distance], axis=1)[whole])
        nearest += 2 * block
        block = min(2 * block, LONGEST_TRANSFORM // 4)
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # A stretch found with several periods has the smallest one; the others are its multiples.
    found = found[np.append(True, np.diff(found[:, :2], axis=0).any(axis=1))[: len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs_of_texts(texts: list[str], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Of each text: its number of words, its number of runs, all runs one text after the other, and the collapsed text."""
    words, places, sizes = [], [], []
    for text in texts:
        own = text.encode().split()
        last = dict(zip(own, range(len(words), len(words) + len(own))))
        places += map(last.__getitem__, own)
        sizes.append(len(own))
        words += own
    sizes = np.array(sizes, np.int64)
    runs = find_runs(np.array(places, np.int64), sizes, min_words)
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(inside) == 0
    ends = np.cumsum(sizes)
    collapsed = [b" ".join(compress(words[end - size : end], stays[end - size : end])).decode() for end, size in zip(ends, sizes)]
    text_of_run = np.searchsorted(ends, runs[:, 0], side="right")
    runs[:, 0] -= (ends - sizes)[text_of_run]
    return sizes, np.bincount(text_of_run, minlength=len(texts)), runs, collapsed


def _groups(texts: list[str], characters: int = 2_000_000) -> Iterator[list[str]]:
    """The texts in groups of about this size."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= characters:
            yield texts[start : i + 1]
            start, held = i + 1, 0
    yield texts[start:]


def collapse_runs(text: str | Column, min_words: int = 12) -> Column:
    """The periodic runs of each whole text, and the text with each run cut down to its first period.

    A run is a stretch of words, split at ASCII white space, in which words ``period`` apart are equal, for the smallest
    such period; it has at least ``min_words`` words and two periods, and no neighbouring word goes on with it. The
    result is a struct: ``n_words``, ``runs`` (start from 0, length and period, by start) and ``text``, the words that
    stay joined by one space. NULL counts as an empty text: no words and no runs.
    """

    @F.arrow_udf(COLLAPSED)
    def collapsed(column: pa.Array) -> pa.Array:
        sizes, counts, runs, kept = zip(*(runs_of_texts(group, min_words) for group in _groups(texts_of(column))))
        table = np.concatenate(runs)
        rows = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(3)], RUN.names)
        ends = pa.array(np.cumsum(np.concatenate([[0], *counts])), pa.int32())
        columns = [pa.array(np.concatenate(sizes)), pa.ListArray.from_arrays(ends, rows), pa.array([t for part in kept for t in part], pa.string())]
        return pa.StructArray.from_arrays(columns, COLLAPSED.names)

    return collapsed.asNondeterministic()(text)  # so marked, a text is searched once, however many fields are read
