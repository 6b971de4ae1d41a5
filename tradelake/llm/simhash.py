"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.batches import texts_of
from tradelake.operators.components import connected_components
from tradelake.runtime import reliable_checkpoint

SPACE_TO_BLANK = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
BITS = 64


def text_fingerprint(text: str, shingle_words: int, seed: int = 42) -> int:
    """64 bits, each set where it is set in over half of the XXH64 hashes of the text's word shingles.

    Words are split at ASCII white space, A-Z in lower case; repeated shingles
    count each time. A text of fewer words is one shingle, a text of none has 0.
    """
    words = text.encode().lower().translate(SPACE_TO_BLANK).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.r_[0, ends[:-1] + 1][: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[size - 1 :].tolist())], "<u8")
    totals = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle_words: int) -> Column:
    """SimHash of each whole text as a long; NULL counts as empty: 0."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(text, shingle_words) for text in texts_of(texts)], np.uint64).view(np.int64))

    return hashed(text)


def close_codes(codes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """Which codes lie within ``radius`` bits of each query, as packed bits (little order), one row per query.

    The codes are turned into 64 bit planes. For each plane, the bits in which
    64 codes differ from a query are added at once to counters that also lie in
    planes, with carries. A full counter is marked; when all codes of the block
    are marked for every query, the remaining planes are not looked at.
    """
    padded = np.zeros(-(-len(codes) // 64) * 64, np.uint64)
    padded[: len(codes)] = codes
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    width = int(radius).bit_length()
    start = (1 << width) - 1 - radius  # so that a counter overflows at radius + 1
    counters = [np.full((len(queries), planes.shape[1]), 0 - (start >> i & 1) & 0xFFFFFFFFFFFFFFFF, np.uint64) for i in range(width)]
    beyond = np.zeros((len(queries), planes.shape[1]), np.uint64)
    for bit in range(BITS):
        ones = np.uint64(0) - (queries >> np.uint64(bit) & np.uint64(1))
        carry = planes[bit][None, :] ^ ones[:, None]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        beyond |= carry
        if bit % 8 == 7 and (beyond == np.uint64(0xFFFFFFFFFFFFFFFF)).all():
            break
    return ~beyond


def _links(codes: np.ndarray, radius: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (code, smallest of its group) that connect exactly the codes connected by links of at most ``radius`` bits."""
    label = np.arange(len(codes))
    for a in range(0, len(codes), block):
        for b in range(a, len(codes), block):
            near = close_codes(codes[b : b + block], codes[a : a + block], radius)
            rows, words = np.nonzero(near)
            which, bit = np.nonzero(np.unpackbits(near[rows, words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            left, right = a + rows[which], b + words[which] * 64 + bit
            real = (right < len(codes)) & (left < right)
            left, right = left[real], right[real]
            while len(left):  # hook each group to the smallest one it touches, until all links lie within groups
                x, y = label[left], label[right]
                apart = x != y
                left, right, x, y = left[apart], right[apart], x[apart], y[apart]
                np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
                while (label[label] != label).any():
                    label = label[label]
    moved = np.flatnonzero(label != np.arange(len(codes)))
    return codes[moved], codes[label[moved]]


def code_links(codes: DataFrame, radius: int, segments: int, block: int = 1024) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct 64-bit ``code`` values within ``radius`` bits of one another.

    The 64 bits are cut into ``segments`` parts. Codes that differ in at most
    ``radius`` bits agree in ``segments - radius`` parts at least, so they meet
    under one of the keys made of that many parts. Rows are shuffled and sorted by key and
    compared in blocks; codes that lie close together but under other keys are
    compared along with them, which adds true links only. A key with more than
    ``block`` codes is cut, and each pair of its cuts is compared by
    itself, so a hot key spreads over tasks. More segments make more but smaller
    groups, for larger tables.
    """
    bounds = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for number, parts in enumerate(combinations(range(segments), segments - radius)):
        mask = sum(((1 << bounds[p + 1]) - (1 << bounds[p])) for p in parts)
        keys.append(F.struct(F.lit(number).alias("kind"), F.col("code").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("part")))
    keyed = codes.select("code", F.explode(F.array(*keys)).alias("key")).select("code", "key.kind", "key.part")
    sizes = keyed.groupBy("kind", "part").agg(F.count(F.lit(1)).alias("n"))
    hot = sizes.where(F.col("n") > block).select("kind", "part", F.ceil(F.col("n") / (block // 2)).cast("int").alias("cuts"))
    cut = F.pmod(F.xxhash64("code"), F.col("cuts")).cast("int")
    placed = keyed.join(hot, ["kind", "part"], "left").withColumn("cut", F.coalesce(cut, F.lit(0)))
    others = F.sequence(F.lit(0), F.coalesce(F.col("cuts"), F.lit(1)) - 1)
    paired = placed.select("code", "kind", "part", "cut", F.explode(others).alias("other"))
    pair = [F.least("cut", "other").alias("low"), F.greatest("cut", "other").alias("high")]
    rows = paired.select("kind", "part", *pair, "code")
    key = ["kind", "part", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 2), np.int64)

        def linked(codes: np.ndarray) -> pa.RecordBatch:
            a, b = _links(np.unique(codes.view(np.uint64)), radius, block)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            new = np.stack([batch.column(i).to_numpy() for i in (0, 1)], axis=1)
            held = np.concatenate([held, new])
            ends = np.flatnonzero(held[1:, 0] != held[:-1, 0]) + 1  # whole groups only
            while len(ends) and ends[-1] >= block:
                end = ends[np.searchsorted(ends, block)]
                yield linked(held[:end, 1])
                held, ends = held[end:], ends[ends > end] - end
        if len(held):
            yield linked(held[:, 1])

    group = F.xxhash64(*key).alias("group")
    return rows.select(group, "code").repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    segments: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document its ``fingerprint`` (long) and ``component_id``, the smallest id among the documents it reaches
    over links of at most ``radius`` differing bits, itself included.

    Equal fingerprints are compared once. Texts without words have fingerprint
    0 and are linked like any other. Rows with a NULL id take part and have the
    smallest id of their group, which is NULL if no other row has one. An empty table gives
    an empty result; other columns are not read.
    """
    hashed = reliable_checkpoint(documents.select(F.col(id_col).alias("doc_id"), fingerprint(text_col, shingle_words).alias("fingerprint")))
    codes = reliable_checkpoint(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).withColumnRenamed("fingerprint", "code"))
    groups = connected_components(code_links(codes, radius, segments or radius + 1), "a", "b")
    labelled = codes.join(groups, F.col("code") == F.col("node"), "left").withColumn("component", F.coalesce("component", "code"))
    smallest = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_code = labelled.select("code", "component").join(smallest, "component").select("code", "component_id")
    return hashed.join(by_code, F.col("fingerprint") == F.col("code")).select("doc_id", "fingerprint", "component_id")
