"""Alignment of the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import re
import uuid
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelake.llm.batches import forget_rarest, process_memory, small_batches, texts_of
from tradelake.llm.byte_bpe import byte_alphabet, read_tokenizer
from tradelake.runtime import checkpoint_dir, reliable_checkpoint

SPACE = "▁"
WORDS_PER_CALL = 50
ODD_SPACE = re.compile(r"\s | \s")
CUT = re.compile(r"(?<=\S) (?=\S)")  # a single space, at which both tokenizers start a new token

ALIGNED = "n_a long, n_b long, n_groups long, groups string, links binary"
SCORES = ("n_links", "n_best", "count_sum")


class LinkFormat(NamedTuple):
    """How links are stored: as numbers ``a * pieces + b`` of this type."""

    pieces: int
    dtype: str


def shared_groups(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """The smallest groups of tokens that cover the same bytes, as ranges (first a, end a, first b, end b) in order.

    ``a`` and ``b`` are the places where the tokens end; the last ones are equal. An interval is cut at the place nearest
    to its middle at which tokens of both end, and both parts are cut in turn. One without such a place is a group.
    """
    open_ = [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        if a1 - a0 == 1 or b1 - b0 == 1:
            yield a0, a1, b0, b1
            continue
        middle = (a0 + a1) // 2 - 1
        for step in range(a1 - a0):
            i = middle + (step + 1) // 2 if step % 2 else middle - step // 2
            if a0 <= i < a1 - 1:
                j = bisect_left(b, a[i], b0, b1 - 1)
                if b[j] == a[i]:
                    open_ += [(i + 1, a1, j + 1, b1), (a0, i + 1, b0, j + 1)]
                    break
        else:
            yield a0, a1, b0, b1


def overlaps(a: list[int], b: list[int], group: tuple[int, int, int, int]) -> list[tuple[int, int]]:
    """All pairs (token of a, token of b) of a group whose bytes overlap."""
    i, a1, j, b1 = group
    pairs = []
    while i < a1 and j < b1:
        pairs.append((i, j))
        ends_a, ends_b = a[i] <= b[j], b[j] <= a[i]
        i, j = i + ends_a, j + ends_b
    return pairs


class TokenAligner:
    """Aligns the ids of a byte-level BPE tokenizer (a) with the pieces of a SentencePiece model (b).

    Both start a new token at a single space between other characters. So texts are cut there, and the groups found for
    each word are remembered, for up to about ``memory`` words. Groups are numbered as they are met; 0 stands for bytes
    that the tokens of one side do not spell.
    """

    def __init__(self, tokenizer_json: str, model: bytes, memory: int = 280_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet, vocabulary = byte_alphabet(), self.tokenizer.get_vocab()
        self._bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._bytes_a[i] = bytes(alphabet[c] for c in token) if alphabet.keys() >= set(token) else token.encode()
        p = self.processor
        pieces = [p.id_to_piece(i) for i in range(p.get_piece_size())]
        self._bytes_b = [
            bytes([int(piece[3:5], 16)]) if p.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)
        ]
        self.format = _link_format(len(self._bytes_a), len(pieces))
        self._by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self._memory = memory
        self._forget()

    def _forget(self) -> None:
        self._words: dict[str, bytes] = {}
        self._groups: dict[tuple, int] = {(): 0}
        self._texts, self._links, self._sizes = [b""], [b""], [(0, 0)]

    def _number(self, a: list[int], b: list[int], pairs: list[tuple[int, int]]) -> int:
        """The number of a group that is met for the first time."""
        self._texts.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}".encode())
        self._links.append(np.array([a[i] * self.format.pieces + b[j] for i, j in pairs], self.format.dtype).tobytes())
        self._sizes.append((len(a), len(b)))
        return len(self._texts) - 1

    def _learn(self, lists: list[list[str]]) -> None:
        """Align the words of each list, joined to one text with a space before it, and remember the groups of each word."""
        texts = [" ".join(words) for words in lists]
        all_a = self.tokenizer.encode_batch_fast([" " + text for text in texts], add_special_tokens=False)
        for words, text, encoding, b in zip(lists, texts, all_a, self.processor.encode(texts, num_threads=1)):
            a = encoding.ids
            bytes_a, bytes_b = list(map(self._bytes_a.__getitem__, a)), list(map(self._bytes_b.__getitem__, b))
            if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
                if len(words) == 1:
                    self._words[text] = array("i", [0]).tobytes()
                else:
                    self._learn([[word] for word in words])
                continue
            ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
            words = iter(words)
            word, numbers = next(words), []
            word_end = 1 + len(word.encode())
            for group in shared_groups(ends_a, ends_b):
                a0, a1, b0, b1 = group
                key = (a[a0], b[b0]) if a1 - a0 == b1 - b0 == 1 else (*a[a0:a1], -1, *b[b0:b1])
                number = self._groups.get(key)
                if number is None:
                    pairs = [(i - a0, j - b0) for i, j in overlaps(ends_a, ends_b, group)]
                    number = self._groups[key] = self._number(a[a0:a1], b[b0:b1], pairs)
                numbers.append(number)
                if ends_a[a1 - 1] == word_end:
                    self._words[word] = array("i", numbers).tobytes()
                    word, numbers = next(words, ""), []
                    word_end += 1 + len(word.encode())

    def _split(self, text: str) -> list[str]:
        if not self._by_word:
            return [text]
        odd = text[:1].isspace() or text[-1:].isspace() or ODD_SPACE.search(text)
        return CUT.split(text) if odd else text.split(" ")

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Of each text: its number of ids of both tokenizers and of groups, these as text, and its links."""
        if len(self._groups) > self._memory:
            self._forget()
        forget_rarest(self._words, self._memory)
        split = list(map(self._split, texts))
        unseen = set().union(*split) - self._words.keys()
        # Only the first and the last word of a text can have white space at an end; it must not meet another word.
        loose = [word for word in unseen if not word or word[0].isspace() or word[-1].isspace()]
        joined = list(unseen.difference(loose))
        self._learn([[word] for word in loose] + [joined[i : i + WORDS_PER_CALL] for i in range(0, len(joined), WORDS_PER_CALL)])
        found = [np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32) for words in split]
        found = [groups if groups.all() else groups[:0] for groups in found]
        groups = np.concatenate([np.empty(0, np.int32), *found])
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        sizes = np.concatenate([[[0, 0]], np.cumsum(np.array(self._sizes)[groups], axis=0)])[ends]
        texts_, links = (
            pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pa.array(parts, kind).take(pa.array(groups))), between)
            for parts, kind, between in ((self._texts, pa.string(), ";"), (self._links, pa.binary(), b""))
        )
        return [*(pa.array(counts) for counts in np.diff(sizes, axis=0).T), pa.array(np.diff(ends).astype(np.int64)), texts_, links]


def _link_format(ids: int, pieces: int) -> LinkFormat:
    return LinkFormat(pieces, "<u4" if ids * pieces <= 1 << 32 else "<i8")


def link_format(tokenizer_path: str, model_path: str) -> LinkFormat:
    """The format of the links between the ids of these two tokenizers."""
    ids = max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1
    return _link_format(ids, sentencepiece.SentencePieceProcessor(model_file=model_path).get_piece_size())


def align_tokens(
    documents: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens that a byte-level BPE tokenizer (a) and a SentencePiece model (b) make of each whole text.

    Both see the text with a space before it. ``groups`` holds the smallest groups of tokens that cover the same bytes, as
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds all pairs of tokens whose bytes overlap, as numbers in the
    tokenizers' ``link_format``. NULL and empty texts, and those whose bytes one side does
    not spell, have no tokens: zeros and empty values. Repeated rows are aligned each by itself; other columns are not read.
    """
    context = documents.sparkSession.sparkContext
    with open(model_path, "rb") as file:
        files = context.broadcast((read_tokenizer(tokenizer_path), file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = process_memory(("aligner", hash(files.value)), lambda: TokenAligner(*files.value))
        for batch in small_batches(batches, 300):
            columns = [batch.column(0), *aligner.align(texts_of(batch.column(1)))]
            yield pa.RecordBatch.from_arrays(columns, [id_col, *(c.split()[0] for c in ALIGNED.split(", "))])

    ids = documents.select(id_col, text_col)
    return ids.mapInArrow(align, f"`{id_col}` {ids.schema[id_col].dataType.simpleString()}, {ALIGNED}")


def pair_counts(aligned: DataFrame, links: LinkFormat, held: int = 4_000_000) -> DataFrame:
    """How many links of all texts hold each ``pair`` of ids, and whether no pair with the same id of b has more.

    Each task counts its own links, and gives out its counts whenever it holds about ``held`` pairs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        process_memory("pair counts", object)  # frees what the process knows of words
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in small_batches(batches):
            new, times = np.unique(_numbers(batch.column(0), links), return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, new.astype(np.int64)]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times]), len(pairs)).astype(np.int64)
            if len(pairs) > held:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    counted = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair") % links.pieces))
    return counted.select("pair", "n", (F.col("n") == most).alias("best"))


def _numbers(column: pa.Array, links: LinkFormat) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), links.dtype)


def score_links(aligned: DataFrame, links: LinkFormat, block_pairs: int = 4_000_000) -> DataFrame:
    """Replace the ``links`` of the result of ``align_tokens`` by how common they are in all texts.

    ``n_links`` is the number of links, ``n_best`` how many of them hold the pair that is the most frequent one of its id
    of b, and ``count_sum`` the sum of their pairs' frequencies. The table is written to the shared folder, so texts are
    aligned once. Counts are sent to the tasks in blocks of about ``block_pairs`` pairs, one block after the other;
    vocabularies of usual size need one.
    """
    spark = aligned.sparkSession
    path = f"{checkpoint_dir(spark)}/aligned-{uuid.uuid4().hex}"
    aligned.write.option("compression", "zstd").parquet(path)
    scored = spark.read.parquet(path)
    counts = reliable_checkpoint(pair_counts(scored, links))
    blocks = counts.count() // block_pairs + 1
    scored = scored.withColumns({c: F.lit(0).cast("long") for c in SCORES})
    for number in range(blocks):
        block = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == number).toArrow().sort_by("pair")
        shared = spark.sparkContext.broadcast([block[c].to_numpy() for c in ("pair", "n", "best")])
        rows = reliable_checkpoint(scored) if number else scored
        kept = rows.drop("links") if number == blocks - 1 else rows
        scored = rows.mapInArrow(_add_scores(shared, links, kept.columns), kept.schema)
    return scored


def _add_scores(shared, links: LinkFormat, names: list[str]) -> Callable:
    """Adds to the scores of each text what its links with a pair in the shared block of counts give."""

    def sums(column: pa.Array) -> np.ndarray:
        pairs, counts, best = shared.value
        numbers = _numbers(column, links)
        ends = np.cumsum([0, *pc.binary_length(column).to_pylist()]) // np.dtype(links.dtype).itemsize
        if not len(pairs):
            return np.zeros((3, len(column)), np.int64)
        place = np.minimum(np.searchsorted(pairs.astype(links.dtype), numbers), len(pairs) - 1)
        known = pairs[place] == numbers
        values = known, known & best[place], known * counts[place]
        return np.array([np.diff(np.concatenate([[0], np.cumsum(v, dtype=np.int64)])[ends]) for v in values])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            new = dict(zip(SCORES, sums(batch.column("links"))))
            columns = [pc.add(batch.column(c), pa.array(new[c])) if c in new else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    return add
