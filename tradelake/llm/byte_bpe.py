"""Fast, exact byte-level BPE encoding of many texts."""

from __future__ import annotations

import os
import re
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tradelake.llm.batches import forget_rarest, process_memory

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

WORDS_PER_CALL = 2000
PARTS_PER_CALL = 200
MARKS = ".,;:!?#$%&*"
MARKS_AND_BREAK = MARKS + "\n"
PARTS = re.compile(rf"\n|[{MARKS}]+|[^{MARKS}\n]+")


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others in order
    from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TextEncoder:
    """Token ids of whole texts, exactly as the tokenizer gives them without added special tokens.

    A byte-level BPE tokenizer never joins text across a single space that has
    other characters on both sides, nor a letter with a mark after it. So a text
    is cut there, and the ids of each word are remembered (up to about ``memory``
    words). Texts with runs of white space at a cut, or with the string of a
    special token, are encoded whole.
    """

    def __init__(self, tokenizer_json: str, memory: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # For parts already spelled in the vocabulary's alphabet, with "\0" between them. A tab marks where each one ends.
        self._uncut = Tokenizer.from_str(tokenizer_json)
        self._uncut.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\0")
        spelled = {byte: character for character, byte in byte_alphabet().items()} | {0: "\0"}
        self._alphabet = "".join(spelled[byte] for byte in range(256))
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._opens_word[[i for token, i in vocabulary.items() if token[0] == "Ġ"]] = True
        self._tab = vocabulary[spelled[ord("\t")]]
        self._special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._memory = memory
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned integers of ``dtype``."""
        forget_rarest(self._known, self._memory)
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        starts = split.offsets.to_numpy()
        opening = split.values.take(pa.array(starts[:-1])).to_pylist()
        follows = np.ones(len(split.values), dtype=bool)
        follows[starts[:-1]] = False
        words = split.values.filter(pa.array(follows)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        found = list(map(self._known.get, distinct))
        unseen = [word for word, ids in zip(distinct, found) if ids is None]
        loose = {word for word in unseen if not word or word[0].isspace() or word[-1].isspace()}
        self._learn([word for word in unseen if word not in loose])
        found = [self._known.get(word, b"") if ids is None else ids for word, ids in zip(distinct, found)]
        ids = pa.array(found, pa.large_binary()).take(words.indices)
        first_words = starts - np.arange(len(starts))
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())])[first_words].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        is_loose = np.array([word in loose for word in distinct], dtype=bool)[words.indices.to_numpy()]
        n_loose = np.diff(np.concatenate([[0], np.cumsum(is_loose)])[first_words]).tolist()
        rests = []
        for i, text in enumerate(texts):
            opens_loose = len(opening[i]) < len(text) and opening[i][-1:].isspace()
            if opens_loose or n_loose[i] or any(special in text for special in self._special):
                opening[i] = text
                rests.append(b"")
            else:
                rests.append(joined[ends[i] : ends[i + 1]])
        return [b"".join(parts) for parts in zip(self._ids(self.tokenizer, opening), rests)]

    def _ids(self, tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids that each word has after a space.

        Words of letters, marks and single line breaks are put together from their parts. A part that follows no space
        is remembered with a line break before it, which no word has.
        """
        letters, others, cut = [], [], []
        for word in words:
            if word.isalpha():
                letters.append(word)
                continue
            parts = PARTS.findall(word)
            if "\n\n" in word or not all(part.isalpha() or part[0] in MARKS_AND_BREAK for part in parts):
                others.append(word)
            else:
                cut.append((word, [parts[0], *("\n" + part for part in parts[1:])]))
        unseen = {part for _, parts in cut for part in parts if part not in self._known}
        self._learn_parts(letters + list(unseen.difference(letters)))
        self._learn_others(others)
        self._known.update((word, b"".join(map(self._known.__getitem__, parts))) for word, parts in cut)

    def _learn_parts(self, parts: list[str]) -> None:
        """Remember the ids of parts that the tokenizer's pattern does not cut any further."""
        width = self.dtype.itemsize
        for i in range(0, len(parts), PARTS_PER_CALL):
            some = parts[i : i + PARTS_PER_CALL]
            text = "\0\t\0".join([part[1:] if part[0] == "\n" else " " + part for part in some]) + "\0\t"
            (ids,) = self._ids(self._uncut, [charmap_decode(text.encode(), "strict", self._alphabet)[0]])
            ends = (np.flatnonzero(np.frombuffer(ids, self.dtype) == self._tab) * width).tolist()
            starts = [0, *(end + width for end in ends[:-1])]
            self._known.update(zip(some, [ids[a:b] for a, b in zip(starts, ends)], strict=True))

    def _learn_others(self, words: list[str]) -> None:
        width = self.dtype.itemsize
        for i in range(0, len(words), WORDS_PER_CALL):
            part = words[i : i + WORDS_PER_CALL]
            (ids,) = self._ids(self.tokenizer, [" " + " ".join(part)])
            starts = (np.flatnonzero(self._opens_word[np.frombuffer(ids, self.dtype)]) * width).tolist()
            self._known.update(zip(part, (ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])), strict=True))


def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """The process's encoder for this tokenizer, which keeps its known words from task to task."""
    return process_memory(("byte-level BPE", hash(tokenizer_json)), lambda: TextEncoder(tokenizer_json))


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read where the query is built and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
