"""Unigram segmentation of text into the pieces of a SentencePiece vocabulary."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import sentencepiece

from tradelake.llm.batches import forget_rarest

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class UnigramVocabulary:
    """The pieces and scores of a SentencePiece model file, read as a unigram language model.

    The best segmentation has the greatest sum of scores, added in double
    precision from left to right; of equal sums, the one whose last piece starts
    earliest wins, at every position. A character that no piece covers costs the
    lowest score less a penalty and becomes its UTF-8 bytes where the model has
    byte pieces, else the unknown piece, one for a whole run.

    No piece goes on after a word, so the best path always meets at the start of
    the next one. A text is therefore segmented word by word, and results of up
    to about ``memory`` words are remembered.
    """

    def __init__(self, model: bytes, memory: int = 300_000):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p, size = self.processor, self.processor.get_piece_size()
        self.pieces = [p.id_to_piece(i) for i in range(size)]
        self.unknown = p.unk_id()
        self.bytes = [i for i in range(size) if p.is_byte(i)]
        usual = [i for i in range(size) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        self.automaton = ahocorasick.Automaton()
        for i in usual:
            self.automaton.add_word(self.pieces[i], (len(self.pieces[i]), p.get_score(i), i))
        self.automaton.make_automaton()
        self.longest = max(len(self.pieces[i]) for i in usual)
        self.unknown_score = min(p.get_score(i) for i in usual) - UNKNOWN_PENALTY
        self.singles = {self.pieces[i] for i in usual if len(self.pieces[i]) == 1}
        self.by_word = not any(SPACE in self.pieces[i].lstrip(SPACE) for i in usual)
        self.prefixed = p.normalize("a").startswith(SPACE)
        self._memory, self._counts, self._ids = memory, {}, {}

    def _steps(self, text: str) -> Iterator[tuple[str, list[tuple[int, float, int]]]]:
        """Each character with the pieces that end there, longest first."""
        ending: list[tuple[int, float, int]] = []
        at = 0
        for end, piece in self.automaton.iter(text):
            while at < end:
                yield text[at], ending
                at, ending = at + 1, []
            ending.append(piece)
        while at < len(text):
            yield text[at], ending
            at, ending = at + 1, []

    def _is_plain(self, text: str) -> bool:
        """True for a text that fits into the window and whose characters are all pieces, so that none is unknown."""
        return len(text) <= 2 * self.longest and self.singles.issuperset(text)

    def _plain_count(self, text: str) -> int:
        """``count_of`` for a plain text: each match of the automaton is one step."""
        scores, counts = [0.0] + [-np.inf] * len(text), [0] * (len(text) + 1)
        for end, (length, score, _) in self.automaton.iter(text):
            start = end + 1 - length
            total = scores[start] + score
            if total > scores[end + 1]:
                scores[end + 1], counts[end + 1] = total, counts[start] + 1
        return counts[-1]

    def _plain_ids(self, text: str) -> list[int]:
        """``ids_of`` for a plain text: each match of the automaton is one step."""
        end = len(text)
        scores, back = [0.0] + [-np.inf] * end, [(0, 0)] * (end + 1)
        for last, (length, score, piece) in self.automaton.iter(text):
            total = scores[last + 1 - length] + score
            if total > scores[last + 1]:
                scores[last + 1], back[last + 1] = total, (length, piece)
        ids = []
        while end:
            length, piece = back[end]
            ids.append(piece)
            end -= length
        return ids[::-1]

    def count_of(self, text: str) -> int:
        """Number of pieces of a normalised text; keeps score and count of the last few positions only."""
        if self._is_plain(text):
            return self._plain_count(text)
        # Of each position back to the longest piece: score, pieces, ends in an unknown piece.
        recent = [(0.0, 0, False)]
        for character, ending in self._steps(text):
            best, count, unknown = -np.inf, 0, False
            for length, score, _ in ending:
                before = recent[-length]
                if before[0] + score > best:
                    best, count, unknown = before[0] + score, before[1] + 1, False
            if character not in self.singles and recent[-1][0] + self.unknown_score > best:
                best, count, unknown = recent[-1][0] + self.unknown_score, recent[-1][1], True
                count += len(character.encode()) if self.bytes else not recent[-1][2]
            recent.append((best, count, unknown))
            if len(recent) > 2 * self.longest:
                del recent[: -self.longest]
        return recent[-1][1]

    def ids_of(self, text: str) -> list[int]:
        """Piece ids of a normalised text.

        Scores are kept for the last few positions only. Back-pointers are kept
        until all paths that can still win meet at one position; ids up to there
        are final and leave the window.
        """
        if self._is_plain(text):
            return self._plain_ids(text)
        ids: list[int] = []
        scores, back = [0.0], []  # back[i]: length and id of the best piece that ends i + 1 after the last final position

        def settle(live: int) -> None:
            """Move the ids before the meeting point of the last ``live`` positions out of the window."""
            paths = set(range(max(0, len(back) - live + 1), len(back) + 1))
            while len(paths) > 1:
                end = max(paths)
                paths.remove(end)
                paths.add(end - back[end - 1][0])
            meeting = end = paths.pop()
            found = []
            while end:
                length, piece = back[end - 1]
                found.append(piece)
                end -= length
            ids.extend(reversed(found))
            del back[:meeting]

        for character, ending in self._steps(text):
            best, step = -np.inf, (1, self.unknown)
            for length, score, piece in ending:
                if scores[-length] + score > best:
                    best, step = scores[-length] + score, (length, piece)
            if character not in self.singles and scores[-1] + self.unknown_score > best:
                best, step = scores[-1] + self.unknown_score, (1, -1 - ord(character))
            scores.append(best)
            back.append(step)
            if len(scores) > 2 * self.longest:
                del scores[: -self.longest]
                settle(self.longest)
        settle(1)
        return self._without_unknown(ids) if min(ids, default=0) < 0 else ids

    def _without_unknown(self, ids: list[int]) -> list[int]:
        done: list[int] = []
        for i, piece in enumerate(ids):
            if piece >= 0:
                done.append(piece)
            elif self.bytes:
                done += [self.bytes[byte] for byte in chr(-1 - piece).encode()]
            elif not i or ids[i - 1] >= 0:
                done.append(self.unknown)
        return done

    def _segments(self, text: str) -> list[str]:
        normal = self.processor.normalize(text)
        return SEGMENT.findall(normal) if self.by_word else [normal]

    def _each(self, text: str, known: dict, compute) -> list:
        forget_rarest(known, self._memory)
        segments = self._segments(text)
        results = list(map(known.get, segments))
        if None in results:
            for i, segment in enumerate(segments):
                if results[i] is None:
                    results[i] = known[segment] = compute(segment)
        return results

    def count(self, text: str) -> int:
        """Number of pieces of a text."""
        return sum(self._each(text, self._counts, self.count_of))

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        packed = self._each(text, self._ids, lambda segment: array("i", self.ids_of(segment)).tobytes())
        return np.frombuffer(b"".join(packed), "<i4")

    @cached_property
    def _spelling(self) -> list[bytes]:
        spelled = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for value, i in enumerate(self.bytes):
            spelled[i] = bytes([value])
        for i in range(len(spelled)):
            if self.processor.is_control(i):
                spelled[i] = b""
        spelled[self.unknown] = " ⁇ ".encode()
        return spelled

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell, without the space that normalisation puts before a text."""
        text = b"".join(map(self._spelling.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefixed and text[:1] == " " else text


_vocabularies: dict[int, UnigramVocabulary] = {}


def shared_vocabulary(model: bytes) -> UnigramVocabulary:
    """The process's vocabulary for this model, which keeps its known words from task to task."""
    key = hash(model)
    if key not in _vocabularies:
        _vocabularies[key] = UnigramVocabulary(model)
    return _vocabularies[key]
