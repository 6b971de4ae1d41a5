"""Rules that clean texts line by line and reject documents of which too little is left."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tradelake.llm.batches import texts_of

LETTERS = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
WHITE = b" \t\n\r\x0b\x0c"
HIGH = bytes(range(128, 256))  # bytes of letters outside ASCII
SYMBOLS = b"#*$%&|<>"
SEPARATORS = b"|>"

# Phrases of page furniture. They condemn short lines only, as prose may well mention them.
BOILERPLATE = (
    b"accept cookies", b"all rights reserved", b"back to top", b"click here", b"cookie policy", b"enable javascript",
    b"follow us", b"forgot password", b"leave a comment", b"log in", b"privacy policy", b"read more", b"share this",
    b"sign in", b"sign up", b"skip to content", b"subscribe to", b"terms of service", b"terms of use",
)

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_punctuation", "n_navigation",
    "n_boilerplate", "kept_chars",
)
CLEANED = StructType([StructField("text", StringType())] + [StructField(name, LongType()) for name in COUNTS])


def fault(line: bytes, words: int, boilerplate_words: int = 20) -> str | None:
    """The rule that a line with this many words breaks, if any.

    ``punctuation``: more than two marks, separators aside, for every three words (an address or a number more is fine). ``navigation``: at least two
    separators (``|`` or ``>``), one for every four words or more. ``boilerplate``: a phrase of page furniture in a
    line of at most ``boilerplate_words`` words.
    """
    marks = line.translate(None, LETTERS + DIGITS + WHITE + HIGH)
    separators = len(marks) - len(marks.translate(None, SEPARATORS))
    if separators >= 2 and 4 * separators >= words - separators:
        return "navigation"
    if 3 * (len(marks) - separators) > 2 * words + 8:
        return "punctuation"
    if words <= boilerplate_words:
        lower = line.lower()
        if any(phrase in lower for phrase in BOILERPLATE):
            return "boilerplate"
    return None


def repeated_places(words: list[bytes], window: int) -> int:
    """How many words lie in a window of ``window`` words that the text holds twice or more."""
    grams = list(zip(*(words[i:] for i in range(window))))
    if len(set(grams)) == len(grams):
        return 0
    found: dict[tuple, int] = {}
    twice = np.zeros(len(grams), dtype=bool)
    for i, gram in enumerate(grams):
        first = found.setdefault(gram, i)
        if first != i:
            twice[first] = twice[i] = True
    covered = np.zeros(len(words), dtype=bool)
    for i in range(window):
        covered[i : i + len(grams)] |= twice
    return int(covered.sum())


def clean(text: str, window: int = 3) -> tuple:
    """The text without the lines that break a rule, and what was counted; the fields of ``CLEANED`` in order."""
    data = text.encode()
    lines = data.split(b"\n")
    split = [line.split() for line in lines]
    words = [word for line in split for word in line]
    with_words = list(compress(lines, split))
    faults = [fault(line, len(own)) if own else None for line, own in zip(lines, split)]
    kept = b"\n".join(line for line, why in zip(lines, faults) if why is None)
    return (
        kept.decode(),
        len(words),
        len(b"".join(words).decode()),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines),
        len(with_words) - len(set(with_words)),
        repeated_places(words, window),
        *(faults.count(rule) for rule in ("punctuation", "navigation", "boilerplate")),
        len(b"".join(kept.split()).decode()),
    )


@F.arrow_udf(CLEANED)
def _cleaned(texts: pa.Array) -> pa.Array:
    cleaned, *counts = zip(*map(clean, texts_of(texts))) if len(texts) else [()] * len(CLEANED)
    columns = [pa.array(cleaned, pa.string()), *(pa.array(count, pa.int64()) for count in counts)]
    return pa.StructArray.from_arrays(columns, CLEANED.names)


def clean_lines(text: str | Column) -> Column:
    """Each whole text without the lines that break a rule, as a struct with what was counted on the way.

    Words are what lies between ASCII white space, and lines end at a line feed. ``text`` is what is left, the kept lines
    joined again; ``kept_chars`` counts its characters outside white space, ``word_chars`` those of the whole text.
    NULL counts as an empty text, which has no words and one line.
    """
    return _cleaned.asNondeterministic()(text)  # so marked, a text is cleaned once, however many fields are read


def too_short_or_repeated(cleaned: Column, min_words: int = 50, max_repeated_pct: int = 50) -> Column:
    """True for texts of few words, and for those that mostly repeat themselves."""
    repeated = 100 * cleaned["n_repeat_words"] > max_repeated_pct * cleaned["n_words"]
    return (cleaned["n_words"] < min_words) | repeated


def keeps_enough(cleaned: Column, min_kept_pct: int = 70) -> Column:
    """True for documents that keep at least this share of their characters, white space aside."""
    return 100 * cleaned["kept_chars"] >= min_kept_pct * cleaned["word_chars"]
