"""Quality rules against plain counts, over small made-up texts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.test_text_operators import sentence
from tradelake.llm.line_rules import clean_lines, fault, keeps_enough, too_short_or_repeated

PROSE = "\n".join(sentence(seed, 30) + "." for seed in range(4))
MENU = "\n".join(f"home{i} | news{i} | about{i} | contact{i}" for i in range(20))
NOISE = " ".join(f"{word}###" for word in sentence(9, 60).split())
TEXTS = {
    1: PROSE,
    2: PROSE + "\n" + MENU,
    3: NOISE,
    4: PROSE + "\nAll rights reserved. See our privacy policy.\n\n  \n",
    5: "so it goes " * 40,
    6: "too short",
    7: None,
    8: "",
    9: "漢字 é\x85ü   x\x0by\n漢字 é\x85ü   x\x0by\n\n",
    10: PROSE + "\nWrite to first.last@mail.example.com for more.",  # a made-up address
}


def plain_counts(text: str) -> tuple:
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, text.count("\n") + 1, len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def judged(spark):
    rows = [*TEXTS.items(), (6, "too short"), (None, "no id")]
    table = spark.createDataFrame([(i, text, 0) for i, text in rows], "id long, text string, n_words int").repartition(4)
    c = F.col("c")
    cleaned = table.select("id", clean_lines("text").alias("c"))
    return cleaned.withColumns({"base": too_short_or_repeated(c), "enough": keeps_enough(c)}).collect()


def test_counts_equal_plain_ones(judged):
    assert len(judged) == len(TEXTS) + 2
    for row in judged:
        text = "no id" if row.id is None else TEXTS[row.id] or ""
        assert tuple(row.c)[1:7] == plain_counts(text)


def test_texts_lose_their_faulty_lines(judged):
    left = {row.id: row.c.text for row in judged}
    assert left[2] == left[1] == left[4].rstrip() == PROSE
    assert left[3] == "" and left[10] == TEXTS[10] and left[9] == TEXTS[9]


def test_only_sound_texts_are_kept(judged):
    kept = {row.id for row in judged if row.enough and not row.base}
    assert kept == {1, 4, 10}
    assert {row.id for row in judged if row.base} == {5, 6, 7, 8, 9, None}


@pytest.mark.parametrize(
    ("line", "why"),
    [
        ("Home > Products > Boats", "navigation"),
        ("a table of values: 1 | 2", None),
        ("BUY!! NOW!! BEFORE!! IT!! ENDS!!", "punctuation"),
        ("Please log in to go on", "boilerplate"),
        ("They log in the forest " + sentence(1, 30), None),
        ("«¡Qué día!», dijo.", None),
    ],
)
def test_each_rule(line, why):
    assert fault(line.encode(), len(line.split())) == why
