"""Token alignment against a comparison of all token pairs, over small made-up texts."""

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.test_text_operators import BPE, PIECES, sentence
from tradelake.llm.alignment import align_tokens, link_format, score_links, shared_groups

TEXTS = [
    *(sentence(seed, 40) for seed in range(12)),
    "Erblehe ndntst the.\nÓez ieadoco,  ciónie \n\n x \t tabs\tand   spaces ",
    "\n leads and trails \n",
    " one space before",
    "漢字 🦄 é naïve <|endoftext|> <s> <unk> <0x0A> it's 1234567",
    "a",
    " ",
    "word " * 700,
    "holds ▁ the mark of a space",
    "\x00 \x1c control",
    "",
    None,
    sentence(1, 40),
]


def spans(ids, spelled):
    end, out = 0, []
    for i in ids:
        out.append((i, end, end + len(spelled(i))))
        end += len(spelled(i))
    return out


def plain(text, a_tokenizer, a_spelled, b_model, b_spelled):
    """Groups as text and links, or None, from the whole text at once."""
    if not text:
        return "", []
    a = spans(a_tokenizer.encode(" " + text, add_special_tokens=False).ids, a_spelled)
    b = spans(b_model.encode(text), b_spelled)
    if not b"".join(a_spelled(i) for i, _, _ in a) == b"".join(b_spelled(i) for i, _, _ in b) == b" " + text.encode():
        return "", []
    cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
    groups = defaultdict(lambda: ([], []))
    for side, tokens in enumerate((a, b)):
        for i, _, end in tokens:
            groups[next(c for c in cuts if c >= end)][side].append(str(i))
    text_groups = ";".join(",".join(groups[c][0]) + "|" + ",".join(groups[c][1]) for c in cuts)
    links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
    return text_groups, links


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(BPE)
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    # The ids' bytes by another way than the operator's: a rank file of the same vocabulary.
    import base64

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {int(b): base64.b64decode(a) for a, b in map(bytes.split, file)}

    def spelled_b(i):
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return [plain(text, tokenizer, ranks.__getitem__, model, spelled_b) for text in TEXTS]


@pytest.mark.parametrize("block_pairs", [4_000_000, 60])
def test_alignment_and_scores(spark, expected, block_pairs):
    counts = Counter(link for _, links in expected for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = []
    for i, (groups, links) in enumerate(expected):
        sides = [part.split("|") for part in groups.split(";")] if groups else []
        n_a, n_b = (sum(len(side[k].split(",")) for side in sides) for k in (0, 1))
        n_best = sum(counts[link] == best[link[1]] for link in links)
        want.append((i, n_a, n_b, len(sides), groups, len(links), n_best, sum(counts[link] for link in links)))
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "id long, text string, links string").repartition(4)
    scored = score_links(align_tokens(table, BPE, PIECES, id_col="id"), link_format(BPE, PIECES), block_pairs).drop("links")
    assert scored.columns == ["id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert sorted(map(tuple, scored.collect())) == want
    assert sum(row[1] == 0 for row in want) == 3


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert score_links(align_tokens(none, BPE, PIECES), link_format(BPE, PIECES)).count() == 0


def test_groups_are_cut_at_every_shared_end():
    a, b = [2, 5, 6, 9, 12, 20], [1, 2, 4, 6, 7, 12, 13, 14, 20]
    assert list(shared_groups(a, b)) == [(0, 1, 0, 2), (1, 3, 2, 4), (3, 5, 4, 6), (5, 6, 6, 9)]
    assert list(shared_groups([5], [1, 2, 5])) == [(0, 1, 0, 3)]
