"""Text operators against plain versions, over small made-up documents with odd rows."""

import os
import re
import tempfile
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer, models

from tradelake.llm.byte_bpe import read_tokenizer
from tradelake.llm.line_dedup import drop_repeated_lines
from tradelake.llm.packing import assign, pack_documents
from tradelake.llm.pieces import decode_pieces, encode_pieces, token_count
from tradelake.llm.quality import quality_score, train_quality_model
from tradelake.llm.simhash import close_codes, near_duplicates
from tradelake.llm.token_files import read_token_files, write_token_files
from tradelake.llm.unigram import UnigramVocabulary

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = "the river runs under old stone bridges while small boats carry grain and salt to markets near every quiet harbour".split()


def sentence(seed: int, words: int = 30) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


ROWS = [
    *((i, f"{sentence(i)}\n  Shared LINE\t\n{sentence(i + 500)}") for i in range(1, 40)),
    (50, sentence(1) + "\n  Shared LINE\t\n" + sentence(501)),  # an exact copy
    (51, None),
    (52, ""),
    (53, "\n\n"),
    (54, "word " * 4000),
    (55, "漢字 🦄 é <|endoftext|>"),
    (None, "no id\nshared line"),
    (56, "twice"),
    (56, "twice"),
    (57, "same line\nsame line\nother"),
]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts, with further columns whose names the operators use themselves."""
    rows = [(doc_id, text, "x", 1) for doc_id, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_lines int").repartition(5)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_str(read_tokenizer(BPE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def line_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


@pytest.mark.parametrize(("min_docs", "keep_first"), [(10, False), (2, True), (1, True), (2, False)])
def test_repeated_lines(documents, min_docs, keep_first):
    found, first = defaultdict(set), {}
    order = sorted(set(ROWS), key=lambda r: (r[0] is not None, r[0] or 0))
    for doc_id, text in order:
        for number, line in enumerate((text or "").split("\n")):
            found[line_key(line)].add(doc_id)
            first.setdefault(line_key(line), (doc_id, number))
    want = []
    for doc_id, text in ROWS:
        lines = (text or "").split("\n")
        kept = [
            line
            for n, line in enumerate(lines)
            if not line_key(line) or len(found[line_key(line)]) < min_docs or (keep_first and first[line_key(line)] == (doc_id, n))
        ]
        want.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = drop_repeated_lines(documents, min_docs=min_docs, keep_first=keep_first)
    assert got.columns == ["doc_id", "text", "row", "n_lines", "n_dropped"]
    assert sorted(map(repr, (tuple(r) for r in got.drop("row").collect()))) == sorted(map(repr, want))


def test_packing_places_every_id_once(documents, ids):
    pieces = pack_documents(documents, BPE, capacity=64, group_tokens=3000).collect()
    texts = dict(ROWS)
    by_document, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    del by_document[56]  # twice in the table
    for doc_id, own in by_document.items():
        own.sort(key=lambda p: p.start)
        assert [i for p in own for i in numbers(p.ids)] == ids(texts[doc_id])
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids(texts[doc_id]))}
    for places in sequences.values():
        places.sort()
        total = sum(length for _, length in places)
        assert [offset for offset, _ in places] == np.cumsum([0, *(length for _, length in places)])[:-1].tolist()
        assert total <= 64 and total & (total - 1) == 0


def test_sequences_cost_much_the_same():
    lengths = np.random.default_rng(3).integers(1, 900, 3000)
    pieces, used = assign(lengths, 1024)
    cost = np.zeros(used)
    for _, _, length, sequence, _ in pieces:
        cost[sequence] += length + length * length / 512
    full = np.sort(cost)[20:]
    assert full.std() / full.mean() < 0.25


def test_token_files_in_document_order(spark, documents, ids):
    folder = tempfile.mkdtemp(prefix="token-files-") + "/files"
    write_token_files(documents, folder, BPE)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert sorted(read_token_files(spark, folder, piece_ids=100).collect(), key=lambda r: r.start) == got
    ordered = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [(r.doc_id, numbers(r.ids)) for r in got] == [(doc_id, ids(text)) for doc_id, text in ordered]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def test_unigram_pieces_equal_the_tokenizer_libraries(spark, documents):
    with open(PIECES, "rb") as file:
        own = UnigramVocabulary(file.read())
    p = own.processor
    names = [f"\0{i}" if p.is_control(i) or p.is_unused(i) else piece for i, piece in enumerate(own.pieces)]
    unigram = Tokenizer(models.Unigram([(name, p.get_score(i)) for i, name in enumerate(names)], p.unk_id(), True))
    selected = documents.select("text", token_count(spark, "text", PIECES).alias("n"), encode_pieces(spark, "text", PIECES).alias("ids"))
    for row in selected.select("*", decode_pieces(spark, "ids", PIECES).alias("back")).collect():
        want = unigram.encode(p.normalize(row.text or ""), add_special_tokens=False).ids
        assert (row.n, row.ids, row.back) == (len(want), want, row.text or "")
    whole = p.normalize(ROWS[0][1] * 50)  # one long stretch through the window, without the memory of words
    assert own.ids_of(whole) == unigram.encode(whole, add_special_tokens=False).ids
    assert own.count_of(whole) == len(own.ids_of(whole))


def test_remembered_words_stay_few():
    with open(PIECES, "rb") as file:
        own = UnigramVocabulary(file.read())
    for start in range(0, 400_000, 1000):  # made-up words
        own.encode(" ".join(map(str, range(start, start + 1000))))
    assert len(own._ids) <= 301_000


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("segments", [9, 10])
def test_near_duplicate_groups(documents, segments):
    radius = 8
    codes = [plain_fingerprint(text) for _, text in ROWS]
    group = list(range(len(ROWS)))
    for i in range(len(ROWS)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(ROWS, group) if h == g and d is not None), default=None) for g in group}
    want = [(d, c - (c >> 63 << 64), smallest[g]) for (d, _), c, g in zip(ROWS, codes, group)]
    got = near_duplicates(documents, shingle_words=4, radius=radius, segments=segments).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_bit_planes_give_the_distances():
    random = np.random.default_rng(5)
    codes = random.integers(0, 1 << 63, 200, dtype=np.uint64)
    queries = codes[:50] ^ (np.uint64(1) << random.integers(0, 64, 50).astype(np.uint64))
    for radius in (0, 1, 4, 28):
        bits = np.unpackbits(close_codes(codes, queries, radius).view(np.uint8), axis=1, bitorder="little")[:, :200]
        assert (bits == (np.bitwise_count(codes[None] ^ queries[:, None]) <= radius)).all()


def test_quality_of_documents_not_learnt_from(spark):
    # Made up: good documents are prose, poor ones carry a mark after every word.
    rows = [(i, sentence(i, 40) if i % 3 else sentence(i, 40).replace(" ", "## ")) for i in range(600)]
    documents = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5000, 0), (1, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.s for r in documents.select("doc_id", quality_score(documents, train_quality_model(documents, labels)).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600))
    assert 0 <= scores[1000] == scores[1001] <= 1
    nothing = train_quality_model(documents, labels.where("quality = 1"))
    assert documents.select(quality_score(documents, nothing)).first()[0] is None


def test_empty_tables(spark, documents):
    none = documents.where("false")
    assert drop_repeated_lines(none).count() == 0
    assert pack_documents(none, BPE).count() == 0
    assert near_duplicates(none).count() == 0
    folder = tempfile.mkdtemp(prefix="token-files-") + "/files"
    assert write_token_files(none, folder, BPE).count() == 0
    assert read_token_files(spark, folder).count() == 0
    assert train_quality_model(none, spark.createDataFrame([], "doc_id long, quality int")).network is None
