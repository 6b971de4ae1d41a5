"""The corpus pipeline over small made-up documents."""

from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_text_operators import BPE, numbers, sentence
from tradelake.llm.byte_bpe import read_tokenizer

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], COLUMNS).repartition(4)


def packed_texts(spark, folder) -> dict[int, str]:
    tokenizer, pieces = Tokenizer.from_str(read_tokenizer(BPE)), defaultdict(list)
    for piece in corpus_pipeline.run(spark, folder).collect():
        pieces[piece.doc_id].append((piece.start, numbers(piece.ids)))
    return {i: tokenizer.decode([n for _, ids in sorted(own) for n in ids][:-1]) for i, own in pieces.items()}


def test_a_text_with_many_copies_is_packed_once_and_whole(spark, scratch):
    refrain = "so the boats go home"
    copied = "\n".join([sentence(1), refrain, sentence(2), refrain, "The end"])
    versions = ["\n".join([sentence(3), refrain + " again", sentence(4), refrain + " again", f"{sentence(5)} {i}"]) for i in range(12)]
    rows = [(1, sentence(6) + "\nThe end"), *((10 + i, copied) for i in range(12)), *((30 + i, text) for i, text in enumerate(versions))]
    table(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    got = packed_texts(spark, scratch)
    assert got[1] == rows[0][1]
    assert [i for i, text in got.items() if sentence(1) in text] == [10] and got[10] == copied
    assert [i for i, text in got.items() if sentence(3) in text] == [30] and got[30] == versions[0]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    first, second, third, fourth, fifth = (sentence(seed, 200) for seed in range(10, 15))
    rows = [(1, first), (1, first), (2, first)]  # a repeated row and a copy
    rows += [(None, second), (None, second), (None, third), (3, third), (None, None), (None, "")]
    rows += [(4, fourth), (5, fourth), (5, fifth)]  # one id with two texts, one of them a copy
    rows += [(6, sentence(15, 200)), (6, sentence(16, 200))]
    got = corpus_pipeline.one_of_each_group(spark, table(spark, rows), "")
    assert got.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    want = [(1, first), (None, second), (3, third), (None, None), (4, fourth), (5, fifth), *rows[-2:]]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in got.collect()))) == sorted(map(repr, want))
