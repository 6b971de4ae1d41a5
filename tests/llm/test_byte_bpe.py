import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tradelake.llm.byte_bpe import TextEncoder, read_tokenizer

# Made-up texts with the cases that decide where a text may be cut.
PARTS = ["a", "Word", "it's", "é", "x's.", "9", "!?", "...", " ", "  ", "\n", "\t", " ", "<|endoftext|>", "word,", "漢字", "'", "$$$", "\x1c", "end.\nNext", ".com", "a\n\nb"]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), memory=500)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join) | st.text(max_size=30), max_size=5))
def test_ids_equal_the_tokenizers_own(encoder, texts):
    got = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)]
    assert got == [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_across_a_line_break_are_put_together_from_known_parts(monkeypatch):
    encoder = TextEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    encoded, encode = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda tokenizer, texts: encoded.extend(texts) or encode(tokenizer, texts))
    words = [a + b for a in ("stone", "river", "cloud", "grass", "light") for b in ("ing", "ly", "ward", "ful")]
    text = " ".join(f"{a}.\n{b}" for a in words for b in words)
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, encoder.dtype).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(map(len, encoded)) < len(text) / 5
