import os
import random

import numpy as np
import pytest
import tokenizers

from quayside.llm import bpe
from quayside.llm.bpe import Coder, Tokenizer
from tests.llm.conftest import prose

PIECES = [*"abcdefghin the.,'\n\t!?#$%0123éàÉßñΣσςİı\x1c\x1d\x85  ́中文한👍🏽²½٣<|>_", "<|endoftext|>", "<|startoftext|>", "'s", "'LL", "don't", "ing"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_numbers_and_decoded_text_equal_the_tokenizers_library(path):
    with open(path, encoding="utf-8") as file:
        coder = Coder(file.read())
    other = tokenizers.Tokenizer.from_file(path)
    other.no_truncation()
    other.no_padding()
    draw = random.Random(4)
    texts = ["".join(draw.choices(PIECES, k=draw.randrange(50))) for _ in range(5000)] + [prose(9, 3000), "a" * 5000, "ab" * 900]
    for text in texts:
        want = other.encode(text, add_special_tokens=False).ids
        got = np.frombuffer(coder.encode(text), np.int32)
        assert got.tolist() == want, text
        assert coder.decode(got).decode() == other.decode(want, skip_special_tokens=False)


def test_memory_stays_bounded_however_many_words_differ(path, monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_WORDS", 50)
    with open(path, encoding="utf-8") as file:
        coder = Coder(file.read())
    text = " ".join(f"word{number % 700}x, the" for number in range(3000))
    other = tokenizers.Tokenizer.from_file(path)
    other.no_truncation()
    assert np.frombuffer(coder.encode(text), np.int32).tolist() == other.encode(text, add_special_tokens=False).ids
    for recent in (coder.words.runs, coder.words.words):
        assert len(recent) <= 50 and len(recent.before) <= 50
    assert "the" in coder.words.runs or "the" in coder.words.runs.before


def test_odd_rows(spark, path, odd_docs, no_docs):
    coder = Tokenizer(spark, path)
    found = coder.decode(coder.encode(odd_docs, result="key"), numbers="key", result="back")
    assert found.columns == [*(c for c in odd_docs.columns if c != "key"), "key", "back"]
    rows = {row.doc_id: row for row in found.collect()}
    assert rows[0].key == [] and rows[0].back == "" and rows[1].key == [] and rows[3].back == "one</w>"
    assert found.count() == odd_docs.count() and coder.encode(no_docs).count() == 0
