import random

import numpy as np

from quayside.llm.fm_index import FMIndex
from quayside.llm.repeated_passages import without_repeats
from tests.llm.conftest import prose


def test_index_finds_what_a_scan_finds():
    draw = np.random.default_rng(3)
    symbols = np.concatenate([[0], *[np.append(draw.integers(1, 5, draw.integers(6, 30)), 0) for _ in range(60)]])
    index, length = FMIndex(symbols, 6), 6
    ends = np.array([e for e in range(length, len(symbols)) if (symbols[e - length:e] > 0).all()])
    first, beyond, matched = index.ranges(symbols, ends, length)
    for end, low, high, size in zip(ends, first, beyond, matched):
        pattern = symbols[end - size:end]
        places = {p for p in range(len(symbols) - size + 1) if (symbols[p:p + size] == pattern).all()}
        assert set(index.places[low:high].tolist()) == places and (size == length or len(places) == 1)


def expected(rows, window):
    """Remaining words by a table of all windows."""
    first = {}
    for number, text in rows:
        words = (text or "").split()
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, number), number)
    left = []
    for number, text in rows:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < number for j in range(window)}
        left.append((number, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(left)


def test_removed_words_equal_those_of_a_full_table(spark):
    draw = random.Random(6)
    common, passages = prose(77, 40), [prose(500 + k, draw.randrange(10, 60)) for k in range(12)]
    rows = []
    for number in range(300):
        parts = [prose(1000 + number, draw.randrange(40))] + draw.choices(passages, k=draw.randrange(3)) + [common] * (number % 3 == 0)
        draw.shuffle(parts)
        rows.append((number, " ".join(parts)))
    rows += [(400 + k, rows[5][1]) for k in range(80)] + [(600, "a " * 40), (601, "a " * 30), (602, None), (603, ""), (604, "short text")]
    draw.shuffle(rows)
    found = without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), one_space=True).collect()
    assert sorted((r.doc_id, r.kept.n_words, r.kept.n_removed, r.kept.text) for r in found) == expected(rows, 13)


def test_odd_rows(odd_docs, no_docs):
    found = without_repeats(odd_docs, result="key")
    assert found.columns == [*(c for c in odd_docs.columns if c != "key"), "key"]
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == odd_docs.count()
    assert rows[0].key.n_words == 0 and rows[5].key.n_removed == 80 and rows[4].key.text == rows[4].text and rows[7].key.text == rows[7].text
    assert without_repeats(no_docs).count() == 0
