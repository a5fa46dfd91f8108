import random

import pyarrow as pa

from quayside.llm import repeated_bytes
from quayside.llm.repeated_bytes import common_prefix, merge_runs, without_repeated_bytes
from tests.llm.conftest import prose


def expected(rows, length):
    """Remaining bytes by a table of all strings of that length."""
    often = {}
    for _, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            often[data[k:k + length]] = often.get(data[k:k + length], 0) + 1
    left = []
    for number, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if often[data[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(now and not before for now, before in zip(gone, b"\0" + gone))
        left.append((number, len(data), sum(gone), spans, bytes(byte for byte, out in zip(data, gone) if not out)))
    return sorted(left)


def made_up_rows():
    draw = random.Random(2)
    notice, passages = prose(77, 60), [prose(500 + k, draw.randrange(20, 90)) for k in range(12)]
    rows = []
    for number in range(250):
        parts = [prose(1000 + number, draw.randrange(60))] + draw.choices(passages, k=draw.randrange(3)) + [notice] * (number % 3 == 0)
        draw.shuffle(parts)
        text = " ".join(parts)
        if draw.random() < 0.4 and rows:  # a revision of an earlier text
            words = draw.choice(rows)[1].split(" ")
            words[draw.randrange(len(words))] = f"new{number}"
            text = " ".join(words)
        rows.append((number, text))
    rows += [(400 + k, rows[5][1]) for k in range(40)]
    rows += [(600, "a" * 500), (601, "ab" * 150), (602, None), (603, ""), (604, "short"), (605, "é中👍" * 60), (606, "\0" * 210 + "x"), (607, "\0" * 205)]
    draw.shuffle(rows)
    return rows


def found(spark, rows, length):
    left = without_repeated_bytes(spark.createDataFrame(rows, "doc_id bigint, text string"), length=length).collect()
    return sorted((r.doc_id, r.kept.n_bytes, r.kept.n_removed, r.kept.n_spans, bytes(r.kept.left)) for r in left)


def test_removed_bytes_equal_those_of_a_full_table(spark):
    rows = made_up_rows()
    assert found(spark, rows, 200) == expected(rows, 200)


def test_frequent_seeds_and_small_shards_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "FREQUENT_PIECES", 12)
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 20_000)
    rows = made_up_rows()
    assert found(spark, rows, 150) == expected(rows, 150)


def test_merged_runs_are_sorted_with_their_common_prefixes():
    draw = random.Random(1)
    for runs in (1, 2, 5, 9):
        parts = [sorted(bytes(draw.choices(b"\0ab", k=draw.randrange(9))) for _ in range(draw.randrange(40))) for _ in range(runs)]
        order, prefixes = merge_runs([(part, [common_prefix(a, b, 0) for a, b in zip([b"", *part], part)]) for part in parts])
        taken = [iter(part) for part in parts]
        merged = [next(taken[run]) for run in order]
        assert merged == sorted(sum(parts, []))
        assert prefixes == [common_prefix(a, b, 0) for a, b in zip([b"", *merged], merged)]


def test_odd_rows(odd_docs, no_docs):
    result = without_repeated_bytes(odd_docs, result="key")
    assert result.columns == [*(c for c in odd_docs.columns if c != "key"), "key"] and result.count() == odd_docs.count()
    rows = {r.doc_id: r for r in result.collect()}
    assert rows[0].key.n_bytes == 0 and rows[4].key.n_removed == rows[5].key.n_removed == rows[4].key.n_bytes
    assert rows[6].key.n_removed == 0 and bytes(rows[7].key.left).decode() == rows[7].text
    assert without_repeated_bytes(no_docs).count() == 0


def test_a_shard_returns_one_row_for_each_text():
    windows = [(0, bytes([k]) * repeated_bytes.DIGEST_BYTES, b"", 1, key, k) for key in (7, 8) for k in range(60) if k != 30]
    alone = [(0, b"\xff" * repeated_bytes.DIGEST_BYTES, b"", 1, 9, 0)]
    runs = pa.Table.from_batches([repeated_bytes._sorted_runs(windows[:59] + alone), repeated_bytes._sorted_runs(windows[59:])])
    stretches = [{"first": 0, "windows": 30}, {"first": 31, "windows": 29}]
    assert repeated_bytes._merge(200)(runs).to_pylist() == [{"key": 7, "found": stretches}, {"key": 8, "found": stretches}]
    assert repeated_bytes._merge(200)(pa.Table.from_batches([repeated_bytes._sorted_runs(alone)])).num_rows == 0
