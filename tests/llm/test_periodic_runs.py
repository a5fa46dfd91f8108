import random

from quayside.llm.periodic_runs import collapse_runs
from tests.llm.conftest import prose


def expected(text, least_words=24, least_periods=3):
    """Runs by comparing the text with itself at every distance."""
    words, runs, gone = (text or "").split(), {}, set()
    for period in range(1, len(words) // least_periods + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(least_words, least_periods * period):
                runs.setdefault((at, end + period), period)
            at = end + 1
    found = sorted((start, end - start, period) for (start, end), period in runs.items())
    for start, length, period in found:
        gone.update(range(start + period, start + length))
    return found, [word for k, word in enumerate(words) if k not in gone]


def test_runs_equal_those_of_all_distances(spark):
    draw = random.Random(4)
    texts = [None, "", "a " * 24, "a " * 23, "a b " * 40 + "a b c " * 30, "x y x " * 30, ("a a b " * 4 + "c ") * 9]
    for number in range(200):
        loop = " ".join(draw.choice("abc") for _ in range(draw.randrange(1, 12))) + " "
        texts.append(prose(number, draw.randrange(30)) + " " + loop * draw.randrange(1, 30) + prose(number + 900, draw.randrange(1, 20)))
        texts.append(" ".join(draw.choice("ab") for _ in range(draw.randrange(150))))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in collapse_runs(rows, one_space=True).collect():
        runs, words = expected(row.text)
        assert [tuple(run) for run in row.collapsed.runs] == runs, row.text
        assert row.collapsed.text == " ".join(words) and row.collapsed.n_words == len((row.text or "").split())


def test_other_limits_and_white_space(spark):
    rows = spark.createDataFrame([("one\n two two  two\ttwo end",)], "text string")
    found = collapse_runs(rows, least_words=4, least_periods=4).first().collapsed
    assert [tuple(run) for run in found.runs] == [(1, 4, 1)] and found.text == "one\n two end"


def test_a_very_long_loop(spark):
    rows = spark.createDataFrame([("start " + "round and " * 100_000,)], "text string")
    assert [tuple(run) for run in collapse_runs(rows).first().collapsed.runs] == [(1, 200_000, 2)]


def test_odd_rows(odd_docs, no_docs):
    found = collapse_runs(odd_docs, result="key")
    assert found.columns == [*(c for c in odd_docs.columns if c != "key"), "key"] and found.count() == odd_docs.count()
    assert all(row.key.text == (row.text or "") and not row.key.runs for row in found.collect())
    assert collapse_runs(no_docs).count() == 0
