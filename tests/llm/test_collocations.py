import random
import re
from collections import Counter

from quayside.llm.collocations import collocations, frequent_phrases


def expected(rows, support, most, longest=5):
    """Phrases from a table of all word sequences."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        known = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                known.update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, known in counts.items():
        often = {phrase: a for phrase, a in known.items() if a >= support}
        scored = []
        for phrase, a in often.items():
            inside = any(b >= a and len(longer) > len(phrase) and any(longer[k:k + len(phrase)] == phrase for k in range(len(longer)))
                         for longer, b in often.items())
            if len(phrase) > 1 and not inside:
                n = totals[lang]
                score, cut = min((1000 * a * n // (often[phrase[:k]] * often[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), often[phrase[:cut]], often[phrase[cut:]], n))
        found += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                  for rank, (score, a, phrase, left, right, n) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


def test_phrases_equal_those_of_a_full_table(spark):
    draw = random.Random(9)
    vocabulary = [f"w{k}" for k in range(40)] + ["New", "York", "État", "c'est", "中文"]
    fixed = ["New York", "as well as the", "État c'est moi", "one two three four five six"]
    rows = []
    for _ in range(1500):
        words = [draw.choice(fixed) if draw.random() < 0.2 else draw.choice(vocabulary) for _ in range(draw.randrange(60))]
        rows.append((draw.choice(["en", "fr", None]), "".join(word + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for word in words)))
    rows += [("en", None), ("en", ""), (None, "!?"), ("xx", "alone"), ("de", "la " * 300)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    want = expected(rows, 12, 150)
    assert len(want) > 100
    for shard_words in (100_000, 500):
        assert sorted(tuple(row) for row in collocations(docs, support=12, most=150, shard_words=shard_words).collect()) == want


def rows_from_python(df) -> int:
    """Rows that Python returned in the last step of a DataFrame that has run."""
    nodes, rows = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "MapInArrow":
            rows += node.metrics().apply("pythonNumRowsReceived").value()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    return rows


def test_words_of_a_phrase_are_returned_by_few_tasks(spark):
    draw = random.Random(4)
    vocabulary = [f"w{k}" for k in range(1000)]
    rows = [("en", " ".join(draw.choices(vocabulary, k=200))) for _ in range(1600)]
    found = frequent_phrases(spark.createDataFrame(rows, "lang string, text string").repartition(16))
    assert len(found.collect()) == 1001
    assert 1001 <= rows_from_python(found) < 3000


def test_odd_rows(odd_docs, no_docs):
    assert collocations(no_docs).count() == 0
    found = collocations(odd_docs, support=3).collect()
    assert found and all(row.a >= 3 and row.l >= row.a and row.r >= row.a for row in found)
