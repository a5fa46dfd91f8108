import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import queries, quality_rules
from tests.llm.conftest import prose


def counted(text):
    """The base counts by their definitions, word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = {t for t, n in Counter(triples).items() if n > 1}
    covered = {k + j for k, t in enumerate(triples) if t in often for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_match_their_definitions(spark, odd_docs):
    more = spark.createDataFrame([(100, "a b c\na b c\n\n \n a b c"), (101, "x # | $$ é\n" * 3), (102, "\n\nab")], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    rows = docs.select("text", quality_rules.text_counts(F.col("text")).alias("c")).collect()
    for row in rows:
        assert tuple(row.c[name] for name in quality_rules.COUNTS[:5]) == counted(row.text)


def test_odd_rows_and_empty_tables_are_judged(odd_docs, no_docs):
    judged = quality_rules.judge_texts(odd_docs, result="key")
    assert judged.columns == [*(c for c in odd_docs.columns if c != "key"), "key"]
    rows = {row.doc_id: row.key for row in judged.collect()}
    assert judged.count() == odd_docs.count()
    assert all(rows[k].base_failed and not rows[k].kept for k in (0, 1, 2, 3))
    assert quality_rules.judge_texts(no_docs).count() == 0


def test_votes_of_several_kinds_of_junk_are_told_apart():
    # Eight in ten texts pass all three rules; two kinds of bad texts each break one, and a few good ones abstain.
    votes = np.array([[1, 1, 1], [-1, 1, 1], [1, -1, 1], [1, 1, 0]])
    model = quality_rules.fit_votes(votes, np.array([800.0, 60.0, 60.0, 30.0]), ["a", "b", "c"])
    cast = np.stack([votes == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    score = model.base + np.einsum("prv,crv->pc", cast, model.votes)
    good = 1 / (1 + np.exp(score[:, 1:] - score[:, :1]).sum(axis=1))
    assert good[0] > 0.9 and good[3] > 0.9 and good[1] < 0.5 and good[2] < 0.5


def test_one_wrong_vote_does_not_reject_a_good_text():
    # Made-up votes: each rule is wrong about one good text in 25, and rejects six bad texts in ten.
    draw = np.random.default_rng(4)
    good, bad = (np.where(draw.random((size, 8)) < share, -1, 1) for size, share in ((18_000, 0.04), (2000, 0.6)))
    votes, counts = np.unique(np.concatenate([good, bad]), axis=0, return_counts=True)
    model = quality_rules.fit_votes(votes, counts.astype(float), list("abcdefgh"))
    odd = np.stack([1 - 2 * np.eye(8, dtype=int) == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    score = model.base + np.einsum("prv,crv->pc", odd, model.votes)
    assert (np.exp(score[:, 1:] - score[:, :1]).sum(axis=1) < 1).all()


def test_junk_is_rejected_and_prose_kept(spark):
    # Made-up junk: words that all end in symbols.
    rows = [(k, prose(k, 90)) for k in range(60)] + [(k, " ".join(w + "$$$" for w in prose(k, 90).split())) for k in range(60, 70)]
    kept = {r.doc_id: r.quality.kept for r in quality_rules.judge_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(kept[k] for k in range(60)) and not any(kept[k] for k in range(60, 70))


def test_verdicts_agree_with_labels(spark, sf_dir):
    found = queries.quality_verdicts(spark, sf_dir).where(~F.col("base_failed")).join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id")
    right = F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))
    assert found.agg(right).first()[0] >= 0.97
