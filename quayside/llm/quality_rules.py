"""Quality rules as weak supervision: rules vote, expectation-maximisation weighs the votes.

Each rule looks at counts taken from the whole text and votes to keep the text
(1), to reject it (-1), or abstains (0).  No labels are used: the error rates
of the rules and the share of good texts are estimated from how the votes of
all texts agree.  A text is kept if good quality is likelier than not.

Null, empty and blank texts have no words; all their counts are zero, every
rule abstains and the base rules reject them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayside.llm.words import (LOWER, NOT_LETTERS, byte_table, mixed, sequence_hashes, sequence_starts, split_words,
                                text_slices)

FUNCTION_WORDS = """
the of and to in is that it for as with was on are be by this from or an at not have which
der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an
le la les de des et en un une du que est pour qui dans par pas au sur ce il plus avec
el los las del se que y en por con para una su al lo como más pero sus o
"""
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters",
          "n_bare_words", "n_function_words", "n_sentence_ends")
COUNT_TYPE = StructType([StructField(name, LongType()) for name in COUNTS])

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = byte_table((0x41, 0x5A))
_CONTINUED = byte_table((0x80, 0xBF))
_ENDS = np.isin(np.arange(256), list(b".!?;:"))
_LINE_BREAK = byte_table((0x0A, 0x0A))
_FUNCTION_HASHES = np.unique(split_words(pa.array([FUNCTION_WORDS]), NOT_LETTERS, LOWER).hashes)


def _totals(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks lie between consecutive bounds."""
    sums = np.zeros(len(marks) + 1, np.int32)
    np.cumsum(marks, dtype=np.int32, out=sums[1:])
    return (sums[bounds[1:]] - sums[bounds[:-1]]).astype(np.int64)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark keys found twice or more, and keys equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:]] = later[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def count_texts(texts: pa.Array) -> list[np.ndarray]:
    """One array for each name in ``COUNTS``, with a value for each text."""
    words = split_words(texts)
    data, at, bounds = words.data, words.text_bounds, words.bounds
    if not len(words.start):
        return [np.zeros(len(texts), np.int64)] * len(COUNTS)
    text_of = words.text_of.astype(np.uint64)
    inside = _totals(~_CONTINUED[data], np.stack([words.start, words.end], 1).ravel())[::2]

    triples = np.flatnonzero(sequence_starts(bounds, 3))
    twice, _ = _repeated(mixed(sequence_hashes(words.hashes, 3)[triples] + text_of[triples]))
    covered = np.zeros(len(words.start), bool)
    for k in range(3):
        covered[triples[twice] + k] = True

    lines = split_words(texts, _LINE_BREAK)
    word_starts = np.zeros(len(data), bool)
    word_starts[words.start] = True
    filled = _totals(word_starts, np.stack([lines.start, lines.end], 1).ravel())[::2] > 0
    _, later = _repeated(mixed(lines.hashes[filled] + lines.text_of[filled].astype(np.uint64)))
    repeated_lines = np.zeros(len(lines.start), bool)
    repeated_lines[np.flatnonzero(filled)[later]] = True

    plain = split_words(texts, NOT_LETTERS, LOWER)
    nearest = np.minimum(np.searchsorted(_FUNCTION_HASHES, plain.hashes), len(_FUNCTION_HASHES) - 1)
    letter_starts = np.zeros(len(data), bool)
    letter_starts[plain.start] = True
    with_letters = _totals(letter_starts, np.stack([words.start, words.end], 1).ravel())[::2] > 0
    return [np.diff(bounds), np.diff(np.concatenate([[0], np.cumsum(inside)])[bounds]), _totals(_SYMBOLS[data], at), _totals(repeated_lines, lines.bounds),
            _totals(covered, bounds), _totals(filled, lines.bounds), _totals(_CAPITALS[data], at),
            _totals(~NOT_LETTERS[data] & ~_CONTINUED[data], at), _totals(~with_letters, bounds),
            _totals(_FUNCTION_HASHES[nearest] == plain.hashes, plain.bounds),
            _totals(_ENDS[data[words.end - 1]], bounds)]


def _count_column(texts: pa.Array) -> pa.Array:
    parts = [count_texts(part) for part in text_slices(texts)] or [[np.zeros(0, np.int64)] * len(COUNTS)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in zip(*parts)],
                                      list(COUNTS))


def text_counts(text: Column) -> Column:
    """Counts of words, characters, symbols, lines and repetitions in each whole text, as a struct."""
    return F.arrow_udf(_count_column, COUNT_TYPE).asNondeterministic()(text)


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part), F.col(whole))


def _rule(measure: Column, keep: tuple[float, float], accept: tuple[float, float]) -> Column:
    """Keep inside the narrow range, reject outside the wide range, abstain between them or without a value."""
    return F.when(measure.between(*keep), F.lit(1)).when(~measure.between(*accept), F.lit(-1)).otherwise(F.lit(0))


def rules() -> dict[str, Column]:
    """The votes, as expressions over the counts."""
    return {
        "symbols": _rule(_share("n_symbols", "n_words"), (0, 0.02), (0, 0.15)),
        "capitals": _rule(_share("n_capitals", "n_letters"), (0, 0.12), (0, 0.3)),
        "bare_words": _rule(_share("n_bare_words", "n_words"), (0, 0.05), (0, 0.2)),
        "function_words": _rule(_share("n_function_words", "n_words"), (0.12, 0.8), (0.04, 0.95)),
        "word_length": _rule(_share("word_chars", "n_words"), (3, 9), (2, 14)),
        "repeated_words": _rule(_share("n_repeat_words", "n_words"), (0, 0.1), (0, 0.3)),
        "repeated_lines": _rule(_share("n_dup_lines", "n_lines"), (0, 0.1), (0, 0.5)),
        "sentences": _rule(_share("n_sentence_ends", "n_words"), (0.02, 0.3), (0.004, 0.6)),
    }


@dataclass(frozen=True)
class VoteModel:
    """Log weight of each class of texts, and of each vote (-1, 0, 1) in it; the first class is good quality."""

    names: list[str]
    base: np.ndarray
    votes: np.ndarray

    def probability(self) -> Column:
        """Posterior probability of good quality, from columns named like the rules."""
        odds = []
        for kind in range(1, len(self.base)):
            value = F.lit(float(self.base[kind] - self.base[0]))
            for rule, name in enumerate(self.names):
                by_vote = [F.lit(float(w)) for w in self.votes[kind, rule] - self.votes[0, rule]]
                value = value + F.element_at(F.array(*by_vote), F.col(name) + 2)
            odds.append(F.exp(value))
        return 1 / sum(odds, F.lit(1.0))


def fit_votes(votes: np.ndarray, counts: np.ndarray, names: list[str], tolerance: float = 1e-6) -> VoteModel:
    """Estimate by expectation-maximisation how often each rule is right about good and about bad texts.

    ``votes`` has one row for each distinct combination of votes and ``counts``
    says how many texts cast it, so the work doesn't grow with the corpus.  Bad
    texts come in kinds, one started from the texts that each rule rejects, as
    a rule for symbols says nothing about repeated lines.  A prior worth a
    thousandth of the texts ties each kind to its rule and keeps good texts
    from being those that rules reject.
    """
    rules_count, total = len(names), max(1.0, float(counts.sum()))
    prior = np.tile([0.2, 0.3, 0.5], (rules_count + 1, rules_count, 1)) * total / 1000
    prior[0] = np.array([0.001, 0.099, 0.9]) * total / 1000
    prior[np.arange(1, rules_count + 1), np.arange(rules_count)] = np.array([0.98, 0.01, 0.01]) * total / 1000
    cast = np.stack([votes == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    shares = np.concatenate([(votes >= 0).all(axis=1, keepdims=True), votes < 0], axis=1).astype(float)
    shares /= shares.sum(axis=1, keepdims=True)
    while True:
        weighted = shares * counts[:, None]
        tables = np.einsum("pc,prv->crv", weighted, cast) + prior
        tables = np.log(tables / tables.sum(axis=2, keepdims=True))
        base = np.log((weighted.sum(axis=0) + 1) / (total + rules_count + 1))
        score = base + np.einsum("prv,crv->pc", cast, tables)
        new = np.exp(score - score.max(axis=1, keepdims=True, initial=-np.inf))
        new /= new.sum(axis=1, keepdims=True)
        if np.abs(new - shares).max(initial=0) < tolerance:
            return VoteModel(names, base, tables)
        shares = new


def judge_texts(docs: DataFrame, text: str = "text", result: str = "quality") -> DataFrame:
    """Add one struct column ``result`` with the counts, votes, ``good_probability``, ``base_failed`` and ``kept``.

    All columns and rows of ``docs`` stay; a column already named like
    ``result`` is replaced.  ``base_failed`` marks texts under 50 words and
    texts in which more than half of the words lie in repeated three-word runs;
    these are never kept.  Texts are read twice: once to count combinations of
    votes (at most three to the number of rules reach the driver), once to judge.
    """
    votes = rules()
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = docs.select(text_counts(F.col(text)).alias("_c")).select("_c.*").where(~base_failed)
    patterns = counted.select(*(vote.alias(name) for name, vote in votes.items())) \
        .groupBy(*votes).agg(F.count(F.lit(1)).alias("_n")).collect()
    model = fit_votes(np.array([row[:-1] for row in patterns]).reshape(len(patterns), len(votes)),
                      np.array([row[-1] for row in patterns], dtype=float), list(votes))

    judged = docs.select(F.struct("*").alias("_row"), text_counts(F.col(text)).alias("_c")) \
        .select("_row", "_c.*").select("*", *(vote.alias(name) for name, vote in votes.items())) \
        .withColumn("good_probability", model.probability()).withColumn("base_failed", base_failed) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5))
    fields = [*COUNTS, *votes, "good_probability", "base_failed", "kept"]
    return judged.select(*(F.col("_row")[name].alias(name) for name in docs.columns if name != result),
                         F.struct(*fields).alias(result))
