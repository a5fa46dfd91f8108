"""Toxicity and quality of texts, each learned by a factorisation machine.

Toxicity looks at the words of a text, so that an insult next to a group's
name can count for more than both alone.  Quality also looks at the structure
of the text (symbols, capitals, repetition, line lengths) and at a number from
its metadata.  Both score every text whole, null and empty ones included.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from quayside.llm.factorization import FactorizationMachine, FeatureSets, fit_machine
from quayside.llm.quality_rules import COUNTS, count_texts
from quayside.llm.words import LOWER, NOT_LETTERS, mixed, split_words, text_slices

Features = Callable[..., FeatureSets]


def word_features(texts: pa.Array) -> FeatureSets:
    """The distinct lower-cased words of each text, hashed to 32 bits."""
    words = split_words(texts, NOT_LETTERS, LOWER)
    return FeatureSets.distinct(words.hashes >> np.uint64(32), words.text_of, len(texts))


def quality_features(texts: pa.Array, numbers: pa.Array) -> FeatureSets:
    """Words, steps of structure measures, and the magnitude of a metadata number of each text."""
    words = word_features(texts)
    counts = dict(zip(COUNTS, count_texts(texts)))
    per_word = {name: counts[name] / np.maximum(counts["n_words"], 1) for name in COUNTS if name != "n_words"}
    per_word["n_capitals"] = counts["n_capitals"] / np.maximum(counts["n_letters"], 1)
    steps = [np.floor(np.log2(value + 2 ** -10) * 2) for value in per_word.values()]
    steps.append(np.floor(np.log2(counts["n_words"] + 1)))
    known = np.asarray(numbers.cast(pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False))
    steps.append(np.where(known < 0, -1, np.floor(np.log2(np.maximum(known, 0) + 1))))
    codes = [mixed((step + 64).astype(np.uint64) + np.uint64(1000 * (k + 1))) >> np.uint64(32) for k, step in enumerate(steps)]
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    return FeatureSets.distinct(np.concatenate([words.codes, *codes]),
                                np.concatenate([text_of, np.tile(np.arange(len(texts)), len(codes))]), len(texts))


def _slices(columns: tuple[pa.Array, ...]):
    start = 0
    for part in text_slices(columns[0]):
        yield [part, *(column.slice(start, len(part)) for column in columns[1:])]
        start += len(part)


def learn(labelled: DataFrame, label: str, inputs: list[str], features: Features, most_rows: int = 20_000) -> FactorizationMachine:
    """Fit on at most about ``most_rows`` labelled rows, chosen by a hash of their text; null labels are left out.

    Only the hashed features of these rows reach the driver.
    """
    def coded(*columns: pa.Array) -> pa.Array:
        lists = []
        for part in _slices(columns):
            sets = features(*part)
            lists.append(pa.ListArray.from_arrays(pa.array(sets.bounds, pa.int32()), pa.array(sets.codes.view(np.int32))))
        return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

    rows = labelled.where(F.col(label).isNotNull())
    share = min(1.0, most_rows / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64(inputs[0], F.lit(5)), F.lit(1 << 20)) < int(share * (1 << 20)))
    table = chosen.select(F.col(label).cast("int").alias("label"),
                          F.arrow_udf(coded, ArrayType(IntegerType()))(*inputs).alias("codes")).toArrow()
    codes = table.column("codes").combine_chunks()
    bounds = np.concatenate([[0], np.cumsum(codes.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    sets = FeatureSets(codes.flatten().to_numpy(zero_copy_only=False).view(np.uint32), bounds)
    return fit_machine(sets, table.column("label").to_numpy())


def scored(model: FactorizationMachine, inputs: list[str], features: Features) -> Column:
    """Probability of label 1 for each row, from the whole text."""
    def score(*columns: pa.Array) -> pa.Array:
        parts = [model.probabilities(features(*part)) for part in _slices(columns)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return F.arrow_udf(score, DoubleType()).asNondeterministic()(*inputs)


def score_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "toxic", result: str = "score") -> DataFrame:
    """Add ``result``, the probability that a text is toxic, as learned from ``labelled`` (``text``, ``label``)."""
    return docs.withColumn(result, scored(learn(labelled, label, [text], word_features), [text], word_features))


def score_quality(docs: DataFrame, labelled: DataFrame, text: str = "text", number: str = "n_chars", label: str = "quality",
                  result: str = "score") -> DataFrame:
    """Add ``result``, the probability that a text is of good quality, as learned from ``labelled``.

    ``number`` is a metadata column, such as the length that the source reports; it may be null.
    """
    inputs = [text, number]
    return docs.withColumn(result, scored(learn(labelled, label, inputs, quality_features), inputs, quality_features))
