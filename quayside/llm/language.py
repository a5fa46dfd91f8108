"""Language of texts: sparse multinomial logistic regression on TF-IDF weighted character n-grams.

Single letters, pairs and triples of lower-cased letters are hashed into a
fixed number of features; anything that is no letter counts as a gap.  Document
frequencies come from all labelled texts.  The regression is trained by
follow-the-regularised-leader with an elastic-net penalty, which leaves most
weights at zero, on a bounded number of texts of each language; texts it was
not trained on then set the temperature of its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from quayside.llm.words import text_bytes, text_slices

FEATURES = 1 << 14
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case form of each letter by code point; 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and counts of each text; none for a text without letters."""
    for part in text_slices(texts):
        data, bounds = text_bytes(part)
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        letters = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
        found = np.concatenate([[0], np.cumsum(letters > 0)])[starts]
        grams, code = [], letters
        for size in (1, 2, 3):
            if size > 1:
                code = code[:-1] * np.uint32(0x01000193) + letters[size - 1:]
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * size)
            grams.append((mixed >> np.uint32(18)).astype(np.int32))
        for first, last, some in zip(starts[:-1], starts[1:], np.diff(found) > 0):
            if not some:
                yield np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            counts = np.bincount(np.concatenate([gram[first:max(first, last - k)] for k, gram in enumerate(grams)]),
                                 minlength=FEATURES)
            present = np.flatnonzero(counts)
            yield present, counts[present]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, inverse document frequencies, weights by feature and language, biases, temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    temperature: float

    def values(self, present: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF values of one text, scaled to length one."""
        values = (1 + np.log(counts)) * self.rarity[present]
        return values / max(1e-12, float(np.sqrt(values @ values)))

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability."""
        languages, scores = [], []
        for present, counts in ngram_counts(texts):
            if not len(present) or not self.languages:
                languages.append(UNDETERMINED)
                scores.append(0.0)
                continue
            odds = (self.values(present, counts) @ self.weights[present] + self.biases) / self.temperature
            chances = np.exp(odds - odds.max())
            best = int(chances.argmax())
            languages.append(self.languages[best])
            scores.append(float(chances[best] / chances.sum()))
        return languages, scores


def _softmax(odds: np.ndarray) -> np.ndarray:
    chances = np.exp(odds - odds.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def train(values: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: int, epochs: int = 6, batch: int = 32,
          rate: float = 0.5, smooth: float = 1.0, lasso: float = 0.02, ridge: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases by follow-the-regularised-leader; ``lasso`` and ``ridge`` are the elastic-net penalties.

    ``values`` holds the feature numbers and values of each text.  The bias is
    the last feature and bears no penalty.
    """
    pull = np.zeros((FEATURES + 1, languages), np.float32)
    squares, weights = np.zeros_like(pull), np.zeros_like(pull)
    lasso_by_row = np.full((FEATURES + 1, 1), lasso, np.float32)
    lasso_by_row[-1] = 0
    random = np.random.default_rng(3)
    for _ in range(epochs):
        order = random.permutation(len(values))
        for start in range(0, len(order), batch):
            texts = order[start:start + batch]
            dense = np.zeros((len(texts), FEATURES + 1), np.float32)
            dense[:, -1] = 1
            for row, text in enumerate(texts):
                dense[row, values[text][0]] = values[text][1]
            error = _softmax(dense @ weights)
            error[np.arange(len(texts)), labels[texts]] -= 1
            slope = dense.T @ error
            grown = squares + slope ** 2
            pull += slope - (np.sqrt(grown) - np.sqrt(squares)) / rate * weights
            squares = grown
            weights = -np.sign(pull) * np.maximum(np.abs(pull) - lasso_by_row, 0) / ((smooth + np.sqrt(squares)) / rate + ridge)
    return weights[:-1], weights[-1]


def best_temperature(odds: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the probabilities of unseen texts fit their labels best."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    losses = [-np.log(_softmax(odds / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for present, _ in ngram_counts(batch.column(0)):
            totals[present] += 1
            texts += 1
    features = np.flatnonzero(totals)
    yield pa.record_batch({"feature": pa.array(np.append(features, FEATURES), pa.int32()),
                           "texts": pa.array(np.append(totals[features], texts), pa.int64())})


def _coded(texts: pa.Array) -> pa.Array:
    rows = [np.concatenate(pair).astype(np.int32) for pair in ngram_counts(texts)]
    return pa.array(rows, pa.list_(pa.int32()))


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", most_rows: int = 1500) -> LanguageModel:
    """Learn from rows with a language: frequencies from all of them, weights from about ``most_rows`` of each language.

    What reaches the driver is bounded: one number for each feature, and the n-gram counts of the chosen rows.
    """
    rows = labelled.where(F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("lang"))
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(FEATURES), np.zeros((FEATURES, 0)), np.zeros(0), 1.0)
    found = rows.select("text").mapInArrow(_document_frequencies, "feature int, texts bigint") \
        .groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas()
    frequencies = np.zeros(FEATURES + 1)
    frequencies[found["feature"].to_numpy()] = found["texts"].to_numpy()
    rarity = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    scale = 1 << 20
    limits = F.create_map(*(F.lit(value) for name in languages for value in (name, int(scale * min(1, most_rows / sizes[name])))))
    draw = F.xxhash64("text", F.lit(9))
    table = rows.where(F.pmod(draw, F.lit(scale)) < limits[F.col("lang")]).select(
        "lang", F.arrow_udf(_coded, ArrayType(IntegerType()))("text").alias("codes"), (F.pmod(draw, F.lit(5)) == 0).alias("later")).toArrow()
    model = LanguageModel(languages, rarity, np.zeros((FEATURES, len(languages))), np.zeros(len(languages)), 1.0)
    values = []
    for codes in table.column("codes"):
        present, counts = np.split(np.asarray(codes.values, np.int64), 2)
        values.append((present, model.values(present, counts)))
    labels = np.searchsorted(languages, table.column("lang").to_pylist()) if len(table) else np.zeros(0, np.int64)
    later = table.column("later").to_numpy()
    weights, biases = train([v for v, wait in zip(values, later) if not wait], labels[~later], len(languages))
    odds = np.array([v @ weights[present] + biases for (present, v), wait in zip(values, later) if wait])
    return LanguageModel(languages, rarity, weights, biases, best_temperature(odds, labels[later]))


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct with ``language`` and its probability ``score``; ``und`` with 0 if the text is null or has no letter."""
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    kind = StructType([StructField("language", StringType()), StructField("score", DoubleType())])
    return F.arrow_udf(predict, kind).asNondeterministic()(text)
