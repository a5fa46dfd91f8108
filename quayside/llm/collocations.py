"""Phrases whose words occur together far more often than apart, in each language.

Most of the phrases in a corpus occur once or twice, so moving the words of all
of them would take more room than the corpus.  Phrases are counted by hash first,
and only the frequent ones get their words back:

1. Texts are dealt into shards, and each shard counts all its phrases by hash.
   The counts, compressed, are added up over all shards.  This is done for words
   and pairs, and then for longer phrases, of which only those that consist of
   frequent pairs can be frequent.
2. All texts are read again for the words of the frequent phrases.  Each text has
   a random level, and half as many texts reach each further level.  Counts come
   with the highest level of the texts that hold a phrase, and only texts of just
   that level return its words.  There are one or two of these on average, however
   frequent the phrase and however many the tasks; more only if they are copies.

Phrases of a language count as equal if their 64-bit hashes are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.bloom import bloom_filter, passing
from quayside.llm.words import LOWER, Words, byte_table, mixed, split_words, text_slices
from quayside.session import materialize, materialize_packed

LONGEST = 5
SUPPORT = 100
# Small shards keep tasks small.
SHARD_WORDS = 500_000
GROUP_BYTES = 32 << 20
_BREAKS = byte_table((0x0A, 0x0D)) | np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))
_SEPARATORS = _BREAKS | byte_table((0x20, 0x20), (0x09, 0x09))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _language_marks(languages: pa.Array) -> np.ndarray:
    """A number for the language of each text."""
    coded = languages.dictionary_encode()
    marks = [int.from_bytes(md5(name.encode()).digest()[:8]) for name in coded.dictionary.to_pylist()]
    return np.array(marks, np.uint64)[coded.indices.to_numpy()] if len(languages) else np.zeros(0, np.uint64)


def phrase_hashes(words: Words, marks: np.ndarray, longest: int, passes: Callable[[np.ndarray, int], np.ndarray] | None = None) \
        -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, first words and hashes of the phrases of some texts, which have ``marks`` for their languages.

    With ``passes``, which tells hashes of frequent phrases of a length, the
    others are left out, and so is every longer phrase that holds one of them.
    """
    if not len(words.start):
        return
    text_of, last = words.text_of, len(words.start)
    piece = np.cumsum(_BREAKS[words.data], dtype=np.int32)[words.start]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(piece) != 0) | (np.diff(text_of) != 0)]))
    beyond = np.repeat(np.append(new[1:], last), np.diff(np.append(new, last)))
    first, total = np.arange(last), words.hashes
    marks = marks[text_of]
    for size in range(1, longest + 1):
        hashes = mixed(total ^ (marks[first] + np.uint64(size)))
        if passes is not None:
            frequent = passes(hashes, size)
            first, total, hashes = first[frequent], total[frequent], hashes[frequent]
        yield size, first, hashes
        known = np.zeros(last + 1, bool)
        known[first] = True
        longer = known[first + 1] & (first + size < beyond[first])
        first, total = first[longer], total[longer]
        total = total * _FACTOR + words.hashes[first + size]


def _levels(words: Words) -> np.ndarray:
    """A random level for each text, which depends on its words only: 0 for half of them, 1 for a quarter and so on."""
    sums = np.append(np.uint64(0), np.cumsum(words.hashes, dtype=np.uint64))
    scattered = mixed(np.diff(sums[words.bounds]))
    return np.bitwise_count((scattered & -scattered) - np.uint64(1))


def _at_level(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """One hash for a phrase and a level."""
    return mixed(hashes + (levels.astype(np.uint64) + np.uint64(1)) * _FACTOR)


def _packed(values: np.ndarray) -> bytes:
    """Ordered numbers as compressed differences, byte by byte."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, "zstd", asbytes=True), np.uint8).reshape(8, count)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _local_counts(shortest: int, longest: int, known, shard_words: int, groups: int):
    """How often each phrase occurs in each shard, and the highest level of a text that holds it, dealt into groups by hash.

    ``known`` is a filter of all shorter phrases that are frequent.
    """
    def counted(hashes: list[np.ndarray], levels: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(hashes)
        order = np.argsort(values)
        values, first = _distinct(values[order])
        counts = np.diff(np.append(first, len(order))).astype("<u4")
        highest = np.maximum.reduceat(np.concatenate(levels)[order], first) if len(first) else np.zeros(0, np.uint8)
        group = (values >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
        starts = _distinct(group)[1]
        rows = [(int(group[a]), b - a, _packed(values[a:b]), *(pa.compress(column[a:b].tobytes(), "zstd", asbytes=True) for column in (counts, highest)))
                for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(group)])]
        kinds = {"part": pa.int32(), "phrases": pa.int32(), "hashes": pa.binary(), "counts": pa.binary(), "levels": pa.binary()}
        return pa.record_batch([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, levels, words = [], [], 0
        passes = None if known is None else lambda values, length: passing(known.value, values) if length < shortest else np.ones(len(values), bool)
        for batch in batches:
            marks, row = _language_marks(batch.column(0)), 0
            for part in text_slices(batch.column(1)):
                found = split_words(part, _SEPARATORS, LOWER)
                level = _levels(found)[found.text_of]
                for length, first, values in phrase_hashes(found, marks[row:row + len(part)], longest, passes):
                    if length >= shortest:
                        hashes.append(values)
                        levels.append(level[first])
                row, words = row + len(part), words + len(found.start)
                if words >= shard_words:
                    if hashes:
                        yield counted(hashes, levels)
                    hashes, levels, words = [], [], 0
        if hashes:
            yield counted(hashes, levels)

    return count


def _distinct(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of an ordered array, and where each starts."""
    first = np.flatnonzero(np.append(len(ordered) > 0, ordered[1:] != ordered[:-1]))
    return ordered[first], first


def _frequent(support: int):
    """The phrases of one group that are frequent over all shards."""
    def frequent(group: pa.Table) -> pa.Table:
        values, counts, levels = [], [], []
        for count, hashes, often, highest in zip(*(group.column(name).to_pylist() for name in ("phrases", "hashes", "counts", "levels"))):
            values.append(_unpacked(hashes, count))
            counts.append(np.frombuffer(pa.decompress(often, 4 * count, "zstd", asbytes=True), "<u4"))
            levels.append(np.frombuffer(pa.decompress(highest, count, "zstd", asbytes=True), np.uint8))
        values = np.concatenate(values)
        order = np.argsort(values)
        values, first = _distinct(values[order])
        counts = np.add.reduceat(np.concatenate(counts)[order], first, dtype=np.int64)
        often = counts >= support
        values, levels = values[often], np.maximum.reduceat(np.concatenate(levels)[order], first)[often]
        return pa.table({"hash": pa.array(values.view(np.int64)), "occurrences": pa.array(counts[often]),
                         "source": pa.array(_at_level(values, levels).view(np.int64))})

    return frequent


_NAMES = {"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "hash": pa.int64(), "total": pa.int64()}


def _names(known, sources, longest: int):
    """The words of frequent phrases, from the texts that are to return them; the number of all words has no phrase.

    ``known`` is a filter of the phrases, and ``sources`` one of the phrases with their levels.
    """
    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, returned = Counter(), set()
        for batch in batches:
            languages, row = batch.column(0), 0
            marks = _language_marks(languages)
            for part in text_slices(batch.column(1)):
                own, words = languages.slice(row, len(part)), split_words(part, _SEPARATORS, LOWER)
                for name, size in zip(own.to_pylist(), np.diff(words.bounds).tolist()):
                    totals[name] += size
                lower, text_of, level = LOWER[words.data].tobytes(), words.text_of, _levels(words)
                for size, first, hashes in phrase_hashes(words, marks[row:row + len(part)], longest, lambda values, _: passing(known.value, values)):
                    here = passing(sources.value, _at_level(hashes, level[text_of[first]]))
                    hashes, one = np.unique(hashes[here], return_index=True)
                    new = np.array([value not in returned for value in hashes.tolist()], bool)
                    hashes, first = hashes[new], first[here][one[new]]
                    if len(first):
                        returned.update(hashes.tolist())
                        spans = first[:, None] + np.arange(size)
                        phrases = [b" ".join([lower[a:b] for a, b in zip(*ends)]) for ends in zip(words.start[spans].tolist(), words.end[spans].tolist())]
                        yield pa.record_batch([own.take(pa.array(text_of[first])), pa.array(phrases, pa.binary()).cast(pa.string()),
                                               pa.array(np.full(len(first), size, np.int32)), pa.array(hashes.view(np.int64)), pa.nulls(len(first), pa.int64())], list(_NAMES))
                row += len(part)
        yield pa.record_batch([pa.array(list(totals), pa.string()), pa.nulls(len(totals), pa.string()), pa.array([0] * len(totals), pa.int32()),
                               pa.nulls(len(totals), pa.int64()), pa.array(list(totals.values()), pa.int64())], list(_NAMES))

    return names


def frequent_phrases(docs: DataFrame, text: str = "text", language: str = "lang", longest: int = LONGEST, support: int = SUPPORT,
                     shard_words: int = SHARD_WORDS) -> DataFrame:
    """Every phrase of up to ``longest`` words with at least ``support`` occurrences in a language: ``lang, phrase, words, occurrences``.

    ASCII letters are lower-cased.  Phrases don't reach over line breaks or any
    of ``.,;:!?``; spaces and tabs part words.  Occurrences may overlap.  A null
    language counts as ``und``.  The row without a phrase has all words of its
    language, however few.
    """
    texts = docs.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]

    def frequent(shortest: int, longest: int, known) -> DataFrame:
        local = texts.mapInArrow(_local_counts(shortest, longest, known, shard_words, 1 + total // GROUP_BYTES),
                                 "part int, phrases int, hashes binary, counts binary, levels binary")
        return materialize_packed(local.groupBy("part").applyInArrow(_frequent(support), "hash bigint, occurrences bigint, source bigint"), 1 << 20)

    found = frequent(1, min(2, longest), None)
    if longest > 2:
        found = found.unionByName(frequent(3, longest, bloom_filter(found.select("hash"))))
    names = _names(bloom_filter(found.select("hash")), bloom_filter(found.select("source")), longest)
    named = texts.mapInArrow(names, "lang string, phrase string, words int, hash bigint, total bigint") \
        .groupBy("lang", "phrase", "words", "hash").agg(F.sum("total").alias("total"))
    # The filters let a few other phrases pass; these have no count.
    return named.join(found, "hash", "left").select("lang", "phrase", "words", F.coalesce("occurrences", "total").alias("occurrences")) \
        .where("occurrences IS NOT NULL")


def _joined(words: Column, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", longest: int = LONGEST, support: int = SUPPORT,
                 most: int = 2000, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``most`` strongest phrases of two or more words in each language.

    A phrase cut in two has a ``score`` of 1000 times how often it occurs (``a``)
    over how often it would if its parts (``l`` and ``r`` occurrences) were
    independent among the language's ``n`` words.  The cut with the lowest score
    counts, the earliest of several.  Phrases that occur only within one longer
    phrase are left out.  Equal scores are ranked by ``a``, then by phrase.
    """
    counts = materialize(frequent_phrases(docs, text, language, longest, support, shard_words))
    known = counts.where("words > 0").select("lang", "phrase", "words", F.col("occurrences").alias("a"))
    totals = counts.where("words = 0").select("lang", F.col("occurrences").alias("n"))
    phrases = known.where("words > 1").withColumn("each", F.split("phrase", " "))

    # A phrase within a longer one that occurs as often is also within one that is a single word longer.
    parts = F.array(_joined(F.col("each"), 1, F.col("words") - 1), _joined(F.col("each"), 2, F.col("words") - 1))
    within = phrases.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "a")
    apart = phrases.join(within, ["lang", "phrase", "a"], "left_anti")

    cuts = apart.select("lang", "phrase", "a", "words", "each", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")) \
        .withColumns({"left": _joined(F.col("each"), 1, F.col("cut")), "right": _joined(F.col("each"), F.col("cut") + 1, F.col("words") - F.col("cut"))})
    left = known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    score = F.expr("(cast(1000 as decimal(4, 0)) * cast(a as decimal(16, 0)) * cast(n as decimal(16, 0)))"
                   " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang") \
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
