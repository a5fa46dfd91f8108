"""Remove passages that already occur in an earlier text, whatever surrounds them.

A window is a fixed number of consecutive words.  Windows that also start in a
text with a smaller id are removed, word by word.

Not every text can be compared with every other, so texts are cut where their
content says so.  Each window is represented by the short word sequence in it
with the smallest hash, its seed; equal windows have equal seeds.  Neighbouring
windows with one seed form a piece.  Only pieces whose seed occurs in several
texts go on, to the shard that their seed names.  A shard builds a compressed
FM-index of its distinct pieces and searches it backwards for their windows.
Seeds with more than a ten-thousandth part of all occurrences would overfill a
shard; they are found first, and their windows are dealt out one by one, by all
their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from quayside.llm.columns import free_names
from quayside.llm.fm_index import FMIndex
from quayside.llm.words import sequence_hashes, sequence_starts, split_words, text_slices
from quayside.session import materialize

WINDOW = 13
SEED_WORDS = 4
FREQUENT_SHARE = 1e-4
SHARD_BYTES = 8 << 20
_WORD_AND_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def window_seeds(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of ``SEED_WORDS`` consecutive words within the window that starts at each word."""
    least = sequence_hashes(hashes, SEED_WORDS)
    width, have = window - SEED_WORDS + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        have += step
    return least


def _pieces(texts: pa.Array, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of texts: word hashes, and the text, first window, windows and seed of each piece."""
    offset = 0
    for part in text_slices(texts):
        words = split_words(part)
        starts = sequence_starts(words.bounds, window)
        seeds = window_seeds(words.hashes, window)[:len(starts)]
        at = np.flatnonzero(starts)
        if len(at):
            text = words.text_of[at]
            new = np.concatenate([[True], (np.diff(seeds[at].view(np.int64)) != 0) | (np.diff(text) != 0)])
            first = np.flatnonzero(new)
            yield (words.hashes, words.bounds, text[first] + offset, at[first], np.diff(np.append(first, len(at))),
                   seeds[at[first]].view(np.int64))
        offset += len(part)


def frequent_seeds(texts: DataFrame, window: int) -> np.ndarray:
    """Seeds that make up more than ``FREQUENT_SHARE`` of all pieces, in order.

    A seed that frequent is frequent in some batch, too.  Batches report those
    at half the share, so at most ``2 / FREQUENT_SHARE`` seeds are left in the end.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = [seed for *_, seed in _pieces(batch.column(0), window)]
            if seeds:
                known, counts = np.unique(np.concatenate(seeds), return_counts=True)
                often = counts > max(1, FREQUENT_SHARE / 2 * counts.sum())
                yield pa.record_batch({"seed": pa.array([*known[often].tolist(), None], pa.int64()),
                                       "pieces": pa.array([*counts[often].tolist(), counts.sum()], pa.int64())})

    found = materialize(texts.mapInArrow(local, "seed bigint, pieces bigint").groupBy("seed").agg(F.sum("pieces").alias("pieces")))
    total = found.where(F.col("seed").isNull()).agg(F.coalesce(F.max("pieces"), F.lit(0))).first()[0]
    often = found.where(F.col("seed").isNotNull() & (F.col("pieces") > max(2.0, FREQUENT_SHARE / 2 * total)))
    return np.sort(often.select("seed").toPandas()["seed"].to_numpy(np.int64))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the ordered known ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _shared_seeds(texts: DataFrame, window: int, frequent: np.ndarray) -> DataFrame:
    """For each text (``key``, ``text``), the seeds of its pieces that different texts have too; frequent ones are left out."""
    def seeds_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for _, _, text, _, _, seed in _pieces(batch.column(1), window):
                rare = ~_among(seed, frequent)
                yield pa.record_batch({"seed": pa.array(seed[rare]), "key": pa.array(keys[text[rare]])})

    same = Window.partitionBy("seed")
    return texts.mapInArrow(seeds_of, "seed bigint, key bigint") \
        .select("seed", "key", F.min("key").over(same).alias("least"), F.max("key").over(same).alias("most")) \
        .where(F.col("least") != F.col("most")).groupBy("key").agg(F.collect_list("seed").alias("seeds"))


def _binary(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Runs of 32-bit words as binary values."""
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(first - bounds[:-1], sizes) + np.arange(bounds[-1])
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(words[at])])


def _candidate_pieces(seeded: DataFrame, names: tuple[str, ...], window: int, frequent: np.ndarray, shards: int) -> DataFrame:
    """Pieces that may repeat: their ``shard`` and ``words``, and the ``id``, ``key`` and first word they come from.

    ``names`` are the columns with a row's id, the smallest id and key of its
    text, the shared seeds and the text.  Of equal texts only the one with the
    smallest id is cut.
    """
    own, first_id, key, shared_seeds, text = names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(batch.column(own), batch.column(first_id)))
            ids, keys = batch.column(own).to_numpy(), batch.column(key).to_numpy()
            lists = batch.column(shared_seeds)
            owners = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
            marks = owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            shared = np.sort(np.asarray(lists.flatten()).view(np.uint64) ^ marks) if len(owners) else marks
            for hashes, bounds, row, first, windows, seed in _pieces(batch.column(text), window):
                begins = first - bounds[row - (row[0] - np.searchsorted(bounds, first[0], "right") + 1)]
                often = _among(seed, frequent)
                plain = ~often & _among(seed.view(np.uint64) ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), shared)
                alone = np.repeat(first[often] - np.cumsum(windows[often]) + windows[often], windows[often]) + np.arange(windows[often].sum())
                row_of = np.concatenate([row[plain], np.repeat(row[often], windows[often])])
                start = np.concatenate([first[plain], alone])
                within = np.concatenate([begins[plain], alone - np.repeat((first - begins)[often], windows[often])])
                size = np.concatenate([windows[plain] + window - 1, np.full(len(alone), window)])
                routes = np.concatenate([seed[plain], sequence_hashes(hashes, window)[alone].view(np.int64)])
                yield pa.record_batch({
                    "shard": pa.array((routes.view(np.uint64) % np.uint64(shards)).astype(np.int32)), "words": _binary((hashes >> np.uint64(32)).astype(np.uint32), start, size),
                    "id": pa.array(ids[row_of]), "key": pa.array(keys[row_of]), "start": pa.array(within.astype(np.int32))})

    return seeded.mapInArrow(cut, "shard int, words binary, id bigint, key bigint, start int")


def _earliest(window: int):
    """A function that finds, for each window of the pieces of one shard, the smallest id of a text with that window."""
    def search(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        pieces, owner_ids = shard.column("words").combine_chunks(), shard.column("id").to_numpy()
        sizes = np.asarray(pc.binary_length(pieces)) // 4
        words = np.frombuffer(b"".join(pieces.to_pylist()), np.uint32)
        begins = np.cumsum(sizes + 1) - sizes
        symbols = np.zeros(int(sizes.sum()) + len(sizes) + 1, np.int64)
        symbols[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(len(words))] = np.unique(words, return_inverse=True)[1] + 1
        index = FMIndex(symbols, window)
        counts = sizes - window + 1
        piece = np.repeat(np.arange(len(sizes)), counts)
        ends = np.repeat(begins + window - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        first, beyond, matched = index.ranges(symbols, ends, window)
        earliest = owner_ids[piece]
        repeated = np.flatnonzero((matched == window) & (beyond - first > 1))
        if len(repeated):
            lows, which = np.unique(first[repeated], return_inverse=True)
            highs = np.zeros(len(lows), np.int64)
            highs[which] = beyond[repeated]
            owners = owner_ids[np.searchsorted(begins, index.places, "right") - 1]
            limits = np.append(np.stack([lows, highs], 1).ravel(), len(owners))
            earliest[repeated] = np.minimum.reduceat(np.append(owners, np.iinfo(np.int64).max), limits)[:-1:2][which]
        bounds = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return pa.table({"digest": shard.column("digest"), "earliest": pa.ListArray.from_arrays(bounds, pa.array(earliest))})

    return search


def _cut_texts(window: int, one_space: bool):
    def cut(texts: pa.Array, copies: pa.Array, starts: pa.Array) -> pa.Array:
        totals, removed, kept, row = [], [], [], 0
        for part in text_slices(texts):
            for text in part.cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                gone, copy = starts[row], copies[row].as_py()
                row += 1
                totals.append(len(words))
                if copy and len(words) >= window:
                    removed.append(len(words))
                    kept.append(b"")
                    continue
                if not gone.is_valid or not len(gone):
                    removed.append(0)
                    kept.append(b" ".join(words) if one_space else text)
                    continue
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, gone.values.to_numpy(), 1)
                np.add.at(change, gone.values.to_numpy() + window, -1)
                stays = np.cumsum(change)[:-1] == 0
                removed.append(len(words) - int(stays.sum()))
                if not one_space:
                    words = _WORD_AND_SPACE.findall(text)
                kept.append((b" " if one_space else b"").join(compress(words, stays)))
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "text"])

    return cut


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                    one_space: bool = False, result: str = "kept") -> DataFrame:
    """Add a struct ``result`` with ``n_words``, ``n_removed`` and the remaining ``text`` of each row.

    A word goes if it lies in a window of ``window`` words that also starts in
    a text with a smaller id; windows are judged on the texts as given.
    Remaining words keep the white space after them, or are joined by one space
    if ``one_space`` is set.  Texts of fewer words than a window stay whole, and
    a null text has no words.  All columns and rows of ``docs`` are kept.
    """
    last = F.lit(2 ** 63 - 1)
    order, key, first, seeds, starts = free_names(docs, "_id", "_key", "_first", "_seeds", "_starts")
    rows = docs.select("*", F.coalesce(F.col(doc_id).cast("long"), last).alias(order), F.xxhash64(text).alias(key))
    texts = docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    frequent = frequent_seeds(texts.select("text"), window)
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]

    # The rows of a text are joined twice by the same key, with all columns, so that Spark can deal them out once.
    firsts = rows.groupBy(key).agg(F.min(order).alias(first))
    shared = _shared_seeds(texts, window, frequent).select(F.col("key").alias(key), F.col("seeds").alias(seeds))
    pieces = _candidate_pieces(rows.join(firsts, key, "left").join(shared, key, "left"), (order, first, key, seeds, text), window,
                               frequent, 1 + size // SHARD_BYTES)
    digest = F.xxhash64("words").alias("digest")
    found = pieces.groupBy("shard", "words").agg(F.min("id").alias("id")).select("shard", digest, "words", "id") \
        .groupBy("shard").applyInArrow(_earliest(window), "digest bigint, earliest array<bigint>")
    later = F.filter(F.transform("earliest", lambda earlier, at: F.when(earlier < F.col("id"), F.col("start") + at)), lambda at: at.isNotNull())
    repeats = pieces.select(digest, "id", "key", "start").join(found, "digest").select("key", later.alias("starts")) \
        .where(F.size("starts") > 0).groupBy(F.col("key").alias(key)).agg(F.flatten(F.collect_list("starts")).alias(starts))

    kind = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())])
    cut = F.arrow_udf(_cut_texts(window, one_space), kind).asNondeterministic()
    return rows.join(firsts, key, "left").join(repeats, key, "left").select(
        *(name for name in docs.columns if name != result),
        cut(F.col(text), F.col(order) > F.col(first), F.col(starts).cast(ArrayType(IntegerType()))).alias(result))
