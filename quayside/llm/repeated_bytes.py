"""Remove long byte strings that occur more than once, by a distributed merge sort of suffixes.

Sorted suffixes show repeats as neighbours with a long common prefix.  Sorting
one suffix for each byte would move every text a hundred times over, so only
chosen suffixes are sorted.  Each string of ``length`` bytes, a window, chooses
the place in it whose next few bytes, its seed, have the smallest hash; equal
windows choose alike.  Neighbouring windows with one choice form a piece.

1. Seeds are counted.  Windows with a seed that occurs once are unique.
2. Each task sorts the suffixes that start at the chosen places of the other
   pieces, and sends each shard of seeds one sorted run.  Runs are front-coded:
   of each suffix only what differs from the one before is sent.
3. A shard merges its runs with a loser tree.  It keeps for each waiting suffix
   how much it has in common with the last one that left, so these bytes are
   never compared again, and the merged order comes with its common prefixes.
4. Windows are equal if their suffixes agree up to the window's end, which the
   common prefixes tell, and the bytes before the chosen place are equal, too.

A seed that would overfill its shard, as in a notice that a third of all texts
end with, is known from the count.  The windows of such pieces are sorted by
their digests instead, and dealt out by these.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from quayside.llm.columns import free_names
from quayside.llm.words import mixed, text_bytes, text_slices
from quayside.session import materialize

LENGTH = 200
SEED_BYTES = 16
DIGEST_BYTES = 16
BLOCK = 1 << 18
RUN_BYTES = 16 << 20
SHARD_BYTES = 16 << 20
# A seed is frequent with more pieces than this, and than a hundred-millionth of all bytes: so there are about a million at most.
FREQUENT_PIECES, FREQUENT_SHARE = 20_000, 1e-8
_CODES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR, _MARK = 0x9E3779B97F4A7C13, np.uint64(0x9E3779B97F4A7C15)


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``SEED_BYTES`` bytes from each place on."""
    hashes, size = _CODES[data], 1
    while size < SEED_BYTES:
        hashes = hashes[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + hashes[size:]
        size *= 2
    return mixed(hashes)


def pieces(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First window, number of windows, chosen place and seed of each piece of the texts, a block of bytes at a time."""
    shut = np.zeros(len(data) + 1, np.int32)
    np.add.at(shut, np.maximum(bounds[:-1], bounds[1:] - length + 1), 1)
    np.add.at(shut, bounds[1:], -1)
    whole = np.cumsum(shut)[:-1] == 0
    places = np.uint64((2 * BLOCK) - 1)
    for begin in range(0, len(data) - length + 1, BLOCK):
        part = data[begin:begin + BLOCK + length - 1]
        hashes = seed_hashes(part)
        least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
        width, have = length - SEED_BYTES + 1, 1
        while have < width:
            step = min(have, width - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        chosen, inside = (least & places).astype(np.int64), whole[begin:begin + len(least)]
        border = np.ones(len(least), bool)
        border[1:] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(border)
        windows = np.diff(np.append(first, len(least)))[inside[first]]
        first = first[inside[first]]
        yield first + begin, windows, chosen[first] + begin, hashes[chosen[first]]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the ordered known ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _seeds_of(length: int, left_out: np.ndarray | None = None):
    """Seeds of the pieces of texts (``key``, ``text``) with a ``mark``: the key, or one more where a text repeats a seed."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, row = batch.column(0).to_numpy(), 0
            for part in text_slices(batch.column(1)):
                data, bounds = text_bytes(part)
                for first, _, _, seed in pieces(data, bounds, length):
                    of = np.searchsorted(bounds, first, "right") - 1
                    order = np.lexsort((of, seed))
                    seed, of = seed[order], of[order]
                    again = np.append(False, (seed[1:] == seed[:-1]) & (of[1:] == of[:-1]))
                    marks = keys[row + of] + again
                    if left_out is not None:
                        rare = ~_among(seed, left_out) & ~again
                        seed, marks = seed[rare], marks[rare]
                    yield pa.record_batch({"seed": pa.array(seed.view(np.int64)), "mark": pa.array(marks)})
                row += len(part)

    return seeds


def common_prefix(one: bytes, other: bytes, known: int) -> int:
    """How many bytes two strings have in common at their start, of which ``known`` are known."""
    size = min(len(one), len(other))
    differ = int.from_bytes(one[known:size]) ^ int.from_bytes(other[known:size])
    return size - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of strings, given with the common prefix of each string and the one before it in its run.

    Returns the run that each string of the merged order comes from, and its
    common prefix with the string before.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [strings[0] if strings else None for strings, _ in runs] + [None] * (size - len(runs))
    at, known, losers = [0] * size, [0] * size, [0] * size

    def play(one: int, other: int) -> tuple[int, int]:
        """The run whose head is smaller, and the other; ``known`` is what each head shares with the last string that left."""
        if heads[one] is None or heads[other] is None:
            return (other, one) if heads[one] is None else (one, other)
        if known[one] != known[other]:
            return (one, other) if known[one] > known[other] else (other, one)
        same = common_prefix(heads[one], heads[other], known[one])
        if heads[one][same:same + 1] > heads[other][same:same + 1]:
            one, other = other, one
        known[other] = same
        return one, other

    winners = list(range(size)) * 2
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    order, prefixes = [], []
    while heads[best] is not None:
        order.append(best)
        prefixes.append(known[best])
        strings, shared = runs[best]
        at[best] += 1
        if at[best] < len(strings):
            heads[best], known[best] = strings[at[best]], shared[at[best]]
        else:
            heads[best] = None
        node = (best + size) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1
    return order, prefixes


_RUN = "shard int, prefixes binary, tails binary, befores binary, numbers binary, known binary"


def _sorted_runs(items: list[tuple]) -> pa.RecordBatch:
    """One front-coded run for each shard.  Pieces that are equal already here are sent once, and all are known to repeat."""
    items.sort()
    rows = []
    for shard, group in groupby(items, itemgetter(0)):
        prefixes, tails, befores, numbers, known = bytearray(), [], [], [], []
        last, listed = (b"", b"", 0), True
        for _, suffix, before, windows, key, first in group:
            if (suffix, before, windows) == last:
                known += [key, first, windows] if listed else [*numbers[-5:-2], key, first, windows]
                listed = True
                continue
            same = common_prefix(last[0], suffix, 0)
            prefixes.append(same)
            tails.append(suffix[same:])
            befores.append(before)
            numbers += [key, first, windows, len(before), len(suffix)]
            last, listed = (suffix, before, windows), False
        rows.append((shard, bytes(prefixes), b"".join(tails), b"".join(befores), np.array(numbers, np.int64).tobytes(),
                     np.array(known, np.int64).tobytes()))
    names = ["shard", "prefixes", "tails", "befores", "numbers", "known"]
    kinds = [pa.int32()] + [pa.binary()] * 5
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def _cut(names: tuple[str, ...], length: int, frequent: np.ndarray, shards: int):
    """Sorted runs of the pieces with shared seeds.  Equal texts are cut once, where ``own`` is the ``first`` id."""
    own, first_id, key, shared_seeds, text = names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, size = [], 0
        for batch in batches:
            batch = batch.filter(pc.equal(batch.column(own), batch.column(first_id)))
            keys, lists, row = batch.column(key).to_numpy(), batch.column(shared_seeds), 0
            owners = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
            shared = np.sort(np.asarray(lists.flatten()).view(np.uint64) ^ (owners.astype(np.uint64) * _MARK)) if len(owners) else owners
            for part in text_slices(batch.column(text)):
                data, bounds = text_bytes(part)
                raw = data.tobytes()
                for first, windows, chosen, seed in pieces(data, bounds, length):
                    of = np.searchsorted(bounds, first, "right") - 1
                    often = _among(seed, frequent)
                    plain = ~often & _among(seed ^ ((row + of).astype(np.uint64) * _MARK), shared)
                    begins = first - bounds[of]
                    for start, count, at, shard, of_key, begin in zip(*(column[plain].tolist() for column in (
                            first, windows, chosen, seed % np.uint64(shards), keys[row + of], begins))):
                        items.append((shard, raw[at:start + count - 1 + length], raw[start:at], count, of_key, begin))
                    for start, count, of_key, begin in zip(*(column[often].tolist() for column in (first, windows, keys[row + of], begins))):
                        for k in range(count):
                            digest = md5(raw[start + k:start + k + length]).digest()
                            items.append((int.from_bytes(digest[:6]) % shards, digest, b"", 1, of_key, begin + k))
                    size += int((windows[plain] + length).sum()) + int(windows[often].sum()) * 5 * DIGEST_BYTES
                    if size > RUN_BYTES:
                        yield _sorted_runs(items)
                        items, size = [], 0
                row += len(part)
        if items:
            yield _sorted_runs(items)

    return cut


def repeated_windows(suffixes: list[bytes], prefixes: np.ndarray, befores: list[bytes], windows: np.ndarray, length: int) -> np.ndarray:
    """Which windows of each piece are equal to one of another, given the pieces in the order of their suffixes.

    ``befores`` are the bytes between the first window's start and the chosen
    place.  Column k of the result stands for the window that starts k bytes on.
    """
    count = len(suffixes)
    before = np.array([len(one) for one in befores])
    behind = np.zeros((count, length), np.uint8)
    behind[np.arange(length) < before[:, None]] = np.frombuffer(b"".join(one[::-1] for one in befores), np.uint8)
    found = np.zeros((count, length + 1), bool)
    prefixes = np.append(prefixes, 0)
    digests = (before == 0) & (np.array([len(one) for one in suffixes]) == DIGEST_BYTES)
    found[digests, 0] = (np.maximum(prefixes[:-1], prefixes[1:]) >= DIGEST_BYTES)[digests]
    hashes, places = np.zeros(count, np.uint64), np.arange(count)
    for back in range(int(before.max(initial=0)) + 1):
        if back:
            hashes = hashes * np.uint64(_FACTOR) + _CODES[behind[:, back - 1]]
        alike = prefixes >= length - back
        having = np.flatnonzero((alike[:-1] | alike[1:]) & (back <= before) & (back > before - windows))
        group = np.maximum.accumulate(np.where(alike[:-1], 0, places))[having]
        marked = mixed(hashes[having]) ^ (group.astype(np.uint64) * _MARK)
        order = np.argsort(marked)
        same = marked[order[1:]] == marked[order[:-1]]
        twice = having[order[np.append(same, False) | np.append(False, same)]] if len(order) else having
        found[twice, before[twice] - back] = True
    return found


_FOUND = "key bigint, found array<struct<first: bigint, windows: bigint>>"


def _by_text(keys: np.ndarray, firsts: np.ndarray, windows: np.ndarray) -> pa.Table:
    """One row for each text, with its stretches of windows in order; those that touch or overlap are joined."""
    order = np.lexsort((firsts, keys))
    keys, firsts, ends = keys[order], firsts[order], (firsts + windows)[order]
    new_text = np.append(len(keys) > 0, keys[1:] != keys[:-1])[:len(keys)]
    # Each text's places lie beyond those of the one before, so that the furthest end so far is the text's own.
    shift = np.cumsum(new_text) * (int(ends.max(initial=0)) + 1)
    furthest = np.maximum.accumulate(ends + shift)
    new = new_text.copy()
    new[1:] |= firsts[1:] + shift[1:] > furthest[:-1]
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(keys))[:len(begin)] - 1
    spans = pa.StructArray.from_arrays([pa.array(firsts[begin]), pa.array(furthest[last] - shift[last] - firsts[begin])], ["first", "windows"])
    texts = np.flatnonzero(new_text[begin])
    return pa.table({"key": pa.array(keys[begin[texts]]), "found": pa.ListArray.from_arrays(pa.array(np.append(texts, len(begin)), pa.int32()), spans)})


def _merge(length: int):
    def merge(shard: pa.Table) -> pa.Table:
        runs, all_befores, all_numbers, known = [], [], [], [np.zeros((0, 3), np.int64)]
        for prefixes, tails, befores, numbers, here in zip(*(shard.column(name).to_pylist() for name in ("prefixes", "tails", "befores", "numbers", "known"))):
            numbers = np.frombuffer(numbers, np.int64).reshape(-1, 5)
            known.append(np.frombuffer(here, np.int64).reshape(-1, 3))
            suffixes, last, at = [], b"", 0
            for same, size in zip(prefixes, numbers[:, 4].tolist()):
                last = last[:same] + tails[at:at + size - same]
                at += size - same
                suffixes.append(last)
            ends = np.cumsum(numbers[:, 3]).tolist()
            runs.append((suffixes, list(prefixes)))
            all_befores.append([befores[first:last] for first, last in zip([0, *ends], ends)])
            all_numbers.append(numbers)
        order, prefixes = merge_runs(runs)
        order = np.array(order, np.int64)
        sizes = np.array([len(numbers) for numbers in all_numbers])
        # The strings of a run leave in their order, so a stable sort by run tells which one each is.
        merged = np.empty(len(order), np.int64)
        merged[np.argsort(order, kind="stable")] = np.arange(sizes.sum())
        flat = [one for suffixes, _ in runs for one in suffixes]
        befores = [one for part in all_befores for one in part]
        numbers = np.concatenate(all_numbers)[merged]
        found = repeated_windows([flat[k] for k in merged.tolist()], np.array(prefixes, np.int64), [befores[k] for k in merged.tolist()], numbers[:, 2], length)
        edges = np.diff(found.astype(np.int8), axis=1, prepend=0, append=0)
        (piece, first), (_, beyond) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        return _by_text(*np.concatenate([*known, np.stack([numbers[piece, 0], numbers[piece, 1] + first, beyond - first], 1)]).T)

    return merge


_RESULT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()),
                      StructField("left", BinaryType())])


def _without(length: int):
    def without(texts: pa.Array, copies: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for text, copy, found in zip(texts.cast(pa.binary()), copies.to_pylist(), repeats):
            text = text.as_py() or b""
            if copy > 1 and len(text) >= length:
                rows.append((len(text), len(text), 1, b""))
            elif not found.is_valid or not len(found):
                rows.append((len(text), 0, 0, text))
            else:
                first, windows = (column.to_numpy() for column in found.values.flatten())
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + windows - 1 + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], _RESULT.names)

    return F.arrow_udf(without, _RESULT).asNondeterministic()


def without_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, result: str = "kept") -> DataFrame:
    """Add a struct ``result``: ``n_bytes``, ``n_removed``, the number of removed stretches ``n_spans``, and the bytes ``left``.

    Texts count as UTF-8.  A byte goes if it lies in a string of ``length``
    bytes that also starts anywhere else, in another text or the same one; no
    copy stays.  Strings are judged on the texts as given.  What is left may
    hold parts of a character, so it is binary.  A null text counts as empty.
    All rows and columns of ``docs`` are kept; one named like ``result`` is replaced.
    """
    if length <= SEED_BYTES or length > 255:
        raise ValueError(f"length must be from {SEED_BYTES + 1} to 255")
    last = F.lit(2 ** 63 - 1)
    order, key, first, copies, seeds, found = free_names(docs, "_id", "_key", "_first", "_copies", "_seeds", "_found")
    rows = docs.select("*", F.coalesce(F.col(doc_id).cast("long"), last).alias(order), F.xxhash64(text).alias(key))
    texts = docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]

    shared = materialize(texts.mapInArrow(_seeds_of(length), "seed bigint, mark bigint").groupBy("seed")
                         .agg(F.min("mark").alias("least"), F.max("mark").alias("most"), F.count(F.lit(1)).alias("pieces"))
                         .where("least != most").select("seed", "pieces"))
    often = F.col("pieces") > max(FREQUENT_PIECES, FREQUENT_SHARE * size)
    frequent = np.sort(shared.where(often).select("seed").toPandas()["seed"].to_numpy(np.int64).view(np.uint64))
    of_texts = texts.mapInArrow(_seeds_of(length, frequent), "seed bigint, mark bigint").join(shared.where(~often).select("seed"), "seed") \
        .groupBy(F.col("mark").alias(key)).agg(F.collect_set("seed").alias(seeds))

    # The rows of a text are joined twice by the same key, with all columns, so that Spark can deal them out once.
    firsts = rows.groupBy(key).agg(F.min(order).alias(first), F.count(F.lit(1)).alias(copies))
    runs = rows.join(firsts, key, "left").join(of_texts, key, "left") \
        .mapInArrow(_cut((order, first, key, seeds, text), length, frequent, 1 + size // SHARD_BYTES), _RUN)
    repeats = runs.groupBy("shard").applyInArrow(_merge(length), _FOUND) \
        .groupBy(F.col("key").alias(key)).agg(F.flatten(F.collect_list("found")).alias(found))
    return rows.join(firsts, key, "left").join(repeats, key, "left").select(
        *(name for name in docs.columns if name != result), _without(length)(F.col(text), F.col(copies), F.col(found)).alias(result))
