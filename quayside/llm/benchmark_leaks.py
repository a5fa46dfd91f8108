"""Find texts that hold items of a benchmark, by greedy string tiling.

Text and item are compared as lower-cased words.  The longest run of words that
both share is marked as a tile, then the longest among unmarked words, and so
on down to runs of a least length.  The share of an item's words under tiles is
its coverage; as tiles may lie anywhere, reordered and interrupted passages are
found too.  Runs are looked up by rolling hashes, longest first.

Only pairs that share enough short seeds to reach the wanted coverage are tiled.
Nulls, and texts or items without a word, match nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from quayside.llm.words import LOWER, byte_table, sequence_hashes, sequence_starts, split_words, text_slices

LEAST_TILE = 5
FIRST_LENGTH = 20
BLOCK_BYTES = 16 << 20
_BETWEEN = ~byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _free_runs(words: np.ndarray, marked: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``length`` words of which none is marked."""
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.concatenate([[0], np.cumsum(marked)])
    free = np.flatnonzero(sums[length:] == sums[:-length])
    return free, sequence_hashes(words, length)[free]


def _shared_runs(item: np.ndarray, text: np.ndarray, in_item: np.ndarray, in_text: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Unmarked runs of at least ``length`` words in both, as (length, start in item, start in text), longest first."""
    at_item, item_hashes = _free_runs(item, in_item, length)
    at_text, text_hashes = _free_runs(text, in_text, length)
    known, first = np.unique(item_hashes, return_index=True)
    if not len(known) or not len(text_hashes):
        return []
    near = np.minimum(np.searchsorted(known, text_hashes), len(known) - 1)
    hit = known[near] == text_hashes
    starts, others = at_item[first[near[hit]]], at_text[hit]
    sizes = np.full(len(starts), length)
    growing = np.arange(len(starts))
    while len(growing):
        left, right = starts[growing] + sizes[growing], others[growing] + sizes[growing]
        inside = (left < len(item)) & (right < len(text))
        growing, left, right = growing[inside], left[inside], right[inside]
        growing = growing[(item[left] == text[right]) & ~in_item[left] & ~in_text[right]]
        sizes[growing] += 1
    order = np.lexsort((others, starts, -sizes))
    return list(zip(sizes[order].tolist(), starts[order].tolist(), others[order].tolist()))


def tiles(item: np.ndarray, text: np.ndarray, least: int = LEAST_TILE) -> list[tuple[int, int, int]]:
    """Tiles of two word sequences as (length, start in item, start in text), in the order they were marked."""
    in_item, in_text = np.zeros(len(item), bool), np.zeros(len(text), bool)
    found, length = [], max(least, FIRST_LENGTH)
    while True:
        runs = _shared_runs(item, text, in_item, in_text, length)
        if runs and runs[0][0] > 2 * length:
            length = runs[0][0]
            continue
        for size, left, right in runs:
            if not (in_item[left:left + size].any() or in_text[right:right + size].any()):
                in_item[left:left + size] = in_text[right:right + size] = True
                found.append((size, left, right))
        if not runs:
            if length == least:
                return found
            length = max(least, length // 2)


@dataclass(frozen=True)
class Items:
    """Benchmark items as word hashes, and their seeds in order with the item and position each comes from."""

    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray
    filter: np.ndarray

    @staticmethod
    def of(ids: pa.Array, texts: pa.Array, least: int) -> Items:
        """Items shorter than the least tile are found as a whole run of their own length by no seed, so they match nothing."""
        words = split_words(texts, _BETWEEN, LOWER)
        starts = np.flatnonzero(sequence_starts(words.bounds, least))
        seeds = sequence_hashes(words.hashes, least)[starts]
        order = np.argsort(seeds, kind="stable")
        item = words.text_of[starts][order] if len(starts) else starts
        likely = np.zeros(1 << 20, bool)
        likely[seeds >> np.uint64(44)] = True
        return Items(ids, words.hashes, words.bounds, seeds[order], item, starts[order] - words.bounds[item], likely)

    def matches(self, texts: pa.Array, least: int, coverage: float) -> list[list[tuple[int, float, int, int]]]:
        """For each text: item number, coverage, number of tiles and longest tile of each item it covers enough."""
        found: list[list[tuple[int, float, int, int]]] = [[] for _ in range(len(texts))]
        words = split_words(texts, _BETWEEN, LOWER)
        hashes = sequence_hashes(words.hashes, least)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(44)] & sequence_starts(words.bounds, least))
        first, last = (np.searchsorted(self.seeds, hashes[at], side) for side in ("left", "right"))
        counts = last - first
        text_of = np.repeat(words.text_of[at], counts)
        entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        seen = np.unique(np.stack([text_of, self.seed_item[entry], self.seed_at[entry]], 1), axis=0)
        pairs, start = np.unique(seen[:, :2], axis=0, return_index=True)
        for (text, item), places in zip(pairs.tolist(), np.split(seen[:, 2], start[1:])):
            size = int(self.bounds[item + 1] - self.bounds[item])
            reach = np.minimum(np.diff(places), least).sum() + least
            if reach < coverage * size:
                continue
            own = slice(words.bounds[text], words.bounds[text + 1])
            marked = tiles(self.words[self.bounds[item]:self.bounds[item + 1]], words.hashes[own], least)
            share = sum(tile[0] for tile in marked) / size
            if share >= coverage:
                found[text].append((item, share, len(marked), max(tile[0] for tile in marked)))
        return found


def leaked_items(benchmark: DataFrame, text: Column, item_id: str = "item_id", item_text: str = "text",
                 coverage: float = 0.5, least: int = LEAST_TILE) -> Column:
    """Benchmark items that a text covers: an array of ``item``, ``coverage``, ``tiles`` and ``longest``.

    ``coverage`` is the least share of an item's words under tiles and
    ``least`` the shortest tile.  A benchmark of any size is worked through in
    blocks of about 16 MB, which are small enough to send to all tasks.
    """
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // BLOCK_BYTES
    found = []
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("text", "id"), F.lit(blocks)) == block).orderBy("id", "text").toArrow().combine_chunks()
        found.append(_in_block(table, coverage, least)(text))
    return found[0] if blocks == 1 else F.concat(*found)


def _in_block(table: pa.Table, coverage: float, least: int):
    texts = table.column("text").combine_chunks()
    ids = table.column("id").combine_chunks()
    items = Items.of(ids, texts, least)
    names = ["item", "coverage", "tiles", "longest"]

    def matched(column: pa.Array) -> pa.Array:
        rows = [row for part in text_slices(column) for row in items.matches(part, least, coverage)]
        flat = [match for row in rows for match in row]
        numbers, shares, counts, longest = (list(values) for values in zip(*flat)) if flat else ([], [], [], [])
        values = pa.StructArray.from_arrays([items.ids.take(pa.array(numbers, pa.int64())), pa.array(shares, pa.float64()),
                                             pa.array(counts, pa.int32()), pa.array(longest, pa.int32())], names)
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), values)

    kinds = [from_arrow_type(ids.type), DoubleType(), IntegerType(), IntegerType()]
    kind = ArrayType(StructType([StructField(name, type_) for name, type_ in zip(names, kinds)]))
    return F.arrow_udf(matched, kind).asNondeterministic()
