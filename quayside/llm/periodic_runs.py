"""Find stretches of words that repeat with a period, and cut each down to its first period.

Menus, broken templates and stuck generators write the same few words over and
over.  A run is a stretch in which words a period apart are equal, and which no
word beside it continues.

The last two periods of a run form a square: a sequence of words written twice,
after which the text breaks the pattern.  The suffix array of a text shows all
such squares.  Its neighbours with a common prefix of some depth form an
interval, and a square of that period has both its halves' starts in it, in
different parts.  So for every part but the largest, each suffix is looked up
one depth further on and one depth back.  Rotating a square to the left, as long
as the words agree, gives the start of its run.

Only texts that have some longer sequence of words twice can hold a run; the
others never get a suffix array.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quayside.llm.columns import with_column
from quayside.llm.words import sequence_hashes, sequence_starts, split_words, text_slices

LEAST_WORDS, LEAST_PERIODS = 24, 3
CHUNK = 1 << 20
_WORD_AND_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def suffix_order(symbols: np.ndarray, beyond: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, the place of each in that order, and the common prefix of each with the one before.

    ``beyond`` is the end of the text that each symbol belongs to; texts share
    no symbols.  The common prefixes have a -1 at both ends.
    """
    size, reach, levels = len(symbols), 1, []
    ranks, at = np.unique(symbols, return_inverse=True)[1].astype(np.int64), np.arange(size)
    while True:
        levels.append(np.append(ranks, -1).astype(np.int32))
        following = np.where(at + reach < beyond, ranks[np.minimum(at + reach, size - 1)] + 1, 0)
        keys = ranks * (size + 2) + following
        order = np.argsort(keys, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        ranks = np.empty(size, np.int64)
        ranks[order] = steps
        reach *= 2
        if steps[-1] == size - 1:
            break
    one, other = order[:-1].copy(), order[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][one] == levels[level][other]
        one += same * (1 << level)
        other += same * (1 << level)
    return order, ranks, np.concatenate([[-1], one - order[:-1], [-1]])


def _intervals(prefixes: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each border between neighbours: the interval of its depth (first border, start, end) and where the next part ends."""
    depths = prefixes.tolist()
    leader, start, end, part_end = ([0] * len(depths) for _ in range(4))
    stack = [0]
    for border in range(1, len(depths)):
        depth = depths[border]
        while depths[stack[-1]] > depth:
            done = stack.pop()
            end[done] = border
            part_end[done] = part_end[done] or border
        top = stack[-1]
        if depths[top] == depth:
            part_end[top], leader[border], start[border] = border, leader[top], start[top]
        else:
            leader[border], start[border] = border, top
        stack.append(border)
    return tuple(np.array(column) for column in (leader, start, end, part_end))


def branching_squares(symbols: np.ndarray, beyond: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square whose pattern ends with it."""
    order, place, prefixes = suffix_order(symbols, beyond)
    leader, start, end, part_end = _intervals(prefixes)
    borders = np.flatnonzero(prefixes > 0)
    firsts = borders[leader[borders] == borders]
    low, high = np.concatenate([borders, start[firsts]]), np.concatenate([part_end[borders], firsts])
    owner = np.concatenate([leader[borders], firsts])
    by_size = np.lexsort((high - low, owner))
    smaller = by_size[:-1][owner[by_size[1:]] == owner[by_size[:-1]]]
    low, sizes, owner = low[smaller], (high - low)[smaller], owner[smaller]
    ends = np.cumsum(sizes)
    padded, found, first = np.append(symbols, -1), [], 0
    while first < len(low):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK, "right")))
        count = sizes[first:last]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        suffix, of = order[np.repeat(low[first:last], count) + within], np.repeat(owner[first:last], count)
        depth = prefixes[of]
        for other, square in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
            inside = (other >= 0) & (other < len(symbols))
            at = place[np.where(inside, other, 0)]
            inside &= (at >= start[of]) & (at < end[of])
            square, period = square[inside], depth[inside]
            breaks = padded[square + period] != padded[np.minimum(square + 2 * period, len(symbols))]
            found.append(np.stack([square[breaks], period[breaks]]))
        first = last
    squares = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
    return squares[0], squares[1]


def _rotated(symbols: np.ndarray, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Where each square starts after rotating it to the left for as long as its words repeat."""
    starts, going, width = starts.copy(), np.arange(len(starts)), 8
    while len(going):
        at = starts[going][:, None] - 1 - np.arange(width)
        same = (at >= 0) & (symbols[np.maximum(at, 0)] == symbols[np.maximum(at, 0) + periods[going][:, None]])
        steps = np.where(same.all(axis=1), width, same.argmin(axis=1))
        starts[going] -= steps
        going = going[steps == width]
        width = max(8, min(2 * width, CHUNK // max(1, len(going))))
    return starts


def _all_runs(symbols: np.ndarray, squares: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of the run of each square.

    A run also holds squares of several periods at a time.  They end where it
    ends, so of the squares with one end the shortest is rotated first, and the
    multiples of its period that lie in its run are done.
    """
    ends = squares + 2 * periods
    order = np.lexsort((periods, ends))
    squares, ends, periods = squares[order], ends[order], periods[order]
    found = [np.zeros((3, 0), np.int64)]
    while len(ends):
        first = np.append(True, np.diff(ends) != 0)
        starts = _rotated(symbols, squares[first], periods[first])
        found.append(np.stack([starts, ends[first], periods[first]]))
        of = np.cumsum(first) - 1
        left = ~first & ((periods % periods[first][of] != 0) | (squares < starts[of]))
        squares, ends, periods = squares[left], ends[left], periods[left]
    starts, ends, periods = np.concatenate(found, axis=1)
    return starts, ends, periods


def runs_of_words(hashes: np.ndarray, bounds: np.ndarray, least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, length and smallest period of each run, in this order."""
    none = np.zeros(0, np.int64)
    repeated = least_words - least_words // least_periods
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    begins = np.flatnonzero(sequence_starts(bounds, repeated))
    marked = sequence_hashes(hashes, repeated)[begins] ^ (text_of[begins].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(marked)
    texts = np.unique(text_of[begins[order[1:][marked[order[1:]] == marked[order[:-1]]]]])
    if not len(texts):
        return none, none, none, none
    sizes = np.diff(bounds)[texts]
    offsets = np.cumsum(sizes) - sizes
    words = np.unique(hashes[np.arange(sizes.sum()) + np.repeat(bounds[texts] - offsets, sizes)], return_inverse=True)[1]
    symbols = words + np.repeat(np.arange(len(texts)), sizes) * (int(words.max()) + 1)
    squares, periods = branching_squares(symbols, np.repeat(offsets + sizes, sizes))
    starts, ends, periods = _all_runs(symbols, squares, periods)
    long = ends - starts >= np.maximum(least_words, least_periods * periods)
    starts, lengths, periods = starts[long], (ends - starts)[long], periods[long]
    of = np.searchsorted(offsets, starts, "right") - 1
    order = np.lexsort((periods, starts))
    return texts[of][order], (starts - offsets[of])[order], lengths[order], periods[order]


_RUN = StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("period", LongType())])
_RESULT = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(_RUN)), StructField("text", StringType())])


def collapse_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS,
                  one_space: bool = False, result: str = "collapsed") -> DataFrame:
    """Add a struct ``result`` with ``n_words``, the ``runs`` of each text, and the ``text`` with one period left of each.

    A run has at least ``least_words`` words and ``least_periods`` times its
    smallest period; ``start`` counts words from 0, and runs are ordered by
    start and period.  A word goes if any run holds it after that run's first
    period.  The others keep the white space after them, or are joined by one
    space if ``one_space`` is set.  Null and empty texts have no runs and an
    empty text.  A column named like ``result`` is replaced.
    """
    def collapse(texts: pa.Array) -> pa.Array:
        totals, counts, found, left = [], [], [np.zeros((3, 0), np.int64)], []
        for part in text_slices(texts):
            words = split_words(part)
            of, start, length, period = runs_of_words(words.hashes, words.bounds, least_words, least_periods)
            found.append(np.stack([start, length, period]))
            firsts = np.searchsorted(of, np.arange(len(part) + 1))
            counts += np.diff(firsts).tolist()
            totals += np.diff(words.bounds).tolist()
            for row, one in enumerate(part.cast(pa.binary()).to_pylist()):
                own = slice(firsts[row], firsts[row + 1])
                if own.start == own.stop:
                    left.append(b" ".join((one or b"").split()) if one_space else one or b"")
                    continue
                change = np.zeros(totals[row - len(part)] + 1, np.int64)
                np.add.at(change, start[own] + period[own], 1)
                np.add.at(change, start[own] + length[own], -1)
                stays = np.cumsum(change)[:-1] == 0
                left.append(b" ".join(compress(one.split(), stays)) if one_space else b"".join(compress(_WORD_AND_SPACE.findall(one), stays)))
        runs = pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(found, axis=1)], _RUN.names)
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), runs)
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), lists, pa.array(left, pa.binary()).cast(pa.string())], _RESULT.names)

    return with_column(docs, result, _RESULT, text, collapse)


def run_report(docs: DataFrame) -> DataFrame:
    """For each document its runs as a digest, the one with the most periods, and a digest of the collapsed text.

    Of runs with equally many periods the first one counts, and of those with
    one start the one with the smallest period.
    """
    def more(best, run):
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    found = collapse_runs(docs.select("doc_id", "text"), one_space=True, result="found").select(
        "doc_id", "found", F.aggregate("found.runs", F.lit(None).cast(_RUN), more).alias("most"))
    lines = F.transform("found.runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("found.text", 256).alias("collapsed_sha256"))
