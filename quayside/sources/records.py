"""Records of one delimited file of any size, read in parts.

Spark reads a large text file in parts, each by another task and line by line.
A line break within quotes belongs to its field, so whether a line ends a record
depends on all quotes before it.  A first pass counts, for each part, its quotes
and the records it would end if it began outside quotes, and if it began within.
Going through these counts in order, a few numbers a part, tells how each part
really begins and how many records come before it.  A second pass then puts the
records together.  Those that reach over the border of a part are the only ones
that tasks exchange.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import materialize
from quayside.sources.files import escaped

_PARTS = "spark.sql.files.minPartitionNum"


@contextmanager
def _same_parts(spark: SparkSession) -> Iterator[None]:
    """Make all scans within cut a file alike, though executors may come and go."""
    before = spark.conf.get(_PARTS, None)
    spark.conf.set(_PARTS, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PARTS)


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """Consecutive lines of one part: its start, the lines, the quotes up to the end of each, and which lines are blank."""
    for batch in batches:
        parts, lines = batch.column(0).to_numpy(), batch.column(1)
        borders = np.flatnonzero(np.append(True, np.diff(parts) != 0)).tolist() if len(parts) else []
        for first, last in zip(borders, [*borders[1:], len(parts)]):
            own = lines.slice(first, last - first)
            quotes = np.cumsum(pc.count_substring(own, '"').to_numpy())
            yield int(parts[first]), own, quotes, pc.is_in(own, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quotes of each part, and the records that end in it if it begins outside and within quotes."""
    found: dict[int, list[int]] = {}
    for part, _, quotes, blank in _by_part(batches):
        known = found.setdefault(part, [0, 0, 0])
        odd = (known[0] + quotes) % 2 == 1
        known[1] += int((~odd & ~blank).sum())
        known[2] += int((odd & ~blank).sum())
        known[0] += int(quotes[-1])
    columns = list(zip(*([part, *known] for part, known in found.items()))) or [[]] * 4
    yield pa.record_batch([pa.array(column, pa.int64()) for column in columns], ["part", "quotes", "outside", "within"])


def _records(starts: dict[int, tuple[bool, int]]):
    """Records of each part, and pieces of those that begin before it or end behind it."""
    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, quotes_before, number, waiting, whole = None, 0, 0, [], True

        def rest() -> Iterator[pa.RecordBatch]:
            if waiting:
                yield batch_of([(number + 1, current, "\n".join(waiting), False)])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = {"record_no": pa.int64(), "part": pa.int64(), "record": pa.string(), "whole": pa.bool_()}
            return pa.record_batch([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))

        for part, lines, quotes, blank in _by_part(batches):
            if part != current:
                yield from rest()
                within, number = starts[part]
                current, quotes_before, waiting, whole = part, int(within), [], not within
            ends = (quotes_before + quotes) % 2 == 0
            quotes_before += int(quotes[-1])
            texts, rows, first = lines.to_pylist(), [], 0
            for last in (np.flatnonzero(ends) + 1).tolist():
                if waiting or last - first > 1 or not blank[first]:
                    number += 1
                    rows.append((number, part, "\n".join([*waiting, *texts[first:last]]), whole))
                    waiting, whole = [], True
                first = last
            waiting += texts[first:]
            if rows:
                yield batch_of(rows)
        yield from rest()

    return put_together


def read_records(spark: SparkSession, path: str, longest: int = 64 << 20) -> DataFrame:
    """Every record of a delimited file with its number, from 1 on: ``record_no, record``.

    Blank lines between records don't count.  A record keeps the carriage return
    before its line break.  Raises ValueError if a quote is never closed, or if a
    record holds whole parts of more than ``longest`` bytes, as after a stray quote.
    """
    with _same_parts(spark):
        lines = spark.read.text(escaped(path), lineSep="\n").select(F.col("_metadata.file_block_start").alias("part"), "value")
        starts, within, before, unended = {}, False, 0, None
        for row in lines.mapInArrow(_summaries, "part bigint, quotes bigint, outside bigint, within bigint").orderBy("part").collect():
            ended = row["within"] if within else row["outside"]
            if unended is not None and row["part"] - unended > longest:
                raise ValueError(f"{path}: a quote before byte {unended} isn't closed for {longest} bytes")
            unended = (row["part"] if unended is None else unended) if within and not ended else None
            starts[row["part"]] = within, before
            within, before = within != (row["quotes"] % 2 == 1), before + ended
        if within:
            raise ValueError(f"{path}: the file ends within quotes")
        found = materialize(lines.mapInArrow(_records(starts), "record_no bigint, part bigint, record string, whole boolean"))
    pieces = F.array_sort(F.collect_list(F.struct("part", "record")))
    joined = found.where("not whole").groupBy("record_no").agg(F.array_join(F.transform(pieces, lambda piece: piece["record"]), "\n").alias("record"))
    return found.where("whole").select("record_no", "record").unionByName(joined)
