"""A set of hashes as a Bloom filter of bounded size, to tell most rows that a join would drop before they are moved."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import mixed

# The filter has this many bits for a hash, in blocks, and at most 64 megabytes.
HASH_BITS, BLOCK_BITS, MOST_BLOCKS = 32, 1 << 19, 1 << 10


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter's block for each hash, and three bits in it."""
    scattered = mixed(hashes)
    places = (scattered[:, None] >> np.array([0, 19, 38], np.uint64)) & np.uint64(BLOCK_BITS - 1)
    return hashes.view(np.int64) % blocks, places.astype(np.int64)


def bloom_filter(hashes: DataFrame) -> Broadcast:
    """The filter for the only column of ``hashes``, known to all tasks.  Its blocks are filled in parallel."""
    (name,) = hashes.columns
    blocks = min(MOST_BLOCKS, 1 + hashes.count() * HASH_BITS // BLOCK_BITS)

    def fill(rows: pa.Table) -> pa.Table:
        block, places = _bits(rows.column(name).to_numpy().view(np.uint64), blocks)
        bits = np.zeros(BLOCK_BITS, np.uint8)
        bits[places.ravel()] = 1
        return pa.table({"block": pa.array(block[:1].astype(np.int32)), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    full = np.zeros((blocks, BLOCK_BITS // 8), np.uint8)
    filled = hashes.withColumn("_block", F.pmod(F.col(name), F.lit(blocks))).groupBy("_block").applyInArrow(fill, "block int, bits binary")
    # In one job: an iterator would run one for each partition, one after the other, and most have no block.
    for row in filled.collect():
        full[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(full)


def passing(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter lets pass: all that it was made for, and one in a thousand or so of the others."""
    block, places = _bits(hashes, len(known))
    passes = np.ones(len(hashes), bool)
    for place in places.T:
        passes &= (known[block, place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
    return passes


def may_be_among(known: Broadcast, hashes: Column) -> Column:
    """:func:`passing` for a column of numbers.

    It is declared nondeterministic, so that Spark applies it where it stands: below
    a ``coalesce`` it would start Python once for each of the many small partitions.
    """
    def check(values: pa.Array) -> pa.Array:
        return pa.array(passing(known.value, values.to_numpy().view(np.uint64)))

    return F.arrow_udf(check, "boolean").asNondeterministic()(hashes)
