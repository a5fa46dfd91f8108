"""Groups of near-duplicate texts, by a chosen-path similarity join on word shingles.

Texts are compared as sets of shingles (runs of consecutive lower-cased words).
A signature keeps, for each of 64 hash functions, the shingle with the smallest
hash; two sets agree in each with a probability equal to their similarity.

Each of several independent trees starts with all distinct sets and branches by
one such minwise shingle after another.  A small node is compared exhaustively.
A larger one is dealt at random into blocks of that size, which are compared
exhaustively, too, and all its members branch on.  So a copy with many changes
meets many members of its family before their paths part, and work grows with
the number of sets, never with pairs in a family.

Comparing has two steps.  Sketches tell which members of a block can be similar
at all; the full sets of these are then compared with each other.

Families of thousands of copies are found first, from one level of one tree, in
which a few members of each node are in all of its blocks and so tie them
together.  After that only sets of different groups are compared, and a node
whose members are all in one group is done.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from quayside.llm.bloom import bloom_filter, may_be_among
from quayside.llm.columns import free_names
from quayside.llm.words import LOWER, mixed, sequence_hashes, split_words, text_slices
from quayside.operators.graphs import LINKS_PER_TASK, connected_components
from quayside.session import materialize_packed

SIGNATURE = 64
TREES = 12
# Most sets, and about the most shingles of them together, that are compared with each other at a time.
BLOCK, BLOCK_SHINGLES = 1000, 4_000_000
# How many minwise shingles the members of a node have in common, level by level.
DEPTHS = (1, 2, 4, 8, 16, 32, 64)
# Members of a divided node that are in all its blocks, when looking for families.
SHARED = 16
# Differing bits of 128 in two sketches: sets of similarity 0.8 differ in 13 on average and hardly ever in over 36.
FARTHEST = 36
_FACTORS = np.random.default_rng(21).integers(1, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text as ordered hashes; the whole text if it has fewer words, none without words."""
    words = split_words(texts, fold=LOWER)
    hashes = sequence_hashes(words.hashes, size)
    sets = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= size:
            sets.append(np.unique(hashes[first:last - size + 1]))
        else:
            sets.append(sequence_hashes(words.hashes[first:last], last - first) if last > first else hashes[:0])
    return sets


_PROFILE = StructType([StructField("n", LongType()), StructField("digest", LongType()), StructField("sketch1", LongType()),
                       StructField("sketch2", LongType()), StructField("signature", ArrayType(IntegerType()))])


def _profiles(size: int):
    def profile(texts: pa.Array) -> pa.Array:
        counts, digests, sketches, signatures = [], [], [], []
        for part in text_slices(texts):
            sets = shingle_sets(part, size)
            sizes = np.array([len(one) for one in sets])
            filled = np.flatnonzero(sizes)
            least = np.zeros((SIGNATURE, len(sets)), np.uint64)
            digest = np.zeros(len(sets), np.uint64)
            if len(filled):
                values = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[filled]
                for k, factor in enumerate(_FACTORS):
                    least[k, filled] = np.minimum.reduceat(values * factor, starts)
                digest[filled] = mixed(np.add.reduceat(mixed(values), starts) + sizes[filled].astype(np.uint64))
            least = mixed(least)
            bits = (least[:, :, None] >> np.array([40, 41], np.uint64)) & np.uint64(1)
            packed = np.packbits(bits.transpose(1, 0, 2).reshape(len(sets), 2 * SIGNATURE).astype(np.uint8), axis=1)
            counts.append(sizes.astype(np.int64))
            digests.append(digest.view(np.int64))
            sketches.append(packed.view(np.int64))
            signatures.append(least.T.astype(np.uint32).ravel().view(np.int32))
        if not counts:
            return pa.array([], pa.struct([("n", pa.int64()), ("digest", pa.int64()), ("sketch1", pa.int64()),
                                           ("sketch2", pa.int64()), ("signature", pa.list_(pa.int32()))]))
        sketch = np.concatenate(sketches)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * SIGNATURE, pa.int32()), pa.array(np.concatenate(signatures)))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts)), pa.array(np.concatenate(digests)), pa.array(np.ascontiguousarray(sketch[:, 0])),
             pa.array(np.ascontiguousarray(sketch[:, 1])), lists], _PROFILE.names)

    return F.arrow_udf(profile, _PROFILE).asNondeterministic()


def _full_sets(size: int):
    def sets_of(texts: pa.Array) -> pa.Array:
        sets = [(one >> np.uint64(32)).astype(np.uint32).view(np.int32) for part in text_slices(texts) for one in shingle_sets(part, size)]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()),
                                        pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int32)))

    return F.arrow_udf(sets_of, ArrayType(IntegerType())).asNondeterministic()


def _connected(near: np.ndarray) -> list[np.ndarray]:
    """The members of each group of two or more that a symmetric table of links connects, in order."""
    left, groups = near.any(axis=1), []
    for first in np.flatnonzero(left):
        if left[first]:
            group, latest = np.zeros(len(near), bool), np.array([first])
            group[first] = True
            while len(latest):
                reached = near[latest].any(axis=0) & ~group
                group |= reached
                latest = np.flatnonzero(reached)
            left &= ~group
            groups.append(np.flatnonzero(group))
    return groups


def _candidates(percent: int):
    """Keys of the members of each block that can be similar by their sizes and sketches and aren't in one group yet, one list for each connected group."""
    def candidates(blocks: pa.Array) -> pa.Array:
        key, label, n, *sketches = (column.to_numpy(zero_copy_only=False) for column in blocks.flatten().flatten())
        bounds = np.concatenate([[0], np.cumsum(blocks.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        found, sizes, per_block = [key[:0]], [], []
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            order = first + np.argsort(key[first:last])
            counts = n[order]
            near = 100 * np.minimum(counts[:, None], counts) >= percent * np.maximum(counts[:, None], counts)
            near &= sum(np.bitwise_count((bits[order][:, None] ^ bits[order]).view(np.uint64)) for bits in sketches) <= FARTHEST
            near &= label[order][:, None] != label[order]
            groups = _connected(near)
            found += [key[order[group]] for group in groups]
            sizes += map(len, groups)
            per_block.append(len(groups))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.concatenate(found), pa.int64()))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *per_block]), pa.int32()), lists)

    return F.arrow_udf(candidates, ArrayType(ArrayType(LongType()))).asNondeterministic()


def similar_sets(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """A table that marks pairs of sets with at least ``percent`` per cent of their joint elements in common."""
    sizes = np.array([len(one) for one in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    often = ~(new & np.append(new[1:], True))
    column, owner = np.cumsum(new[often]) - 1, owner[often]
    shared = np.zeros((len(sets), len(sets)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        low, high = np.searchsorted(column, [first, first + columns])
        has = np.zeros((len(sets), min(columns, int(column[-1]) + 1 - first)), np.float32)
        has[owner[low:high], column[low:high] - first] = 1
        shared += has @ has.T
    similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(similar, False)
    return similar


_LINKS = ArrayType(StructType([StructField("src", LongType()), StructField("dst", LongType())]))


def _links(percent: int):
    """Links from the first member of each group of similar sets to its other members."""
    def links(groups: pa.Array) -> pa.Array:
        keys, shingles = groups.flatten().flatten()
        keys, values = keys.to_numpy(zero_copy_only=False), shingles.flatten().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(shingles.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(groups.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        src, dst, sizes = [keys[:0]], [keys[:0]], []
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            sets = [values[ends[k]:ends[k + 1]] for k in range(first, last)]
            joined = [keys[first + group] for group in _connected(similar_sets(sets, percent))]
            src += [np.repeat(group[:1], len(group) - 1) for group in joined]
            dst += [group[1:] for group in joined]
            sizes.append(sum(len(group) - 1 for group in joined))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(src), pa.int64()), pa.array(np.concatenate(dst), pa.int64())], ["src", "dst"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pairs)

    return F.arrow_udf(links, _LINKS).asNondeterministic()


def candidate_groups(sets: DataFrame, percent: int, trees: int = TREES, depths: tuple[int, ...] = DEPTHS, shared: int = 0) -> DataFrame:
    """Groups of sets (``key``, ``label``, ``n``, sketches, ``signature``) to compare with each other: ``keys``.

    Sets with one label are known to be in one group.
    """
    member = F.struct("key", "label", "n", "sketch1", "sketch2")

    def branch(rows: DataFrame, above: int, depth: int) -> DataFrame:
        """Move rows of (``tree``, ``node``, set) to the child that their next minwise shingles name."""
        named = [F.element_at("signature", F.pmod(F.col("tree") * 29 + level * (2 * F.col("tree") + 1), F.lit(SIGNATURE)).cast("int") + 1)
                 for level in range(above, depth)]
        return rows.select("tree", F.xxhash64("node", *named).alias("node"), member.alias("set"))

    roots = sets.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")).withColumn("node", F.col("tree").cast("long"))
    rows, found = branch(roots, 0, depths[0]), []
    # Blocks of few sets are compared however long these are.
    parts = F.ceil(F.greatest(F.col("size") / BLOCK, F.least(F.col("shingles") / BLOCK_SHINGLES, F.col("size") / 12)))
    for depth, below in zip(depths, (*depths[1:], None)):
        nodes = materialize_packed(
            rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.sum("set.n").alias("shingles"), F.min("set.label").alias("least"),
                                     F.max("set.label").alias("most")).where("least != most").select("node", "size", parts.alias("parts")), LINKS_PER_TASK)
        # Most sets are alone in their nodes; the filter keeps them out of the shuffle.
        shared_nodes = may_be_among(bloom_filter(nodes.select("node")), F.col("node"))
        members = materialize_packed(rows.where(shared_nodes).join(nodes, "node"))
        dealt = F.pmod(F.xxhash64("set.key", "node"), F.col("parts"))
        if shared:
            in_all = F.pmod(F.xxhash64("node", "set.key"), F.ceil(F.col("size") / shared)) == 0
            dealt = F.explode(F.when(in_all, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(dealt)))
        blocks = members.select("node", "set", dealt.alias("block")).groupBy("node", "block").agg(F.collect_list("set").alias("sets")).where(F.size("sets") > 1)
        found.append(blocks.select(F.explode(_candidates(percent)("sets")).alias("keys")))
        going = members.where("parts > 1").select("tree", "node", F.col("set.key").alias("key"))
        if below is None or going.isEmpty():
            break
        # Each set's signature is fetched once, for all the nodes it is in.
        nodes_of = materialize_packed(going.groupBy("key").agg(F.collect_list(F.struct("tree", "node")).alias("nodes")))
        signatures = sets.where(may_be_among(bloom_filter(nodes_of.select("key")), F.col("key")))
        rows = branch(materialize_packed(nodes_of.join(signatures, "key")).select("*", F.inline("nodes")), depth, below)
    groups = found[0]
    for more in found[1:]:
        groups = groups.unionByName(more)
    return groups.distinct()


def _confirmed(rows: DataFrame, candidates: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (``src``, ``dst``) between the members of each candidate group whose full sets are similar; ``rows`` have their texts."""
    groups = materialize_packed(candidates.select(F.xxhash64("keys").alias("of"), F.explode("keys").alias("key")), LINKS_PER_TASK)
    ends = materialize_packed(groups.select("key").distinct(), LINKS_PER_TASK)
    # Most texts aren't in any group; the filter keeps them out of the shuffle.
    texts = rows.select("key", "text").where(may_be_among(bloom_filter(ends), F.col("key")))
    full = materialize_packed(texts.join(ends, "key", "left_semi").dropDuplicates(["key"]).select("key", _full_sets(shingle)("text").alias("shingles")))
    compared = groups.join(full, "key").groupBy("of").agg(F.collect_list(F.struct("key", "shingles")).alias("sets"))
    return materialize_packed(compared.select(F.explode(_links(percent)("sets")).alias("link")).select("link.*").distinct(), LINKS_PER_TASK)


def _labels(links: DataFrame) -> DataFrame:
    """The group of each linked set: ``key`` and ``label``."""
    ends = links.select(F.explode(F.array("src", "dst")).alias("v"))
    return materialize_packed(connected_components(ends, links).withColumnRenamed("v", "key"), LINKS_PER_TASK)


def _relabelled(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Give the sets that ``labels`` names their label there; the others, mostly the greater part, aren't moved."""
    linked = may_be_among(bloom_filter(labels.select("key")), F.col("key"))
    named = sets.where(linked).withColumnRenamed("label", "own").join(labels, "key", "left").withColumn("label", F.coalesce("label", "own"))
    return sets.where(~linked).unionByName(materialize_packed(named.drop("own")))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """For each row its ``id``, ``key`` (see :func:`row_key`), ``n_shingles`` and ``group``.

    The group is the smallest id among all texts that links connect; a link
    joins texts that share at least ``percent`` per cent of their joint
    shingles.  Texts without words are linked with nothing: their group is
    their own id.  Equal texts are one set from the start.
    """
    rows = docs.select(F.col(doc_id).alias("id"), row_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    profiles = materialize_packed(rows.select("id", "key", _profiles(shingle)("text").alias("_p")).select("id", "key", "_p.*"))
    filled = profiles.where("n > 0")
    sets = materialize_packed(filled.groupBy("digest").agg(F.min(F.struct("id", "key", "n", "sketch1", "sketch2", "signature")).alias("set"))
                       .select("digest", "set.*"))
    plain = sets.drop("id", "digest").withColumn("label", F.col("key"))
    links = _confirmed(rows, candidate_groups(plain, percent, trees=1, depths=DEPTHS[:1], shared=SHARED), shingle, percent)
    families = _relabelled(plain, _labels(links))
    links = links.unionByName(_confirmed(rows, candidate_groups(families, percent), shingle, percent))

    labelled = sets.select("digest", "key", "id").join(_labels(links), "key", "left") \
        .select("digest", "id", F.coalesce("label", "key").alias("label"))
    groups = labelled.join(labelled.groupBy("label").agg(F.min("id").alias("group")), "label").select("digest", "group")
    return profiles.where("n > 0").join(groups, "digest").select("key", F.col("n").alias("n_shingles"), "group", "id") \
        .unionByName(profiles.where("n = 0").select("key", F.col("n").alias("n_shingles"), F.col("id").alias("group"), "id"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Keep the row with the smallest id of each group; of rows with a null id, only those that are alone in their group.

    Rows that repeat a kept row in id and text stay, too.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle, percent)
    (key,) = free_names(docs, "_key")
    kept = groups.where(F.col("id").eqNullSafe(F.col("group"))).select(F.col("key").alias(key)).distinct()
    return docs.withColumn(key, row_key(doc_id, text)).join(kept, key, "left_semi").select(docs.columns)


def row_key(doc_id: str, text: str) -> Column:
    """A number for each distinct row of id and text."""
    return F.xxhash64(F.col(doc_id), F.col(text))
