"""Graph algorithms as iterative DataFrame jobs: connected components and weighted PageRank.

Each round is a join plus an aggregation keyed by vertex; the state is
checkpointed to the shared folder every round, so lineage stays short and a
lost executor recomputes at most one round.  Only a scalar (changed labels or
the L1 change) reaches the driver per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize, materialize_packed, shared_dir

# Two numbers each, so a task holds a few megabytes; links that fit one task are never shuffled.
LINKS_PER_TASK = 100_000


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex (column ``v``) with the smallest vertex of its component (column ``label``).

    ``edges`` has columns ``src`` and ``dst`` (any direction).  Two steps take
    turns until the links no longer change: each vertex links its larger
    neighbours to the smallest one it knows, then its smaller neighbours.  The
    number of rounds grows with the logarithm of the longest path.
    """
    shared_dir(vertices.sparkSession)
    high, low = F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    links = materialize_packed(edges.select(high, low).where(F.col("high") != F.col("low")).distinct(), LINKS_PER_TASK)
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        # Both directions come from one table, not from a union: so links that lie in one task stay there.
        both = links.select(F.inline(F.array(F.struct(F.col("high").alias("at"), F.col("low").alias("near")),
                                             F.struct(F.col("low").alias("at"), F.col("high").alias("near")))))
        least = both.groupBy("at").agg(F.min("near").alias("least"))
        raised = both.where(F.col("near") > F.col("at")).join(least, "at") \
            .select(F.col("near").alias("high"), F.least("at", "least").alias("low")).distinct()
        least = raised.groupBy("high").agg(F.min("low").alias("least"))
        lowered = raised.join(least, "high").select(F.inline(F.array(F.struct("high", F.col("least").alias("low")),
                                                                     F.struct(F.col("low").alias("high"), F.col("least").alias("low")))))
        links = materialize_packed(lowered.where(F.col("high") != F.col("low")).distinct(), LINKS_PER_TASK)
    return vertices.select("v").distinct().join(links.withColumnRenamed("high", "v"), "v", "left") \
        .select("v", F.coalesce("low", "v").alias("label"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``.  Returns ``node``
    and ``rank`` (summing to 1), iterating until the L1 change is below ``tol``.
    """
    shared_dir(edges.sparkSession)
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))) \
        .distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    share = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p")) \
        .checkpoint(eager=True)
    dangling_nodes = nodes.join(out_w.withColumnRenamed("src", "node"), "node", "left_anti") \
        .withColumn("_d", F.lit(True)).checkpoint(eager=True)
    ranks = materialize(nodes.withColumn("rank", F.lit(1.0 / n)))
    while True:
        flow = share.join(ranks.withColumnRenamed("node", "src"), "src") \
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("_in"))
        dangling = ranks.join(dangling_nodes, "node").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_dm"))
        new = nodes.join(flow, "node", "left").crossJoin(F.broadcast(dangling)).select(
            "node", (F.lit((1 - damping) / n)
                     + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.col("_dm") / F.lit(n))).alias("rank"))
        new = materialize(new)
        delta = new.join(ranks.withColumnRenamed("rank", "_old"), "node") \
            .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = new
        if delta < tol:
            return ranks
