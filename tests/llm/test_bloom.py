from pyspark.sql import functions as F

from quayside.llm.bloom import bloom_filter, may_be_among
from quayside.session import materialize
from tests.test_plan_shapes import plan_text


def test_all_hashes_of_the_filter_pass_and_few_others(spark):
    hashes = spark.range(40_000).select(F.xxhash64("id").alias("hash"), "id")
    known = bloom_filter(hashes.where("id % 2 = 0").select("hash"))
    passed = hashes.where(may_be_among(known, F.col("hash"))).groupBy(F.col("id") % 2).count().collect()
    counts = dict(map(tuple, passed))
    assert counts[0] == 20_000 and counts.get(1, 0) < 400


def test_python_starts_once_for_packed_partitions(spark):
    hashes = spark.range(0, 1000, 1, 50).select(F.xxhash64("id").alias("hash"))
    known = bloom_filter(hashes)
    plan = plan_text(materialize(hashes).coalesce(1).where(may_be_among(known, F.col("hash"))))
    assert plan.index("ArrowEvalPython") < plan.index("Coalesce")
