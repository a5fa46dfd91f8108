"""Physical-plan guards: no cartesian products, no Python evaluation, pruned scans, shared partitioning."""

import pytest
from pyspark.sql import functions as F

from quayside.operators import staging
from quayside.plans import  mining, posts, quality


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_exported_orders_read_the_change_log_once(spark, sf_dir):
    from quayside.plans import exports
    plan = plan_text(exports._order_rows(spark, sf_dir))
    assert plan.count("purchases.parquet") == 1


def test_each_file_is_cut_into_records_once(spark):
    files = spark.range(1).select(F.col("id").alias("file_id"), F.lit("txt").alias("feed"), F.lit("/a").alias("file_path"), F.current_timestamp().alias("landed_at"),
                                  F.lit(1).alias("size_bytes"), F.col("id").cast("string").alias("body"))
    plan = plan_text(staging.staged_rows(staging.parse_feed(files, "txt")))
    assert plan.count("regexp_extract_all(body") == 1


def test_order_lines_are_shuffled_before_repeats_are_dropped(spark, sf_dir):
    above = plan_text(mining._baskets(spark, sf_dir)).partition("purchase_lines.parquet")[0]
    assert "Aggregate" not in above.rpartition("Exchange")[2]


def test_equal_copies_of_a_post_meet_in_the_first_shuffle(spark, sf_dir):
    first = plan_text(posts.reconcile_post_feeds(spark, sf_dir)).rpartition("Exchange hashpartitioning(")[2].partition("REPARTITION")[0]
    assert "post_id#" in first and "content#" in first and "feed#" not in first and "ingested_at#" not in first
