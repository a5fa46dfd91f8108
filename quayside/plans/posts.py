"""Post jobs over the staged posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import posts as ops
from quayside.operators import product_mentions, sales
from quayside.plans.orders import _current, _priced
from quayside.sources.tables import read_table


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def _distinct(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dedupe_posts(_posts(spark, folder))


def clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.clean_posts(_posts(spark, folder))


def dedupe_posts(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct(spark, folder)


def reconcile_post_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return ops.reconcile_post_feeds(_posts(spark, folder))


def flatten_tags(spark: SparkSession, folder: str) -> DataFrame:
    return ops.flatten_tags(_posts(spark, folder))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hashtag_counts(_distinct(spark, folder))


def mention_edges(spark: SparkSession, folder: str) -> DataFrame:
    return ops.mention_edges(_distinct(spark, folder))


def engagement_by_platform_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ops.engagement_by_platform_daily(_distinct(spark, folder))


def top_users_by_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_users_by_engagement(_distinct(spark, folder))


def late_post_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.late_post_arrivals(_posts(spark, folder))


def sentiment_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return product_mentions.sentiment_by_product(_distinct(spark, folder), read_table(spark, folder, "products"))


def buzz_vs_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    mentions = product_mentions.daily_mentions(_distinct(spark, folder), read_table(spark, folder, "products"))
    return sales.buzz_vs_sales_daily(mentions, _current(spark, folder), _priced(spark, folder))


def approx_distinct_users_by_platform_daily(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per (day, platform), with exact post counts."""
    base = _distinct(spark, folder).where(
        F.col("platform").isNotNull() & F.col("posted_at").isNotNull() & F.col("username").isNotNull())
    return base.groupBy(F.to_date("posted_at").alias("day"), "platform").agg(
        F.approx_count_distinct(F.lower(F.trim("username")), 0.01).alias("users_estimate"),
        F.count(F.lit(1)).alias("posts"))


def approx_top_hashtags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most used hashtags over distinct posts.

    Counting is a partial (map-side) aggregation whose per-task state is
    bounded by the spill-capable hash aggregate, and the top k is taken with a
    distributed TakeOrderedAndProject, so the estimates here are exact.
    """
    tags = _distinct(spark, folder).select(F.explode(ops.hashtags(F.col("content"))).alias("hashtag"))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts_estimate"))
    return counts.orderBy(F.col("posts_estimate").desc(), "hashtag").limit(k)


def sample_posts_by_platform(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A seeded Bernoulli sample of distinct posts: each post is kept by a hash of (seed, identity).

    The draw depends only on the seed and the post, so the sample is the same
    at any partitioning and independent across platforms.
    """
    draw = F.xxhash64(F.lit(seed), F.col("source_stem"), F.col("post_id"))
    uniform = (F.pmod(draw, F.lit(1 << 53)) / F.lit(float(1 << 53)))
    return _distinct(spark, folder).where(F.col("platform").isNotNull() & (uniform < F.lit(fraction)))
