"""Staged posts: typing, deduplication across feeds, reconciliation and engagement metrics.

Posts arrive twice (JSON and text feed) and replayed appends repeat rows, so
most metrics first reduce to *distinct posts*: one row per (source_stem,
post_id), chosen with ``min_by`` so the reduction combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.text import (file_hour, file_stem, hashtags, mentions, ntz_micros,
                                     parse_local_time, read_bigint)
from quayside.session import partition_together

# Canonical spellings of the social platforms, matched ignoring case and outer spaces.
PLATFORMS = ["Twitter", "Facebook", "Instagram", "LinkedIn", "Reddit", "Twitch"]
# Sentiment labels the post authors may give.
SENTIMENTS = ["positive", "negative", "neutral"]

POST_VALUES = ["username", "platform", "posted_at", "content", "sentiment", "likes", "comments", "shares", "tags"]


def canonical_platform(platform: Column) -> Column:
    lookup = F.create_map(*[x for p in PLATFORMS for x in (F.lit(p.lower()), F.lit(p))])
    return F.try_element_at(lookup, F.lower(F.trim(platform)))


def canonical_sentiment(sentiment: Column) -> Column:
    s = F.lower(F.trim(sentiment))
    return F.when(s.isin(*SENTIMENTS), s)


def _cleaned_columns(posts: DataFrame) -> list[Column]:
    return [
        F.trim("username").alias("username"),
        canonical_platform(F.col("platform")).alias("platform"),
        parse_local_time(F.col("posted_at")).alias("posted_at"),
        F.col("content"),
        canonical_sentiment(F.col("sentiment")).alias("sentiment"),
        "likes", "comments", "shares",
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
    ]


def clean_posts(posts: DataFrame) -> DataFrame:
    """Typed, canonical posts with exact replays removed; content is never altered."""
    distinct = posts.distinct()
    return distinct.select(
        "feed", "source_file", read_bigint(F.col("post_id")).alias("post_id"),
        *_cleaned_columns(distinct), "ingested_at")


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per (source_stem, post_id): the JSON copy first, then the earliest ingest.

    ``copies`` counts every stored row, replays included; ``feeds`` lists the
    feeds the post arrived through.
    """
    cleaned = posts.select(
        file_stem(F.col("source_file")).alias("source_stem"), "post_id", "feed", "ingested_at",
        *_cleaned_columns(posts))
    preference = F.struct(F.col("feed") != "json", ntz_micros(F.col("ingested_at")), *[F.col(c) for c in POST_VALUES])
    chosen = F.min_by(F.struct(*POST_VALUES), preference)
    return (cleaned.groupBy("source_stem", "post_id")
            .agg(chosen.alias("p"), F.min("ingested_at").alias("first_ingested_at"),
                 F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("feed")).alias("feeds"))
            .select("source_stem", "post_id", *[F.col("p." + c).alias(c) for c in POST_VALUES],
                    "first_ingested_at", "copies", "feeds"))


def reconcile_post_feeds(posts: DataFrame) -> DataFrame:
    """Classify each post as match, mismatch, conflict, json_only or txt_only.

    Equal copies of a post are brought together first.  Only a row without an
    equal one can be part of a mismatch, so only its values are sent on.
    """
    content = ["source_stem", "post_id", *POST_VALUES]
    stemmed = posts.withColumn("source_stem", file_stem(F.col("source_file")))
    (rows,) = partition_together(content, stemmed, rows_per_task=30_000)
    # With a struct to keep, Spark groups sorted rows, and that order serves the next grouping too; hash tables would need more memory.
    copies = rows.distinct().groupBy(*content).agg(
        F.count_if(F.col("feed") == "json").alias("json"), F.count_if(F.col("feed") == "txt").alias("txt"),
        F.any_value(F.struct(*POST_VALUES)).alias("values"))
    per_post = copies.groupBy("source_stem", "post_id").agg(
        F.sum("json").alias("json_rows"), F.sum("txt").alias("txt_rows"),
        F.any_value(F.when((F.col("json") == 1) & (F.col("txt") == 0), F.col("values")), True).alias("j"),
        F.any_value(F.when((F.col("json") == 0) & (F.col("txt") == 1), F.col("values")), True).alias("t"))
    differs = F.array_compact(F.array(*[
        F.when(~F.col("j." + c).eqNullSafe(F.col("t." + c)), F.lit(c)) for c in sorted(POST_VALUES)]))
    status = (F.when(F.col("json_rows") == 0, "txt_only").when(F.col("txt_rows") == 0, "json_only")
              .when((F.col("json_rows") > 1) | (F.col("txt_rows") > 1), "conflict")
              .when(F.size(differs) == 0, "match").otherwise("mismatch"))
    return per_post.select(
        "source_stem", "post_id", "json_rows", "txt_rows", status.alias("status"),
        F.when(status == "mismatch", differs).otherwise(F.array().cast("array<string>")).alias("differing"))


def flatten_tags(posts: DataFrame) -> DataFrame:
    return posts.select("feed", "source_file", "post_id", F.array_join("tags", ", ").alias("tags_text"))


def hashtag_counts(distinct_posts: DataFrame) -> DataFrame:
    """Distinct posts per (day, hashtag) written in the content."""
    tagged = distinct_posts.where(F.col("posted_at").isNotNull()).select(
        F.to_date("posted_at").alias("day"), F.explode(hashtags(F.col("content"))).alias("hashtag"))
    return tagged.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts"))


def mention_edges(distinct_posts: DataFrame) -> DataFrame:
    """Who mentions whom, weighted by the number of distinct posts."""
    src = F.lower(F.trim("username"))
    edges = distinct_posts.where(F.col("username").isNotNull()).select(
        src.alias("source_user"), F.explode(mentions(F.col("content"))).alias("target_user"))
    return (edges.where(F.col("source_user") != F.col("target_user"))
            .groupBy("source_user", "target_user").agg(F.count(F.lit(1)).alias("posts")))


def engagement_by_platform_daily(distinct_posts: DataFrame) -> DataFrame:
    base = distinct_posts.where(F.col("platform").isNotNull() & F.col("posted_at").isNotNull())
    agg = base.groupBy(F.to_date("posted_at").alias("day"), "platform").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("likes", "comments", "shares")])
    engagement = F.col("likes") + F.col("comments") + F.col("shares")
    return agg.select("day", "platform", "posts", "likes", "comments", "shares",
                      engagement.alias("engagement"), (engagement / F.col("posts")).cast("double").alias("avg_engagement"))


def _engagement() -> Column:
    return sum((F.coalesce(F.col(x), F.lit(0)) for x in ("likes", "comments", "shares")), F.lit(0))


def top_users_by_engagement(distinct_posts: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most engagement; a top-k report, so the limit is the feature."""
    per_user = (distinct_posts.where(F.col("username").isNotNull())
                .groupBy(F.lower(F.trim("username")).alias("username"))
                .agg(F.count(F.lit(1)).alias("posts"), F.sum(_engagement()).cast("bigint").alias("engagement")))
    top = per_user.orderBy(F.col("engagement").desc(), F.col("username")).limit(k)
    w = Window.orderBy(F.col("engagement").desc(), F.col("username"))
    return top.select(F.row_number().over(w).alias("rank"), "username", "posts", "engagement")


def late_post_arrivals(posts: DataFrame, threshold_hours: int = 2) -> DataFrame:
    """Per post file: rows staged more than ``threshold_hours`` after the file's hour."""
    hour = file_hour(F.col("source_file"))
    delay = ntz_micros(F.col("ingested_at")) - ntz_micros(hour)
    stamped = posts.select("feed", "source_file", delay.alias("delay")).where(F.col("delay").isNotNull())
    late = F.col("delay") > F.lit(threshold_hours * 3600 * 1_000_000)
    return (stamped.groupBy("feed", "source_file")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                 F.floor(F.max("delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"))
            .where(F.col("late_rows") > 0))
