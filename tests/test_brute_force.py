"""Jobs without a SQL statement, checked against plain-Python brute force or their stated laws."""

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from quayside.plans import posts


def _components(pairs, nodes):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def _shingles(text, size=3):
    words = [w for w in re.split(r"[^\w]+|_", (text or "").lower()) if w]
    if len(words) < size:
        return frozenset([" ".join(words)])
    return frozenset(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))


def test_sample_is_seeded_and_sized(spark, sf_dir):
    a = posts.sample_posts_by_platform(spark, sf_dir)
    b = posts.sample_posts_by_platform(spark, sf_dir)
    assert sorted(map(tuple, a.select("source_stem", "post_id").collect())) == \
        sorted(map(tuple, b.select("source_stem", "post_id").collect()))
    other = posts.sample_posts_by_platform(spark, sf_dir, seed=8)
    assert a.select("source_stem", "post_id").exceptAll(other.select("source_stem", "post_id")).count() > 0
    n = dict(posts.dedupe_posts(spark, sf_dir).where(F.col("platform").isNotNull()).groupBy("platform").count().collect())
    k = dict(a.groupBy("platform").count().collect())
    for p, total in n.items():
        assert abs(k.get(p, 0) - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 2


def test_top_hashtags_are_exact_top_ten(spark, sf_dir):
    dp = posts.dedupe_posts(spark, sf_dir).select("content").collect()
    counts = Counter(t for r in dp for t in {m.lower() for m in re.findall(r"#([A-Za-z0-9_]+)", r.content or "")})
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.hashtag, r.posts_estimate) for r in posts.approx_top_hashtags(spark, sf_dir).collect()]
    assert sorted(got) == sorted(top)
