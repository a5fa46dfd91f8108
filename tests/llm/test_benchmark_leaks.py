import random

import numpy as np
from pyspark.sql import functions as F

from quayside.llm.benchmark_leaks import leaked_items, tiles
from tests.llm.conftest import prose


def slow_coverage(item, text, least):
    """Greedy string tiling by its definition: mark the longest free common run until none is long enough."""
    free_item, free_text, total = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                k = 0
                while a + k < len(item) and b + k < len(text) and item[a + k] == text[b + k] and free_item[a + k] and free_text[b + k]:
                    k += 1
                best = max(best, (k, -a, -b))
        size, a, b = best[0], -best[1], -best[2]
        if size < least:
            return total
        free_item[a:a + size] = free_text[b:b + size] = [False] * size
        total += size


def test_tiles_cover_as_much_as_the_definition_says():
    draw = random.Random(3)
    for _ in range(60):
        item = [draw.randrange(9) for _ in range(draw.randrange(5, 30))]
        parts = [item[k:k + 8] for k in range(0, len(item), 8)]
        draw.shuffle(parts)
        text = [draw.randrange(9) for _ in range(10)] + sum(parts, []) + [draw.randrange(9) for _ in range(10)]
        found = tiles(np.array(item, np.uint64), np.array(text, np.uint64), 3)
        for size, a, b in found:
            assert item[a:a + size] == text[b:b + size] and size >= 3
        assert abs(sum(f[0] for f in found) - slow_coverage(item, text, 3)) <= 3


def test_reordered_passages_are_found_and_others_left_alone(spark, odd_docs, no_docs):
    items = [(1, prose(50, 40)), (2, prose(51, 30)), (3, None), (4, "a b"), (5, "")]
    words = items[0][1].split()
    docs = [(1, prose(60, 90) + " " + items[0][1].upper() + prose(61, 50)), (2, " ".join(words[20:] + ["x", "y"] + words[:20])), (3, prose(62, 300)),
            (4, " ".join(words[:10])), (5, f"{items[1][1]} {items[0][1]}"), (6, None), (7, "a b")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = {r.doc_id: sorted(m["item"] for m in r.found) for r in frame.select("doc_id", leaked_items(benchmark, F.col("text")).alias("found")).collect()}
    assert found == {1: [1], 2: [1], 3: [], 4: [], 5: [1, 2], 6: [], 7: []}
    assert odd_docs.select(F.size(leaked_items(benchmark, F.col("text"))).alias("n")).agg(F.sum("n")).first()[0] == 0
    assert no_docs.select(leaked_items(benchmark.limit(0), F.col("text"))).count() == 0
