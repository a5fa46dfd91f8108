"""Prepare a corpus for training: from raw documents to token numbers.

Each stage takes the documents that the one before it kept, written to and read
from Parquet, so that a stage can be repeated alone and a lost executor costs no
earlier work.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import benchmark_leaks, bpe, near_duplicates, quality_rules, repeated_passages
from quayside.session import run_dir, setting, ship_package
from quayside.sources.tables import read_table


# Texts that go to Python at once.  Spark's default of 10,000 takes tens of megabytes, several times over, in each task.
BATCH_TEXTS = "1000"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the weighted quality rules reject."""
    ship_package(spark)
    return quality_rules.judge_texts(docs, result="_quality").where("_quality.kept").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    ship_package(spark)
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which no word is left go."""
    ship_package(spark)
    cut = repeated_passages.without_repeats(docs, result="_kept").where("_kept.n_removed = 0 or _kept.n_removed < _kept.n_words")
    changed = F.col("_kept.n_removed") > 0
    return cut.withColumns({"text": F.when(changed, F.col("_kept.text")).otherwise(F.col("text")),
                            "n_chars": F.when(changed, F.char_length("_kept.text").cast("long")).otherwise(F.col("n_chars"))}) \
        .select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold half of a benchmark item or more."""
    ship_package(spark)
    found = benchmark_leaks.leaked_items(read_table(spark, sf_dir, "benchmark"), F.col("text"))
    return docs.withColumn("_found", found).where(F.size("_found") == 0).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token numbers, with the tokenizer ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    ship_package(spark)
    coder = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coder.encode(docs).select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; the result of each is kept below the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    return docs
