"""Jobs over the tables ``documents``, ``labels``, ``pages`` and ``benchmark`` of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (benchmark_leaks, bpe, collocations, html_text, language, near_duplicates, quality_rules, repeated_bytes,
                          repeated_passages, text_models)
from quayside.session import ship_package
from quayside.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, folder, "documents")


def _part(parts: int) -> Column:
    """A stable part number of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the weighted quality rules keep, with the counts behind the base rules."""
    judged = quality_rules.judge_texts(_documents(spark, folder).select("doc_id", "text"))
    return judged.select("doc_id", *(F.col("quality")[name].alias(name) for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")))


def _labelled(spark: SparkSession, folder: str, docs: DataFrame, label: str) -> DataFrame:
    """Labelled documents of two of three parts; the third is held out."""
    labels = read_table(spark, folder, "labels").where(_part(3) != 1).select("doc_id", label)
    return docs.join(labels, "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; a third of the documents is never learned from."""
    docs = _documents(spark, folder).select("doc_id", "text")
    scores = text_models.score_toxicity(docs, _labelled(spark, folder, docs, "toxic"))
    return scores.select("doc_id", (_part(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; a third of the documents is never learned from."""
    docs = _documents(spark, folder).select("doc_id", "text", "n_chars")
    scores = text_models.score_quality(docs, _labelled(spark, folder, docs, "quality"))
    return scores.select("doc_id", (_part(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is never learned from."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(_part(4) != 2))
    found = docs.select("doc_id", language.predicted_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score")


def token_round_trips(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its token numbers and of the text they decode to.

    ``tokenizer`` is the path of a tokenizer file; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    coder = bpe.Tokenizer(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = coder.encode(_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return coder.decode(encoded, drop_numbers=True) \
        .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length."""
    ship_package(spark)
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", html_text.extracted_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item's words in shared runs, one row for each such item."""
    found = benchmark_leaks.leaked_items(read_table(spark, folder, "benchmark"), F.col("text"))
    return _documents(spark, folder).select("doc_id", found.alias("found")) \
        .select("doc_id", F.explode("found").alias("found")) \
        .select("doc_id", F.col("found.item").alias("item_id"), "found.coverage", "found.tiles", "found.longest")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, and how many lie in passages that occur in an earlier document; digest of the rest."""
    kept = repeated_passages.without_repeats(_documents(spark, folder).select("doc_id", "text"), one_space=True)
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to, on shingles of four words; the smallest id of each is kept."""
    groups = near_duplicates.near_duplicate_groups(_documents(spark, folder), shingle=4)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"),
                         F.col("id").eqNullSafe(F.col("group")).alias("kept"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document, and how many lie in strings of 200 bytes that occur anywhere else; digest of the rest."""
    kept = repeated_bytes.without_repeated_bytes(_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.left", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, folder))
