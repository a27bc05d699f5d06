"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (cotraining, decontaminate, hard_negatives, hilbert, host_paths, packing, phrases,
                         quality_rules, sentencepieces, severity, simhash, suffix_tree, warc_zip)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary that documents are packed with, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, to keep one text of each."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, sign and repeat counts of every document and whether it reads like trusted text."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    ratios = quality_rules.log_ratios(docs, labels.where("quality = 1 AND toxic = 0").select("doc_id"))
    return quality_rules.judged(docs, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, equal ones once, and read back from them."""
    archives = warc_zip.write_archives(_table(spark, folder, "pages"), warc_zip.archive_folder(spark))
    return warc_zip.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen even shards of documents that agree in language, source and size, for skipping files."""
    placed = hilbert.sharded_documents(_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "hilbert", "lang", "source")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, which must not be trained on."""
    items = decontaminate.question_and_answer(_table(spark, folder, "benchmark"))
    return decontaminate.contained_items(_table(spark, folder, "documents"), items)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of nine tenths of them."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 10 != 0
    return suffix_tree.score_texts(_table(spark, folder, "documents"), learn)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = severity.fit_severity(docs, _table(spark, folder, "labels").select("doc_id", "toxic"))
    return severity.with_severity(docs, model).drop("text")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return host_paths.extract_main_text(pages).select(
        "page_id", "url", F.col("_text").alias("text"), F.length("_text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is worth training on, learnt from labels and unlabelled documents."""
    docs = _table(spark, folder, "documents")
    model = cotraining.fit_quality(docs, _table(spark, folder, "labels").select("doc_id", "quality"))
    return cotraining.with_quality(docs, model).select("doc_id", "quality_score", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return packing.packed_documents(_table(spark, folder, "documents"), tokenizer_file(), max_tokens=2048)


def mined_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, to train embeddings with.

    A seventh of the labels is moved on by one, so that searches also meet wrong labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepieces.token_digests(_table(spark, folder, "documents"), model)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return phrases.collocations(_table(spark, folder, "documents"))
