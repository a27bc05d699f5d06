"""From raw documents to packed training sequences.

Stages run in order over what the one before kept: toxic documents go, then
those of low quality, then all but one of each group of near copies, then those
that contain benchmark items; the rest is packed. Each stage is written to the
shared folder and read again, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import cotraining, decontaminate, packing, severity, simhash
from pitwall.llm.common import store
from pitwall.llm.queries import tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic; a NULL text is harmless."""
    model = severity.fit_severity(docs, _table(spark, sf_dir, "labels").select("doc_id", "toxic"))
    return severity.with_severity(docs, model, prefix="_").where("NOT _toxic").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than not."""
    model = cotraining.fit_quality(docs, _table(spark, sf_dir, "labels").select("doc_id", "quality"))
    return cotraining.with_quality(docs, model, prefix="_").where("_kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.without_items(docs, decontaminate.question_and_answer(_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of each document lie in the training sequences."""
    return packing.packed_documents(docs, tokenizer_file(), max_tokens=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
