"""Prepares the documents table for training: poor documents, common lines and near copies go, the rest is packed."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.jobs import table, tokenizer_file
from tradelake.llm.line_dedup import drop_repeated_lines
from tradelake.llm.packing import pack_documents
from tradelake.llm.quality import quality_score, train_quality_model
from tradelake.llm.simhash import near_duplicates
from tradelake.runtime import checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject. It learns from all labels; without any, all stay."""
    model = train_quality_model(docs, table(spark, sf_dir, "labels"))
    return docs.where(F.coalesce(quality_score(docs, model), F.lit(1.0)) >= 0.5)


def one_row_each(docs: DataFrame, key: Column) -> DataFrame:
    """One whole ``row`` for each value of ``key``: the one with the smallest id, then text. A NULL id comes after all others.

    Rows are compared before they are shuffled, so a value that most rows share is no burden for one task.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text", *others)
    return docs.groupBy(key.alias("key")).agg(F.min(row).alias("row"))


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, without the lines that ten or more of them share; ``n_chars`` follows the new text.

    Copies go first, as their lines would pass for common ones. A common line stays in the first document that has it,
    so of many texts that differ in a few words one is left whole.
    """
    texts = one_row_each(docs, F.md5("text")).select("row.*").select(docs.columns)
    kept = drop_repeated_lines(texts, min_docs=10, min_chars=1, whole_first=True)
    changed = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Ids may be NULL or name several texts."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.md5("text").alias("text"))
    groups = near_duplicates(docs.select(key.alias("key"), "text"), shingle_words=4, radius=4, id_col="key")
    chosen = groups.select(F.col("component_id").alias("key")).distinct()
    return one_row_each(docs, key).join(chosen, "key", "left_semi").select("row.*").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the remaining documents in sequences of 1024 ids, with their ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_common_lines),
    ("simhash near-dedup", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written to the shared folder and read by the next."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
