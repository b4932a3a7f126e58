"""Preparing a corpus for training: stages that each read what the one before
has kept, from raw documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkyard.llm.language_id import identify, train
from sparkyard.llm.near_dup import near_duplicates
from sparkyard.llm.packing import pack_documents
from sparkyard.llm.queries import table, tokenizer_file
from sparkyard.llm.secret_scan import discovery_limits, redacted
from sparkyard.llm.suffix_dedup import without_repeats
from sparkyard.session import shared_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language model fits."""
    return identify(docs, train(docs)).filter("accepted").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Rows that repeat a
    doc_id are one document, with the text that sorts first. Rows without a
    doc_id can't be grouped and stay."""
    named = docs.filter("doc_id is not null")
    kept = near_duplicates(spark, named).filter("kept").select("doc_id").distinct()
    first = F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit("")))
    # Texts are shuffled once: the join leaves them where the grouping needs them.
    single = named.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(first.alias("row")).select("row.*")
    return single.unionByName(docs.filter("doc_id is null"))


def unrepeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once. What is left of a character cut
    in two is dropped; documents without any text left go."""
    left = without_repeats(spark, docs)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(
        F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    return (left.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .filter((F.col("n_removed") == 0) | (F.trim("text") != "")).select(*docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets."""
    clean = redacted(docs, discovery_limits(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", unrepeated_text),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``. Each result is stored before the next stage."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
