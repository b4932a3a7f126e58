"""The corpus operators as jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkyard.llm.centroid_clusters import clusters
from sparkyard.llm.chat_format import chat_digests, format_chats, message_records
from sparkyard.llm.common import stored
from sparkyard.llm.hash_forest import nearest
from sparkyard.llm.language_id import identify, train
from sparkyard.llm.line_cleaning import clean_lines
from sparkyard.llm.metric_search import exact_top_k
from sparkyard.llm.near_dup import near_duplicates
from sparkyard.llm.packing import pack_documents
from sparkyard.llm.piece_encoding import decode_pieces, encode_pieces
from sparkyard.llm.secret_scan import discovery_limits, scan
from sparkyard.llm.suffix_dedup import without_repeats
from sparkyard.llm.token_files import token_digests, write_token_files
from sparkyard.session import shared_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, write their ids in bit planes, and digest what
    the files hold."""
    path = shared_dir(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_digests(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of up to 2048 tokens."""
    return pack_documents(spark, table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 85 % of their shingles of three words."""
    return near_duplicates(spark, table(spark, data_dir, "documents"), words=3, percent=85)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with models that have seen none
    of the fifth whose doc_id is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    models = train(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def formatted_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Format all conversations, store them, and digest what was stored."""
    return chat_digests(stored(spark, format_chats(message_records(conversations), "conv_id"), "chats"))


def nearest_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    found = exact_top_k(vectors, vectors.filter("vec_id % 20 = 0"))
    return found.withColumn("score", F.col("score").cast("bigint"))


def nearest_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents."""
    docs = table(spark, data_dir, "documents")
    return scan(docs, discovery_limits(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur twice."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(spark, docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of all documents, and whether they decode to the text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    read = decode_pieces(encode_pieces(docs, model), model)
    return read.select("doc_id", F.size("ids").alias("n_tokens"), "ids", (F.xxhash64("text") == F.col("hash")).alias("restored"))


def judged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of all documents, and which are worth
    keeping once navigation, boilerplate and decoration are gone."""
    return clean_lines(table(spark, data_dir, "documents")).withColumn("clean_chars", F.length("clean_text")).drop("clean_text")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all vectors of 64 components."""
    return clusters(spark, table(spark, data_dir, "embeddings"))
