"""The operators over the tables of a folder, with production settings.

Each function takes ``(spark, directory)``; tokenizer files are looked for in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasegate.llm import byte_bpe, chat_format, language_id, near_duplicates, ngram_join, packing, secret_scan, token_counts, token_quality, vector_search, warc, whitening
from releasegate.llm.tables import new_folder, read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, directory: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicates.near_duplicates(read_table(spark, directory, "documents"))


def archived_pages(spark: SparkSession, directory: str) -> DataFrame:
    """Write every page to web archives and read their records back."""
    folder = new_folder(spark, "archive")
    warc.write_archive(read_table(spark, directory, "pages"), folder)
    return warc.read_archive(spark, folder, keep_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Token ids of every document, digested, and the text decoded from them."""
    encoded = byte_bpe.encode_texts(read_table(spark, directory, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, directory: str) -> DataFrame:
    """Secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, directory, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def nearest_vectors(spark: SparkSession, directory: str) -> DataFrame:
    """Five best matches of every fiftieth vector."""
    return vector_search.top_k(read_table(spark, directory, "embeddings"))


def rendered_chats(spark: SparkSession, directory: str) -> DataFrame:
    """Every conversation that is not the beginning of a longer one, rendered."""
    return chat_format.format_chats(read_table(spark, directory, "conversations"))


def document_quality(spark: SparkSession, directory: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return token_quality.text_quality(read_table(spark, directory, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_token_counts(spark: SparkSession, directory: str) -> DataFrame:
    """Token count of every document."""
    return token_counts.token_counts(read_table(spark, directory, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Training sequences that hold every document."""
    return packing.pack_documents(read_table(spark, directory, "documents"))


def document_languages(spark: SparkSession, directory: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = read_table(spark, directory, "documents")
    return language_id.identify(docs, language_id.learn(docs.where(~language_id.held_out())))


def whitened_vectors(spark: SparkSession, directory: str) -> DataFrame:
    """Leading whitened components of every vector."""
    found = whitening.whitened_components(read_table(spark, directory, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def similar_document_classes(spark: SparkSession, directory: str) -> DataFrame:
    """Class of documents with nearly the same three-word shingles, for every document."""
    return ngram_join.similar_documents(read_table(spark, directory, "documents"))
