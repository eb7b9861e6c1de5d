"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, directory)`` and returns what it keeps. Its
result is written to the shared folder and read again by the next stage, so a
lost executor never repeats more than the current stage. An empty table passes
through every stage, and repeated rows are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from releasegate.llm import language_id, near_duplicates, packing, secret_scan, token_quality
from releasegate.llm.queries import tokenizer_file
from releasegate.llm.tables import read_table, saved

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def keep_good_texts(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them."""
    return token_quality.good_texts(docs, tokenizer_file(VOCABULARY))


def keep_known_languages(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Drop documents unlike every language that the labelled documents teach, and name
    the language of those without a label. Null and empty texts have no language."""
    return language_id.with_language(docs, language_id.learn(docs.where(~language_id.held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Keep one document of each class of near duplicates. Null and empty texts stay."""
    return near_duplicates.without_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Replace secrets in the texts. Null and empty texts stay as they are."""
    return secret_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Pack the texts into training sequences by their token counts: each row is a piece
    of text with its language and its place. Null texts count as empty pieces."""
    return packing.pack_texts(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("quality rules", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, directory: str) -> DataFrame:
    """Packed sequences of the documents of ``directory``: the masked text of every
    piece, its language, and its sequence, slot and offset."""
    docs = read_table(spark, directory, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, directory), "stage")
    return docs
