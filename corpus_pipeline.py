"""From raw documents to packed training sequences, in stages that each write a table.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the one before it kept.
All stages but the last keep every column, other columns than those of documents too. Rows that
repeat an id and a text share their fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import language_id, near_dedup, packing, quality_rules, secret_scan
from jobsift.llm.chunks import tokenizer_file
from jobsift.session import new_run_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents have.

    Null and empty texts and those without a letter go.
    """
    return language_id.keep_identified(docs)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; null, empty and short texts don't."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; rows without an id and texts without words all stay."""
    return near_dedup.without_near_duplicates(docs)


def no_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with passwords, keys and tokens replaced in their texts; a null text stays null."""
    return secret_scan.redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences; a null or empty text is one separator."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("secrets", no_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_folder(spark, "corpus")
    for n, (name, stage) in enumerate(STAGES):
        path = f"{out}/{n}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
