"""Cleans a corpus of documents step by step and encodes what is left for training.

Every stage reads what the one before it wrote and works on all of it:

1. drop documents that the quality rules reject;
2. keep one document of each group of near copies;
3. cut passages that an earlier document already has;
4. drop documents that hold passages of the benchmark;
5. encode the rest as SentencePiece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.llm import decontamination, quality_rules, repeated_passages, sentence_pieces, similar_sets
from loopstock.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar_sets.keep_one_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that stand earlier in the corpus."""
    return repeated_passages.cut_repeats(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten-word passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, token_ids`` with the public vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        # Written here, where workers get little text at a time.
        return materialize(sentence_pieces.encode_texts(docs, file.read()), "token-ids")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``, each written and read again before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
