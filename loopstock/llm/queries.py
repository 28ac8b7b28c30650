"""The text operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopstock.llm import (
    byte_network,
    collocations,
    context_trees,
    decontamination,
    pivot_index,
    quality_rules,
    repeated_passages,
    sentence_pieces,
    similar_sets,
    source_divergence,
    token_counts,
    token_files,
    warc,
)
from loopstock.llm.expressions import text_key
from loopstock.session import materialize, run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = quality_rules.report(docs)
    base_failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("rejected_by").isNull()).alias("kept"),
        "rejected_by",
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize every document into binary token files; return where each document's ids stand in them."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return token_files.tokenize_corpus(table(spark, folder, "documents"), file.read())


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back and report each record and its payload."""
    path = run_folder(spark, "warc")
    warc.write_archive(table(spark, folder, "pages"), path, captured_at="2025-01-01T00:00:00Z")
    records = materialize(
        warc.read_archive(spark, path).select(
            "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
        ),
        "warc-records",
    )
    return warc.restore(records, "payload_bytes")


def token_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the unigram reading of a public vocabulary."""
    pieces = token_counts.vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(table(spark, folder, "documents"), pieces)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and which items they come from."""
    docs = table(spark, folder, "documents")
    hits = decontamination.contamination(docs, table(spark, folder, "benchmark")).withColumnsRenamed(
        {"doc_id": "hit_id", "text_key": "hit_key"}
    )
    counted = docs.select(
        "doc_id", text_key().alias("text_key"), F.size(decontamination.plain_words(F.col("text"))).cast("long").alias("n_words")
    )
    same = counted["doc_id"].eqNullSafe(hits["hit_id"]) & (counted["text_key"] == hits["hit_key"])
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with the text that decoding them gives back."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = sentence_pieces.encode_texts(table(spark, folder, "documents"), model)
    return sentence_pieces.decode_ids(encoded, model).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "text")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeated passages cover, and a digest of what is left without them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many word shingles and links it has."""
    groups = similar_sets.group_similar(table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def part_of(parts: int) -> Column:
    """A stable part from 0 to ``parts`` - 1 for each document id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality; a fifth of the ids is never trained on."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    network = byte_network.train_on(docs, labels.filter(part_of(5) != 0), "quality")
    return byte_network.score_texts(docs, network).select(
        "doc_id", (part_of(5) == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a byte model and a word model of the corpus.

    A seventh of the ids is held out: scored, but not learned from.
    """
    return context_trees.score_texts(table(spark, folder, "documents"), part_of(7) == 2)


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that belong together most, for every language."""
    return collocations.collocations(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return pivot_index.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
