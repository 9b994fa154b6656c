"""Jobs over a folder of stored tables; each takes ``(spark, folder)`` and returns one row per document.

Texts and item ids that would make rows large are returned as SHA-256 digests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    ball_hashing,
    collocations,
    decontaminate,
    importance,
    jaccard_join,
    kd_sharding,
    language_id,
    line_dedup,
    order_minhash,
    piece_codec,
    pii,
    suffix_tree_lm,
    toxicity,
)
from tidemark.llm.text import in_fold
from tidemark.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie inside benchmark passages, and whether it is contaminated."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest are marked as held out."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = language_id.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how near they are to each other."""
    compared = order_minhash.edit_sensitivity(read_table(spark, folder, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        order_minhash.to_text(F.col("fingerprint")).alias("fingerprint"),
        order_minhash.to_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, as spans and counts by kind."""
    found = read_table(spark, folder, "documents").select("doc_id", pii.find_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["order"] < len(pii.BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind.name) for kind in pii.BASE_KINDS],
        F.sha2(pii.describe(base), 256).alias("base_sha256"),
        pii.describe(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda s: s["score"])).alias("top_score"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them; the rest are marked as held out."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(documents.select("doc_id", "text"), labels)
    score = toxicity.toxicity(F.col("text"), model)
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places all documents in 16 shards of near equal bytes, with similar metadata side by side."""
    placed = kd_sharding.shard(read_table(spark, folder, "documents"), shards=16)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with one occurrence left of every repeated or nearly repeated line."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text.

    ``model_file`` defaults to the 32,000-piece model in the folder that TOKENIZER_DIR names.
    """
    model = Path(model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)).read_bytes()
    documents = read_table(spark, folder, "documents")
    ids = documents.select("doc_id", "text", piece_codec.encode(F.col("text"), model).alias("ids"))
    same = piece_codec.decode(F.col("ids"), model).eqNullSafe(F.col("text"))
    return ids.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_ids"), "ids", same.alias("decodes_to_text"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them; the rest are marked as held out."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 10, 0)
    return suffix_tree_lm.score(documents, ~held_out).withColumn("held_out", held_out)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that have at least four fifths of their five-word shingles in common."""
    return jaccard_join.similar_groups(read_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws a tenth of the documents, those that look most like the benchmark's texts."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits or fewer."""
    return ball_hashing.near_duplicates(read_table(spark, folder, "documents"))
