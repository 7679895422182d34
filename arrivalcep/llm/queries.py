"""The corpus operators as jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalcep.llm import (
    alignment, bpe, decontamination, fingerprints, jaccard_join, language_id, line_dedup, quality, substring_dedup, surrogates,
    token_files,
)
from arrivalcep.llm.documents import read_table, texts_of
from arrivalcep.session import shared_dir

#: A document is predicted good from this score on.
GOOD_FROM = 0.3


def _fold(folds: int, id_col: str = "doc_id") -> Column:
    return F.crc32(F.col(id_col).cast("string")) % folds


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_file() -> str:
    """The vocabulary of pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _run_folder(spark: SparkSession, job: str) -> str:
    return f"{shared_dir(spark)}/corpus/{job}/run={uuid.uuid4().hex}"


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has, and how many lines went."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs, removed_col="n_removed")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.train(docs, labels.where(_fold(5) != 0))
    texts = texts_of(docs).withColumnRenamed("id", "doc_id")
    scored = texts.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.quality_score(texts, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def edit_sensitive_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last half is the next document's beginning."""
    pairs = fingerprints.with_next(texts_of(read_table(spark, folder, "documents")))
    edited = pairs.withColumn("edited", fingerprints.swapped_half(F.col("text"), F.col("next.text")))
    printed = edited.select(
        "id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "print",
        F.col("next.print").alias("next_print"), fingerprints.fingerprint(F.col("edited")).alias("edited_print"),
    )
    return printed.select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, and all that it mixes; a third of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs.where(_fold(3) != 1))
    texts = texts_of(docs).withColumnRenamed("id", "doc_id")
    mixed = texts.select("doc_id", (_fold(3) == 1).alias("held_out"), language_id.languages(texts, model).alias("mixture"))
    lang, share = language_id.main_language(F.col("mixture"))
    return mixed.select("doc_id", "held_out", lang.alias("lang_pred"), share.alias("score"), "mixture")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encode, decode = bpe.encoder(spark, tokenizer_file()), bpe.decoder(spark, tokenizer_file())
    ids = texts_of(read_table(spark, folder, "documents")).select("id", encode(F.col("text")).alias("ids"))
    return ids.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def personal_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data and secrets.

    ``SURROGATE_KEY`` holds the secret; without it each run draws a key of its own.
    """
    secret = os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)
    return surrogates.with_surrogates(read_table(spark, folder, "documents"), secret).withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document whose 4-word shingles are 85 % alike."""
    groups = jaccard_join.similar_groups(read_table(spark, folder, "documents"), shingle_words=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item that a document contains, and how much of it."""
    found = decontamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    share = F.col("n_shared") / F.col("n_shingles")
    return found.select(F.col("id").alias("doc_id"), "item_id", "n_shingles", "n_shared", share.alias("containment"))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without bytes in strings of 100 bytes that start earlier."""
    left = substring_dedup.remaining_bytes(read_table(spark, folder, "documents"), length=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.withColumn("n_removed", removed).select(
        F.col("id").alias("doc_id"), (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokens_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies group in every document, and how well the corpus supports their links."""
    place = _run_folder(spark, "alignment")
    alignment.linked_ids(read_table(spark, folder, "documents"), tokenizer_file(), piece_file()).write.parquet(f"{place}/linked")
    linked = spark.read.parquet(f"{place}/linked")
    alignment.correspondences(linked).write.parquet(f"{place}/correspondences")
    support = alignment.link_support(linked, spark.read.parquet(f"{place}/correspondences"))
    return linked.join(support, "id").select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary files, and read back where each lies and its checksum."""
    place = _run_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, folder, "documents"), place, tokenizer_file())
    return token_files.read_token_files(spark, place).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
