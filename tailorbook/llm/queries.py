"""The text operators applied to a folder's tables, with production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailorbook.llm import (
    decontaminate, filter_audit, language, licenses, line_dedup, packing, phrases, pieces, quality_rules, simhash,
    substring_dedup, toxicity, training_order)
from tailorbook.sources.publish import work_dir
from tailorbook.sources.tables import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_rules.quality_rules(read_table(spark, folder, "documents"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text after cross-site boilerplate lines are removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.line_dedup(docs)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and its group of near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains, and how much of them."""
    return decontaminate.contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def word_tokenizer() -> str:
    """The tokenizer file for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training windows of 4096 tokens, with a checksum of its ids."""
    packed = packing.pack(read_table(spark, folder, "documents"), word_tokenizer(), length=4096, end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words that repeat, and a hash of the rest."""
    return substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"), window=35)


def held_out() -> Column:
    """One document in five, by a checksum of its id, is held out from all training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "passages")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license statements in every document."""
    return licenses.license_scan(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from the documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of 2048 token ids, written as binary shards in training order; returns their index."""
    path = f"{work_dir(spark)}/training-order-{uuid.uuid4().hex}"
    return training_order.write_shards(read_table(spark, folder, "documents"), word_tokenizer(), path, length=2048)


def piece_model() -> str:
    """The merge vocabulary of pieces, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """How many pieces every document has, with hashes of their ids and of the text decoded from them."""
    encoded = pieces.encode_and_decode(read_table(spark, folder, "documents"), piece_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source, in each order that they can run in."""
    return filter_audit.filter_audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return phrases.collocations(read_table(spark, folder, "documents"))
