"""From raw documents to training windows: the cleaning steps in order, each written before the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tailorbook.llm import decontaminate, line_dedup, packing, quality_rules, queries, simhash
from tailorbook.sources.publish import work_dir
from tailorbook.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sites share; ``n_chars`` follows the text."""
    return line_dedup.cleaned(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, bits=3)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, cut into windows of 4096 tokens."""
    return packing.pack(docs, queries.word_tokenizer(), length=4096, end_id=2)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", remove_boilerplate),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed windows.

    Each result is written under the shared working folder and read again, so that a stage never runs
    twice and a lost executor costs no more than the stage at work.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
