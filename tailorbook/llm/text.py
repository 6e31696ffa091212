"""Shared text columns: words, lines and their hashes, built from Spark's own functions."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space, the separators between words.
SPACES = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """Array of the words of a text: the longest runs without ASCII white space."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def has_word(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACES)) != ""


def lines(text: Column) -> Column:
    """One struct (hash, words) per line: the hash of its lower-cased words, and their count."""
    split = F.transform(F.split(text, "\n"), lambda line: words(F.lower(line)))
    return F.transform(split, lambda w: F.struct(F.xxhash64(w).alias("hash"), F.size(w).alias("words")))


def without_lines(split: Column, gone: Column) -> Column:
    """The text of the lines ``split`` without those at the positions in ``gone``, which are sorted."""
    # The stretches between removed lines: from after each one (or the start) up to the next (or the end).
    starts = F.concat(F.array(F.lit(-1)), gone)
    stretch = lambda last, i: F.slice(
        split, last + 2, F.coalesce(F.get(gone, i), F.array_size(split)) - last - 1)
    return F.array_join(F.flatten(F.transform(starts, stretch)), "\n")


def fresh(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def flagged(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``docs`` joined (``left_semi`` or ``left_anti``) with the ids in the only column of ``ids``."""
    key = fresh(docs, "flagged_id")
    ids = ids.toDF(key)
    return docs.join(ids, docs["doc_id"] == ids[key], how)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000):
    """Jobs started inside send texts to Python in batches of ``rows``, which bounds the memory of long texts."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)
