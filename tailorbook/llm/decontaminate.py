"""Finding benchmark items inside documents, by MinHash containment and an exact check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailorbook.llm.text import flagged, words
from tailorbook.sources.publish import stage

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Sketch rows that are sent to every executor (24 bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
# Shingles of candidate items that are checked beside a document at once; more go in further rows.
CHECKED_SHINGLES = 1_000_000


def _words(text: Column) -> Column:
    return words(F.translate(F.lower(text), PUNCTUATION, " " * len(PUNCTUATION)))


def _shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """``text`` replaced by ``shingles``: the hashes of its word shingles in order, repeats included.

    Use ``explode_outer`` on them: Spark moves the filter that ``explode`` implies below the words, and would
    then split the text again for each shingle.
    """
    shingle = lambda i: F.xxhash64(*(F.get(F.col("words"), i + k) for k in range(shingle_words)))
    return (df.withColumn("words", _words(F.col("text"))).drop("text")
            .withColumn("shingles", F.when(F.size("words") >= shingle_words, F.transform(
                F.sequence(F.lit(0), F.size("words") - shingle_words), shingle)))
            .drop("words"))


def sketches(items: DataFrame, containment: float) -> DataFrame:
    """(item_id, hash): the smallest shingle hashes of each item, a MinHash sketch sized by its class.

    A class holds the items with 2^c to 2^(c+1) - 1 distinct shingles. Its sketches take more hashes than
    an item of the class can miss and still be contained, so a containing document has one of them.
    """
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    size = (F.floor((1 - containment) * largest + 1e-9) + 1).cast("int")
    return items.select("item_id", F.explode(F.slice(F.sort_array("shingles"), F.lit(1), size)).alias("hash"))


def contaminated(docs: DataFrame, benchmark: DataFrame, *, shingle_words: int = 5,
                 containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment): benchmark items of which a document holds most shingles.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text). Words are compared in lower case and
    without ASCII punctuation. An item counts as contained when the document holds at least
    ``containment`` of its distinct shingles of ``shingle_words`` words, wherever they stand.

    Items or documents with fewer words than a shingle, null texts among them, match nothing; neither do
    rows without an id. Repeated rows give one result. Empty tables give an empty result.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = stage(
        _shingles(benchmark.select("item_id", "text").where("item_id is not null"), shingle_words)
        .withColumn("shingles", F.array_distinct("shingles")).distinct()).where("shingles is not null")
    sketch = stage(sketches(items, containment))
    small = sketch.count() <= BROADCAST_ROWS
    hits = stage(_shingles(docs, shingle_words).select("doc_id", F.explode_outer("shingles").alias("hash"))
                 .join(F.broadcast(sketch) if small else sketch, "hash").select("doc_id", "item_id").distinct())
    hits = hits.join(items, "item_id")
    parts = (hits.groupBy("doc_id").agg(F.sum(F.size("shingles")).alias("asked"))
             .select("doc_id", F.ceil(F.col("asked") / CHECKED_SHINGLES).alias("parts")))
    asked = (hits.join(parts, "doc_id")
             .groupBy(F.col("doc_id").alias("asked_id"), F.pmod(F.xxhash64("item_id"), "parts").alias("part"))
             .agg(F.collect_list(F.struct("item_id", "shingles")).alias("items")))
    held = lambda item: F.struct(item["item_id"].alias("item_id"), (
        F.size(F.array_intersect(item["shingles"], F.col("shingles"))) / F.size(item["shingles"])).alias("containment"))
    return (_shingles(docs.join(asked, F.col("doc_id") == F.col("asked_id")), shingle_words)
            .select("doc_id", F.when(F.col("shingles").isNotNull(), F.transform("items", held)).alias("held"))
            .select("doc_id", F.explode_outer("held").alias("held"))
            .select("doc_id", "held.*").where(F.col("containment") >= containment).distinct())


def decontaminate(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """``docs`` without those that contain a benchmark item; rows without an id stay."""
    return flagged(docs, contaminated(docs, benchmark, **limits).select("doc_id"), "left_anti")
