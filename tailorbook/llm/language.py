"""Telling the language of a text by character models with interpolated Kneser-Ney smoothing.

A model is a table of character grams. Only the grams that occur in the documents to judge are looked up in it, and
each distinct one once, so neither the models nor the texts need to fit anywhere as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailorbook.llm.text import small_batches
from tailorbook.sources.publish import stage

# Characters in a gram; four fit 64 bits at 16 bits each.
ORDER = 4
DISCOUNT = 0.75
TEXTS_AT_ONCE = 256
# Costs of this many grams and languages at most are sent to every task; more are joined by a shuffle.
MOST_COSTS = 8_000_000
_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The lower-cased words of a text between single spaces; empty without a letter."""
    plain = _NO_LETTERS.sub(" ", (text or "").lower())
    return f" {plain.strip()} " if any(c.isalpha() for c in plain) else ""


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The character grams of prepared texts, one per character after the first, and how many each text has."""
    sizes = np.array([max(0, len(text) - 1) for text in texts], np.int64)
    pad = " " * (ORDER - 2)
    points = np.frombuffer("".join(pad + text for text in texts if text).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = (points & 0xFFFF).astype(np.uint64)
    codes = np.zeros(max(0, len(points) - ORDER + 1), np.uint64)
    for i in range(ORDER):
        codes = codes << np.uint64(16) | points[i: i + len(codes)]
    inside = np.ones(len(codes), bool)  # grams that reach into the next text go
    ends = np.cumsum(sizes[sizes > 0] + ORDER - 1)[:-1]
    for i in range(1, ORDER):
        inside[ends - i] = False
    return codes[inside], sizes


def count_grams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over all texts of ``docs`` (lang, text); ``lang`` may be null."""
    def run(batches):
        for whole in batches:
            for i in range(0, len(whole), TEXTS_AT_ONCE):
                by: dict[str | None, list[str]] = {}
                batch = whole.slice(i, TEXTS_AT_ONCE)
                for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                    by.setdefault(lang, []).append(letters(text.as_py()))
                for lang, texts in by.items():
                    codes, counts = np.unique(grams(texts)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(counts)],
                        ["lang", "gram", "n"])

    return docs.select("lang", "text").mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def probabilities(counted: DataFrame, wanted: DataFrame, langs: Sequence[str]) -> DataFrame:
    """(lang, gram, p): the chance of the last character of each ``wanted`` gram (gram) after the others, in each of ``langs``.

    ``counted`` (lang, gram, n) is what the models are made of. From single characters up, each order gives a gram its
    discounted share of what followed its context, and leaves the rest to the order below. There, a gram counts as
    often as different characters stand before it.
    """
    levels = [counted]
    for size in range(ORDER - 1, 0, -1):
        levels.insert(0, levels[0].groupBy("lang", F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1)).alias("gram"))
                      .agg(F.count("*").alias("n")))
    out = wanted.select("gram", F.explode(F.array(*map(F.lit, langs)).cast("array<string>")).alias("lang"), F.lit(1 / 65_536).alias("p"))
    context = lambda gram: F.shiftrightunsigned(gram, 16)
    for size, level in enumerate(levels, 1):
        own = F.col("gram") if size == ORDER else F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1))
        after = level.groupBy("lang", context("gram").alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("followers"))
        out = (out.withColumns({"own": own, "context": context(own)})
               .join(level.withColumnRenamed("gram", "own"), ["lang", "own"], "left").join(after, ["lang", "context"], "left")
               .select("lang", "gram", F.when(F.col("total").isNull(), F.col("p")).otherwise(
                   (F.greatest(F.coalesce("n", F.lit(0)) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("followers") * F.col("p"))
                   / F.col("total")).alias("p")))
    return out


def cross_entropies(docs: DataFrame, costs: DataFrame, langs: Sequence[str]) -> DataFrame:
    """(doc_id, lang_pred, cost, margin) for each row of ``docs`` (doc_id, text): the language with the lowest cost
    per character, that cost, and how much the next one costs more in the whole text. ``lang_pred`` is null for texts
    without a letter, and if there is no language.

    ``costs`` (gram, costs) has the cost of each gram in each of ``langs``."""
    def run(batches):
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for i in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(i, TEXTS_AT_ONCE)
                codes, sizes = grams([letters(text.as_py()) for text in batch.column("text")])
                parts = [np.unique(x, return_counts=True) for x in np.split(codes, np.cumsum(sizes)[:-1])]
                ends = pa.array(np.cumsum([0, *(len(x) for x, _ in parts)]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x).astype(np.int64))) for x in zip(*parts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.arange(row, row + len(batch))), pa.array(sizes), *lists],
                    ["doc_id", "row", "size", "gram", "n"])
                row += len(batch)

    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(
        "row long, size long, gram array<long>, n array<long>").fields])
    found = (docs.select("doc_id", "text").mapInArrow(run, schema)
             .select("doc_id", "row", "size", F.inline_outer(F.arrays_zip("gram", "n"))))
    sums = found.join(costs, "gram", "left").groupBy("row", "doc_id", "size").agg(
        F.count("*").alias("grams"), *(F.sum(F.col("n") * F.col("costs")[i]).alias(f"c{i}") for i in range(len(langs))))
    ranked = F.array_sort(F.array(*(F.struct(F.col(f"c{i}").alias("cost"), F.lit(lang).alias("lang")) for i, lang in enumerate(langs))))
    none = F.lit(None).cast("struct<cost: double, lang: string>")
    sums = sums.withColumn("best", F.when(F.col("size") > 0, ranked) if langs else F.array(none))
    first, second = F.get("best", F.lit(0)), F.get("best", F.lit(1))
    return sums.select("doc_id", first["lang"].alias("lang_pred"), (first["cost"] / F.col("size")).alias("cost"),
                       F.coalesce(second["cost"] - first["cost"], F.lit(0.0)).alias("margin"))


def identify(docs: DataFrame, labelled: DataFrame, *, rejected: float = 0.001) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for each row of ``docs`` (doc_id, text).

    The models are learnt from all texts of ``labelled`` (doc_id, text, lang). ``lang_pred`` is the language in which
    a text costs least per character; ``score`` (0 to 1) is the chance that it isn't the next best one. ``accepted``
    is false for texts that cost more than all but the share ``rejected`` of the learnt documents of that language:
    those are likely in none of the languages.

    A text that is null or has no letter is ``und``, not accepted, with score 0; so are all if nothing is labelled.
    Very long texts are read whole, and repeated rows are judged each.
    """
    with small_batches(docs.sparkSession):
        labelled = labelled.where("lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
        counted = stage(count_grams(labelled))
        wanted = count_grams(docs.select(F.lit(None).cast("string").alias("lang"), "text")).select("gram")
        langs = sorted(r.lang for r in counted.select("lang").distinct().collect())
        # The costs of one gram stand side by side, in the order of the languages.
        costs = stage(probabilities(counted, stage(wanted), langs).groupBy("gram").agg(
            F.array_sort(F.collect_list(F.struct("lang", (-F.log("p")).alias("cost"))))["cost"].alias("costs")))
        if costs.count() * len(langs) <= MOST_COSTS:
            costs = F.broadcast(costs)
        scored = stage(cross_entropies(docs, costs, langs))
    known = labelled.select(F.col("doc_id").alias("known_id"), "lang")
    limits = (scored.join(known, (F.col("doc_id") == F.col("known_id")) & (F.col("lang") == F.col("lang_pred")))
              .groupBy("lang").agg(F.percentile_approx("cost", 1 - rejected, 10_000).alias("most")))
    return (scored.join(F.broadcast(limits), F.col("lang") == F.col("lang_pred"), "left")
            .select("doc_id", F.coalesce("lang_pred", F.lit("und")).alias("lang_pred"),
                    F.when(F.col("lang_pred").isNull(), 0.0).otherwise(1 / (1 + F.exp(-F.col("margin")))).alias("score"),
                    F.coalesce(F.col("cost") <= F.col("most"), F.lit(False)).alias("accepted")))
