"""How text filters interact: what each removes, in any order, and what others would have removed anyway.

Five filters have 32 subsets. Each document becomes a 32-bit word with a bit for every subset that it survives, that
is, of which it fails no filter. Counting each bit over all words gives the survivors of every subset, and from these
follows what any filter removes at any place in any order, without running the filters again.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailorbook.llm.text import small_batches
from tailorbook.sources.publish import stage

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
# For each set of failed filters, the word of the subsets that hold none of them.
SURVIVAL = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)], np.uint32)


def failed_alone(text: str | None) -> int:
    """The filters A to D that a text fails, as bits 0 to 3.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 % of the characters are capitals A-Z;
    D: it holds one of ``#$%&*|``. Words are separated by ASCII white space. E needs the other texts.
    """
    text = text or ""
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return ((len(words) < 50) | (100 * len(set(words)) < 65 * len(words)) << 1 | (100 * capitals > 5 * len(text)) << 2
            | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit, by carry-save addition.

    Three words that count the same are added bit by bit into a sum of that weight and a carry of twice the weight,
    until two words of each weight are left at most.
    """
    out, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c, rest = words[:n], words[n: 2 * n], words[2 * n: 3 * n], words[3 * n:]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, rest])
        out += weight * np.unpackbits(words.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, SUBSETS).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return out


def failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) for each row of ``docs`` (doc_id, text, source): the filters that it fails, as bits.

    E fails where a row with a smaller doc_id has the same text. Only a fingerprint of 128 bits of each text is
    shuffled, and the smallest doc_id of each text is found with partial minima, so many copies of one text don't
    meet in a task.
    """
    def run(batches):
        for batch in batches:
            failed = pa.array([failed_alone(text.as_py()) for text in batch.column("text")], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], failed], [*batch.schema.names[:-1], "failed"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                       F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"), text.alias("text"))
    schema = T.StructType([*docs.schema.fields[:-1], T.StructField("failed", T.IntegerType())])
    with small_batches(docs.sparkSession):
        parsed = stage(docs.mapInArrow(run, schema))
    first = parsed.groupBy("a", "b").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return parsed.join(first, ["doc_id", "a", "b"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))


def survivors(failed: DataFrame) -> DataFrame:
    """(part, documents, good, toxic): how many rows of ``failed`` (part, failed, good, toxic) survive each subset.

    The three arrays have a count for each subset of the filters, whose number has a bit for each filter in it.
    """
    kinds = ["documents", "good", "toxic"]

    def run(batches):
        for batch in batches:
            words = SURVIVAL[batch.column("failed").to_numpy()]
            parts = batch.column("part").dictionary_encode()
            codes = parts.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            ends = np.cumsum(np.bincount(codes, minlength=len(parts.dictionary)))
            labels = [np.ones(len(words), bool), *(batch.column(k).to_numpy(zero_copy_only=False) for k in kinds[1:])]
            counts = [[bit_counts(words[own][label[own]]) for own in np.split(order, ends[:-1])] for label in labels]
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary, *(pa.array(x, pa.list_(pa.int64())) for x in counts)], ["part", *kinds])

    counts = failed.select("part", "failed", *kinds[1:]).mapInArrow(
        run, "part string, documents array<long>, good array<long>, toxic array<long>")
    sums = counts.groupBy("part").agg(*(F.sum(F.col(k)[i]).alias(f"{k}{i}") for k in kinds for i in range(SUBSETS)))
    return sums.select("part", *(F.array(*(f"{k}{i}" for i in range(SUBSETS))).alias(k) for k in kinds))


def _steps() -> str:
    """Every step of every order of the filters, as JSON: the subsets before and after it, and its filter's bit."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            rows.append({"filter_order": "".join(order), "step": step, "before": before, "after": before | own, "own": own})
            before |= own
    return json.dumps(rows)


def _removed_in_all_orders(own: int) -> Column:
    """What one filter removes, summed over all orders: each subset before it stands for several of these."""
    others = len(FILTERS) - 1
    return sum((F.lit(factorial(subset.bit_count()) * factorial(others - subset.bit_count()))
                * (F.col("documents")[subset] - F.col("documents")[subset | own])
                for subset in range(SUBSETS) if not subset & own), F.lit(0))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters does to ``docs`` (doc_id, text, source), per part, order of the filters and step.

    The filters are described at ``failed_alone`` and ``failures``; a part is a source. For the filter of the step:
    ``kept`` documents are left after it, it has ``removed`` some here, ``redundant`` ones fail it but were removed
    before, ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are removed here and have quality 1
    or toxic 1 in ``labels`` (doc_id, quality, toxic). ``shapley`` is what it removes in all 120 orders together.

    Null texts are empty ones, and a null source is the part with the empty name. Repeated rows count as often as they
    occur and are no copies of each other; repeated labels hold if one row has them. Rows without a doc_id are never
    copies. An empty table gives an empty result.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *(F.coalesce(F.bool_or(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    failed = failures(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    steps = F.from_json(F.lit(_steps()), "array<struct<filter_order string, step int, before int, after int, own int>>")
    shares = F.create_map(*(x for i in range(len(FILTERS)) for x in (F.lit(1 << i), _removed_in_all_orders(1 << i))))
    counts = stage(survivors(failed).withColumn("shares", shares))
    at = lambda name, subset: F.get(F.col(name), subset)
    before, after, own, every = F.col("before"), F.col("after"), F.col("own"), SUBSETS - 1
    lost = lambda name: at(name, before) - at(name, after)
    return counts.select("*", F.inline(steps)).select(
        "part", "filter_order", "step", at("documents", after).alias("kept"), lost("documents").alias("removed"),
        (at("documents", F.lit(0)) - at("documents", own) - lost("documents")).alias("redundant"),
        (at("documents", F.lit(every) - own) - at("documents", F.lit(every))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), F.col("shares")[own].alias("shapley"))
