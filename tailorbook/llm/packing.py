"""Packing documents into training windows that all hold the same mixture of sources.

Every source is a queue of tokens. A window serves the queues in turn, each by its share of the window. A
share is rarely a whole number of tokens; the part that a queue is owed is its deficit, which carries over to
the next window. What a queue has been served up to a window therefore follows from its share alone, so each
task finds the windows of its own documents without knowing the others' work.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailorbook.llm.text import small_batches
from tailorbook.llm.tokens import by_size, encoder
from tailorbook.sources.publish import stage

# A source gets a queue of its own from this share of all text; smaller ones share queue 0. So there are
# at most 513 queues, and their totals fit on the driver.
OWN_QUEUE = 1 / 512
# Bytes of the small sources' text that a task brings into their queue's order.
SPREAD_BYTES = 1 << 26
# Tokens that a lane has in a window at least. Lanes of fewer would not advance in every window.
LEAST_TOKENS = 4


def tokenized(docs: DataFrame, tokenizer: str, queues: dict[str, int], end_id: int) -> DataFrame:
    """(doc_id, queue, task, before, ids) for each document: its ids with ``end_id``, and how many tokens of
    its queue the same task has made before it."""
    def run(batches):
        encode, made, task = encoder(tokenizer), {}, TaskContext.get().partitionId()
        end = np.array([end_id], encode.code).tobytes()
        for batch in by_size(batches):
            own = [queues.get(source, 0) for source in batch.column("source").to_pylist()]
            ids = [x + end for x in encode(batch.column("text"))]
            before = []
            for queue, x in zip(own, ids):
                before.append(made.get(queue, 0))
                made[queue] = before[-1] + len(x) // len(end)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(own, pa.int32()), pa.array([task] * len(own), pa.int32()),
                 pa.array(before, pa.int64()), pa.array([len(x) // len(end) for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())],
                ["doc_id", "queue", "task", "before", "n", "ids"])

    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(
        "queue int, task int, before long, n long, ids binary").fields])
    return docs.mapInArrow(run, schema)


def spread(docs: DataFrame, own: list[str], size: int) -> DataFrame:
    """``docs`` (doc_id, source, text) with the documents of sources other than ``own``, ``size`` bytes, in random order.

    They share a queue, which is served in the order of its documents. A hash draws each one's place, so that every
    stretch of the queue holds the mixture of all of it, even if the table is sorted by source.
    """
    large = F.coalesce(F.col("source").isin(*own), F.lit(False))
    place = F.xxhash64("doc_id", "text", "source")
    small = docs.where(~large).withColumn("place", place).repartitionByRange(math.ceil(size / SPREAD_BYTES), "place")
    return docs.where(large).union(small.sortWithinPartitions("place").drop("place"))


def phases(totals: dict[int, int], weights: dict[int, float]) -> list[dict[int, tuple[int, int]]]:
    """The stretch of each queue that is served before the next queue runs dry, and so on to the end."""
    done, out = dict.fromkeys(totals, 0), []
    while left := {q: n - done[q] for q, n in totals.items() if n > done[q]}:
        rounds = min(n / weights[q] for q, n in left.items())
        part = {q: n if n / weights[q] <= rounds * (1 + 1e-9) else int(rounds * weights[q]) for q, n in left.items()}
        out.append({q: (done[q], done[q] + n) for q, n in part.items()})
        done.update({q: end for q, (_, end) in out[-1].items()})
    return out


def lanes(totals: dict[int, int], weights: dict[int, float], length: int) -> dict[int, np.ndarray]:
    """For each queue, its stretches as rows (start, end, lane's start, low, high, first window, windows).

    In a phase, the lanes lie side by side in every window; low and high bound a lane in their sum of tokens.
    Stretches too small for a lane of their own follow another one in its lane.
    """
    out, first = {q: [] for q in totals}, 0
    for phase in phases(totals, weights):
        total = sum(end - start for start, end in phase.values())
        windows = math.ceil(total / length)
        groups, size = [[]], 0
        for q in sorted(phase, key=lambda q: (phase[q][0] - phase[q][1], q)):
            if size * length >= LEAST_TOKENS * total:
                groups, size = [*groups, []], 0
            groups[-1].append(q)
            size += phase[q][1] - phase[q][0]
        if size * length < LEAST_TOKENS * total and len(groups) > 1:
            groups[-2:] = [groups[-2] + groups[-1]]
        low = 0
        for group in groups:
            high, at = low + sum(phase[q][1] - phase[q][0] for q in group), 0
            for q in group:
                out[q].append((*phase[q], at, low, high, first, windows))
                at += phase[q][1] - phase[q][0]
            low = high
        first += windows
    return {q: np.array(x, np.int64) for q, x in out.items() if x}


def _share(k, part, windows):
    """floor(k * part / windows), without overflow."""
    return k * (part // windows) + k * (part % windows) // windows


def pieces(start: int, n: int, stretches: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(start in the document, length, window, offset) of each piece of a document that has ``n`` tokens
    from position ``start`` of its queue."""
    out = []
    for a, b, at, low, high, first, windows in stretches.tolist():
        x, end = max(start, a) - a + at, min(start + n, b) - a + at
        if x >= end:
            continue
        shift = start - a + at
        served = lambda k: _share(k, high, windows) - _share(k, low, windows)
        k = min(windows - 1, x * windows // (high - low))
        while served(k) > x:
            k -= 1
        while x < end:
            until = served(k + 1)
            if until > x:
                lane = _share(k + 1, low, windows) - _share(k, low, windows)
                stop = min(until, end)
                out.append((x - shift, stop - x, first + k, lane + x - served(k)))
                x = stop
            k += 1
    return out


def pack(docs: DataFrame, tokenizer: str, *, length: int = 4096, end_id: int = 2,
         mixture: dict[str, float] | None = None) -> DataFrame:
    """Cut ``docs`` (doc_id, text, source) into windows of at most ``length`` tokens with a fixed mixture.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can read. Each document's ids end
    with ``end_id``. Result: one row per piece (doc_id, start, length, doc_tokens, sequence_id, offset, ids):
    the document's tokens from ``start`` lie in window ``sequence_id`` from ``offset``; ``ids`` holds them as
    little-endian unsigned 32-bit integers. Every token lies in one piece, and all windows together have fewer
    than ``length`` free places (for each time that a queue runs dry, if ``mixture`` is given).

    ``mixture`` maps sources to weights; other sources weigh what they hold, relative to all text. When a
    queue runs dry, the others share its part. By default all queues last to the end, so every window has the
    mixture of the whole table. A null source is one of the small sources, which share a queue. A null text
    counts as empty, and very long ones are packed whole. Repeated rows are packed as often as they occur; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.col("source").cast("string").alias("source"), "text")
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    large = sizes.where((F.col("size") >= OWN_QUEUE * total) & F.col("source").isNotNull()).collect()
    names = sorted({*(r.source for r in large), *(mixture or {})})
    queues = {source: i + 1 for i, source in enumerate(names)}
    if rest := sizes.where(~F.coalesce(F.col("source").isin(*names), F.lit(False))).agg(F.sum("size")).first()[0]:
        docs = spread(docs, names, rest)
    with small_batches(docs.sparkSession):
        made = stage(tokenized(docs, tokenizer, queues, end_id))
    blocks = made.groupBy("queue", "task").agg(F.sum("n").alias("n"))
    totals = {r.queue: r.n for r in blocks.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    tokens = sum(totals.values())
    weights = {q: n / tokens for q, n in totals.items()} | {
        queues[s]: w for s, w in (mixture or {}).items() if queues[s] in totals}
    plan = lanes(totals, weights, length)
    order = Window.partitionBy("queue").orderBy("task")
    # Written out, so that Spark knows their size: few are broadcast, many are joined by a shuffle.
    blocks = stage(blocks.select("queue", "task", (F.sum("n").over(order) - F.col("n")).alias("base")))

    def cut(batches):
        for batch in batches:
            rows = {name: [] for name in ("doc", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")}
            columns = (batch.column(c).to_pylist() for c in ("queue", "base", "before", "n", "ids"))
            for i, (queue, base, before, n, ids) in enumerate(zip(*columns)):
                wide = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes()
                for start, size, window, offset in pieces(base + before, n, plan[queue]):
                    for name, value in zip(rows, (i, start, size, n, window, offset, wide[4 * start: 4 * (start + size)])):
                        rows[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows.pop("doc"), pa.int64())),
                 *(pa.array(x, pa.binary() if name == "ids" else pa.int64()) for name, x in rows.items())],
                ["doc_id", *rows])

    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(
        "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary").fields])
    return made.join(blocks, ["queue", "task"]).select(
        "doc_id", "queue", "base", "before", "n", "ids").mapInArrow(cut, schema)
