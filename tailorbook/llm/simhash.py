"""Near-duplicate documents by SimHash fingerprints, searched through vantage-point trees.

Two fingerprints that differ in at most b bits have a 32-bit half in which they differ in at most b // 2.
So each half has a tree of its own, searched within b // 2 bits. A tree splits the fingerprints by their
Hamming distance from a vantage point: near ones and far ones. By the triangle inequality, a pair within
the radius can only be parted if one of the two lies within that radius beyond the border; such
fingerprints go to both sides. Every linked pair thus meets in some shard, where the tree goes on.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailorbook.llm.components import components
from tailorbook.llm.text import flagged
from tailorbook.sources.publish import stage

# Fingerprints that a shard should hold, and the sampled fingerprints behind each leaf of the upper tree.
SHARD_ROWS = 16_384
SAMPLE_PER_LEAF = 16
# Levels of the upper tree at most; larger shards are split further by the tasks that search them.
MAX_LEVELS = 14
LEAF_ROWS = 512
HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF << 32))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; no words: 0.

    Words are separated by ASCII white space, A-Z lower-cased. A text shorter than a shingle is one
    shingle. Each bit holds the majority of the shingles' XXH64 hashes (seed 42), a tie counting as 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = ends - np.diff(ends, prepend=0)
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(
        starts[: len(words) - k + 1].tolist(), (ends[k - 1:] - 1).tolist())], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i: i + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, *, shingle_words: int) -> DataFrame:
    """(doc_id, fp) for each row of ``docs`` (doc_id, text)."""
    def run(batches):
        for batch in batches:
            fps = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, T.StructType([docs.schema["doc_id"], T.StructField("fp", T.LongType())]))


def _distance(fps: np.ndarray, point, mask: np.uint64) -> np.ndarray:
    """In how many of the bits of ``mask`` each fingerprint differs from ``point``."""
    return np.bitwise_count((fps ^ point) & mask)


def _split(fps: np.ndarray, mask: np.uint64) -> tuple[np.uint64, int]:
    """A vantage point among ``fps`` and the distance that parts them into halves."""
    point = fps[len(fps) // 2]
    return point, int(np.median(_distance(fps, point, mask)))


def upper_tree(sample: np.ndarray, half: int, levels: int) -> list[list[tuple[np.uint64, int]]]:
    """For each level, the vantage point and border of each of its nodes."""
    nodes, tree = [sample], []
    for _ in range(levels):
        tree.append([_split(x if len(x) else sample, HALVES[half]) for x in nodes])
        nodes = [part for x, (point, border) in zip(nodes, tree[-1])
                 for near in [_distance(x, point, HALVES[half]) <= border] for part in (x[near], x[~near])]
    return tree


def shards_of(fps: np.ndarray, tree: list, half: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves of the upper tree that each fingerprint belongs to, as (fingerprints, leaves)."""
    node = np.zeros(len(fps), np.int64)
    for level in tree:
        points = np.array([p for p, _ in level], np.uint64)[node]
        beyond = _distance(fps, points, HALVES[half]).astype(np.int64) - np.array([b for _, b in level])[node]
        near, far = beyond <= radius, beyond > 0
        fps, node = np.concatenate([fps[near], fps[far]]), np.concatenate([2 * node[near], 2 * node[far] + 1])
    return fps, node


def _grow(fps: np.ndarray, bits: int):
    """Links that join the fingerprints within ``bits`` of each other: one for each that gets joined."""
    if len(fps) <= 4 * LEAF_ROWS:  # most have no neighbour, which a table of all distances shows at once
        fps = fps[np.count_nonzero(np.bitwise_count(fps[:, None] ^ fps) <= bits, axis=1) > 1]
    rest, edge = fps, []
    while len(rest):
        if not edge:
            edge, rest = [rest[0]], rest[1:]
        point = edge.pop()
        near = np.bitwise_count(rest ^ point) <= bits
        if near.any():
            found, rest = rest[near], rest[~near]
            edge.extend(found)
            yield np.full(len(found), point), found


def _agreeing(fps: np.ndarray, varying: int, bits: int) -> list[np.ndarray]:
    """Parts of ``fps`` that agree in a block of the ``varying`` bits; each close pair shares one of them."""
    places, parts = [1 << i for i in range(64) if varying >> i & 1], []
    for k in range(bits + 1):
        values = fps & np.uint64(sum(places[k:: bits + 1]))
        order = np.argsort(values)
        parts += np.split(fps[order], np.flatnonzero(np.diff(values[order])) + 1)
    return [part for part in parts if len(part) > 1]


def _crowded(fps: np.ndarray, bits: int) -> bool:
    """Whether fingerprints have so many neighbours that following links soon reaches all of them."""
    near = [np.count_nonzero(np.bitwise_count(fps ^ x) <= bits) for x in fps[:: len(fps) // 32 + 1]]
    return sum(near) / len(near) > len(fps) / 1000


def search(fps: np.ndarray, half: int, bits: int):
    """Links among the distinct fingerprints of a shard, enough to connect all that are linked.

    Many fingerprints can share the shard's half of the bits, so that no vantage point splits them. These
    are parted by the bits in which they do vary: cut into ``bits + 1`` blocks, a close pair agrees in one.
    """
    radius, todo = bits // 2, [(fps, True)]
    while todo:
        part, by_distance = todo.pop()
        if len(part) > (LEAF_ROWS if by_distance else 4 * LEAF_ROWS):
            if by_distance:
                point, border = _split(part, HALVES[half])
                beyond = _distance(part, point, HALVES[half]).astype(np.int64) - border
                near, far = part[beyond <= radius], part[beyond > 0]
                if len(near) < 0.9 * len(part):
                    todo += [(near, True), (far, True)]
                    continue
            varying = int(np.bitwise_or.reduce(part ^ part[0]))
            if varying.bit_count() > max(16, 4 * (bits + 1)) and not _crowded(part, bits):
                todo += [(x, False) for x in _agreeing(part, varying, bits)]
                continue
        yield from _grow(part, bits)


def near_links(fps: DataFrame, *, bits: int) -> DataFrame:
    """(a, b): links between the distinct fingerprints ``fps`` (fp) at most ``bits`` apart.

    The links connect exactly the fingerprints that all close pairs would, without listing the pairs.
    """
    spark = fps.sparkSession
    levels = max(0, min(MAX_LEVELS, math.ceil(math.log2(max(1, fps.count()) / SHARD_ROWS))))
    sample = np.array([r.fp for r in fps.orderBy(F.xxhash64("fp"), "fp").limit(SAMPLE_PER_LEAF << levels).collect()],
                      np.int64).view(np.uint64)
    trees = spark.sparkContext.broadcast([upper_tree(sample, half, levels) for half in (0, 1)])

    def route(batches):
        for batch in batches:
            own = batch.column("fp").to_numpy().view(np.uint64)
            for half in (0, 1):
                found, leaf = shards_of(own, trees.value[half], half, bits // 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(2 * leaf + half), pa.array(found.view(np.int64))], ["shard", "fp"])

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(rows["fp"].to_numpy().view(np.uint64))
        pairs = list(search(own, int(key[0]) % 2, bits))
        a, b = (np.concatenate([p[i] for p in pairs]) if pairs else own[:0] for i in (0, 1))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return fps.mapInArrow(route, "shard long, fp long").groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, bits: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) for each row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``bits`` bits; ``component_id`` is
    the smallest doc_id that links reach, the document's own included. Texts without a word, null ones
    among them, have the fingerprint 0 and are linked like any other. Repeated rows share a component.
    Rows without a doc_id get a component, but never name one. An empty table gives an empty result.
    """
    docs = stage(fingerprints(docs, shingle_words=shingle_words))
    groups = stage(docs.groupBy("fp").agg(F.min("doc_id").alias("first")))
    linked = components(near_links(groups.select("fp"), bits=bits)).withColumnRenamed("node", "fp")
    groups = stage(groups.join(linked, "fp", "left").withColumn("root", F.coalesce("root", "fp")))
    named = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return (docs.join(stage(groups.join(named, "root").select("fp", "component_id")), "fp")
            .select("doc_id", "fp", "component_id"))


def drop_near_duplicates(docs: DataFrame, *, shingle_words: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows without a doc_id stay, and rows that repeat a doc_id stay or go together.
    """
    groups = near_duplicates(docs, shingle_words=shingle_words, bits=bits)
    return flagged(docs, groups.where("doc_id <> component_id").select("doc_id"), "left_anti")
