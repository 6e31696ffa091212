"""Writing token sequences in the order of training, as shards for sequential reading.

A keyed permutation gives every sequence its place in the training order. It is a Feistel network over the next
larger power of four; a number that falls outside the table is permuted again until it falls inside. So any task
can compute any place, and nothing needs to be sorted or drawn at random.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailorbook.llm.text import small_batches
from tailorbook.llm.tokens import by_size, encoder
from tailorbook.sources.publish import list_files, read_bytes, stage

ROUNDS = 6
COLUMNS = ["tokens", "doc_ids", "ids"]
LAYOUT = "length int, size int, shard_rows long, total long"


def _scramble(x: np.ndarray, key: int) -> np.ndarray:
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def places(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The place of each of ``numbers`` (0 to total - 1) in a permutation of all ``total`` numbers."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for i in range(ROUNDS):
            left, right = right, left ^ (_scramble(right, (key * ROUNDS + i) % (1 << 64)) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def sequences(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """(task, number, tokens, doc_ids, ids): each task's documents end to end, cut into ``length`` ids.

    A task's last sequence is filled up with ``end_id``; ``tokens`` counts the others.
    """
    def run(batches):
        encode, task, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end, stride = np.array([end_id], encode.code).tobytes(), length * np.dtype(encode.code).itemsize
        rest, owners = b"", []  # bytes not yet in a sequence; (doc_id, where its bytes end) in them

        def cut(flush: bool):
            nonlocal rest, owners, number
            rows, at, first = [], 0, 0
            while len(rest) - at >= stride or (flush and at < len(rest)):
                ids = rest[at: at + stride]
                last = first
                while owners[last][1] < at + len(ids):
                    last += 1
                rows.append((task, number, len(ids) // len(end), [doc for doc, _ in owners[first: last + 1]],
                             ids + end * ((stride - len(ids)) // len(end))))
                first = last + (owners[last][1] == at + len(ids))
                at, number = at + len(ids), number + 1
            rest, owners = rest[at:], [(doc, to - at) for doc, to in owners[first:]]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary()))],
                ["task", "number", "tokens", "doc_ids", "ids"])

        for batch in by_size(batches):
            parts, size = [rest], len(rest)
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                parts += [ids, end]
                size += len(ids) + len(end)
                owners.append((doc, size))
            rest = b"".join(parts)
            yield cut(flush=False)
        yield cut(flush=True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "task int, number long, tokens int, doc_ids array<long>, ids binary")


def _placed(docs: DataFrame, tokenizer: str, length: int, end_id: int, key: int) -> tuple[DataFrame, int]:
    """(slot, tokens, doc_ids, ids): every sequence with its place in the training order; and how many there are."""
    with small_batches(docs.sparkSession):
        made = stage(sequences(docs, tokenizer, length, end_id), compression="zstd")
    counts = {r.task: r.n for r in made.groupBy("task").agg(F.count("*").alias("n")).collect()}
    first, total = {}, 0
    for task in sorted(counts):
        first[task], total = total, total + counts[task]

    def order(batches):
        for batch in batches:
            start = np.array([first[task] for task in batch.column("task").to_pylist()], np.int64)
            slot = places(start + batch.column("number").to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slot), *(batch.column(c) for c in COLUMNS)], ["slot", *COLUMNS])

    return made.mapInArrow(order, "slot long, tokens int, doc_ids array<long>, ids binary"), total


def _sharded(placed: DataFrame, total: int, shard_rows: int) -> DataFrame:
    """``placed`` in order, with one partition for each shard, whose number is ``shard``."""
    return (placed.withColumn("shard", F.floor(F.col("slot") / shard_rows).cast("int"))
            .repartitionById(max(1, -(-total // shard_rows)), F.col("shard")).sortWithinPartitions("slot"))


def training_order(docs: DataFrame, tokenizer: str, *, length: int = 2048, end_id: int = 2, key: int = 1,
                   shard_rows: int = 4096) -> DataFrame:
    """All token sequences of ``docs`` (doc_id, text) in training order, one partition per shard.

    Columns: ``slot`` (the place in the order, gapless from 0), ``shard``, ``tokens`` (ids before the filling),
    ``doc_ids`` (the documents in it, in order) and ``ids``: ``length`` ids as little-endian integers of 2 bytes, or
    of 4 if the tokenizer has more than 65,536. All rows are of one size and each shard but the last holds
    ``shard_rows`` of them, so slot s is row s % shard_rows of shard s // shard_rows. Another ``key`` gives another
    order. Each document's ids end with ``end_id``; ``tokenizer`` is a file that every executor can read.

    A null text counts as empty, and very long ones fill many sequences. Repeated rows are written as often as they
    occur; a null doc_id is listed as null. An empty table gives an empty result.
    """
    return _sharded(*_placed(docs, tokenizer, length, end_id, key), shard_rows).select("slot", "shard", *COLUMNS)


def write_shards(docs: DataFrame, tokenizer: str, path: str, *, length: int = 2048, end_id: int = 2, key: int = 1,
                 shard_bytes: int = 1 << 30) -> DataFrame:
    """Write the training order of ``docs`` as binary files under ``path``, a new folder, and return its index.

    ``path/shards`` holds a file for each shard, in order. A file is nothing but records of one size: the ``length`` ids of a
    sequence and ``end_id`` behind them. So it can be mapped into memory as a matrix, and any slot is found by its
    number. Shards have ``shard_bytes`` at most, and fewer where there would be under 64 of them. ``path/index``,
    which is returned, tells for each ``slot`` its ``shard``, where it starts there (``position``, in bytes), its
    ``tokens`` and ``doc_ids``, and ``ids_crc32``, a checksum of its ids. The rest is as for ``training_order``.
    """
    spark = docs.sparkSession
    placed, total = _placed(docs, tokenizer, length, end_id, key)
    size = np.dtype(encoder(tokenizer).code).itemsize
    stride = size * (length + 1)
    shard_rows = max(1, min(shard_bytes // stride, max(4096, -(-total // 64))))
    end = end_id.to_bytes(size, "little").decode("latin-1")  # what the writer puts behind each record
    if not end.isascii():
        raise ValueError(f"end_id {end_id} has bytes above 127, which the writer cannot put between records")
    _sharded(placed.select("slot", "ids"), total, shard_rows).select(F.col("ids").cast("string")).write.text(f"{path}/shards", lineSep=end)
    place = F.col("slot") % shard_rows
    placed.select("slot", F.floor(F.col("slot") / shard_rows).cast("int").alias("shard"), (place * stride).alias("position"),
                  "tokens", "doc_ids", F.crc32("ids").alias("ids_crc32")).write.parquet(f"{path}/index")
    spark.createDataFrame([(length, size, shard_rows, total)], LAYOUT).coalesce(1).write.json(f"{path}/layout")
    return spark.read.parquet(f"{path}/index")


def read_from(spark: SparkSession, path: str, slot: int, rows: int) -> np.ndarray:
    """The next ``rows`` sequences from ``slot`` on, out of a written training order, as a matrix of ids: where a stopped
    run goes on. Only their own bytes are read."""
    length, size, shard_rows, total = spark.read.schema(LAYOUT).json(f"{path}/layout").first()
    files, stride, end, out = list_files(spark, f"{path}/shards"), size * (length + 1), min(slot + rows, total), []
    while slot < end:
        n = min(end, (slot // shard_rows + 1) * shard_rows) - slot
        out.append(read_bytes(spark, files[slot // shard_rows], slot % shard_rows * stride, n * stride))
        slot += n
    return np.frombuffer(b"".join(out), f"<u{size}").reshape(-1, length + 1)[:, :-1]
