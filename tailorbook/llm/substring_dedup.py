"""Removing passages that repeat, within a document or across documents.

A passage repeats when a window of so many words has the same words elsewhere. Most windows are ruled out at half
that length or less: windows that repeat at one length are the only ones looked at in twice the length. At the
shorter lengths, a window is judged by one part of it alone, that with the smallest hash. Equal windows choose
equal parts, so a window whose part is unique is unique itself, and few parts need to be compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailorbook.llm.hashing import mix, word_hashes
from tailorbook.llm.text import small_batches
from tailorbook.sources.publish import stage

# The shortest length to compare, in words; shorter parts repeat by chance.
SHORTEST = 12


def lengths(window: int) -> list[int]:
    """The lengths to compare, each at most twice the one before, up to ``window``."""
    out = [window]
    while (out[0] + 1) // 2 >= SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, made from the hashes of two runs of half the size."""
    if size == 1 or len(words) < size:
        return words if size == 1 else words[:0]
    half = run_hashes(words, (size + 1) // 2)
    shift = size // 2
    return mix(half[:len(half) - shift], half[shift:])


def parts(words: np.ndarray, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The run hashes of ``size`` words, and for each window the position of its part."""
    runs, n = run_hashes(words, size), max(0, len(words) - window + 1)
    at = np.arange(n)
    if n and size < window:
        at = at + np.lib.stride_tricks.sliding_window_view(runs, window - size + 1).argmin(axis=1)
    return runs, at


def _windows(open_: bytes | None, n: int) -> np.ndarray:
    """Which of ``n`` windows are still open; at first all."""
    return np.ones(n, bool) if open_ is None else np.unpackbits(np.frombuffer(open_, np.uint8), count=n).astype(bool)


def _candidates(state: DataFrame, size: int, window: int) -> DataFrame:
    """(hash, key, mark, pos): the part of each open window, once."""
    def run(batches):
        for whole in batches:
            for i in range(0, len(whole), 256):
                batch, found = whole.slice(i, 256), []
                for key, mark, text, open_ in zip(*(batch.column(c).to_pylist() for c in ("key", "mark", "text", "open"))):
                    runs, at = parts(word_hashes(text.encode()), size, window)
                    at = np.unique(at[_windows(open_, len(at))])
                    found.append((runs[at].view(np.int64), np.full(len(at), key, np.int64), np.full(len(at), mark, np.int32),
                                  at.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*found)], ["hash", "key", "mark", "pos"])

    return state.select("key", "mark", "text", "open").mapInArrow(run, "hash long, key long, mark int, pos int")


def _settle(text: str, words: np.ndarray, starts: np.ndarray, window: int) -> tuple[int, str]:
    """The number of words that the windows at ``starts`` cover, and the SHA-256 of the others."""
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + window, -1)
    gone = np.cumsum(cover[:-1]) > 0
    own = text.encode().split()
    kept = [own[i] for i in np.flatnonzero(~gone).tolist()] if gone.any() else own
    return int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()


def _narrow(state: DataFrame, size: int, window: int) -> DataFrame:
    """``state`` after its windows with a unique part of ``size`` words are closed.

    A document whose windows are all closed, or whose full windows have been compared, gets its result and
    gives up its text.
    """
    unique = (
        _candidates(state.where("text is not null"), size, window)
        .groupBy("hash").agg(F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("key", "mark", "pos")))
        .where("n = 1").groupBy("key", "mark").agg(F.collect_list("pos").alias("unique")))

    def run(batches):
        for whole in batches:
            for i in range(0, len(whole), 256):
                batch = whole.slice(i, 256)
                out = {c: batch.column(c).to_pylist() for c in ("text", "open", "n_words", "n_removed", "kept_sha256")}
                for row, (text, open_, unique) in enumerate(zip(out["text"], out["open"], batch.column("unique"))):
                    if text is None:
                        continue
                    words = word_hashes(text.encode())
                    runs, at = parts(words, size, window)
                    repeated = np.ones(len(runs), bool)
                    if unique.is_valid:
                        repeated[unique.values.to_numpy()] = False
                    still = _windows(open_, len(at)) & repeated[at]
                    if size < window and still.any():
                        out["open"][row] = np.packbits(still).tobytes()
                        continue
                    out["n_words"][row] = len(words)
                    out["n_removed"][row], out["kept_sha256"][row] = _settle(text, words, np.flatnonzero(still), window)
                    out["text"][row] = out["open"][row] = None
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("key"), batch.column("mark"),
                     *(pa.array(x, state_type) for x, state_type in zip(
                         out.values(), (pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.string())))],
                    ["doc_id", "key", "mark", *out])

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in state.schema])  # all may be null
    return state.join(unique, ["key", "mark"], "left").select(*state.columns, "unique").mapInArrow(run, schema)


def remove_repeated_passages(docs: DataFrame, *, window: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for each row of ``docs`` (doc_id, text).

    A word is removed if it lies in ``window`` consecutive words of its document that also start anywhere else, in
    the same document or another. ``kept_sha256`` is the hash of the remaining words, joined by single spaces.

    Null and empty texts have no words, and very long ones are read whole. Repeated rows repeat each other's words.
    Rows that share a doc_id or have none are told apart by their text. An empty table gives an empty result; other
    columns are ignored.
    """
    state = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"),
        F.hash("text").alias("mark"), F.coalesce("text", F.lit("")).alias("text"), F.lit(None).cast("binary").alias("open"),
        *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("n_words", "long"), ("n_removed", "long"), ("kept_sha256", "string"))))
    with small_batches(docs.sparkSession):
        for size in lengths(window):
            state = stage(_narrow(state, size, window))
    return state.select("doc_id", "n_words", "n_removed", "kept_sha256")
