"""Finding toxic passages by maximal scoring segments of word log-odds, and scoring documents by them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailorbook.llm.hashing import word_hashes
from tailorbook.sources.publish import stage

# Words are counted by the first bits of their hash, so that a model has the same size for any vocabulary.
BUCKET_BITS = 20
# A word counts as a whole and by its beginnings of so many bytes, which inflected forms share.
BEGINNINGS = (None, 7, 6, 5)
# Lower-cases A-Z and blanks ASCII punctuation.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
# Standard errors taken off a word's log-odds, and the cost of every word, which keeps chance segments short.
DOUBT, COST = 2.0, 0.05


class Model(NamedTuple):
    scores: np.ndarray  # by bucket
    rate: float  # at which the chance of a segment in clean text falls with its score


def buckets(text: str | None) -> np.ndarray:
    """The buckets of each word of a text, a row for each of ``BEGINNINGS``."""
    plain = (text or "").encode().translate(_PLAIN)
    hashes = np.stack([word_hashes(plain, size) for size in BEGINNINGS])
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_scores(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of each bucket in toxic against clean text, drawn towards zero by as much as they are in doubt.

    The prior is a Dirichlet distribution: the words of both classes together, weighing as much as the toxic text.
    """
    both = toxic + clean
    prior = (both + 0.01) * toxic.sum() / max(1, both.sum())
    odds = lambda n: np.log(n + prior + 1e-9) - np.log(np.maximum(n.sum() + prior.sum() - n - prior, 1e-9))
    change = odds(toxic) - odds(clean)
    error = np.sqrt(1 / (toxic + prior + 1e-9) + 1 / (clean + prior + 1e-9))
    return np.sign(change) * np.maximum(np.abs(change) - DOUBT * error, 0)


def tail_rate(scores: np.ndarray, frequency: np.ndarray) -> float:
    """The positive rate at which exp(rate * score) has mean 1 in clean text; the mean score must be negative."""
    mean = lambda rate: float(frequency @ np.exp(np.minimum(rate * scores, 700)))
    low, high = 0.0, 1.0
    while mean(high) < 1 and high < 1000:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments of a sequence as (sum, start, end), in linear time.

    They are the segments that no longer or shorter segment around or inside them improves on.
    """
    if not len(scores):
        return []
    edges = np.flatnonzero(np.diff(scores > 0)) + 1
    starts = np.concatenate([[0], edges])
    sums = np.add.reduceat(scores, starts)
    ends = np.concatenate([edges, [len(scores)]])
    out: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, last with a lower sum before
    total = 0.0
    for gain, start, end in zip(sums.tolist(), starts.tolist(), ends.tolist()):
        before, total = total, total + gain
        if gain <= 0:
            continue
        after = total
        while True:
            j = len(out) - 1
            while j >= 0 and out[j][0] >= before:
                j = out[j][4]
            if j < 0 or out[j][1] >= after:
                out.append((before, after, start, end, j))
                break
            before, start = out[j][0], out[j][2]
            del out[j:]
    return [(after - before, start, end) for before, after, start, end, _ in out]


def _count(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words by bucket in the toxic and in the clean texts of ``labelled`` (text, toxic)."""
    def run(batches):
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                np.add.at(counts[toxic], buckets(text.as_py()).ravel(), 1)
        some = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[1][some]), pa.array(counts[0][some])],
                                         ["bucket", "toxic", "clean"])

    table = (labelled.mapInArrow(run, "bucket long, toxic long, clean long")
             .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow())
    out = np.zeros((2, 1 << BUCKET_BITS))
    for i, name in enumerate(("toxic", "clean")):
        out[i, table.column("bucket").to_numpy()] = table.column(name).to_numpy()
    return out[0], out[1]


def learn(labelled: DataFrame) -> Model:
    """Fit word scores to ``labelled`` (text, toxic as 0 or 1). The model has a fixed size."""
    toxic, clean = _count(labelled)
    scores = word_scores(toxic, clean) - COST
    frequency = clean / max(1.0, clean.sum())
    scores -= max(0.0, frequency @ scores + COST / 2)  # a positive mean would make whole texts a segment
    return Model(scores.astype(np.float32), tail_rate(scores, frequency))


def joint_evidence(single: np.ndarray) -> float:
    """-log of the chance that a clean text has segments like these, from the normalised scores of each.

    The r best together have a tail of exp(-sum) * sum^(r-1) / (r! (r-1)!); the most telling r counts.
    """
    total = np.cumsum(np.sort(single)[::-1])
    r = np.arange(1, len(total) + 1)
    log_factorial = np.cumsum(np.log(r))
    joint = total - (r - 1) * np.log(np.maximum(total, 1)) + 2 * log_factorial - np.log(r)
    return float(np.max(joint, initial=total[0], where=total > r))  # the tail only holds for large sums


def passages(docs: DataFrame, model: Model, *, most_by_chance: float = 0.01) -> DataFrame:
    """(doc_id, n_words, evidence, passages) for each row of ``docs`` (doc_id, text).

    ``passages`` lists the significant segments (first_word, n_words, evidence): those that a clean text of this
    length holds fewer than ``most_by_chance`` times. ``evidence`` joins that of all segments.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(
        "n_words long, evidence double, passages array<struct<first_word: long, n_words: long, evidence: double>>").fields])
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("evidence", pa.float64())]))

    def run(batches):
        scores, rate = shared.value
        for batch in batches:
            sizes, evidence, found = [], [], []
            for text in batch.column("text"):
                own = buckets(text.as_py())
                length = np.log(own.shape[1] + 1)
                marks = [(rate * gain - length, a, b) for gain, a, b in segments(scores[own].max(axis=0).astype(float))]
                sizes.append(own.shape[1])
                evidence.append(joint_evidence(np.array([m[0] for m in marks])) if marks else -length)
                found.append([{"first_word": a, "n_words": b - a, "evidence": e} for e, a, b in marks
                              if e > -np.log(most_by_chance)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(evidence, pa.float64()), pa.array(found, kind)],
                ["doc_id", "n_words", "evidence", "passages"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def surprise(evidence, place: float, scale: float):
    """-log of the chance that a clean text has this much evidence, by the Gumbel distribution of maxima."""
    z = F.least(F.greatest((evidence - place) / scale, F.lit(-5.0)), F.lit(500.0))
    return F.when(z > 20, z).otherwise(-F.log(-F.expm1(-F.exp(-z)) + 1e-300))


def logistic(x: np.ndarray, positive: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on binned data, lightly held towards zero."""
    design, weights = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (positive - n * p) - 0.01 * weights
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.clip(np.linalg.solve(curve, slope), -2, 2)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def toxicity(docs: DataFrame, labels: DataFrame, *, train_rows: int = 50_000) -> DataFrame:
    """(doc_id, score, n_words, passages): how likely each row of ``docs`` (doc_id, text) is toxic, from 0 to 1.

    ``labels`` (doc_id, toxic as 0 or 1) holds the documents to learn from. If there are more than ``train_rows``,
    the words are learnt from that many, drawn by a hash of the id; every labelled document counts in calibration.
    The clean documents give the distribution of evidence by chance, and a logistic fit on it gives the score.

    Null and empty texts have no words and get a low score. Labels without an id or a value are left out. Without
    both toxic and clean labels, all scores are 0.5. Repeated rows are scored each.
    """
    docs = docs.select("doc_id", "text")
    labels = (labels.select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int"))
              .where("label_id is not null and toxic in (0, 1)").dropDuplicates(["label_id"]))
    sample = labels.orderBy(F.xxhash64("label_id"), "label_id").limit(train_rows)
    model = learn(docs.join(F.broadcast(sample), F.col("doc_id") == F.col("label_id")).select("text", "toxic"))
    scored = stage(passages(docs, model))
    known = scored.join(labels, F.col("doc_id") == F.col("label_id")).select("evidence", "toxic")
    clean = known.where("toxic = 0").agg(F.avg("evidence").alias("mean"), F.stddev_pop("evidence").alias("spread")).first()
    scale = max((clean.spread or 0) * 6 ** 0.5 / np.pi, 0.1)
    value = surprise(F.col("evidence"), (clean.mean or 0) - 0.5772 * scale, scale)
    bins = (known.groupBy(F.round(value, 1).alias("x")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
            .orderBy("x").collect())
    x, toxic, n = np.array([(r.x, r.toxic, r.n) for r in bins], float).reshape(-1, 3).T
    both = 0 < toxic.sum() < n.sum()
    intercept, slope = logistic(x, toxic, n) if both else (0.0, 0.0)
    return scored.select("doc_id", (1 / (1 + F.exp(-(intercept + slope * value)))).alias("score"), "n_words", "passages")
