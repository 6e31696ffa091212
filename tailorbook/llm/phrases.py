"""Finding collocations: phrases whose words stand together far more often than their frequency explains.

Phrases are counted in a trie of word numbers that is one or two levels deep. Below it, hash containers count the rest
of each phrase; a container that grows too large bursts into one for each next word. When a task's trie is full, whole
subtrees leave it as sorted runs, which Spark merges per prefix of the phrases.

A phrase can only be frequent if its words and pairs are. So words are counted first, then the hashes of the pairs of
frequent words, and phrases only where all their pairs may be frequent.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailorbook.llm.hashing import mix
from tailorbook.llm.text import small_batches
from tailorbook.sources.publish import stage

LONGEST = 5
# Words and phrases that a task holds; beyond that it spills. Phrases in a container before it bursts.
MOST_WORDS, MOST_PHRASES, BURST = 1_000_000, 1_000_000, 20_000
# Hashes of pairs that a task gathers before it adds them up.
MOST_PAIRS = 4_000_000
# Bits of a sieve, which is sent to every task: 16 for each entry, within these bounds.
SIEVE_BITS = (1 << 16, 1 << 28)
TEXTS_AT_ONCE = 512
# A-Z are lower-cased, and all marks that end a piece become full stops, which so stand in no word.
_LETTERS, _MARKS = bytes(range(65, 91)), b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_LETTERS + _MARKS, _LETTERS.lower() + b"." * len(_MARKS))


def split_words(text: str) -> list[bytes]:
    """The words of a text in order, with a full stop wherever a piece ends."""
    return text.encode().translate(_PLAIN).replace(b".", b" . ").split()


class Words:
    """Numbers for the words of one language, in the order of their appearance; 0 is the end of a piece."""

    def __init__(self, lang: str):
        self.lang, self.ids, self.hashes = lang, defaultdict(count().__next__), np.zeros(0, np.uint64)
        self.ids[b"."]

    def number(self, texts: list[str | None]) -> np.ndarray:
        words = split_words("\n".join(text or "" for text in texts))
        return np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))

    def hash(self, ids: np.ndarray) -> np.ndarray:
        """A hash of each word and its language, the same that Spark gives."""
        if len(self.hashes) < len(self.ids):
            new, seed = [*self.ids][len(self.hashes):], xxhash.xxh64_intdigest(self.lang.encode(), 42)
            self.hashes = np.concatenate([self.hashes, np.fromiter((xxhash.xxh64_intdigest(x, seed) for x in new), np.uint64, len(new))])
        return self.hashes[ids]


def sieve(hashes: DataFrame) -> np.ndarray:
    """A bit set of ``hashes`` (hash).

    Its size is bounded: with more entries it lets more others pass, which costs time, but never holds one back.
    """
    low, high = SIEVE_BITS
    size = min(high, max(low, 1 << (16 * hashes.count()).bit_length())) // 64
    found = (hashes.select(F.shiftrightunsigned("hash", 6).bitwiseAND(F.lit(size - 1)).alias("place"),
                           F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bits"))
             .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(size, np.uint64)
    out[found.column("place").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return out


def _holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(6) & np.uint64(len(bits) - 1)
    return (bits[at] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each two neighbours."""
    return mix(hashes[:-1], hashes[1:]) >> np.uint64(32)


class PhraseTrie:
    """Counts phrases of word numbers, given as rows of one width that are filled up with zeros."""

    def __init__(self, width: int):
        self.width, self.size = width, 0
        self.containers: dict[tuple[int, ...], Counter] = {}  # by the first word, or the first two where it has burst
        self.burst: set[int] = set()

    def add(self, rows: np.ndarray) -> None:
        deep = np.isin(rows[:, 0], list(self.burst)) if self.burst else np.zeros(len(rows), bool)
        for depth, part in ((1, rows[~deep]), (2, rows[deep])):
            if len(part):
                self._fill(part, depth)

    def _fill(self, rows: np.ndarray, depth: int) -> None:
        head = rows[:, 0] << 32 | rows[:, 1] if depth == 2 else rows[:, 0]
        order = np.argsort(head, kind="stable")
        rows, head = rows[order], head[order]
        rest = np.ascontiguousarray(rows[:, depth:], "<i4").view(f"S{4 * (self.width - depth)}").ravel().tolist()
        starts = np.flatnonzero(np.diff(head, prepend=-1))
        for key, start, end in zip(map(tuple, rows[starts, :depth].tolist()), starts.tolist(), [*starts[1:].tolist(), len(rows)]):
            container = self.containers.setdefault(key, Counter())
            self.size -= len(container)
            container.update(rest[start:end])
            self.size += len(container)
            if depth == 1 and self.width > 2 and len(container) > BURST:
                self._burst(key[0])

    def _burst(self, word: int) -> None:
        self.burst.add(word)
        for rest, n in self.containers.pop((word,)).items():
            key = (word, int.from_bytes(rest[:4], "little"))
            self.containers.setdefault(key, Counter())[rest[4:]] = n

    def spill(self, keep: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest containers until ``keep`` phrases are left: their sorted rows, and the rows' counts."""
        rows, counts = [np.zeros((0, self.width), np.int64)], []
        for key in sorted(self.containers, key=lambda key: -len(self.containers[key])):
            if self.size <= keep:
                break
            container = self.containers.pop(key)
            self.size -= len(container)
            rest = np.array([*container], f"S{4 * (self.width - len(key))}").view("<i4").reshape(len(container), -1)
            rows.append(np.hstack([np.full((len(rest), len(key)), key), rest]))
            counts.extend(container.values())
        run, n = np.concatenate(rows), np.array(counts, np.int64)
        order = np.lexsort(run.T[::-1])
        return run[order], n[order]


def _runs(lang: str, names: list[bytes], rows: np.ndarray, counts: np.ndarray):
    """(lang, prefix, rest, n) for each phrase of two or more words that begins one of the sorted rows."""
    for size in range(2, rows.shape[1] + 1):
        full = rows[:, size - 1] > 0
        own, n = rows[full, :size], counts[full]
        starts = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]).any(axis=1)][:len(own)])
        for i in range(0, len(starts), 65_536):
            some = starts[i: i + 65_536]
            end = starts[i + 65_536] if i + 65_536 < len(starts) else len(own)
            words = [[names[x] for x in row] for row in own[some].tolist()]
            columns = [pa.array([b" ".join(x) for x in part], pa.binary()).cast(pa.string())
                       for part in ([x[:3] for x in words], [x[3:] for x in words])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), *columns, pa.array(np.add.reduceat(n[:end], some))],
                ["lang", "prefix", "rest", "n"])


def _by_lang(batches, langs: dict[str, Words]):
    """The texts of each language, a few at a time, with its words."""
    for whole in batches:
        for i in range(0, len(whole), TEXTS_AT_ONCE):
            batch, texts = whole.slice(i, TEXTS_AT_ONCE), {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                yield langs.setdefault(lang, Words(lang)), own


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n) for each word of ``docs`` (lang, text)."""
    def run(batches):
        langs, counts = {}, {}

        def emit(lang):
            words, n = [*langs.pop(lang).ids][1:], counts.pop(lang)[1:]
            for i in range(0, len(words), 65_536):
                part = words[i: i + 65_536]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()), pa.array(part, pa.binary()).cast(pa.string()),
                     pa.array(n[i: i + len(part)])], ["lang", "phrase", "n"])

        for words, texts in _by_lang(batches, langs):
            more = np.bincount(words.number(texts), minlength=len(words.ids))
            old = counts.get(words.lang, more[:0])
            more[:len(old)] += old
            counts[words.lang] = more
            if sum(len(x.ids) for x in langs.values()) > MOST_WORDS:
                for lang in [*langs]:
                    yield from emit(lang)
        for lang in [*langs]:
            yield from emit(lang)

    return docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_pairs(docs: DataFrame, words: np.ndarray, least: int) -> DataFrame:
    """(hash): the hashes of pairs of words in ``docs`` (lang, text) that occur ``least`` times or more.

    ``words`` is the sieve of the frequent words. Pairs whose hashes collide are counted together, so some rarer ones
    are among the result. Tasks send their hashes in lists, one for each prefix of 16 bits, which take little room.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches):
        langs, seen, size = {}, [], 0

        def emit():
            hashes, counts = np.unique(np.concatenate(seen), return_counts=True)
            prefixes, starts = np.unique(hashes >> np.uint64(16), return_index=True)
            ends = pa.array(np.append(starts, len(hashes)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (hashes & np.uint64(0xFFFF), counts)]
            for i in range(0, len(prefixes), 4096):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefixes[i: i + 4096].astype(np.int32)), *(x.slice(i, 4096) for x in lists)], ["prefix", "rest", "n"])

        for words, texts in _by_lang(batches, langs):
            ids = words.number(texts)
            hashes = words.hash(ids)
            known = _holds(shared.value, hashes) & (ids > 0)
            seen.append(_pair_hashes(hashes)[known[:-1] & known[1:]])
            size += len(seen[-1])
            if size > MOST_PAIRS:
                yield from emit()
                seen, size = [], 0
            if sum(len(x.ids) for x in langs.values()) > MOST_WORDS:
                langs.clear()
        if size:
            yield from emit()

    return (docs.mapInArrow(run, "prefix int, rest array<int>, n array<int>").repartition("prefix")
            .select("prefix", F.inline(F.arrays_zip("rest", "n"))).groupBy("prefix", "rest").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select((F.col("prefix").cast("long") * 65_536 + F.col("rest")).alias("hash")))


def count_phrases(docs: DataFrame, pairs: np.ndarray) -> DataFrame:
    """(lang, phrase, n) for the phrases in ``docs`` (lang, text) that consist of ``pairs``, which is a sieve."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def run(batches):
        langs, tries = {}, {}

        def emit(keep):
            for lang in [*tries]:
                yield from _runs(lang, [*langs[lang].ids], *tries[lang].spill(keep))

        for words, texts in _by_lang(batches, langs):
            ids = words.number(texts)
            joined = (ids[:-1] > 0) & (ids[1:] > 0) & _holds(shared.value, _pair_hashes(words.hash(ids)))
            at = np.flatnonzero(joined)
            if len(at):
                # How far a phrase can reach from each word: as long as each two neighbours are joined.
                joined, ids = np.pad(joined, (0, LONGEST)), np.pad(ids, (0, LONGEST))
                reach, rows = np.ones(len(at), bool), [ids[at]]
                for i in range(LONGEST - 1):
                    reach = reach & joined[at + i]
                    rows.append(ids[at + i + 1] * reach)
                tries.setdefault(words.lang, PhraseTrie(LONGEST)).add(np.stack(rows, axis=1))
            if sum(len(x.ids) for x in langs.values()) > MOST_WORDS:
                yield from emit(0)
                langs.clear(), tries.clear()
            elif sum(trie.size for trie in tries.values()) > MOST_PHRASES:
                yield from emit(MOST_PHRASES // 2 // len(tries))
        yield from emit(0)

    # All phrases with the same first three words meet in one partition; tasks have added up their own before.
    return (docs.mapInArrow(run, "lang string, prefix string, rest string, n long").repartition("lang", "prefix")
            .groupBy("lang", "prefix", "rest").agg(F.sum("n").alias("n"))
            .select("lang", F.rtrim(F.concat_ws(" ", "prefix", "rest")).alias("phrase"), "n"))


def scored(frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for each phrase of ``frequent`` (lang, phrase, n) of two words or more.

    ``l`` and ``r`` are how often the two sides of its weakest cut occur, ``n`` is the language's total from
    ``totals`` (lang, total). The score is 1000 times what the phrase occurs over what its sides let expect, rounded
    down, in exact arithmetic.
    """
    words = F.split("phrase", " ")
    cut = lambda k: F.struct(k.alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("left"),
                             F.array_join(F.slice(words, k + 1, F.size(words)), " ").alias("right"))
    cuts = frequent.where(F.contains("phrase", F.lit(" "))).select(
        "lang", "phrase", F.col("n").alias("a"), F.inline(F.transform(F.sequence(F.lit(1), F.size(words) - 1), cut)))
    side = lambda name, n: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    wide = lambda name: F.col(name).cast("decimal(38,0)")
    both = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals, "lang")
            .withColumns({"above": wide("a") * wide("total") * 1000, "below": wide("l") * wide("r")})
            .withColumn("score", F.expr("above div below")))
    weakest = both.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
    return weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def collocations(docs: DataFrame, *, least: int = 100, most: int = 2000, within: int = 100) -> DataFrame:
    """The ``most`` strongest collocations of each language of ``docs`` (text, lang), best first.

    Columns: lang, rank (from 1), phrase, a, l, r, n and score, as ``scored`` explains. Candidates are phrases of 2 to
    5 words inside a piece of text that occur at least ``least`` times; pieces end at ``.,;:!?`` and line ends, and A-Z
    are lower-cased. A candidate goes if a longer one that holds it occurs at least ``within`` % as often. Ties in the
    score go to the more frequent phrase, then to the first in the order of bytes.

    A null text counts as empty and a null language is ``und``. Very long texts are read whole. Repeated rows count
    as often as they occur, other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    with small_batches(docs.sparkSession):
        words = stage(count_words(docs))
        totals = stage(words.groupBy("lang").agg(F.sum("n").alias("total")))
        frequent = F.col("n") >= least
        words = words.where(frequent)
        pairs = stage(frequent_pairs(docs, sieve(words.select(F.xxhash64("lang", "phrase").alias("hash"))), least))
        found = stage(count_phrases(docs, sieve(pairs)).where(frequent))
    counted = stage(words.union(found))
    # A longer phrase is no more frequent than the phrases inside it, so those with one word more decide.
    inner = F.array(F.regexp_replace("phrase", "^[^ ]+ ", ""), F.regexp_replace("phrase", " [^ ]+$", ""))
    around = found.where(F.size(F.split("phrase", " ")) > 2).select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    candidates = scored(counted, totals).join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < within * F.col("a"), F.lit(True))).drop("around")
    # The first of each language are among the first of each of its groups.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    first = F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order))
    some = candidates.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn("rank", first).where(F.col("rank") <= most)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
