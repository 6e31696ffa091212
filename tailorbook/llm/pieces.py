"""Encoding texts into the pieces of a merge vocabulary, and decoding them again.

The text starts as single characters. An agenda holds every pair of neighbours that together form a piece, the best
score first and the leftmost of equals; the first pair merges, and its new neighbours join the agenda, until it is
empty. Pieces don't reach from one word into the next, so each distinct word is encoded once and remembered.
"""

from __future__ import annotations

import codecs
import re
from array import array
from bisect import bisect_right
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain, groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailorbook.llm.text import small_batches

# What stands for a blank inside pieces.
BLANK = "▁"
# A worker remembers the ids of stretches with so many characters in all; beyond that it starts afresh.
KNOWN = 8_000_000
# Stretches of so many characters at most are merged many at a time.
SHORT = 32
NO_PIECE, NEVER = (1 << 30), (1 << 60)
TEXTS_AT_ONCE = 256

# Each byte that is part of no character becomes a replacement character of its own.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encodes and decodes with a ``sentencepiece`` model file whose vocabulary is of the merge type with byte fallback.

    The library normalises texts, and its own ids for each new stretch of text are compared with those of the agenda.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        self.ids, self.cost, self.bytes, self.surface, self.opens = {}, {}, {}, [], []
        for i in range(library.vocab_size()):
            piece = library.id_to_piece(i)
            plain = not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))
            if plain:
                self.ids[piece], self.cost[piece] = i, -library.get_score(i)
            elif library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            self.opens.append(plain and piece.startswith(BLANK))
            self.surface.append(
                piece.replace(BLANK, " ").encode() if plain else bytes([int(piece[3:5], 16)]) if library.is_byte(i)
                else " ⁇ ".encode() if library.is_unknown(i) else b"")
        if len(self.bytes) < 256:
            raise ValueError(f"{path} has no piece for some bytes")
        self.silent = {i for i, text in enumerate(self.surface) if not text}
        # Many short stretches are merged at a time, in numbers: for each two pieces that join, the rank of their score
        # and the piece that they form. The bits between leave room for a position.
        ranks = {x: i for i, x in enumerate(sorted(set(self.cost.values())))}
        pairs = sorted((a << 32 | b, ranks[self.cost[piece]] << 26 | i) for piece, i in self.ids.items() for k in range(1, len(piece))
                       for a, b in [(self.ids.get(piece[:k], -1), self.ids.get(piece[k:], -1))] if a >= 0 and b >= 0)
        self.pairs, self.entries = np.array(pairs).T.copy()
        self.symbols = np.full(0x110000, NO_PIECE)
        for i in range(128):
            self.symbols[i] = self.bytes[i]
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        # Blanks mostly begin words. If no piece has one behind another character, texts can be cut before them.
        inside = any(BLANK in piece.lstrip(BLANK) for piece in self.ids)
        self.stretches = re.compile("(?s).+" if inside else f"{BLANK}*[^{BLANK}]+|{BLANK}+").findall
        self.forget()

    def forget(self) -> None:
        """Start afresh, with the blank alone, which the library cannot be asked about."""
        self.known, self.size = {BLANK: self.merge(BLANK)}, 0

    def merge(self, text: str) -> bytes:
        """The ids of a text by its agenda of pairs, as packed 32-bit integers."""
        cost, n = self.cost, len(text)
        parts, after, before = [*text, ""], [*range(1, n + 1), n], [*range(-1, n)]
        agenda = [(cost[pair], i, pair) for i, pair in enumerate(map(add, text, text[1:])) if pair in cost]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if parts[i] + parts[j] != pair:
                continue  # one of the two has merged with another neighbour
            h, k = before[i], after[j]
            parts[i], parts[j], after[i], after[j], before[k] = pair, "", k, n, i
            if h >= 0 and (joined := parts[h] + pair) in cost:
                heappush(agenda, (cost[joined], h, joined))
            if k < n and (joined := pair + parts[k]) in cost:
                heappush(agenda, (cost[joined], i, joined))
        out = []
        for part in filter(None, parts):
            i = self.ids.get(part)
            out.extend([self.bytes[b] for b in part.encode()] if i is None else [i])
        return array("i", out).tobytes()

    def _entries(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Agenda entries for neighbours, of which the left ones stand ``at`` some place; the least is to merge first."""
        wanted = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[found] == wanted, self.entries[found] | at << 20, NEVER)

    def merge_short(self, texts: list[str]) -> list[bytes]:
        """``merge`` for many short texts: in each round, every text's agenda gives its first pair."""
        n, size = len(texts), max(map(len, texts))
        width = size + 1  # the last place of each text stays empty
        lengths = np.array([*map(len, texts)])
        inside = np.arange(width) < lengths[:, None]
        parts = np.where(inside, self.symbols[np.array(texts, f"U{width}").view(np.uint32).reshape(n, width)], NO_PIECE)
        places = np.tile(np.arange(width), (n, 1))
        agenda = np.full((n, width), NEVER)
        agenda[:, :-1] = self._entries(parts[:, :-1], parts[:, 1:], places[:, :-1])
        after, before = np.minimum(places + 1, size).ravel(), ((places - 1) % width).ravel()
        rare = (inside & (parts == NO_PIECE)).any(axis=1)  # some character is no piece and has several bytes
        rows, flat, entries = np.flatnonzero(~rare), parts.ravel(), agenda.ravel()
        while True:
            first = agenda[rows].min(axis=1)
            rows, first = rows[first < NEVER], first[first < NEVER]
            if not len(rows):
                break
            start, at = rows * width, first >> 20 & 63
            i, j = start + at, start + after[start + at]
            to, back = after[j], before[i]
            flat[i], flat[j], entries[j] = first & 0xFFFFF, NO_PIECE, NEVER
            after[i], before[start + to] = to, at
            entries[i] = self._entries(flat[i], flat[start + to], at)
            entries[start + back] = self._entries(flat[start + back], flat[i], back)
        packed = flat[flat != NO_PIECE].astype(np.int32).tobytes()
        ends = (4 * np.cumsum((parts != NO_PIECE).sum(axis=1))).tolist()
        return [self.merge(text) if odd else packed[start:end]
                for text, odd, start, end in zip(texts, rare.tolist(), [0, *ends], ends)]

    def _learn(self, texts: list[str]) -> None:
        """Remember the ids of new stretches, after the library has confirmed them."""
        texts = sorted(texts, key=len)
        short = bisect_right(texts, SHORT, key=len)
        own = [ids for i in range(0, short, 4096) for ids in self.merge_short(texts[i: min(i + 4096, short)])]
        own += map(self.merge, texts[short:])
        # A stretch begins with the blank that the library itself puts before a text.
        theirs = self.library.encode([x.replace(BLANK, " ").removeprefix(" ") for x in texts], num_threads=1)
        if [len(x) // 4 for x in own] != [*map(len, theirs)] or array("i", chain.from_iterable(theirs)).tobytes() != b"".join(own):
            odd = next(x for x, ids, their in zip(texts, own, theirs) if array("i", their).tobytes() != ids)
            raise ValueError(f"the library encodes {odd!r} differently; is the vocabulary of the merge type?")
        self.known.update(zip(texts, own))
        self.size += sum(map(len, texts))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null: none."""
        if self.size > KNOWN:
            self.forget()
        split = [self.stretches(self.library.normalize(text)) if text else [] for text in texts]
        if new := [x for x in set().union(*split) if x not in self.known]:
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, stretches)), np.int32) for stretches in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; the blank that encoding puts before a text goes."""
        own = ids.tolist()
        # Control pieces have no text, but end a character that byte pieces began.
        runs = [own] if self.silent.isdisjoint(own) else [list(x) for k, x in groupby(own, self.silent.__contains__) if not k]
        text = "".join(b"".join(map(self.surface.__getitem__, run)).decode("utf-8", "each_byte") for run in runs)
        return text[1:] if runs and runs[0] and self.opens[runs[0][0]] else text


@cache
def codec(path: str) -> PieceCodec:
    """The worker's codec for a model file; it keeps what it knows from task to task."""
    return PieceCodec(path)


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids, decoded) for each row of ``docs`` (doc_id, text): its piece ids and the text that they stand for.

    ``model`` is the path of a ``sentencepiece`` file that every executor can read. No begin or end ids are added.
    Null and empty texts have no ids and decode to an empty text. Very long texts are encoded whole. Repeated rows are
    encoded each, other columns are ignored, and an empty table gives an empty result.
    """
    def run(batches):
        own = codec(model)
        for whole in batches:
            for i in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(i, TEXTS_AT_ONCE)
                ids = own.encode(batch.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([own.decode(x) for x in ids], pa.string())], ["doc_id", "ids", "decoded"])

    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("ids array<int>, decoded string").fields])
    with small_batches(docs.sparkSession):
        return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)
