"""Token ids of texts, from a tokenizer file."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words whose ids a worker remembers; beyond that it keeps those of the latest texts.
KNOWN_WORDS = 700_000
# Bytes of text that are encoded at a time: the more, the fewer distinct words there are to each text.
BYTES_AT_ONCE = 1 << 23
# What a row counts besides its text, so that batches of empty texts end too.
ROW_BYTES = 64
# Latin, Greek and Cyrillic letters that have one code point in NFC and one as lower case (U+0130 has two).
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏΈ-ΊΌΎ-ΡΣ-ϿЀ-ҁҊ-ԧ"
MARKS = string.punctuation
MARKED_WORD = rf"^(?P<letters>[{LETTERS}]+)(?P<marks>[{re.escape(MARKS)}]*)$"


def by_size(batches: Iterable[pa.RecordBatch], size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, in order, in batches with about ``size`` bytes in the column ``text``."""
    held, held_bytes = [], 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes + ROW_BYTES, dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size - held_bytes, "right")))
            held.append(batch.slice(start, stop - start))
            held_bytes += int(ends[stop - 1] - before)
            if stop < len(batch) or held_bytes >= size:
                yield pa.concat_batches(held)
                held, held_bytes = [], 0
            start = stop
    if held:
        yield pa.concat_batches(held)


class Encoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens, as packed unsigned integers.

    Some tokenizers drop white space and mark the last token of a word. With those, no token spans words, so
    each distinct word is encoded once and its ids are remembered, and new words are encoded many at a time.
    Other tokenizers get whole texts. Results are the same either way.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())
        mark = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self.by_word = bool(mark)
        if self.by_word:
            vocabulary = self.tokenizer.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
            # Lower-case letters need no normalising, so a copy of the tokenizer only splits them at blanks.
            plain = json.loads(self.tokenizer.to_str()) | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {
                "type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, {
                    "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
            self.plain = Tokenizer.from_str(json.dumps(plain))
            self.by_word = self._splits_words()

    def _splits_words(self) -> bool:
        """Whether blanks and marks end a word and case doesn't count, so that a text can be encoded by its parts."""
        letters = re.findall(f"[{LETTERS}]", "".join(map(chr, range(0x600))))
        marks = [x + y for x in MARKS for y in ["", *MARKS]]
        a, b, c = self._encode(["a", "b", "c"])
        return (self._encode([" A  b\nc "]) == [a + b + c]
                and self._encode(letters) == self._cut(pc.utf8_lower(pa.array(letters)), self.plain).to_pylist()
                and self._encode(["a" + x for x in marks]) == [a + x for x in self._encode(marks)])

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self.code, x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, words: pa.Array, tokenizer) -> pa.Array:
        """The ids of words that hold letters only: they are encoded as one text, which is cut at word ends."""
        out = [pa.array([], pa.large_binary())]
        for i in range(0, len(words), 2048):
            part = words[i: i + 2048].to_pylist()
            ids = np.array(tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, self.code)
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) == len(part):
                offsets = np.append(0, ends) * ids.itemsize
                out.append(pa.Array.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]))
            else:
                out.append(pa.array(self._encode(part), pa.large_binary()))
        return pa.concat_arrays(out)

    def _look_up(self, words: pa.Array, plain: pa.Array) -> pa.Array:
        """The ids of ``words``, remembered or encoded now; ``plain`` tells which hold lower-case ``LETTERS`` only."""
        at = pc.index_in(words, value_set=self.words)
        letters = words.filter(pc.and_(at.is_null(), plain)).unique()
        others = words.filter(pc.and_not(at.is_null(), plain)).unique()
        foreign, mixed = others.filter(pc.utf8_is_alpha(others)), others.filter(pc.invert(pc.utf8_is_alpha(others)))
        new = pa.concat_arrays([letters, foreign, mixed])
        at = pc.coalesce(at, pc.add(pc.index_in(words, value_set=new), pa.scalar(len(self.words), pa.int32())))
        known = pa.concat_arrays([self.ids, self._cut(letters, self.plain), self._cut(foreign, self.tokenizer),
                                  pa.array(self._encode(mixed.to_pylist()), pa.large_binary())])
        self.words, self.ids = pa.concat_arrays([self.words, new]), known
        ids = self.ids.take(at)
        if len(self.words) > KNOWN_WORDS:
            latest = at.unique()
            self.words, self.ids = self.words.take(latest), self.ids.take(latest)
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of words. Marks behind letters are encoded by themselves."""
        parts = pc.extract_regex(words, MARKED_WORD)
        letters, marks = (pc.struct_field(parts, name) for name in ("letters", "marks"))
        ids = self._look_up(pc.coalesce(pc.utf8_lower(letters), words), letters.is_valid())
        marks = pc.fill_null(marks, "").dictionary_encode()
        ends = pa.array(self._encode(marks.dictionary.to_pylist()), pa.large_binary()).take(marks.indices)
        return pc.binary_join_element_wise(ids, ends, pa.scalar(b"", pa.large_binary()))

    def __call__(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each text, 2 bytes each for vocabularies of up to 65,536 ids, else 4; null: none."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        if not self.by_word:
            return self._encode(texts.to_pylist())
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; it keeps what it knows from task to task."""
    return Encoder(path)
