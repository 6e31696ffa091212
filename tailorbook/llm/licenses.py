"""Finding license statements in texts by ordered signature rules."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import cache, lru_cache
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tailorbook.llm.license_texts import SENTENCES

# Phrases that are reported wherever their words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Read as a license only behind words that name one, since "mit" is also a German word.
BARE_MIT = r"mit(?: x11)?"

# Licenses: label, starts of words of which every mention holds one, and the ways to write the name in lower-case words.
LICENSES = (
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e(?: version)? 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e(?: version| v)? ?2(?: 0)?|apache 2(?: 0)?"),
    ("mit", "mit", BARE_MIT),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[sc]e)?|bsd 2 clause(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd(?: licen[sc]e)?|bsd 3 clause(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd(?: licen[sc]e)?|bsd 4 clause(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?: style)?(?: licen[sc]e)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl(?: version| v)? ?2(?: 0)?|gplv2"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl(?: version| v)? ?3(?: 0)?|gplv3"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e(?: version| v)? ?2(?: 1)?"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("lgpl", "lesser library", r"(?:gnu )?(?:lesser|library) general public licen[sc]e"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: version| ?v)?(?: ?[23](?: [01])?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?:(?: version| v)? ?3(?: 0)?)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?:(?: version| ?v)? ?3(?: 0)?)?"),
    ("gpl-2.0", "general", r"(?:gnu )?general public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "general", r"(?:gnu )?general public licen[sc]e(?: version| v)? ?3(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gpl", "general", r"(?:gnu )?general public licen[sc]e"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e(?:(?: version| v)? ?1 [123])?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?:(?: version| v)? ?2(?: 0)?)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?:(?: version| v)? ?2(?: 0)?)?"),
    ("cddl-1.0", "cddl", r"cddl(?: 1 0)?"),
    ("cddl-1.0", "distribution", r"common development and distribution licen[sc]e(?: 1 0)?"),
    ("eupl-1.2", "european", r"european union public licen[sc]e(?:(?: version| v)? ?1 [12])?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e(?:(?: version| v)? ?2(?: 0)?)?"),
    ("mit", "mit expat x11", r"(?:the )?(?:mit|expat|x11)(?: x11)? licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("boost-1.0", "boost", r"boost software licen[sc]e(?:(?: version| v)? ?1(?: 0)?)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: ?2)?"),
    ("python-2.0", "python", r"python(?: software foundation)? licen[sc]e(?:(?: version| v)? ?2(?: 0)?)?"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[sc]e(?:(?: version| v)? ?1 1)?"),
    ("odbl-1.0", "database", r"open database licen[sc]e(?:(?: version| v)? ?1(?: 0)?)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1234] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1234] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1234] [05])?"),
    ("cc-by", "cc", r"cc by(?: [1234] [05])?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike"),
    ("cc-by", "commons", r"creative commons attribution"),
    ("public-domain", "domain", r"public domain"),
)

# How a license is stated, the strongest statement first: its confidence and its words around the name.
STATEMENTS = (
    ("tag", 0.99, r"spdx license identifier (?:{name})(?: only| or later)?"),
    ("grant", 0.95, r"(?:licen[sc]ed|released|distributed|published|available|shared|offered|provided) (?:to you )?"
                    r"(?:under|in|into|subject to)(?: the)?(?: terms of)?(?: the)? (?:{name})"),
    ("reference", 0.8, r"(?:see|read|copy of|terms of|conditions of|governed by|subject to|covered by|under)(?: the)? (?:{name})"),
    ("heading", 0.7, r"licen[sc]e(?: type)? (?:{name})"),
    ("name", 0.5, r"(?:{name})(?: licen[sc]e)?"),
)

# Upper-case ASCII letters in lower case; all other ASCII characters but letters and digits are spaces.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class Rule(NamedTuple):
    keywords: frozenset[str]
    pattern: re.Pattern
    label: str
    statement: str
    confidence: float


@cache
def rules() -> tuple[Rule, ...]:
    """All signature rules in order of priority: sentences of license texts, then each statement with each license."""
    return tuple(
        Rule(frozenset(starts.split()), re.compile(f"(?<![^ ])(?:{sentence})(?![^ ])"), label, "text", 0.9)
        for label, starts, sentence in SENTENCES) + tuple(
        Rule(frozenset(starts.split()), re.compile(f"(?<![^ ]){form.format(name=name)}(?![^ ])"), label, statement, confidence)
        for statement, confidence, form in STATEMENTS for label, starts, name in LICENSES
        if statement in ("tag", "grant") or name != BARE_MIT)


@cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in {max(phrase.split(), key=len) for phrase in PHRASES}.union(*(rule.keywords for rule in rules())):
        found.add_word(f" {word}", word)
    found.make_automaton()
    return found


@lru_cache(10_000)
def _opened(hits: frozenset[str]) -> tuple[Rule, ...]:
    """The rules that can match a text in which words start with ``hits``, in order of priority."""
    return tuple(rule for rule in rules() if rule.keywords & hits)


def scan(text: str | None) -> dict:
    """The license statements of a text; see ``license_scan``."""
    plain = f" {text or ''} ".encode().translate(_WORDS)
    words = plain.split(b" ")
    n_words = len(words) - words.count(b"")
    places, found = [], []
    hits = frozenset(word for _, word in _keywords().iter(plain.decode()))
    if hits:
        line = b" ".join(filter(None, words)).decode()
        gaps = [i for i, c in enumerate(line) if c == " "]
        word_at = lambda i: bisect_left(gaps, i)
        for phrase, label in PHRASES.items():
            places += [(word_at(m.start()), label) for m in re.finditer(f"(?<![^ ]){phrase}(?![^ ])", line)]
        starts, reach = [], [0]  # where statements start, and how far any of the first i of them reaches
        for rule in _opened(hits):
            # a statement inside one that an earlier rule found says nothing more
            new = [(m.start(), m.end(), rule) for m in rule.pattern.finditer(line)
                   if reach[bisect_right(starts, m.start())] < m.end()]
            if new:
                found = sorted(found + new, key=lambda x: x[:2])
                starts = [a for a, *_ in found]
                reach = [0, *accumulate((b for _, b, _ in found), max)]
    doubt = 1.0
    for confidence in [rule.confidence for *_, rule in found] + [0.5] * len(places):
        doubt *= 1 - confidence
    base = {label for _, label in places}
    return {
        "n_words": n_words, "n_base": len(places),
        "first_word": min(places)[0] if places else None, "last_word": max(places)[0] if places else None,
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {rule.label for *_, rule in found})), "score": 1 - doubt,
        "statements": [{"label": rule.label, "statement": rule.statement, "first_word": word_at(a),
                        "words": line[a:b]} for a, b, rule in found]}


def license_scan(docs: DataFrame) -> DataFrame:
    """License statements in each row of ``docs`` (doc_id, text).

    Words are runs of letters and digits, A-Z lower-cased. ``n_base`` counts the places of the fixed phrases,
    ``first_word`` and ``last_word`` are where the first and the last begin. ``statements`` lists what the rules
    found: only rules of which a keyword starts a word are tried, in order of priority, and a match inside an earlier rule's
    match is dropped. ``labels`` joins the labels of both, ``score`` is the confidence that any holds.

    Null and empty texts have no words. Repeated rows are scanned each; other columns are ignored.
    """
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "statements array<struct<label: string, statement: string, first_word: long, words: string>>").fields])

    def run(batches):
        kinds = None
        for batch in batches:
            rows = [scan(text.as_py()) for text in batch.column("text")]
            kinds = kinds or {
                **dict.fromkeys(("n_words", "n_base", "first_word", "last_word"), pa.int64()),
                **dict.fromkeys(("base_labels", "labels"), pa.string()), "score": pa.float64(),
                "statements": pa.list_(pa.struct([("label", pa.string()), ("statement", pa.string()),
                                                  ("first_word", pa.int64()), ("words", pa.string())]))}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[c] for r in rows], kind) for c, kind in kinds.items())],
                ["doc_id", *kinds])

    return docs.select("doc_id", "text").mapInArrow(run, schema)
