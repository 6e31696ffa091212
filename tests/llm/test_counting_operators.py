"""Pieces, filter interactions and collocations against plain versions, on small and odd rows."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tailorbook.llm import filter_audit, phrases, pieces


@pytest.fixture(scope="module")
def codec():
    return pieces.codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_equal_the_library(codec):
    """The texts are random characters, pieces and blanks."""
    draw, own = random.Random(5), codec.library
    signs = [*map(chr, range(0x250)), *"▁▁    \n\t.,'漢字ก😀👩‍👧​�⁇́", *(own.id_to_piece(i) for i in range(300, 32_000, 40))]
    texts = ["", " ", "  ", "a ", "x" * 5_000, "漢字 " * 300, "<s></s><0x41>"] + [
        "".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(3_000)]
    ids = codec.encode(texts)
    assert [x.tolist() for x in ids] == own.encode(texts)
    assert [codec.decode(x) for x in ids] == own.decode(own.encode(texts))
    for _ in range(3_000):
        some = draw.choices(range(draw.choice([5, 270, 32_000])), k=draw.randint(0, 9))
        assert codec.decode(np.array(some, np.int32)) == own.decode(some)


def test_pieces_of_a_table(spark, codec):
    rows = [(1, "Two  words\n", 0), (1, "Two  words\n", 0), (None, "x", 0), (3, None, 0), (4, "", 0), (5, "é▁ long " * 9_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = pieces.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = [(i, codec.library.encode(text or "")) for i, text, _ in rows]
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got.collect()) == Counter(
        (i, tuple(x), codec.library.decode(x)) for i, x in want)
    assert pieces.encode_and_decode(docs.limit(0), "unused").count() == 0


def test_bit_counts():
    for n in (0, 1, 2, 3, 100, 5_001):
        words = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
        assert filter_audit.bit_counts(words).tolist() == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]


def test_filter_audit_equals_running_every_order(spark):
    draw = random.Random(3)
    sample = lambda: " ".join(draw.choices(["one", "two", "Three", "four", "SIX", "a$b", *(f"w{i}" for i in range(draw.choice([5, 400])))],
                                           k=draw.choice([20, 49, 50, 80])))
    texts = [sample() for _ in range(60)] + [None, "", " \t"]
    rows = [(i, draw.choice(texts), draw.choice(["a", "b", "", None])) for i in range(300)] + [(7, texts[0], "a")] * 2 + [(None, texts[1], "b")]
    marks = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 300, 2)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, failed int").repartition(5)
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")

    def fails(i, text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", text or "")) > 5 * len(text or ""),
                "D": bool(re.search("[#$%&*|]", text or "")),
                "E": i is not None and any(j is not None and j < i and (other or "") == (text or "") for j, other, _ in rows)}

    failed = [(part or "", fails(i, text), next(((q == 1, t == 1) for j, q, t in marks if j == i), (False, False))) for i, text, part in rows]
    want, shapley = {}, Counter()
    for part in {p for p, *_ in failed}:
        own = [(f, label) for p, f, label in failed if p == part]
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [x for x in left if x[0][name]], [x for x in left if not x[0][name]]
                shapley[part, name] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), sum(f[name] for f, _ in own) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for f, _ in own), sum(x[0] for _, x in gone), sum(x[1] for _, x in gone))
    got = filter_audit.filter_audit(docs, labels).collect()
    assert len(got) == len(want) == 3 * 600
    for r in got:
        assert tuple(r)[3:9] == want[r.part, r.filter_order, r.step], r
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.filter_audit(docs.limit(0), labels).count() == 0


def plain_collocations(rows, least, most):
    """Counts every phrase of every piece and applies the rules one by one."""
    count, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(w)
            count.update((lang or "und", *w[i: i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    frequent = [p for p, a in count.items() if len(p) > 2 and a >= least]
    inside = {(p[0], *p[i: i + k]) for p in frequent for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)
              if count[p] >= count[p[0], *p[i: i + k]]}
    out = {}
    for p in set(frequent) - inside:
        lang, a, n = p[0], count[p], total[p[0]]
        score, k = min((1000 * a * n // (count[p[:k]] * count[lang, *p[k:]]), k) for k in range(2, len(p)))
        out.setdefault(lang, []).append((-score, -a, " ".join(p[1:]).encode(), count[p[:k]], count[lang, *p[k:]], n))
    return {(lang, i, p.decode(), -a, l, r, n, -score) for lang, found in out.items()
            for i, (score, a, p, l, r, n) in enumerate(sorted(found)[:most], 1)}


@pytest.mark.parametrize("small", [False, True])
def test_collocations_equal_plain_counts(spark, monkeypatch, small):
    """Made-up sentences with set phrases. Once with so little room that tasks spill all the time."""
    if small:  # these travel to the workers with the functions that use them
        monkeypatch.setattr(phrases, "MOST_PHRASES", 20)
        monkeypatch.setattr(phrases, "MOST_WORDS", 30)
    draw = random.Random(8)
    words = ["New", "york", "the", "of", "éa", "a", "b", "x\x1cy", "state of the art", "state of the art today", "to be or not to be", "#", *(f"w{i}" for i in range(9))]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(120))
    rows = [(text(), draw.choice(["en", "en", "de", None])) for _ in range(90)] + [(None, "en"), ("", None), ("un deux", "fr")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(4)
    got = {tuple(r) for r in phrases.collocations(docs, least=6, most=40).collect()}
    assert got == plain_collocations(rows, 6, 40) and len(got) > 60
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_trie_counts_while_it_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 5)
    rows = np.sort(np.random.default_rng(1).integers(0, 5, (4_000, 4)), axis=1)[:, ::-1]  # zeros only behind other words
    rows = rows[rows[:, 1] > 0]
    trie, got = phrases.PhraseTrie(4), Counter()
    for i in range(0, len(rows), 100):
        trie.add(rows[i: i + 100])
        run, n = trie.spill(keep=10)
        assert run.tolist() == sorted(run.tolist()) and trie.size == sum(map(len, trie.containers.values())) <= 10
        got.update(dict(zip(map(tuple, run.tolist()), n.tolist())))
    run, n = trie.spill()
    got.update(dict(zip(map(tuple, run.tolist()), n.tolist())))
    assert trie.burst and got == Counter(map(tuple, rows.tolist()))


def test_scores_are_exact_beyond_64_bits(spark):
    n, a, l, r = 9 * 10 ** 12 + 7, 10 ** 11 + 3, 3 * 10 ** 11 + 1, 2 * 10 ** 11 + 9
    frequent = spark.createDataFrame([("en", "x", l), ("en", "y", r), ("en", "x y", a)], "lang string, phrase string, n long")
    row = phrases.scored(frequent, spark.createDataFrame([("en", n)], "lang string, total long")).first()
    assert (row.a, row.l, row.r, row.n, row.score) == (a, l, r, n, 1000 * a * n // (l * r))
