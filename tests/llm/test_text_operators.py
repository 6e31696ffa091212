"""Each text operator against a plain version, on small and odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tailorbook.llm import (
    components, decontaminate, hashing, language, license_texts, licenses, line_dedup, packing, quality_rules, simhash,
    substring_dedup, toxicity, training_order)
from tailorbook.llm.tokens import Encoder, by_size, encoder


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def docs(spark):
    """Small texts made up for the tests: copies, a near copy, null, empty, blank and a long one; clashing columns."""
    story = " ".join(f"word{i} and{i % 7}" for i in range(60))
    long = " ".join(f"w{i * i % 9973}" for i in range(20_000))
    texts = [story, story, story.replace("word5 ", "other "), None, "", " \t\n ", "One", long, f"intro {story} outro",
             "The Quick brown fox\nThe Quick brown fox\n\nAll rights reserved. CC-BY, cc by", "# $ a a a a a a", story.upper()]
    rows = [(i, text, f"src{i % 3}" if i % 4 else None, 1, "x", 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_words int, hash string, ids int")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_quality_measures(docs):
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs).collect()}
    for i, text in texts(docs).items():
        w, covered = words(text), set()
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        count = Counter(windows)
        for k, x in enumerate(windows):
            covered |= {k, k + 1, k + 2} if count[x] > 1 else set()
        full = [x for x in (text or "").split("\n") if words(x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(full) - len(set(full)), len(covered))
        assert got[i].kept == (len(w) >= 50 and 2 * len(covered) <= len(w))


def test_host_furniture_rejects_depleted_pages_but_not_copies(spark):
    own = lambda i: " ".join(f"text{i}x{k}" for k in range(60))
    menu = "\n".join(" ".join(f"menu{j}x{k}" for k in range(20)) for j in range(3))
    rows = [(i, f"{menu}\n{own(i)} {own(-i)}", "a") for i in range(1, 9)] + [(20, menu, "a")] + [
        (30 + i, "\n".join(own(100 + j) for j in range(3)), "a") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    verdicts = quality_rules.quality_rules(docs, max_host_documents=5)
    assert {r.doc_id for r in verdicts.collect() if not r.kept} == {20}
    assert quality_rules.passing(docs, max_host_documents=5).count() == len(rows) - 1


def test_cross_site_lines_go_and_copies_stay(spark):
    own = lambda i: " ".join(f"text{i}x{k}" for k in range(9))
    rows = [(i, f"{own(i)}\nAccept all  cookies\n{own(-i)}\naccept all cookies", f"site{i}") for i in range(1, 13)]
    rows += [(50 + i, own(99), f"site{i}") for i in range(12)] + [(90, None, None), (None, "", "site1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_dedup.line_dedup(docs).collect()}
    for i, text, _ in rows:
        removed = i is not None and i < 13
        assert got[i].text == (f"{own(i)}\n{own(-i)}" if removed else text) and got[i].removed_lines == 2 * removed
    assert line_dedup.cleaned(docs).columns == docs.columns


def test_host_furniture_goes_from_every_page(spark):
    """On this host all pages are mostly template."""
    own = lambda i, n: " ".join(f"text{i}x{k}" for k in range(n))
    menu = "\n".join(own(f"menu{j}", 20) for j in range(3))
    rows = [(i, f"{menu}\n{own(i, 40)}", "a", 1) for i in range(8)] + [(20, f"{menu}\n{own(20, 4)}", "a", 1), (21, own(21, 60), "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs, max_host_documents=5).collect()}
    assert {i for i, r in got.items() if not r.kept} == {20} and got[20].n_removed_words == 60
    kept = {r.doc_id: (r.text, r.n_chars) for r in quality_rules.passing(docs, max_host_documents=5).collect()}
    assert kept == {i: (own(i, 40), len(own(i, 40))) for i in range(8)} | {21: (own(21, 60), 1)}
    assert all(got[i].text == text for i, (text, _) in kept.items())


def test_cross_site_lines_go_from_pages_that_they_fill(spark):
    notice = "we use cookies to make this site work\nread more about your choices here"
    rows = [(i, f"{notice}\nown{i}", f"site{i}") for i in range(12)] + [(20, notice, "site1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert texts(line_dedup.line_dedup(docs)) == {i: f"own{i}" for i in range(12)} | {20: ""}


def test_boilerplate_is_what_many_sites_hold(spark):
    """Twelve sites with twelve texts, all with one notice; a page that was copied to twelve sites; a line of one site."""
    rows = [(12 * i + k, f"our notice\nown {i} {k}\nonly here {i}", f"site{i}") for i in range(12) for k in range(12)]
    rows += [(500 + i, "copied page\nwith two lines", f"site{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = {}
    for i, text, _ in rows:
        holds = lambda line: [(x, site) for _, x, site in rows if line in x.split("\n")]
        want[i] = "\n".join(line for line in text.split("\n")
                            if len({site for _, site in holds(line)}) < 10 or len({x for x, _ in holds(line)}) < 10)
    assert texts(line_dedup.line_dedup(docs)) == want and want[0] == "own 0 0\nonly here 0" and "two" in want[500]


def test_near_duplicates(docs):
    fps = {}
    for i, text in texts(docs).items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        fps[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in fps}
    for _ in fps:
        group = {i: min(group[j] for j in fps if (fps[i] ^ fps[j]).bit_count() <= 3) for i in fps}
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fp % 2 ** 64, r.component_id) for r in got} == {i: (fps[i], group[i]) for i in fps}


@pytest.mark.parametrize("levels", [0, 3])
def test_tree_search_connects_all_close_fingerprints(levels):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 1500, np.uint64)
    near = base[:700] ^ (np.uint64(1) << rng.integers(0, 64, 700, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 700, np.uint64))
    fps = np.unique(np.concatenate([base, near]))
    found = set()
    for half in (0, 1):
        own, leaf = simhash.shards_of(fps, simhash.upper_tree(fps[::5], half, levels), half, 1)
        for x in set(leaf.tolist()):
            found |= {frozenset(p) for a, b in simhash.search(np.sort(own[leaf == x]), half, 3) for p in zip(a.tolist(), b.tolist())}
    pairs = {frozenset((int(x), int(y))) for i, x in enumerate(fps) for y in fps[:i][np.bitwise_count(fps[:i] ^ x) <= 3]}
    assert found == pairs  # no three of these lie together, so each link is needed


def test_search_of_fingerprints_that_share_a_half():
    """A spread-out and a dense group, both of one half; the links must give the same groups as all close pairs."""
    rng = np.random.default_rng(8)
    spread = np.unique(rng.integers(0, 1 << 20, 6000, np.uint64) << np.uint64(5))
    dense = np.full(4000, 1 << 40, np.uint64)
    for _ in range(3):
        dense ^= np.uint64(1) << rng.integers(0, 32, len(dense), np.uint64)
    for fps in (spread, np.unique(dense), np.unique(np.concatenate([spread, dense]))):
        def groups(links):
            root = {x: x for x in fps.tolist()}

            def find(x):
                while root[x] != x:
                    root[x] = x = root[root[x]]
                return x
            for a, b in links:
                for x, y in zip(a.tolist(), b.tolist()):
                    assert (x ^ y).bit_count() <= 3
                    root[max(find(x), find(y))] = min(find(x), find(y))
            return [find(x) for x in fps.tolist()]
        close = ((np.full(near.sum(), x), fps[near]) for x in fps for near in [np.bitwise_count(fps ^ x) <= 3])
        assert groups(simhash.search(fps, 1, 3)) == groups(close)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in components.components(links).collect()}
    assert got == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


def test_contamination(spark, docs):
    items = spark.createDataFrame(
        [(1, "WORD10 and3, word11 and4 word12 and5; word13 and6"), (2, "no such words in any text at all"), (3, "too short"), (4, None)],
        "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()}
    assert got == {(i, 1) for i in (0, 1, 2, 8, 11)}
    assert decontaminate.decontaminate(docs, items).count() == docs.count() - 5


def test_contamination_equals_a_plain_count(spark, monkeypatch):
    """Made-up words; with small limits, sketches are joined by a shuffle and a document's items are checked in parts."""
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(f"v{x}" for x in rng.integers(0, 40, n))
    items = [(i, text(int(n))) for i, n in enumerate(rng.integers(3, 40, 60))]
    pages = [(i, " ".join([text(30), *(items[k][1][: 200 - 40 * (i % 3)] for k in rng.integers(0, 60, i % 9)), text(20)])) for i in range(80)]
    pages.append((99, " ".join(t for _, t in items)))
    cut = lambda t: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)}
    want = {(d, i) for d, t in pages for i, item in items if cut(item) and len(cut(item) & cut(t)) >= 0.8 * len(cut(item))}
    frames = spark.createDataFrame(pages, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for limit in (1_000_000, 50):
        monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", limit)
        monkeypatch.setattr(decontaminate, "CHECKED_SHINGLES", limit)
        got = [(r.doc_id, r.item_id) for r in decontaminate.contaminated(*frames).collect()]
        assert len(got) == len(want) and set(got) == want


def test_repeated_passages(docs):
    own = {i: words(text) for i, text in texts(docs).items()}
    count = Counter(tuple(w[k:k + 35]) for w in own.values() for k in range(len(w) - 34))
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    for i, w in own.items():
        gone = {k + j for k in range(len(w) - 34) if count[tuple(w[k:k + 35])] > 1 for j in range(35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (
            len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_texts_that_share_an_id_are_told_apart(spark):
    draw = np.random.default_rng(3)
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(i // 3, " ".join(f"w{x}" for x in draw.integers(0, 10**6, n)) + (f" {passage}" if i % 2 else ""))
            for i, n in enumerate((90, 40, 60, 0, 300, 36))]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(i, len(words(text)), 40 * text.endswith(passage)) for i, text in rows]
    assert Counter((r.doc_id, r.n_words, r.n_removed) for r in got) == Counter(want)


def test_word_hashes_follow_words():
    text = ("a bb  ccc\tbb é " * 50_000 + "x" * 600_000).encode()
    hashes = hashing.word_hashes(text)
    assert len(hashes) == len(text.split()) and len(set(hashes.tolist())) == 5


@pytest.mark.parametrize("mixture", [None, {"src1": 5.0, "src2": 1.0}])
def test_packing_is_a_round_trip(docs, tokenizer, mixture):
    got = packing.pack(docs, tokenizer, length=256, mixture=mixture).collect()
    encode = encoder(tokenizer)
    whole, places = {}, {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        assert len(whole.setdefault(r.doc_id, b"")) == 4 * r.start and len(r.ids) == 4 * r.length
        whole[r.doc_id] += r.ids
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts(docs).items():
        want = encode.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(whole[i], "<u4").tolist() == want
    for parts in places.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert 256 * len(places) - sum(len(x) // 4 for x in whole.values()) < 256 * (4 if mixture else 1)


def test_windows_hold_the_mixture_of_a_table_sorted_by_source(spark, tokenizer):
    """Two large sources, and 600 small ones that share a queue."""
    text = " ".join(["word"] * 39)
    rows = [(i, text, "a" if i < 1200 else "b" if i < 1800 else f"small{i:05}") for i in range(2400)]
    source = {i: s for i, _, s in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    windows = {}
    for r in packing.pack(docs, tokenizer, length=1000).collect():
        windows.setdefault(r.sequence_id, Counter())[source[r.doc_id][:5]] += r.length
    assert len(windows) == 96
    assert all(abs(w["a"] - 500) <= 1 and abs(w["b"] - 250) <= 1 and abs(w["small"] - 250) <= 1 for w in windows.values())
    first = {source[r.doc_id] for r in packing.pack(docs, tokenizer, length=1000).where("sequence_id < 10").collect()}
    small = sorted(int(s[5:]) for s in first if s.startswith("small"))
    assert small[0] < 1950 and small[-1] > 2250  # not in the order of the table


def test_windows_beyond_64_bits():
    tokens = 1 << 55
    plan = packing.lanes({1: tokens, 2: tokens // 3}, {1: 3.0, 2: 1.0}, 4096)
    for queue, size in ((1, tokens), (2, tokens // 3)):
        parts = packing.pieces(size - 5000, 5000, plan[queue])
        assert sum(n for _, n, *_ in parts) == 5000 and parts[-1][2] == -(-(tokens + tokens // 3) // 4096) - 1
        assert all(0 <= at and at + n <= 4096 for _, n, _, at in parts)


def test_training_order(docs, tokenizer):
    got = training_order.training_order(docs, tokenizer, length=128, shard_rows=10).collect()
    assert sorted(r.slot for r in got) == list(range(len(got))) and all(r.shard == r.slot // 10 for r in got)
    assert {len(r.ids) for r in got} == {256}
    assert sum(r.tokens for r in got) == sum(len(x) // 2 + 1 for x in encoder(tokenizer)([*texts(docs).values()]))
    for total in (1, 2, 17, 1000):
        assert sorted(training_order.places(np.arange(total), total, key=7).tolist()) == list(range(total))


def test_a_word_is_encoded_once_whatever_its_case_and_marks(tokenizer, monkeypatch):
    encode, whole = Encoder(tokenizer), []
    stems = [f"{a}{b}été{c}" for a in "bcdfgh" for b in "aeiou" for c in "lmnrst"]
    text = " ".join(word + marks for x in stems for word in (x, x.title(), x.upper()) for marks in ("", ",", "!!", "...", ")"))
    original = encode._encode
    monkeypatch.setattr(encode, "_encode", lambda texts, *more: whole.extend(texts) or original(texts, *more))
    want = np.array(encode.tokenizer.encode(text, add_special_tokens=False).ids, encode.code).tobytes()
    assert encode([text, None, text]) == [want, b"", want]
    assert len(whole) < 10 and encode.by_word


def test_texts_are_encoded_like_whole_ones(tokenizer, monkeypatch):
    """Texts made up for the test: marks, special tokens, contractions, other scripts, joined accents, odd blanks."""
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "don't", "I'LL", "'s", "dogs'", "ΟΔΟΣ,", "МИР!?", "İstanbul", "e\u0301", "É.",
             "3.14", "a1,", "字語。", "עברית", "\t", "\u3000x", "ǅ", "x<|endoftext|>y", "", "\n", "--", "…", "ß", "हिन्दी"]
    rows = [" ".join(parts[(i * k + k) % len(parts)] for k in range(i % 40)) for i in range(400)]
    encode = Encoder(tokenizer)
    want = [np.array(encode.tokenizer.encode(x, add_special_tokens=False).ids, encode.code).tobytes() for x in rows]
    monkeypatch.setattr("tailorbook.llm.tokens.KNOWN_WORDS", 9)  # forgets words all the time
    assert [x for i in range(0, 400, 50) for x in encode(rows[i: i + 50])] == want


def test_rows_are_dealt_by_size():
    texts = ["x" * (i * 37 % 900) if i % 5 else None for i in range(1000)] + ["y" * 50_000, ""]
    table = pa.table({"text": texts, "i": range(1002)})
    for rows in (1, 7, 1002):
        got = list(by_size(table.to_batches(max_chunksize=rows), 10_000))
        assert pa.Table.from_batches(got) == table and 30 < len(got) < 70
    assert list(by_size([])) == []


def test_shards_are_read_from_the_middle(spark, docs, tokenizer, tmp_path):
    path = str(tmp_path / "order")
    index = training_order.write_shards(docs, tokenizer, path, length=64, shard_bytes=130 * 100).collect()
    at = {r.slot: r for r in index}
    assert sorted(at) == list(range(len(index))) and len(index) > 500 and max(r.shard for r in index) == (len(index) - 1) // 100
    got = training_order.read_from(spark, path, 0, 10 ** 9)
    assert got.shape == (len(index), 64)
    assert (training_order.read_from(spark, path, 250, 333) == got[250:583]).all()
    assert all(zlib.crc32(got[i].tobytes()) == at[i].ids_crc32 and at[i].position == i % 100 * 130 for i in at)
    # The sequences hold the documents' own ids, each followed by the end id.
    want = Counter()
    for i, text in texts(docs).items():
        want.update([*encoder(tokenizer).tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    assert Counter(x for i in at for x in got[i, :at[i].tokens].tolist()) == want
    whole = [x for i in sorted(at, key=lambda i: at[i].doc_ids[0]) if at[i].doc_ids == [7] for x in got[i].tolist()]
    long = encoder(tokenizer).tokenizer.encode(texts(docs)[7], add_special_tokens=False).ids
    runs = {tuple(long[i: i + 64]) for i in range(len(long))}
    assert whole and all(tuple(whole[i: i + 64]) in runs for i in range(0, len(whole), 64))


def test_licenses(docs):
    got = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    assert (got[9].n_words, got[9].n_base, got[9].first_word, got[9].last_word) == (15, 3, 8, 13)
    assert got[9].base_labels == "cc-by,reserved" and got[3].n_words == 0 and got[3].score == 0
    found = licenses.scan("Released under the MIT License. Ein Text mit Wörtern, licensed under CC BY-NC 4.0")
    assert found["labels"] == "cc-by,cc-by-nc,mit" and len(licenses.rules()) > 200


def spellings(pattern):
    """Every text that a pattern of letters, sets, groups and options matches, with one filling for gaps."""
    def expand(parts):
        out = [""]
        for kind, x in parts:
            kind = str(kind)
            if kind == "LITERAL":
                ways = [chr(x)]
            elif kind == "IN":
                ways = [chr(c) for _, c in x]
            elif kind == "BRANCH":
                ways = [way for branch in x[1] for way in expand(branch)]
            elif kind == "SUBPATTERN":
                ways = expand(x[3])
            elif kind == "MIN_REPEAT":  # any words
                ways = ["the owner"]
            else:
                assert kind == "MAX_REPEAT" and x[:2] == (0, 1)
                ways = ["", *expand(x[2])]
            out = [a + b for a in out for b in ways]
        return out
    return expand(re._parser.parse(pattern))


def test_every_spelling_of_a_license_is_found():
    for _, _, name in licenses.LICENSES:
        for mention in spellings(name):
            assert licenses.scan(f"released under the {mention}")["statements"], mention
    labels = {"Released under the GPL": "gpl", "GPLv2": "gpl-2.0", "under GPLv3 or later": "gpl-3.0", "LGPLv3": "lgpl",
              "Expat License": "mit", "the X11 License": "mit", "GNU Lesser General Public License": "gpl,lgpl"}
    assert {text: licenses.scan(text)["labels"] for text in labels} == labels


def test_license_texts_without_a_name_are_found():
    for label, _, sentence in license_texts.SENTENCES:
        for text in spellings(sentence):
            assert label in licenses.scan(text)["labels"].split(","), text
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n"
        "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby\n"
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc"}
    assert {text: licenses.scan(text)["labels"] for text in texts} == texts


def test_maximal_segments():
    assert [(round(s, 6), a, b) for s, a, b in toxicity.segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0]))] == [
        (4, 0, 1), (3, 2, 3), (7, 4, 11)]


def test_toxicity_and_language_on_held_out_rows(spark):
    """Insults and languages are made-up words."""
    rng = np.random.default_rng(2)
    speak = lambda sounds, n: " ".join("".join(rng.choice(sounds, 3)) for _ in range(n))
    tongues = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "olt", "urg"]}
    rows = []
    for i in range(400):
        lang = "xx" if i % 3 else "yy"
        bad = i % 5 == 0
        rows.append((i, f"{speak(tongues[lang], 60)} {'zorgblat fnurd zorgblat' if bad else ''} {speak(tongues[lang], 20)}", lang, int(bad)))
    docs = spark.createDataFrame([*rows, (1000, None, None, None), (1001, "12 !", None, None)], "doc_id long, text string, lang string, toxic int")
    known = docs.where("doc_id < 300")
    toxic = {r.doc_id: r.score for r in toxicity.toxicity(docs, known).collect()}
    assert all((toxic[i] >= 0.5) == bool(bad) for i, *_, bad in rows) and toxic[1000] < 0.5
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, known).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows) and found[1000] == found[1001] == "und"


def test_language_costs_equal_plain_kneser_ney(spark):
    """Made-up words; the plain version follows the formula for each character."""
    known = [(1, "Aba, abab! bab", "x"), (2, "baab éa", "x"), (3, "cdc dcdd 12 cc", "y"), (4, None, "y"), (5, "zz", None)]
    asked = [(7, "abba cd"), (8, "éé dcd"), (8, "Q"), (9, "--"), (None, "ab")]
    grams = {lang: Counter() for lang in "xy"}
    cut = lambda text: [f"  {language.letters(text)}"[i: i + 4] for i in range(len(language.letters(text)) - 1)]
    for _, text, lang in known[:4]:
        grams[lang].update(cut(text))

    def chance(counts, gram):
        if not gram:
            return 1 / 65_536
        lower = Counter(g[1:] for g in counts)
        after = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        below = chance(lower, gram[1:])
        return (max(counts[gram] - 0.75, 0) + 0.75 * len(after) * below) / sum(after) if after else below

    want = Counter()
    for i, text in asked:
        cost = sorted((sum(-np.log(chance(grams[lang], g)) for g in cut(text)), lang) for lang in "xy")
        want[i, cost[0][1] if cut(text) else "und", round(1 / (1 + np.exp(cost[0][0] - cost[1][0])), 9) if cut(text) else 0] += 1
    got = language.identify(spark.createDataFrame(asked, "doc_id long, text string"), spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert Counter((r.doc_id, r.lang_pred, round(r.score, 9)) for r in got.collect()) == want


def test_empty_tables(spark, docs, tokenizer):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (quality_rules.quality_rules(none), line_dedup.line_dedup(none), simhash.near_duplicates(none),
                decontaminate.contaminated(none, items), substring_dedup.remove_repeated_passages(none),
                packing.pack(none, tokenizer), training_order.training_order(none, tokenizer), licenses.license_scan(none),
                toxicity.toxicity(none, labels), language.identify(none, none.selectExpr("doc_id", "text", "source as lang"))):
        assert out.count() == 0
