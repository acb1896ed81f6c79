"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up texts."""

import hashlib
import itertools
import json
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from supplyplan.llm.decontaminate import benchmark_overlaps, drop_contaminated
from supplyplan.llm.front_coding import front_code, merge_runs
from supplyplan.llm.language_id import identify_languages
from supplyplan.llm.license_scan import license_matches
from supplyplan.llm.license_texts import FULL_TEXTS
from supplyplan.llm.near_dedup import NearDedupConfig, drop_near_duplicates, near_duplicates
from supplyplan.llm.packing import PackingConfig, bucket_boundaries, pack_documents
from supplyplan.llm.quality_model import quality_scores
from supplyplan.llm.quality_rules import drop_low_quality, quality_verdicts
from supplyplan.llm.queries import packed_sequences
from supplyplan.llm.repeated_text import RepeatedTextConfig, drop_repeated_text, repeated_text_report
from supplyplan.llm.token_files import build_grammar, expand, read_document, read_token_index, rule_lengths, tokenizer_definition, write_token_files
from supplyplan.llm.url_filter import HostRule, UrlFilterConfig, thin_pages, url_verdicts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node long, bucket string, version int, n int"


def words(rng, n, prefix="w"):
    return [f"{prefix}{rng.randrange(5000)}" for _ in range(n)]


def corpus():
    """Invented texts with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(3)
    base = words(rng, 120)
    texts = [" ".join(words(rng, 90)) for _ in range(12)] + [" ".join(base)] * 3
    for k in range(8):
        near = list(base)
        near[rng.randrange(120)] = f"edit{k}"
        texts.append(" ".join(near))
    passage = " ".join(words(rng, 80, "p"))
    texts += [" ".join(words(rng, 30)) + " " + passage + " é" for _ in range(4)]
    return [*texts, None, "", "   ", "one two", "One  TWO", "a" * 3000]


def frame(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    rows = [(i, t, lang, "s", None, 1, "x", None, 7) for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    return spark.createDataFrame(rows, DOCS)


def crowd():
    """Invented variants of one text that crowd the same buckets; some pairs are linked, most lie just below."""
    rng = random.Random(8)
    base = words(rng, 200)
    texts = []
    for k in range(120):
        near = list(base)
        for place in rng.sample(range(200), 4):
            near[place] = f"edit{k}x{place}"
        texts.append(" ".join(near))
    return texts


@pytest.mark.parametrize(("texts", "config"), [(corpus(), None), (crowd(), NearDedupConfig(small_bucket=4))])
def test_near_duplicates_equal_brute_force(spark, texts, config):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    alike = [
        (a, b) for a in range(len(texts)) for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    for _ in texts:
        for a, b in alike:
            root[a] = root[b] = min(root[a], root[b])
    docs = frame(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, config).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    kept = drop_near_duplicates(docs, config)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(len(texts)) if root[i] == i}


def test_one_of_repeated_rows_survives_deduplication(spark):
    rng = random.Random(4)
    twice, unnamed, copied, unique = (" ".join(words(rng, 90)) for _ in range(4))
    rows = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (2, copied), (3, copied), (3, unique)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    left = drop_repeated_text(kept, RepeatedTextConfig(min_bytes=200))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, twice), (None, unnamed), (2, copied), (3, unique)], key=str)


def test_filters_reach_rows_without_a_doc_id(spark):
    rng = random.Random(6)
    item, passage = " ".join(words(rng, 40, "q")), " ".join(words(rng, 80, "p"))
    clean, other = (" ".join(words(rng, 60)) for _ in range(2))
    schema = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame([(None, t, "en", "s") for t in (clean, "too short", f"{other} {item}")], schema)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.text for r in drop_low_quality(docs).collect()} == {clean, f"{other} {item}"}
    assert {r.text for r in drop_contaminated(docs, items).collect()} == {clean, "too short"}
    repeats = spark.createDataFrame([(None, passage, "en", "s"), (None, passage, "en", "s"), (None, clean, "en", "s")], schema)
    assert {r.text for r in drop_repeated_text(repeats, RepeatedTextConfig(min_bytes=200)).collect()} == {clean}


def repeated_windows(texts, width):
    """Per text: its bytes, those removed, the removed runs and the digest of the rest, by counting every window."""
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[s : s + width] for d in data for s in range(len(d) - width + 1))
    expected = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - width + 1):
            if windows[d[s : s + width]] > 1:
                gone[s : s + width] = True
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        runs = sum(g and not p for g, p in zip(gone, [False, *gone], strict=False))
        expected.append((len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return expected


@pytest.mark.parametrize("limits", [{}, {"merge_rows": 20, "crowd": 1}])
def test_repeated_text_equals_brute_force(spark, limits):
    texts, width = corpus(), 100
    expected = dict(enumerate(repeated_windows(texts, width)))
    config = RepeatedTextConfig(min_bytes=width, **limits)
    report = repeated_text_report(frame(spark, texts), config).collect()
    assert {r[0]: tuple(r[1:5]) for r in report} == expected
    cut = drop_repeated_text(frame(spark, texts), config)
    left = {r.doc_id: r.text for r in cut.collect()}
    assert set(left) == {i for i, e in expected.items() if e[1] == 0 or e[1] < e[0]}
    assert all(r.text == (left.get(r.doc_id) or "") for r in report)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repeated_text_with_repeated_rows_in_many_partitions(spark, seed):
    rng = random.Random(seed)
    passages = [" ".join(words(rng, 25, "p")) for _ in range(6)]
    texts = [" ".join(rng.choice([rng.choice(passages), " ".join(words(rng, 12))]) for _ in range(5)) for _ in range(30)]
    rows = [(i, t, "clash", len(t)) for i, t in enumerate(texts)]
    rows += rng.choices(rows, k=16)
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, new_text string, n_chars long").repartition(9)
    config, expected = RepeatedTextConfig(min_bytes=100), repeated_windows([r[1] for r in rows], 100)
    got = Counter(tuple(r[:5]) for r in repeated_text_report(docs, config).collect())
    assert got == Counter((r[0], *e) for r, e in zip(rows, expected, strict=True))
    kept = drop_repeated_text(docs, config).collect()
    assert Counter((r.doc_id, r.new_text, hashlib.sha256(r.text.encode()).hexdigest()) for r in kept) == Counter(
        (r[0], "clash", e[3]) for r, e in zip(rows, expected, strict=True) if e[1] < e[0]
    )
    assert all(r.n_chars == len(r.text) for r in kept)


def test_merged_runs_are_sorted_with_their_common_prefixes():
    rng = random.Random(1)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(12))) for _ in range(200)]
    runs = [sorted(texts[k::7]) for k in range(7)]
    merged = list(merge_runs([front_code(r) for r in runs]))
    assert [t for _, _, t in merged] == sorted(texts)
    for (_, _, a), (_, n, b) in zip(merged, merged[1:], strict=False):
        assert n == len(os.path.commonprefix([a, b]))


def test_quality_rules(spark):
    clean = [" ".join(words(random.Random(k), 60)) for k in range(30)]
    shouting, short = clean[0].replace(" ", " ### "), "too short"
    repeated = "a line of eight words that comes again\n" * 6
    got = {r.doc_id: r for r in quality_verdicts(frame(spark, [*clean, shouting, short, repeated, None])).collect()}
    assert all(got[k].kept for k in range(30))
    assert not got[30].base_failed and "symbols_per_word" in got[30].failed_rules
    assert got[31].base_failed and got[33].n_words == 0 and not got[33].kept
    assert (got[32].n_words, got[32].n_repeat_words, got[32].n_dup_lines, got[32].base_failed) == (48, 48, 5, True)


def test_each_large_source_has_thresholds_of_its_own(spark):
    """Two invented sources, one plain and one full of signs; a small third one follows its language."""
    rng, rows = random.Random(12), []
    for source, n, usual in (("prose", 260, 0), ("tables", 300, 20), ("few", 12, 0)):
        for k in range(n):
            signs = rng.randrange(usual, usual + 4) if k % 20 else rng.choice([0, 12, 35, 59])
            marked = rng.sample(range(60), signs)
            rows.append((len(rows), " ".join(w + "#" * (i in marked) for i, w in enumerate(words(rng, 60))), "en", source, signs / 60))
    expected = {}
    for source in ("prose", "tables", "few"):
        group = sorted(r[4] for r in rows if r[3] == source or source == "few")
        middle, calm = (group[-int(-q * len(group) // 1) - 1] for q in (0.5, 0.25))
        limit = middle + max(8 * (middle - calm), 0.1)
        expected |= {r[0]: r[4] <= limit for r in rows if r[3] == source}
    docs = spark.createDataFrame([r[:4] for r in rows], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: "symbols_per_word" not in r.failed_rules for r in quality_verdicts(docs).collect()}
    assert got == expected and 0 < sum(not kept for kept in got.values()) < 40


def test_models_on_held_out_rows(spark):
    rng = random.Random(5)
    tongues = {"aa": ["bana", "tolo", "miru"], "bb": ["strk", "vlzn", "prst"]}
    langs = [rng.choice(["aa", "bb"]) for _ in range(300)]
    good = [rng.random() < 0.7 for _ in langs]
    texts = [(" " if g else " $$$ ").join("".join(rng.choices(tongues[x], k=2)) for _ in range(30)) for x, g in zip(langs, good, strict=True)]
    docs = frame(spark, [*texts, None, "123 456", "½ ² Ⅷ _", "ß"], [*langs, None, "aa", "aa", None])
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(found[i].lang_pred == x for i, x in enumerate(langs))
    assert found[300].lang_pred == found[301].lang_pred == found[302].lang_pred == "und" != found[303].lang_pred
    assert found[7].held_out == (zlib.crc32(b"7") % 5 == 0)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in quality_scores(docs, labels).collect()}
    assert all(scored[i].predicted == g for i, g in enumerate(good) if scored[i].held_out)
    assert all(0 <= r.score <= 1 for r in scored.values())


def test_token_files_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, texts = Tokenizer.from_file(str(path)), [*corpus(), "again and again " * 300]
    write_token_files(frame(spark, texts), f"{scratch}/ids", path.read_text(encoding="utf-8"))
    got, start = {r.doc_id: tuple(r[1:]) for r in read_token_index(spark, f"{scratch}/ids").collect()}, 0
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_document(spark, f"{scratch}/ids", len(texts) - 1) == ids


def test_words_are_encoded_like_whole_texts(monkeypatch):
    """Texts made up of white space of every kind, letters, signs and a special token, also with a full cache."""
    from tokenizers import Tokenizer

    from supplyplan.llm import encoding

    definition, rng = tokenizer_definition(), random.Random(4)
    parts = [chr(c) for c in (9, 10, 11, 12, 13, 28, 31, 32, 32, 133, 160, 5760, 6158, 8192, 8203, 8232, 8239, 8287, 12288)]
    parts += [*"'a1\u00e9\u6f22\u0301!_", "'s", "'ll", " word", "<|endoftext|>", "x" * 50]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(5000)]
    expected = [np.array(e.ids, "u4").tobytes() for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    monkeypatch.setattr(encoding, "KEPT_WORDS", 500)
    assert encoding.splits_at_spaces(definition)
    encode = encoding.text_encoder(definition)
    assert [ids for k in range(0, len(texts), 100) for ids in encode(texts[k : k + 100])] == expected


def test_known_words_outlast_a_task():
    from supplyplan.llm.encoding import text_encoder

    assert text_encoder(tokenizer_definition()) is text_encoder(tokenizer_definition())


def test_words_with_bytes_that_have_no_token():
    """The tokenizer is made up for the test: it knows a space and two letters, and leaves out all else."""
    from tokenizers import Tokenizer

    from supplyplan.llm.encoding import text_encoder

    parts = json.loads(tokenizer_definition())
    parts["model"] |= {"vocab": {"\u0120": 0, "a": 1, "b": 2}, "merges": []}
    definition, texts = json.dumps(parts | {"added_tokens": []}), [" a b ab", " ac b", "c a", " c", ""]
    expected = [np.array(e.ids, "u4").tobytes() for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert [text_encoder(definition)([t])[0] for t in texts] == expected == text_encoder(definition)(texts)


@pytest.mark.parametrize("kinds", [1, 2, 30])
def test_grammars_expand_to_the_ids(kinds):
    rng = np.random.default_rng(kinds)
    for size in (1, 2, 3, 50, 3000):
        ids, ends = rng.integers(0, kinds, size), np.unique([*rng.integers(1, size + 1, 3), size])
        symbols, symbol_ends, rules, first = build_grammar(ids, ends, 4)
        lengths = np.concatenate([np.ones(first, int), rule_lengths(rules, first)])
        assert (expand(symbols, rules, first) == ids).all()
        assert (np.cumsum(lengths[symbols])[symbol_ends - 1] == ends).all()


def test_benchmark_overlaps_tolerate_changed_words(spark):
    rng = random.Random(9)
    item, other = words(rng, 40, "q"), words(rng, 40, "z")
    changed = [w if k % 11 else "new" for k, w in enumerate(item)]
    texts = [" ".join(words(rng, 50) + x + words(rng, 9)) for x in (item, changed, item[:8], [])]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "short one")], "item_id long, text string")
    found = benchmark_overlaps(frame(spark, [*texts, None]), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1)}
    assert {r.doc_id: r.matched_words for r in found}[0] == 40
    assert {r.doc_id for r in drop_contaminated(frame(spark, [*texts, None]), items).collect()} == {2, 3, 4}


@pytest.mark.parametrize("every", [3, 4, 5, 6])
def test_regularly_changed_items_are_found(spark, every):
    rng = random.Random(every)
    items = [words(rng, rng.randrange(20, 60), f"q{k}x") for k in range(40)]
    texts = [" ".join(words(rng, 30) + [w if (k + i) % every else "new" for i, w in enumerate(item)] + words(rng, 30)) for k, item in enumerate(items)]
    table = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(frame(spark, texts), table).collect()}
    assert all(doc == item for doc, item in found) and len(found) >= 38


@pytest.mark.parametrize("seed", range(5))
def test_bucket_boundaries_pad_least(seed):
    rng = np.random.default_rng(seed)
    lengths, counts = np.sort(rng.choice(np.arange(1, 60), 9, replace=False)), rng.integers(1, 30, 9)

    def padding(ends):
        return sum(n * (min(e for e in ends if e >= length) - length) for length, n in zip(lengths, counts, strict=True))

    best = min(padding([*chosen, lengths[-1]]) for chosen in itertools.combinations(lengths[:-1], 3))
    assert padding(bucket_boundaries(lengths, counts, 4)) == best


def test_packing(spark):
    lengths, counts = np.array([1, 3, 4, 9, 10]), np.array([5, 1, 7, 2, 2])
    assert bucket_boundaries(lengths, counts, 3) == [1, 4, 10]
    config = PackingConfig(max_length=100, buckets=3, batch_tokens=300, shard_rows=5)
    rows, texts = pack_documents(frame(spark, corpus()), config=config).collect(), corpus()
    for i, t in enumerate(texts):
        own = sorted((r.start, r.n_tokens) for r in rows if r.doc_id == i)
        assert sum(n for _, n in own) == len((t or "").encode()) + 1 and [s for s, _ in own] == list(range(0, 100 * len(own), 100))
    held = {}
    for r in rows:
        held[r.bucket_length, r.batch] = held.get((r.bucket_length, r.batch), 0) + 1
    for (length, batch), n in held.items():
        last = max(b for k, b in held if k == length)
        assert n == 300 // length if batch < last else n <= 300 // length


def test_packed_lengths_are_tokens(spark, scratch):
    from tokenizers import Tokenizer

    tokenizer, texts = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), corpus()
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    frame(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    for packed in (packed_sequences(spark, scratch), corpus_pipeline.packing(spark, frame(spark, texts), scratch)):
        assert {r.doc_id: r.n for r in packed.groupBy("doc_id").agg({"n_tokens": "sum"}).toDF("doc_id", "n").collect()} == expected


def test_license_scan(spark):
    mit = "The MIT Licence\nCopyright (c) 2001 Some Body\n" + dict(FULL_TEXTS)["MIT"].split("\n", 1)[1].upper()
    texts = [mit, "Text.\nReleased under the MIT License.", "This work is licensed under the GNU GPL, version 3.", "under way", None]
    found = {(r.doc_id, r.license, r.scope) for r in license_matches(frame(spark, texts)).collect()}
    assert found == {(0, "MIT", "text"), (1, "MIT", "line"), (2, "GPL-3.0", "text"), (2, "GPL-3.0", "line")}


@pytest.mark.skipif(not Path("/usr/share/common-licenses/GPL-3").exists(), reason="needs the license texts of a Debian system")
def test_license_scan_finds_long_texts_and_headers(spark):
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    texts = [Path("/usr/share/common-licenses", name).read_text(encoding="utf-8") for name in files]
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.'
    found = {(r.doc_id, r.license, r.scope) for r in license_matches(frame(spark, [*texts, header])).collect()}
    assert {(i, name, "text") for i, name in enumerate(files.values())} | {(len(texts), "Apache-2.0", "line")} <= found


def test_url_filter(spark):
    urls = [f"http://{'spam' if k % 4 == 0 else 'site'}{k % 2}.example.org/a/{k}" for k in range(400)]
    urls += ["https://Sub.Net/x?q", "http://net/en/1", "no scheme", None, "http://xnet/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(k, k % 4 == 0) for k in range(300)], "page_id long, bad boolean")
    rules = (HostRule("block", "net", "/"), HostRule("allow", "net", "/en/"))
    got = {r.page_id: r for r in url_verdicts(pages, labels, UrlFilterConfig(rules=rules)).collect()}
    assert all((got[k].verdict == "block") == (k % 4 == 0) for k in range(400))
    assert [(got[k].host, got[k].path, got[k].rule, got[k].verdict) for k in range(400, 405)] == [
        ("sub.net", "/x", "net/", "block"), ("net", "/en/1", "net/en/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("xnet", "/", None, "allow"),
    ]


def test_url_rules_learned_from_what_pages_show(spark):
    # Made-up pages: one host serves menus and scripts only.
    article, empty = "<p>" + "word " * 60 + "</p>", "<nav>" + "menu " * 90 + "</nav><script>x = 1 < 2</script><p>few words</p>"
    rows = [(k, f"https://{'shell' if k % 3 == 0 else 'news'}.example.org/a/{k}", empty if k % 3 == 0 else article) for k in range(120)]
    pages = spark.createDataFrame([*rows, (120, "https://shell.example.org/b", None)], "page_id long, url string, html string")
    assert {r.page_id: r.bad for r in thin_pages(pages).collect()} == {**{k: k % 3 == 0 for k in range(120)}, 120: None}
    got = {r.page_id: r.verdict for r in url_verdicts(pages, thin_pages(pages)).collect()}
    assert got == {k: "block" if k % 3 == 0 else "allow" for k in range(121)}


def test_empty_tables(spark):
    docs = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, page_id long, bad boolean")
    items, pages = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "page_id long, url string")
    for result in (
        near_duplicates(docs), repeated_text_report(docs), quality_verdicts(docs), quality_scores(docs, labels), identify_languages(docs),
        benchmark_overlaps(docs, items), pack_documents(docs), license_matches(docs), url_verdicts(pages, labels),
    ):
        assert result.count() == 0
