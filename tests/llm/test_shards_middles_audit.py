"""Curve shards, fill-in-the-middle examples and the filter audit against brute force, on small made-up texts."""

import hashlib
import random
import re
import zlib
from itertools import permutations, product
from operator import attrgetter

import pytest

from supplyplan.llm import queries
from supplyplan.llm.curve_shards import CurveConfig, curve_index, write_curve_shards
from supplyplan.llm.filter_audit import filter_interactions
from supplyplan.llm.middle_fill import MiddleConfig, fill_in_middle, restored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string, slot int, part string, words int, output string, size int"


def corpus(n=300):
    """Invented texts: copies, lines of all kinds, wide characters, marks, very long and empty ones."""
    rng = random.Random(2)
    texts = []
    for _ in range(n):
        text = " ".join(rng.choice(["Ein", "word", "é€", "😀x", "$", "y\n", "\n\n", "<S", "zz"]) + str(rng.randrange(90)) for _ in range(rng.choice([3, 30, 260])))
        texts.append(text + rng.choice(["", "\n"]))
    texts += [texts[0]] * 40 + [None, "", "\n", "a", " \t\n", "keeps <M> as it is\nsecond", "\n" * 17, "long line " * 30_000 + "\nend"]
    rows = [(i, t, rng.choice(["de", "en", None]), rng.choice(["s0", "s0", "s1", None]), len(t or ""), "x", 1, "p", 2, "o", 3) for i, t in enumerate(texts)]
    return rows


def test_neighbours_on_the_curve_touch(spark):
    for columns, bits in ((2, 3), (3, 2), (4, 2)):
        names = [f"c{k}" for k in range(columns)]
        cells = spark.createDataFrame(list(product(range(1 << bits), repeat=columns)), ", ".join(f"{c} int" for c in names))
        rows = sorted((r.curve, r[:columns]) for r in cells.withColumn("curve", curve_index([cells[c] for c in names], bits)).collect())
        assert [c for c, _ in rows] == list(range(1 << (bits * columns)))
        assert all(sum(abs(a - b) for a, b in zip(x, y, strict=True)) == 1 for (_, x), (_, y) in zip(rows, rows[1:], strict=False))


@pytest.mark.parametrize("file_bytes", [1 << 30, 20_000])
def test_curve_shards_hold_every_row_in_even_runs(spark, scratch, file_bytes):
    rows = corpus()
    rows = [*rows[:-1], rows[5], rows[5], (None, "no id", None, None, None, "x", 1, "p", 2, "o", 3)]
    write_curve_shards(spark.createDataFrame(rows, DOCS), f"{scratch}/shards", CurveConfig(shards=6, file_bytes=file_bytes))
    got = spark.read.parquet(f"{scratch}/shards")
    assert set(got.columns) == {c.split()[0] for c in DOCS.split(", ")}
    got = got.collect()
    plain = attrgetter("doc_id", "text", "lang", "source", "n_chars", "part", "words", "output", "size")
    assert sorted(map(plain, got), key=str) == sorted(((*r[:5], *r[7:]) for r in rows), key=str)
    sizes, largest = {}, max(len((r[1] or "").encode()) + 8 for r in rows)
    for r in got:
        sizes.setdefault(r.shard, []).append((r.slot, len((r.text or "").encode()) + 8))
    assert set(sizes) == set(range(6))
    assert all(sorted(s for s, _ in own) == list(range(len(own))) for own in sizes.values())
    held = [sum(n for _, n in own) for own in sizes.values()]
    assert max(held) - min(held) <= 2 * largest


def test_a_filter_on_any_column_skips_most_shards(spark, scratch):
    rng = random.Random(4)
    rows = [(i, "t" * 50, f"l{rng.randrange(16):02}", f"s{rng.randrange(16):02}") for i in range(20_000)]
    write_curve_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), f"{scratch}/s", CurveConfig(("lang", "source"), shards=64))
    got = spark.read.parquet(f"{scratch}/s")
    for column in ("lang", "source"):
        ranges = got.groupBy("shard").agg({column: "min"}).toDF("shard", "a").join(got.groupBy("shard").agg({column: "max"}).toDF("shard", "b"), "shard").collect()
        assert sum(r.a <= f"{column[0]}07" <= r.b for r in ranges) <= 16


def expected_middle(doc_id, text, seed=7):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return (len(units), "plain", None, None, text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 50 else "psm"
    head = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return (len(units), form, len(prefix), len(middle), f"{head}<M>{middle}")


def test_middles_equal_a_plain_split_and_are_restored(spark):
    rows = corpus()
    made = fill_in_middle(spark.createDataFrame(rows, DOCS))
    got = {r.doc_id: r for r in made.select("*", restored(made.output, made.form).alias("back")).collect()}
    assert {i: tuple(r[1:6]) for i, r in got.items()} == {r[0]: expected_middle(r[0], r[1]) for r in rows}
    assert all(got[r[0]].back == (r[1] or "") for r in rows)
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_share_of_transformed_texts(spark):
    docs = spark.createDataFrame([(i, "a\nb\nc") for i in range(1000)] + [(None, "a\nb"), (None, "a\nb")], "doc_id long, text string")
    forms = [r.form for r in fill_in_middle(docs, MiddleConfig(transformed=30, suffix_first=0)).collect()]
    assert len(forms) == 1002 and 230 < forms.count("psm") < 370 and "spm" not in forms


def test_filter_audit_equals_applying_every_order(spark):
    rng = random.Random(3)
    rows = corpus(120)
    rows += [(1000 + k, " ".join(f"w{rng.randrange(900)}" for _ in range(250)), "en", "s1", 1, "x", 1, "p", 2, "o", 3) for k in range(20)]
    rows += [rows[3], rows[3], (None, rows[0][1], None, "s0", None, None, None, None, None, None, None)]
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows[::2] if r[0] is not None and r[0] != 3] + [(3, 1, 0), (3, 1, 0)]
    first, fails = {}, []
    for r in rows:
        if r[0] is not None:
            first[r[1] or ""] = min(r[0], first.get(r[1] or "", r[0]))
    for r in rows:
        text = r[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append(
            {
                k for k, bad in {
                    "A": len(words) < 200,
                    "B": 100 * len(set(words)) < 50 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                    "D": bool(re.search(r"[#$%&*|]", text)),
                    "E": r[0] is not None and r[0] > first[text],
                }.items() if bad
            }
        )
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    expected, shapley = {}, {}
    for part in {r[3] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, fails, strict=True) if (r[3] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            alive = own
            for step, k in enumerate(order, 1):
                gone = [i for i, f in alive if k in f]
                failing = sum(k in f for _, f in own)
                alive = [(i, f) for i, f in alive if k not in f]
                expected[part, order, step] = (
                    len(alive), len(gone), failing - len(gone), sum(f == {k} for _, f in own),
                    sum(i in good for i in gone), sum(i in toxic for i in gone),
                )
                shapley[part, k] = shapley.get((part, k), 0) + len(gone)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): r for r in filter_interactions(spark.createDataFrame(rows, DOCS), labels).collect()}
    assert {k: tuple(r[3:9]) for k, r in got.items()} == expected
    assert all(r.shapley == shapley[part, order[step - 1]] for (part, order, step), r in got.items())


def test_named_queries_on_a_folder_of_tables(spark, scratch):
    rows = corpus(60)
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    listed = {r.doc_id: r for r in queries.curve_shards(spark, scratch).collect()}
    assert {i: (r.size, r.text_crc32) for i, r in listed.items()} == {
        r[0]: (len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows
    }
    for r in queries.middle_examples(spark, scratch).collect():
        text = rows[r.doc_id][1]
        assert r.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(expected_middle(r.doc_id, text)[4].encode()).hexdigest()


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], DOCS)
    write_curve_shards(docs, f"{scratch}/none")
    assert spark.read.parquet(f"{scratch}/none").count() == 0
    assert fill_in_middle(docs).count() == 0
    assert filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
