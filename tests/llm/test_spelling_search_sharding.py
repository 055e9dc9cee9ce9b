"""Spelling variants, ranked search and resharding against plain versions, on small made-up rows."""

import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainledger.llm import search, sharding, spelling
from chainledger.session import new_work_dir


def one_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = np.random.default_rng(1)
    # Made up for the test: words of few letters that often lie close together, and very long ones.
    counts = {"".join(rng.choice([*"abé"], rng.integers(5, 9))): int(rng.integers(3, 400)) for _ in range(300)}
    counts |= {"x" * 130: 50, "x" * 129: 5, "x" * 64: 9, "x" * 65: 70, "y" * 70 + "a" + "y" * 70: 5, "y" * 141: 30, "z" * 5000: 6,
               "planter": 5, "planted": 40, "planned": 300}
    rows = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int").withColumn("form", F.lit(1))
    found = spelling.spelling_variants(rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))))
    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in kept if one_apart(w, v)] for w in kept}
    best = {w: min(vs, key=lambda v: (-kept[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if kept[v] >= 5 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert {tuple(row) for row in found.collect()} == expected and any(form.get(v) for v in form.values())
    assert spelling.spelling_variants(rows.where("false")).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straßen ÉCOLEN, abc abcdefG1HIJKLM"), (2, None), (None, "")], "doc_id long, text string")
    assert [row["word"] for row in spelling.text_words(docs).collect()] == ["straßen", "ÉcolÉn".replace("lÉ", "le"), "abcdefg", "hijklm"]


def plain_search(docs, items):
    """Scores of all documents for all items, from their definition."""
    def terms(text):
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").encode().lower().decode())

    counts = [(number, collections.Counter(terms(text))) for number, text in docs]
    documents, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = collections.Counter(term for _, c in counts for term in c)
    for item, text in items:
        scores = []
        for number, c in counts:
            m = 50 + 50 * c.total() * documents // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)))
            scores += [(-score, number)] if score and number is not None else []
        yield from ((item, rank + 1, number, -score) for rank, (score, number) in enumerate(sorted(scores)[:50]))


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "GATHERED_KEYS", 3000)  # several blocks in each task
    rng = np.random.default_rng(2)
    # Made up for the test: skewed word numbers, so that some words are everywhere and often repeated.
    texts = [" ".join(f"W{n}" for n in np.minimum(rng.zipf(1.4, rng.integers(1, 300)), 500)) for _ in range(400)]
    texts += [None, "", "...", "w1", "w1", "Größe w2 w2 w2", "w3 " * 50_000]
    docs = [*enumerate(texts), (None, "w7 w9")]
    items = [(1, "w1 w2 W400"), (2, "größe"), (3, None), (4, "!"), (5, texts[3]), (6, "nowhere")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x"))
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    assert sorted(map(tuple, search.search(table, asked).collect())) == sorted(plain_search(docs, items))
    assert search.search(table.where("false"), asked).count() == search.search(table, asked.where("false")).count() == 0


def test_bounds_never_fall_below_scores(spark):
    docs = [(i, " ".join([f"w{i % 7}"] * (i % 20 + 1) + [f"w{i % 11}", "w0"])) for i in range(100)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"]): r["score"] for r in search.search(table, spark.createDataFrame([(1, "w0 w3")], "item_id long, text string")).collect()}
    best = {number: score for _, _, number, score in plain_search(docs, [(1, "w0 w3")])}
    assert found == best


def test_transfers_move_no_more_than_the_surplus():
    rng = np.random.default_rng(3)
    for _ in range(50):
        sizes, capacities = rng.integers(0, 100, (2, 6)).tolist()
        capacities[0] += max(0, sum(sizes) - sum(capacities))
        sizes[-1] += sum(capacities) - sum(sizes)
        moves = sharding.least_transfers(sizes, capacities)
        after = [size + sum(n for (_, b), n in moves.items() if b == i) - sum(n for (a, _), n in moves.items() if a == i)
                 for i, size in enumerate(sizes)]
        assert after == capacities
        assert sum(moves.values()) == sum(max(0, size - most) for size, most in zip(sizes, capacities))


@pytest.mark.parametrize("shares", [[1.0] * 4, [3.0, 1.0, 1.0, 1.0, 2.0]])
def test_resharding_keeps_every_row_and_untouched_files(spark, shares):
    rows = [(i, "x" * (i * 37 % 400), "s") for i in range(3000)] + [(None, None, None), (1, "same", "s"), (1, "same", "s"), (2, "y" * 9000, "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    work = new_work_dir(spark, "test")
    old = sharding.write_shards(table, f"{work}/old", 4, F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    before = {row["shard"]: row["n"] for row in old.groupBy("shard").agg(F.sum("bytes").alias("n")).collect()}
    now = sharding.reshard(old, f"{work}/new", shares)
    assert sorted(map(str, now.select("row.*").collect())) == sorted(map(str, table.collect()))
    sizes = {row["shard"]: row["n"] for row in now.groupBy("shard").agg(F.sum("bytes").alias("n")).collect()}
    total = sum(sizes.values())
    assert all(abs(sizes[i] - total * share / sum(shares)) <= 400 for i, share in enumerate(shares))
    slots = sharding.with_slots(now, "bytes").groupBy("shard").agg(F.min("slot"), F.max("slot"), F.count_distinct("slot"), F.count("*")).collect()
    assert all(low == 0 and high + 1 == different == n for _, low, high, different, n in slots)
    gaining = [i for i, share in enumerate(shares[:4]) if before[i] < total * share / sum(shares) - 400]
    files = {name for row in now.select("shard", F.input_file_name().alias("name")).distinct().collect() if row["shard"] in gaining for name in [row["name"]]}
    assert gaining and all(any(f"/old/shard={i}/" in name for name in files) for i in gaining)


def test_an_empty_table_has_empty_shards(spark):
    work = new_work_dir(spark, "test")
    old = sharding.write_shards(spark.createDataFrame([], "doc_id long, text string"), f"{work}/old", 4, F.lit(1))
    assert sharding.reshard(old, f"{work}/new", [1.0] * 4).count() == 0
