"""The text operators on small made-up rows: nulls, empty, long and repeated texts among them."""

import collections
import hashlib
import re
import textwrap
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chainledger.llm import (
    decontamination, languages, licence_texts, licences, near_duplicates, neighbours, packing, resampling,
    token_counts, toxicity,
)
from chainledger.llm.tokens import TextEncoder, read_tokenizer
from chainledger.session import new_work_dir

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
# Made up for the tests: short, odd, repeated and long texts.
TEXTS = [
    None, "", " ", "...", "One", "one", "Two words", "Größe und Straße 東京 <|endoftext|> it's\tdone\n\n",
    "alpha beta gamma delta epsilon zeta eta theta", "alpha beta gamma delta epsilon zeta eta theta",
    " ".join(f"word{i % 97} item{i % 89}" for i in range(3000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with an extra column and one named like a result."""
    rows = [(i, text, "x", 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, sequence_id long")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encoder_agrees_with_its_library(name):
    encoder = TextEncoder(read_tokenizer(name))
    rng = np.random.default_rng(5)
    parts = [*"ab Z9'sé \n\t\x0b\x1c\x85\xa0　,.!ςΣ日²½ªİ\0_", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "́"]
    random = ["".join(rng.choice(parts, rng.integers(0, 15))) for _ in range(1500)]
    for text in random + [t for t in TEXTS if t]:
        assert encoder.encode(text).tolist() == encoder.library.encode(text, add_special_tokens=False).ids, ascii(text)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encoder_takes_very_long_white_space(name):
    encoder = TextEncoder(read_tokenizer(name))
    for space in " \n":
        text = f"one{space * 1_000_000}two"  # made up for the test
        assert encoder.encode(text).tolist() == encoder.library.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once_in_few_sequences(docs, nothing):
    tokenizer = read_tokenizer(BYTES)
    pieces = packing.tokenised_pieces(docs, tokenizer, capacity=64)
    packed = packing.pack(pieces, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    ids = packed.sort_values(["doc_id", "piece"]).groupby("doc_id")["ids"].apply(b"".join)
    encoder = TextEncoder(tokenizer)
    for number, text in enumerate(TEXTS):
        assert np.frombuffer(ids[number], "<u4").tolist() == [*encoder.encode(text or "").tolist(), 2]
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (ends - packed["length"] == packed["offset"]).all() and ends.max() <= 64
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 64) + 1
    assert packing.pack(packing.tokenised_pieces(nothing, tokenizer)).count() == 0


def test_exchange_empties_a_sequence():
    lengths = np.array([6, 3, 5, 4, 2])
    placed, free = np.array([0, 0, 1, 1, 2]), [1, 1, 8]
    packing.exchange(lengths, placed, free, 10)
    fills = np.bincount(placed, lengths, 3)
    assert sorted(fills) == [0, 10, 10] and [10 - f for f in fills] == free


def test_counts_come_from_the_cache_the_second_time(spark, docs, nothing):
    tokenizer, cache = read_tokenizer(WORDS), new_work_dir(spark, "test") + "/cache"
    encoder = TextEncoder(tokenizer)
    expected = [len(encoder.encode(text or "")) for text in TEXTS]
    for _ in range(2):
        counted = token_counts.count_tokens(docs, tokenizer, cache).orderBy("doc_id").collect()
        assert [row["n_tokens"] for row in counted] == expected
        assert spark.read.parquet(cache).count() == len({text or "" for text in TEXTS})
    assert token_counts.count_tokens(nothing, tokenizer, cache).count() == 0


def test_decontamination_equals_a_search_of_all_windows(spark, nothing):
    item = "a b c d e f g h i j k l"
    items = spark.createDataFrame([(1, item), (2, "Short One"), (3, None), (4, "..."), (10, item.upper())], "item_id long, text string")
    texts = [None, "", f"x {item} y", "a b c d e f g h i j", "a b c d e f g h i", "short, one! short one", f"{item} {item}", "x"]
    docs = spark.createDataFrame([*enumerate(texts), (2, texts[2])], "doc_id long, text string")
    got = {(r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"]))
           for r in decontamination.contamination(docs, items, new_work_dir(spark, "test")).collect()}
    expected = set()
    windows = collections.defaultdict(set)
    for number, text in ((1, item), (2, "short one"), (10, item)):
        words = text.split()
        for start in range(max(1, len(words) - 9)):
            windows[tuple(words[start:start + 10])].add(str(number))
    for number, text in enumerate(texts):
        words, hit, found = re.findall("[a-z]+", (text or "").lower()), set(), set()
        for window, owners in windows.items():
            for start in range(len(words) - len(window) + 1):
                if tuple(words[start:start + len(window)]) == window:
                    hit |= set(range(start, start + len(window)))
                    found |= owners
        expected.add((number, len(words), len(hit), tuple(sorted(found))))
    assert got == expected
    empty = items.where("false")
    assert decontamination.contamination(docs, empty, new_work_dir(spark, "test")).where("n_hit > 0").count() == 0
    assert decontamination.contamination(nothing, items, new_work_dir(spark, "test")).count() == 0


def test_near_duplicates_equal_all_pairs(spark, nothing):
    rng = np.random.default_rng(2)
    texts = [None, "", "!!", "!!", "one two", "One, two"]
    for _ in range(12):
        words = [f"w{n}" for n in rng.integers(0, 10_000, 120)]
        for changes in (0, 0, 1, 2, 4, 20):
            copy = list(words)
            for at in rng.integers(0, len(copy), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := re.findall(r"\w+", (t or "").lower())) else set()
            for t in texts]
    links = [sum(1 for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)) for i, a in enumerate(sets)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs, new_work_dir(spark, "test")).orderBy("doc_id").toPandas()
    assert got["n_links"].tolist() == links
    assert got["class_id"].tolist()[:6] == [0, 1, 2, 3, 4, 4]
    assert near_duplicates.near_duplicates(nothing, new_work_dir(spark, "test")).count() == 0


def test_prefixes_are_shortened_only_for_weak_links(spark):
    rng = np.random.default_rng(6)
    strong, weak = [], []
    for _ in range(30):
        words = [f"w{n}" for n in rng.integers(0, 10_000, 400)]
        strong += [" ".join(words), " ".join(words + ["end"])]
        weak += [" ".join(words), " ".join(words + [f"x{n}" for n in rng.integers(0, 10_000, 90)])]

    def pairs_met(texts: list[str]) -> tuple[int, list[str]]:
        docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
        forest = near_duplicates.tree_keys(docs.withColumn("digest", F.unhex(F.md5("text")))).select("digest", "keys").cache()
        work_dir = new_work_dir(spark, "test")
        met = near_duplicates.candidate_pairs(forest, work_dir, 0.8)
        return met.count(), met.inputFiles()

    met, files = pairs_met(strong)
    assert met == 30 and all("met-8" in f for f in files)
    met, files = pairs_met(weak)
    assert met == 30 and all("met-5" in f for f in files)


def test_a_split_group_has_the_same_links(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(0, bytes([i]), i + 1, f"{text} end{i}") for i in range(9)]
    texts = spark.createDataFrame(rows, "group int, digest binary, copies long, text string")
    found = near_duplicates.linked_texts(texts, 0.8, block_bytes=900).groupBy("digest").agg(F.sum("links").alias("n"))
    assert {row["digest"][0]: row["n"] for row in found.collect()} == {i: 45 - (i + 1) for i in range(9)}


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 60), (60, 50), (7, 7)], "a long, b long")
    assert {(r["node"], r["root"]) for r in near_duplicates.components(edges).collect()} == {(i, 0) for i in range(1, 21)} | {(60, 50)}


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 8)).round(2)
    points[50:90] = points[10]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 10 == 0).toPandas()
    points = points.astype(np.float32).astype(float)
    for query, found in got.groupby("query_id"):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert found.sort_values("rank")["vec_id"].tolist() == np.lexsort((np.arange(400), distance))[:10].tolist()
    assert got["query_id"].nunique() == 40
    assert neighbours.nearest_neighbours(vectors.where("vec_id >= 900"), F.lit(True)).count() == 0


def test_neighbours_are_found_among_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 25)
    points = np.random.default_rng(4).normal(size=(4000, 16)).astype(np.float32).astype(float)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(found["vec_id"]) & set(np.argsort(distance)[:10].tolist()))
    assert len(got) == 400 and hits >= 0.99 * 400


def labelled(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")


def test_toxicity_on_held_out_documents(spark, data_root):
    docs, labels = labelled(spark, f"{data_root}/sf0.01")
    found = toxicity.toxic_documents(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("held_out")
    assert found.where("predicted = toxic").count() >= 0.95 * found.count()
    untaught = toxicity.learn(docs, labels.where("false"))
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string")
    assert odd.where(toxicity.toxicity(untaught)("text").between(0, 1)).count() == 3


def test_folding_and_exceptions():
    hits = toxicity.matcher({" scum ": 5.0, " pond scum ": -5.0})
    assert hits("You sсum!")[0] == hits("5CUM")[0] == 5.0 and hits("pond scum")[0] == 0.0 and hits(None) == (0.0, 0.0)
    hits = toxicity.matcher({" scum ": 5.0, " vermin ": 4.0, " pond scum ": -5.0, " scum layer ": -5.0})
    assert hits("pond scum layer, vermin")[0] == 4.0


def test_languages_on_held_out_documents(spark, data_root):
    docs, _ = labelled(spark, f"{data_root}/sf0.01")
    found = languages.document_languages(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out")
    assert held_out.where("lang_pred = lang").count() >= 0.97 * held_out.count()
    model = languages.learn(docs)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(languages.language(model)("text").alias("f"))
    assert {tuple(row["f"]) for row in odd.collect()} == {("und", 0.0)}
    untaught = languages.language(languages.learn(docs.where("false")))("text")
    assert docs.limit(3).select(untaught.alias("f")).where("f.lang_pred = 'und'").count() == 3


def test_documents_without_a_recognised_language_are_dropped(spark, data_root):
    docs, _ = labelled(spark, f"{data_root}/sf0.01")
    docs = docs.select("doc_id", "text", "lang")
    letters = np.random.default_rng(7).choice([*"abcdefghijklmnopqrstuvwxyz  "], (20, 2000))
    garbled = spark.createDataFrame([(-1 - i, "".join(x), None) for i, x in enumerate(letters)], docs.schema)  # made up
    kept = corpus_pipeline.drop_without_language(spark, docs.unionByName(garbled), "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.999 * docs.where(languages.has_letter("text")).count()
    unknown = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], docs.schema)
    assert [row["doc_id"] for row in corpus_pipeline.drop_without_language(spark, unknown, "").collect()] == [1]


def test_languages_are_learned_from_different_texts(spark):
    docs = spark.range(2100).selectExpr("concat('text ', id % 3) as text", "'en' as lang")
    assert {row["text"] for row in languages.training_texts(docs).collect()} == {"text 0", "text 1", "text 2"}


def test_resampling_takes_the_share_and_prefers_weight(spark, docs, nothing):
    weights = spark.range(1000).selectExpr("id as doc_id", "if(id < 500, 50.0D, 0.0D) as log_weight")
    chosen = resampling.gumbel_top_k(weights, 0.6).where("selected")
    assert chosen.count() == 600 and chosen.where("doc_id < 500").count() == 500
    found = resampling.importance(docs, resampling.learn(docs, docs))
    assert found.count() == len(TEXTS) and found.where("log_weight != 0").count() == 0
    assert resampling.gumbel_top_k(resampling.importance(nothing, np.zeros(resampling.SLOTS)), 0.5).count() == 0


def test_resampling_takes_repeated_rows_one_by_one(spark):
    weights = spark.range(100).selectExpr("if(id < 90, 7L, null) as doc_id", "1.0D as log_weight")
    assert resampling.gumbel_top_k(weights, 0.5).where("selected").count() == 50


def test_licences_stay_with_their_rows(spark):
    files = spark.createDataFrame([(1, "a", "MIT License."), (1, "a", "words"), (2, None, "words"), (None, None, None)],
                                  "doc_id long, path string, text string")
    assert sorted(str(row["doc_id"]) for row in licences.file_licences(files, kept=("doc_id",)).collect()) == ["1", "1", "2", "None"]


def test_licences_are_found_and_inherited(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a/code", "plain words"), ("a/b/COPYING.txt", "\n# Licensed under CC BY-NC 4.0.\n"),
        ("a/b/c/code", "more words"), ("a/b/own", "first line\nLicensed under the Apache License, Version 2.0.\nlast"),
        (None, None), ("z", ""), ("z", ""),
    ], "path string, text string").withColumn("licence", F.lit("other"))
    found = [(r["path"], r["licence"], r["inherited_from"]) for r in licences.file_licences(files).collect()]
    assert sorted(found, key=str) == sorted([
        ("LICENSE", "MIT", None), ("a/code", "MIT", ""), ("a/b/COPYING.txt", "CC-BY-NC-4.0", None),
        ("a/b/c/code", "CC-BY-NC-4.0", "a/b"), ("a/b/own", "Apache-2.0", None), (None, None, None),
        ("z", "MIT", ""), ("z", "MIT", ""),
    ], key=str)


@pytest.mark.parametrize("width", [40, 76])
def test_wrapped_notices_above_code_are_found(spark, width):
    code = "\n".join(f"value_{i} = compute({i}, other_{i})" for i in range(300))  # made up
    rows = [(f"{name}/{number}/code", "\n".join(f"# {line}" for line in textwrap.wrap(f"Copyright 2020 A. Author. {text}", width)) + "\n" + code)
            for name, texts in licence_texts.TEXTS.items() for number, text in enumerate(texts)]
    files = spark.createDataFrame([*rows, ("none/0/code", code)], "path string, text string")
    for row in licences.own_licences(files).collect():
        assert (row["own_licence"] or "none") == row["path"].split("/")[0], row


def test_checksums_and_digests_match_their_definitions(spark, sf_small):
    packed = packing.packed_documents(spark, sf_small).toPandas()
    text = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    encoder = TextEncoder(read_tokenizer(BYTES))
    for row in packed.head(50).itertuples():
        ids = np.append(encoder.encode(text[row.doc_id]), 2).astype("<u4")[row.start:row.start + row.length]
        assert zlib.crc32(ids.tobytes()) == row.ids_crc32
    clean = decontamination.contaminated_documents(spark, sf_small).where("not contaminated").first()
    assert clean["items_sha256"] == hashlib.sha256(b"").hexdigest()
