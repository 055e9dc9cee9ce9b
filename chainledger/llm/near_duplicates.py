"""Near-duplicate texts: a Jaccard join on word shingles through a MinHash forest.

Each text has one key in every tree: eight min-hashes of a byte each, so that the
sorted keys of a tree are a trie and keys with equal leading bytes lie below one
node. The search starts at whole keys and shortens the prefix as long as the
weakest link seen so far would be missed too often at that length. Texts below one
node are linked to the first of them, which takes a row for each text, not for
each pair, and the linked groups are then compared exactly inside tasks that
return counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.hashing import mix, shingles, text_slices, words
from chainledger.llm.tables import read_table
from chainledger.session import new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES, TREE_DEPTH, RECALL = 20, 8, 0.999  # a tree's key holds one byte for each level
BLOCK_BYTES = 16 << 20  # text of one side of a comparison task


def prefix_length(similarity: float, trees: int = TREES, depth: int = TREE_DEPTH, recall: float = RECALL) -> int:
    """The longest prefix by which pairs of this similarity meet in at least one tree with the given chance."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def tree_keys(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, digest) as doc_id, digest and ``keys``, the text's key in each tree.

    A text without words has null keys.
    """
    factors = np.random.default_rng(7).integers(0, 1 << 63, TREES * TREE_DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                found = shingles(words(texts), SHINGLE_WORDS)
                has = np.diff(found.bounds) > 0
                starts = found.bounds[:-1][has]
                keys = np.zeros((int(has.sum()), TREES), np.uint64)
                for i, factor in enumerate(factors if len(starts) else []):
                    least = mix(np.minimum.reduceat(found.hashes * factor, starts))
                    keys[:, i // TREE_DEPTH] = keys[:, i // TREE_DEPTH] << np.uint64(8) | least >> np.uint64(56)
                offsets = np.concatenate(([0], np.cumsum(has * TREES))).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(keys.view(np.int64).ravel()), mask=pa.array(~has))
                part = batch.slice(texts.first_row, texts.rows)
                yield pa.record_batch([part.column(0), part.column(2), lists], names=["doc_id", "digest", "keys"])

    return docs.select("doc_id", "text", "digest").mapInArrow(sign, "doc_id long, digest binary, keys array<long>")


def met_below(forest: DataFrame, length: int) -> DataFrame:
    """``a`` and ``b``: each text of ``forest`` (digest, keys) with the first text that shares ``length`` levels of a tree."""
    leaves = forest.select("digest", F.posexplode("keys").alias("tree", "key"))
    nodes = leaves.select("digest", "tree", F.shiftrightunsigned("key", 8 * (TREE_DEPTH - length)).alias("node"))
    shared = nodes.groupBy("tree", "node").agg(F.min("digest").alias("first"), F.count("*").alias("n")).where("n > 1")
    return nodes.join(shared, ["tree", "node"]).where("digest != first").select(
        F.col("digest").alias("a"), F.col("first").alias("b")).distinct()


def weakest_link(met: DataFrame, forest: DataFrame, similarity: float) -> float | None:
    """The least similarity among the pairs ``met`` that may reach the threshold, judged by their min-hashes.

    The share of equal min-hashes strays from the similarity by up to three standard errors, so pairs
    that far below the threshold count as lying on it. None if there is no such pair.
    """
    error = 3 * (similarity * (1 - similarity) / (TREES * TREE_DEPTH)) ** 0.5

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (c.flatten().to_numpy().view(np.uint8).reshape(batch.num_rows, -1) for c in batch.columns)
                equal = (left == right).mean(axis=1)
                yield pa.record_batch([pa.array(equal[equal >= similarity - error])], names=["equal"])

    pairs = met.join(forest.select(F.col("digest").alias("a"), F.col("keys").alias("left")), "a").join(
        forest.select(F.col("digest").alias("b"), F.col("keys").alias("right")), "b")
    found = pairs.select("left", "right").mapInArrow(least, "equal double").agg(F.min("equal")).first()[0]
    return None if found is None else max(found, similarity)


def candidate_pairs(forest: DataFrame, work_dir: str, similarity: float) -> DataFrame:
    """Pairs met in the forest, with prefixes just short enough to meet the weakest link with the target recall."""
    length = TREE_DEPTH
    while True:
        path = f"{work_dir}/met-{length}"
        met_below(forest, length).write.parquet(path)
        met = forest.sparkSession.read.parquet(path)
        weakest = weakest_link(met, forest, similarity)
        if weakest is None or prefix_length(weakest) >= length:
            return met
        length = prefix_length(weakest)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for undirected ``edges`` (a, b).

    Rounds link every node to the smallest of its neighbours, first for larger
    then for smaller neighbours, until only stars remain. Each round is saved in
    the shared checkpoint folder.
    """
    def to_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("node").agg(F.min("other").alias("least"))
        return pairs.join(least, "node")

    edges = edges.where("a != b")
    stars = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    state = None
    while True:
        now = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
        if now == state:
            return stars
        state = now
        both = stars.select("node", F.col("root").alias("other")).unionByName(
            stars.select(F.col("root").alias("node"), F.col("node").alias("other")))
        larger = to_least(both).where("other > node").select(
            F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct()
        smaller = to_least(larger)
        stars = smaller.select("node", F.col("least").alias("root")).unionByName(
            smaller.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("root"))
        ).distinct().checkpoint()


def compare(left: pd.DataFrame, right: pd.DataFrame | None, similarity: float) -> pd.DataFrame:
    """Exact similarity of all texts of ``left`` with each other, or with those of ``right``.

    Frames hold digest, copies and text. Returns for each text the ``links``, the
    copies of other texts that are similar, and ``root``, a text it is linked to.
    """
    rows = left if right is None else pd.concat([left, right], ignore_index=True)
    parts = [shingles(words(t), SHINGLE_WORDS) for t in text_slices(pa.array(rows["text"], pa.large_string()))]
    sets = [np.unique(p.hashes[a:b]) for p in parts for a, b in zip(p.bounds, p.bounds[1:])]
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    _, flat, texts_with = np.unique(flat, return_inverse=True, return_counts=True)
    # Sorted by size, so that only a stretch of later texts can be similar to a text.
    order = np.argsort(sizes, kind="stable")
    position = np.empty_like(order)
    position[order] = np.arange(len(rows))
    owner = np.repeat(position, sizes)
    sizes = sizes[order]
    # A shingle that most texts have is listed where it is missing, and one of a single text
    # nowhere: near copies then have short lists.
    common = texts_with * 2 > len(rows)
    usual = common[flat]
    has = np.zeros((int(common.sum()), len(rows)), bool)
    has[(np.cumsum(common) - 1)[flat[usual]], owner[usual]] = True
    lacked, lacking = np.nonzero(~has)
    missing, n_common = np.bincount(lacking, minlength=len(rows)), len(has)
    del has
    rare = ~usual & (texts_with[flat] > 1)
    flat, owner = np.concatenate((flat[rare], np.flatnonzero(common)[lacked])), np.concatenate((owner[rare], lacking))
    by_shingle, by_text = np.lexsort((owner, flat)), np.argsort(owner, kind="stable")
    holders = owner[by_shingle]
    ends = np.cumsum(np.bincount(flat, minlength=len(texts_with)))
    begins = np.concatenate(([0], ends[:-1]))
    lists = np.split(flat[by_text], np.cumsum(np.bincount(owner, minlength=len(rows)))[:-1])

    on_left = order < len(left)
    copies = rows["copies"].to_numpy()[order]
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    none = np.zeros(0, np.int64)
    for i in range(len(rows) - 1):
        end = int(np.searchsorted(sizes, sizes[i] / similarity + 1e-9, "right"))
        if end <= i + 1:
            continue
        met = np.concatenate([none, *(holders[a:b] for a, b in zip(begins[lists[i]], ends[lists[i]]))])
        both = np.bincount(met, minlength=len(rows))[i + 1:end]
        shared = n_common - missing[i] - missing[i + 1:end] + both
        alike = shared >= similarity * (sizes[i] + sizes[i + 1:end] - shared) - 1e-9
        if right is not None:
            alike &= on_left[i + 1:end] != on_left[i]
        found = np.flatnonzero(alike) + i + 1
        links[i] += copies[found].sum()
        links[found] += copies[i]
        joined = np.unique(root[np.append(found, i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    digests = rows["digest"].to_numpy()[order]
    return pd.DataFrame({"digest": digests, "root": digests[root], "links": links})


def linked_texts(texts: DataFrame, similarity: float, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Exact links inside candidate groups: digest, root, links.

    ``texts`` holds group, digest, copies and text. A group with more text than
    ``block_bytes`` is split into blocks, and each pair of blocks is its own task.
    """
    sizes = texts.groupBy("group").agg(F.ceil(F.sum(F.octet_length("text")) / block_bytes).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("digest"), F.greatest("blocks", F.lit(1))).cast("int")
    dealt = texts.join(sizes, "group").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            return compare(rows, None, similarity)
        first = rows["block"] == rows["low"]
        if first.all() or not first.any():
            return pd.DataFrame({"digest": [], "root": [], "links": []})
        return compare(rows[first], rows[~first], similarity)

    return dealt.select("group", "low", "high", "block", "digest", "copies", "text").groupBy(
        "group", "low", "high").applyInPandas(verify, "digest binary, root binary, links long")


def near_duplicates(docs: DataFrame, work_dir: str, similarity: float = SIMILARITY) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``class_id`` and ``n_links``.

    ``class_id`` is the smallest doc_id of the documents linked with it, directly
    or through others. ``n_links`` counts the other rows whose set of five-word
    shingles is similar, copies of the same text included. Case and punctuation
    do not count. A text of fewer words is one shingle; a text without words, or
    null, has no links and is its own class. Other columns are not read.
    """
    spark = docs.sparkSession
    lower = F.lower(F.coalesce("text", F.lit("")))
    keyed = docs.select("doc_id", lower.alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    tree_keys(keyed).write.parquet(f"{work_dir}/keys")
    rows = spark.read.parquet(f"{work_dir}/keys")
    distinct = rows.where("keys is not null").groupBy("digest").agg(
        F.first("keys").alias("keys"), F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    distinct.write.parquet(f"{work_dir}/texts")
    distinct = spark.read.parquet(f"{work_dir}/texts")

    groups = components(candidate_pairs(distinct.select("digest", "keys"), work_dir, similarity))
    members = groups.select(F.col("node").alias("digest"), F.col("root").alias("group")).unionByName(
        groups.select(F.col("root").alias("digest"), F.col("root").alias("group")).distinct())
    members = members.join(distinct.select("digest", "copies", "first_id"), "digest")
    # One row of each text: copies are told apart by their id.
    first_rows = keyed.withColumnRenamed("doc_id", "first_id").join(members, ["digest", "first_id"])
    linked_texts(first_rows.dropDuplicates(["digest"]), similarity).write.parquet(f"{work_dir}/links")
    links = spark.read.parquet(f"{work_dir}/links")

    classes = components(links.select(F.col("digest").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("digest").agg(F.sum("links").alias("links"))
    named = distinct.select("digest", "copies", "first_id").join(
        classes.withColumnRenamed("node", "digest"), "digest", "left").join(counted, "digest", "left")
    named = named.withColumn("root", F.coalesce("root", "digest"))
    ids = named.groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = named.join(ids, "root").select(
        "digest", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return rows.select("doc_id", "digest").join(named, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document at a similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, root, "documents"), new_work_dir(spark, "near-duplicates"))
