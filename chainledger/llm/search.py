"""Ranked lexical search: the best documents for each item, by terms weighted by their rarity.

Documents are indexed as bit-sliced Bloom signatures. A block holds documents of
similar length as a matrix of bits with a column for each document; a term sets its
documents' bits in a few rows. The conjunction of a term's rows has every document that
holds it, and a few others. Terms that occur twice, four times and so on have further
keys. Weighted sums of these rows are therefore upper bounds of the scores.

The documents with the highest bounds are scored from their texts. What they reach is
a score that the result cannot fall below, and every document whose bound reaches
it is then scored as well. No document is left out on an estimate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainledger.llm.hashing import Texts, mix, text_slices, words
from chainledger.llm.tables import read_table
from chainledger.session import new_work_dir

BEST = 50
TIERS = (1, 2, 4, 8, 16)  # occurrences from which on a term has one more key
BITS_PER_KEY = 10
ROWS_PER_KEY = 4
BLOCK_BITS = 1 << 24
GATHERED_KEYS = 4_000_000  # before a task makes blocks of its documents
ITEM_BYTES = 16 << 20  # text of the items searched for at once

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

BLOCK = "width int, doc_ids binary, lengths binary, slices binary, df binary, documents long, terms long"
BLOCK_COLUMNS = [field.split()[0] for field in BLOCK.split(", ")]


def _terms(column: pa.Array) -> Iterator[tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts with each text's number of terms, and row, hash and count of its different terms."""
    for texts in text_slices(column):
        found = words(Texts(texts.first_row, _LOWER[texts.data], texts.bounds))
        row = found.row_of
        order = np.lexsort((found.hashes, row))
        row, term = row[order], found.hashes[order]
        first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (term[1:] != term[:-1])))[:len(row)])
        yield texts, np.diff(found.bounds), row[first], term[first], np.diff(np.append(first, len(row)))


def _bit_rows(terms: np.ndarray, tier: int, width: int) -> list[np.ndarray]:
    """The rows of a block of ``width`` rows that the terms' keys set."""
    key = mix(terms + np.uint64(tier))
    low, high = key & np.uint64(0xFFFFFFFF), (key >> np.uint64(32)) | np.uint64(1)
    return [((low + np.uint64(i) * high) & np.uint64(width - 1)).astype(np.int64) for i in range(ROWS_PER_KEY)]


def _part_score(tf, m):
    return (1_000_000_000 * tf) // (1000 * tf + 20 * m)


@dataclass(frozen=True)
class Queries:
    """The items' ids and different terms; what the corpus says of these; documents and terms of the corpus."""

    items: list
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    documents: int = 0
    corpus_terms: int = 0

    def length_factor(self, n):
        return 50 + (50 * n * self.documents) // max(1, self.corpus_terms)


def build_index(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Blocks of signatures; each task's first one also counts the documents that hold each ``wanted`` term."""
    def blocks(rows: list) -> Iterator[tuple]:
        doc_ids, lengths, keys = (np.concatenate([r[i] for r in rows]) for i in range(3))
        widths = 1 << np.ceil(np.log2(np.maximum(keys * BITS_PER_KEY, 64))).astype(np.int64)
        at = np.cumsum([0, *(len(r[0]) for r in rows)])
        owner, term, count = (np.concatenate([r[i] + (at[k] if i == 3 else 0) for k, r in enumerate(rows)]) for i in (3, 4, 5))
        for width in np.unique(widths).tolist():
            members = np.flatnonzero(widths == width)
            for start in range(0, len(members), size := max(8, BLOCK_BITS // width)):
                chosen = members[start:start + size]
                column = np.full(len(doc_ids), -1)
                column[chosen] = np.arange(len(chosen))
                bits = np.zeros((width, len(chosen)), bool)
                for tier, least in enumerate(TIERS):
                    held = (column[owner] >= 0) & (count >= least)
                    for rows_set in _bit_rows(term[held], tier, width):
                        bits[rows_set, column[owner[held]]] = True
                yield width, doc_ids[chosen].tobytes(), lengths[chosen].tobytes(), np.packbits(bits, axis=1).tobytes()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, documents, terms = np.zeros(len(wanted), np.int64), 0, 0
        rows, gathered = [], 0

        def made(found: list[tuple]) -> Iterator[pa.RecordBatch]:
            for block in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block[0]], pa.int32()), *(pa.array([x], pa.binary()) for x in block[1:5]),
                     *(pa.array([x], pa.int64()) for x in block[5:])], names=BLOCK_COLUMNS)

        for batch in batches:
            has_id = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            for texts, n, row, term, count in _terms(batch.column(1)):
                at = np.searchsorted(wanted, term)
                known = at < len(wanted)
                known[known] = wanted[at[known]] == term[known]
                df += np.bincount(at[known], minlength=len(wanted))
                documents, terms = documents + int((n > 0).sum()), terms + int(n.sum())
                own = slice(texts.first_row, texts.first_row + texts.rows)
                usable = has_id[own] & (n > 0)
                kept = usable[row]
                place = np.cumsum(usable) - 1
                row, term, count = place[row[kept]], term[kept], count[kept]
                keys = sum(np.bincount(row[count >= least], minlength=int(usable.sum())) for least in TIERS)
                rows.append((ids[own][usable].astype(np.int64), n[usable].astype(np.int64), keys, row, term, count))
                gathered += len(term)
                if gathered >= GATHERED_KEYS:
                    yield from made((*block, b"", 0, 0) for block in blocks(rows))
                    rows, gathered = [], 0
        if rows:
            yield from made((*block, b"", 0, 0) for block in blocks(rows))
        yield from made([(0, b"", b"", b"", df.tobytes(), documents, terms)])

    return docs.select("doc_id", "text").mapInArrow(index, BLOCK)


def _bounds(batch: pa.RecordBatch, queries: Queries) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block and item: the item's number, the documents' ids and the upper bounds of their scores."""
    for width, doc_ids, lengths, slices in zip(*(batch.column(i).to_pylist() for i in range(4))):
        doc_ids = np.frombuffer(doc_ids, np.int64)
        m = queries.length_factor(np.frombuffer(lengths, np.int64))
        slices = np.frombuffer(slices, np.uint8).reshape(width, -1)
        most = [_part_score(least - 1, m) for least in TIERS[1:]] + [np.full(len(m), 1_000_000)]
        gains = np.diff([np.zeros_like(m), *most], axis=0)
        for number, (terms, weights) in enumerate(zip(queries.terms, queries.weights)):
            bound = np.zeros(len(doc_ids), np.int64)
            for tier, gain in enumerate(gains):
                first, *others = _bit_rows(terms, tier, width)
                held = slices[first]
                for other in others:
                    held = held & slices[other]
                term, column = np.nonzero(np.unpackbits(held, axis=1, count=len(doc_ids)))
                bound += gain * np.bincount(column, weights[term], len(doc_ids)).astype(np.int64)
            yield number, doc_ids, bound


def _candidates(index: DataFrame, queries: Queries, least: np.ndarray | None) -> DataFrame:
    """(item, doc_id, bound): documents whose bound reaches ``least`` of the item, or each block's highest bounds."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, doc_ids, bound in _bounds(batch, queries):
                if least is not None:
                    chosen = np.flatnonzero(bound >= max(1, least[number]))
                else:
                    chosen = np.argpartition(-bound, BEST)[:BEST] if len(bound) > BEST else np.arange(len(bound))
                    chosen = chosen[bound[chosen] > 0]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(chosen), number, np.int32)), pa.array(doc_ids[chosen]),
                                                  pa.array(bound[chosen])], names=["item", "doc_id", "bound"])

    return index.where("width > 0").select("width", "doc_ids", "lengths", "slices").mapInArrow(
        search, "item int, doc_id long, bound long")


def _best(scores: DataFrame, by: str) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.col(by).desc(), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)


def _exact_scores(docs: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """(item, doc_id, score) of the candidates, from their whole texts."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, found = batch.column(2).to_pylist(), []
            for texts, n, row, term, count in _terms(batch.column(1)):
                edges = np.searchsorted(row, np.arange(texts.rows + 1))
                for i in range(texts.rows):
                    own, counts = term[edges[i]:edges[i + 1]], count[edges[i]:edges[i + 1]]
                    if not len(own):
                        continue
                    m = queries.length_factor(int(n[i]))
                    for number in asked[texts.first_row + i]:
                        at = np.minimum(np.searchsorted(own, queries.terms[number]), len(own) - 1)
                        tf = np.where(own[at] == queries.terms[number], counts[at], 0)
                        found.append((number, texts.first_row + i, int((queries.weights[number] * _part_score(tf, m)).sum())))
            item, place, value = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), batch.column(0).take(pa.array(place)), pa.array(value)],
                                             names=["item", "doc_id", "score"])

    asked = candidates.groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    return docs.select("doc_id", "text").join(asked, "doc_id").mapInArrow(score, "item int, doc_id long, score long").where("score > 0")


def _search(docs: DataFrame, items: list[tuple]) -> DataFrame:
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "search")
    terms = [np.zeros(0, np.uint64)] * len(items)
    for texts, _, row, term, _ in _terms(pa.array([text for _, text in items], pa.string())):
        edges = np.searchsorted(row, np.arange(texts.rows + 1))
        for i in range(texts.rows):
            terms[texts.first_row + i] = term[edges[i]:edges[i + 1]]
    wanted = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))

    build_index(docs, wanted).write.parquet(f"{work}/index")
    index = spark.read.schema(BLOCK).parquet(f"{work}/index")
    df, documents, corpus_terms = np.zeros(len(wanted), np.int64), 0, 0
    for row in index.where("width = 0").select("df", "documents", "terms").toLocalIterator():
        df += np.frombuffer(row["df"], np.int64)
        documents, corpus_terms = documents + row["documents"], corpus_terms + row["terms"]
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    queries = Queries([item for item, _ in items], terms, [weight[np.searchsorted(wanted, t)] for t in terms], documents, corpus_terms)

    first = _exact_scores(docs, _best(_candidates(index, queries, None), "bound"), queries)
    least = np.zeros(len(items), np.int64)
    for row in _best(first, "score").where(F.col("rank") == BEST).collect():  # one for each item
        least[row["item"]] = row["score"]
    best = _best(_exact_scores(docs, _candidates(index, queries, least), queries), "score")
    names = spark.createDataFrame([(i, item) for i, item in enumerate(queries.items)], "item int, item_id long")
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """item_id, rank, doc_id and score of the ``BEST`` documents for each item, ties to the smaller doc_id.

    Both tables have ``text`` and an id. A null text has no terms and no results.
    Documents without an id count in the statistics, but are not found. Rows that
    repeat a document are ranked each; an item's repeated rows count once, and other
    rows with its id are searched for on their own. Items are searched for in groups
    of about ``ITEM_BYTES`` of text, each with an index of its own.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // ITEM_BYTES) or 1
    result = None
    for number in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == number)
        found = _search(docs, [tuple(row) for row in part.orderBy("item_id", "text").collect()])
        result = found if result is None else result.unionByName(found)
    return result


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
