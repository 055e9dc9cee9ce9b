"""Quality selection by importance resampling.

Two generative models over hashed one- and two-word n-grams, one of good documents
and one of all documents, give each document a log importance weight. Adding
Gumbel noise to the weights and taking the k largest samples k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.hashing import Words, ngrams, text_slices, words
from chainledger.llm.ngram_counts import slot_counts, sum_by_text
from chainledger.llm.tables import read_table
from chainledger.session import new_work_dir

SLOTS = 10_000
TARGET_DOCUMENTS = 20_000  # labelled documents that the target model learns from, at most
SELECTED_SHARE = 0.9
ACCURACY = 10_000  # of the sketch that brackets the k-th largest key


def _grams(found: Words) -> tuple[Words, Words]:
    return found, ngrams(found, 2)


def _slots(found: Words) -> np.ndarray:
    return np.concatenate([(g.hashes % np.uint64(SLOTS)).astype(np.int64) for g in _grams(found)])


def learn(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """The log ratio of the target's to the raw texts' share of each slot."""
    shares = [(counts + 1) / (counts + 1).sum() for counts in (slot_counts(df, _slots, SLOTS) for df in (target, raw))]
    return np.log(shares[0]) - np.log(shares[1])


def importance(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """doc_id and ``log_weight`` of every row; 0 for a null text or one without words."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                sums = sum(sum_by_text(ratio[(g.hashes % np.uint64(SLOTS)).astype(np.int64)], g.bounds)
                           for g in _grams(words(texts)))
                yield pa.record_batch([batch.column(0).slice(texts.first_row, texts.rows), pa.array(sums)],
                                      names=["doc_id", "log_weight"])

    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(weigh, "doc_id long, log_weight double")


def gumbel_top_k(weights: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """``weights`` with ``selected``: true for that share of the rows, sampled by ``log_weight``.

    The noise depends on the seed and doc_id only, so a run can be repeated. Rows that
    repeat a document have equal keys; a row number decides which of them are taken.
    A sketch brackets the k-th largest key; only keys inside the bracket are sorted.
    """
    spark, path = weights.sparkSession, new_work_dir(weights.sparkSession, "weights")
    weights.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)  # row numbers stay as written
    stored = spark.read.parquet(path)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = stored.withColumn("__key", F.col("log_weight") - F.log(-F.log(uniform)))
    cut, margin = 1 - share, 3 / ACCURACY
    bracket = [max(0.0, cut - margin), min(1.0, cut + margin)]
    n, low, high = keyed.agg(
        F.count("*"), F.percentile_approx("__key", bracket[0], ACCURACY), F.percentile_approx("__key", bracket[1], ACCURACY)
    ).first()
    if not n:
        return weights.withColumn("selected", F.lit(False))
    above = keyed.where(F.col("__key") > high).count()
    wanted = round(share * n) - above
    def place(key: Column, doc_id: Column, row: Column) -> Column:
        return F.struct((-key).alias("key"), F.coalesce(doc_id.cast("long"), F.lit(-1)).alias("doc_id"), row.cast("long").alias("row"))

    order = place(F.col("__key"), F.col("doc_id"), F.col("__row"))
    last = None
    if wanted > 0:
        last = keyed.where(F.col("__key").between(low, high)).select(order.alias("o")).orderBy("o").offset(wanted - 1).limit(1).first()
    chosen = F.col("__key") > high
    if last is not None:
        key, doc_id, row = last["o"]
        chosen = order <= place(F.lit(-key), F.lit(doc_id), F.lit(row))
    return keyed.withColumn("selected", chosen).drop("__key", "__row")


def selected_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document, and whether it is in a sample of nine tenths of them."""
    docs = read_table(spark, root, "documents")
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id")).limit(TARGET_DOCUMENTS)
    ratio = learn(docs.join(F.broadcast(good), "doc_id", "left_semi"), docs)
    return gumbel_top_k(importance(docs, ratio), SELECTED_SHARE)
