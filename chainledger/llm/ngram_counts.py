"""Counts of hashed word n-grams over whole corpora, in a fixed number of slots."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.llm.hashing import Words, text_slices, words


def slot_counts(docs: DataFrame, slots_of: Callable[[Words], np.ndarray], size: int) -> np.ndarray:
    """How often each of ``size`` slots occurs in all texts of ``docs``, lower-cased.

    Each task adds up its own texts, Spark adds up the tasks, and only ``size``
    sums reach the caller, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                total += np.bincount(slots_of(words(texts)), minlength=size)
        slots = np.flatnonzero(total)
        yield pa.record_batch([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    sums = docs.select(F.lower("text").alias("text")).mapInArrow(count, "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size)
    counts[sums["slot"].to_numpy(np.int64)] = sums["n"].to_numpy(float)
    return counts


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``."""
    sums = np.concatenate(([0.0], np.cumsum(values)))
    return sums[bounds[1:]] - sums[bounds[:-1]]
