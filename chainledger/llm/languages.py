"""Language identification in two steps: the family first, then the language in it.

Texts become unit vectors of hashed byte n-grams. A linear support vector machine
for each pair of families votes for the family; inside a family, one for each
pair of its languages votes for the language. Closely related languages are thus
told apart by a machine that has seen nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainledger.llm.hashing import Texts, text_slices
from chainledger.llm.tables import read_table

TRAINING_DOCUMENTS = 600  # of each language, at most
DIMENSIONS = 4096
NGRAM_BYTES = (1, 2, 3)
UNDETERMINED = "und"

# Families of common languages, by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "pl", "ru", "sr", "uk"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}


def vectors(texts: Texts) -> np.ndarray:
    """A unit vector of hashed byte n-gram counts (square roots) for each text."""
    data = texts.data.astype(np.int64)
    # Anything that is neither a letter nor beyond ASCII is one and the same separator.
    data[(data < 128) & ~((data > 96) & (data < 123))] = 32
    row = np.repeat(np.arange(texts.rows), np.diff(texts.bounds))
    counts = np.zeros(texts.rows * DIMENSIONS)
    code = np.zeros(len(data), np.int64)
    for n in range(1, max(NGRAM_BYTES) + 1):
        code = code[:len(data) - n + 1] * 257 + data[n - 1:]
        same = row[:len(code)] == row[n - 1:n - 1 + len(code)]
        hashed = ((code * 0x9E3779B1 + n) >> 11) % DIMENSIONS
        counts += np.bincount((row[:len(code)] * DIMENSIONS + hashed)[same], minlength=len(counts))
    roots = np.sqrt(counts.reshape(texts.rows, DIMENSIONS))
    norms = np.linalg.norm(roots, axis=1, keepdims=True)
    return (roots / np.where(norms > 0, norms, 1)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """``classes`` of each vote and a weight vector (the last weight is the bias) for each pair of them."""

    groups: dict[str, tuple[list[str], np.ndarray]]

    def vote(self, group: str, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winning class of each row and a certainty from 0 to 1."""
        classes, weights = self.groups[group]
        if len(classes) == 1 or not len(x):
            return np.zeros(len(x), np.int64), np.ones(len(x))
        margins = x @ weights[:, :-1].T + weights[:, -1]
        chances = np.zeros((len(x), len(classes)))
        for k, (a, b) in enumerate(combinations(range(len(classes)), 2)):
            p = 1 / (1 + np.exp(-np.clip(4 * margins[:, k], -30, 30)))
            chances[:, a] += p
            chances[:, b] += 1 - p
        best = chances.argmax(axis=1)
        return best, chances[np.arange(len(x)), best] / (len(classes) - 1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        families = self.groups[""][0]
        family, certain = self.vote("", x)
        names = np.empty(len(x), object)
        for number, name in enumerate(families):
            rows = np.flatnonzero(family == number)
            language, sure = self.vote(name, x[rows])
            names[rows] = np.array(self.groups[name][0], object)[language]
            certain[rows] *= sure
        return names, certain


def linear_svm(x: np.ndarray, y: np.ndarray, steps: int = 300, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) for labels -1 and 1, bias last."""
    x = np.column_stack((x, np.ones(len(x), np.float32)))
    weight = np.where(y > 0, len(y) / 2 / max(1, (y > 0).sum()), len(y) / 2 / max(1, (y < 0).sum())).astype(np.float32)
    rate = np.float32(1 / (4 * weight.max() + ridge))  # rows have norm sqrt(2)
    y, w = y.astype(np.float32), np.zeros(x.shape[1], np.float32)
    ahead = w
    for step in range(steps):  # accelerated gradient steps
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (np.float32(ridge) * ahead - ((weight * slack * y) @ x) * np.float32(2 / len(y)))
        w, ahead = new, new + np.float32(step / (step + 3)) * (new - w)
    return w


def training_texts(docs: DataFrame) -> DataFrame:
    """lang and lower-cased text of up to ``TRAINING_DOCUMENTS`` different texts of each language."""
    texts = docs.where("lang is not null and text is not null").select("lang", F.lower("text").alias("text"))
    texts = texts.withColumn("__hash", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("__hash")
    chosen = texts.select("lang", "__hash").distinct().withColumn("__n", F.row_number().over(order)).where(
        F.col("__n") <= TRAINING_DOCUMENTS).drop("__n")
    return texts.join(F.broadcast(chosen), ["lang", "__hash"]).dropDuplicates(["lang", "__hash"]).select("lang", "text")


def fit(languages: np.ndarray, x: np.ndarray) -> dict[str, tuple[list[str], np.ndarray]]:
    """The machines of all votes, from the language and the vector of each text."""
    family = np.array([FAMILY_OF.get(name, f"{name} alone") for name in languages], object)

    def machines(rows: np.ndarray, names: np.ndarray) -> tuple[list[str], np.ndarray]:
        classes = sorted(set(names[rows]))
        weights = []
        for a, b in combinations(classes, 2):
            pair = rows[(names[rows] == a) | (names[rows] == b)]
            weights.append(linear_svm(x[pair], np.where(names[pair] == a, 1.0, -1.0)))
        return classes, np.array(weights, np.float32)

    groups = {"": machines(np.arange(len(x)), family)}
    for name in groups[""][0]:
        groups[name] = machines(np.flatnonzero(family == name), languages)
    return groups


def learn(docs: DataFrame) -> LanguageModel:
    """A model from texts with a known ``lang``; a bounded sample of each language is used.

    One task fits the machines to the sample, and only their weights reach the
    caller. Null languages and null texts are passed over. Without any row left,
    every text is undetermined.
    """
    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                rows = [v.tobytes() for v in vectors(texts)]
                yield pa.record_batch([batch.column(0).slice(texts.first_row, texts.rows), pa.array(rows, pa.binary())],
                                      names=["lang", "vector"])

    def machines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        if rows:
            x = np.frombuffer(b"".join(vector for _, vector in rows), np.float32).reshape(-1, DIMENSIONS)
            for name, (classes, weights) in fit(np.array([lang for lang, _ in rows], object), x).items():
                yield pa.record_batch([pa.array([name]), pa.array([classes], pa.list_(pa.string())), pa.array([weights.tobytes()], pa.binary())],
                                      names=["name", "classes", "weights"])

    sample = training_texts(docs).mapInArrow(embed, "lang string, vector binary")
    fitted = sample.repartition(1).mapInArrow(machines, "name string, classes array<string>, weights binary").collect()
    groups = {row["name"]: (row["classes"], np.frombuffer(bytes(row["weights"]), np.float32).reshape(-1, DIMENSIONS + 1)) for row in fitted}
    return LanguageModel(groups or {"": ([], np.zeros((0, DIMENSIONS + 1), np.float32))})


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language(model: LanguageModel):
    """A column function: a text's ``lang_pred`` and its ``score`` from 0 to 1.

    A null text or one without a letter is undetermined, with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for lower, lettered in batches:
            names, scores = np.full(len(lower), UNDETERMINED, object), np.zeros(len(lower))
            for texts in text_slices(pa.array(lower, pa.large_string())) if model.groups[""][0] else []:
                rows = slice(texts.first_row, texts.first_row + texts.rows)
                names[rows], scores[rows] = model.predict(vectors(texts))
            known = lettered.to_numpy(bool)
            yield pd.DataFrame({"lang_pred": np.where(known, names, UNDETERMINED), "score": np.where(known, scores, 0.0)})

    return lambda text: predicted(F.lower(text), has_letter(text))


def is_held_out():
    """A quarter of the documents, by a checksum of their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, root, "documents")
    found = language(learn(docs.where(~is_held_out())))("text")
    return docs.select("doc_id", is_held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")
