"""Toxicity from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other scripts and digits
or signs that stand for letters become plain letters, punctuation becomes a space.
The lexicon is learned from labelled documents: word beginnings and whole words
that are clearly more frequent in toxic ones, weighted by their log odds. Phrases
around such words that occur in clean documents only are exceptions: the hits
inside them do not count. Hits in total and for each 100 words then give a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.tables import read_table

TRAINING_DOCUMENTS = 10_000  # labelled documents of each label learned from, at most
PREFIX_LETTERS = (4, 5, 6, 7)
LEAST_EVIDENCE = 20.0  # log-likelihood ratio of an entry; 20 is one chance in 100,000

# Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһкмтвн" "αεορτυνικχ" "0134578@$€", "aeopcyxijsdhkmtbh" "aeoptuvikx" "oieastbase"))
_FOLD = str.maketrans(LOOK_ALIKES | {c: " " for c in map(chr, range(128)) if not c.isalnum() and c not in LOOK_ALIKES})


def fold(text: str | None) -> str:
    """The text as words of plain letters between single or more spaces."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of patterns (a leading space marks a word's start) and of the logistic function."""

    weights: dict[str, float]
    bias: float
    total: float
    density: float


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts, at most ``TRAINING_DOCUMENTS`` of each label, chosen by a hash of their id."""
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marks = marks.join(docs.select("doc_id"), "doc_id", "left_semi")
    # Each task keeps its first rows only, so that no task sorts all labels.
    toxic, clean = (marks.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS) for kind in (1, 0))
    marks = toxic.unionByName(clean)
    # At most twice TRAINING_DOCUMENTS short rows: small enough for every task.
    return docs.select("doc_id", "text").join(F.broadcast(marks.select("doc_id", "toxic")), "doc_id").select("text", "toxic")


def _counted(rows: DataFrame, patterns) -> pd.DataFrame:
    """How many toxic and clean texts have each pattern that ``patterns(folded text)`` names, if evidence is enough."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 200):
                part = frame.iloc[at:at + 200]
                found = [(p, int(toxic)) for text, toxic in zip(part["text"], part["toxic"]) for p in patterns(fold(text))]
                table = pd.DataFrame(found, columns=["pattern", "toxic"])
                yield table.groupby("pattern")["toxic"].agg(["sum", "size"]).reset_index().set_axis(
                    ["pattern", "toxic", "texts"], axis=1)

    return rows.mapInPandas(count, "pattern string, toxic long, texts long").groupBy("pattern").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))


def _beginnings(text: str) -> set[str]:
    words = set(text.split())
    return {f" {w[:n]}" for w in words for n in PREFIX_LETTERS if len(w) >= n} | {f" {w} " for w in words}


def learn_lexicon(rows: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Patterns with their log odds; of nested patterns only the shortest of like weight is kept."""
    t, c = F.col("toxic"), F.col("texts") - F.col("toxic")
    share = toxic / (toxic + clean)
    expected_t, expected_c = F.col("texts") * share, F.col("texts") * (1 - share)
    evidence = 2 * (F.when(t > 0, t * F.log(t / expected_t)).otherwise(0.0)
                    + F.when(c > 0, c * F.log(c / expected_c)).otherwise(0.0))
    odds = F.log((t + 0.5) / (toxic + 1)) - F.log((c + 0.5) / (clean + 1))
    entries = _counted(rows, _beginnings).select("pattern", evidence.alias("evidence"), odds.alias("weight")).where(
        (F.col("weight") > 2) & (F.col("evidence") >= LEAST_EVIDENCE))
    kept: dict[str, float] = {}
    # An entry needs evidence from several texts, and the documents learned from are bounded.
    best = entries.toPandas()
    for pattern, weight in sorted(zip(best["pattern"], best["weight"]), key=lambda entry: len(entry[0])):
        shorter = [kept[pattern[:n]] for n in range(2, len(pattern)) if pattern[:n] in kept]
        if not shorter or weight > max(shorter) + 1:
            kept[pattern] = float(weight)
    return kept


def learn_exceptions(rows: DataFrame, lexicon: dict[str, float]) -> dict[str, float]:
    """Two-word phrases with a lexicon entry that only clean texts have, with the weight they cancel."""
    def weight_of(word: str) -> float:
        spaced = f" {word} "
        return sum(lexicon.get(spaced[:n], 0.0) for n in range(2, len(spaced) + 1))

    def phrases(text: str) -> set[str]:
        words = text.split()
        return {f" {a} {b} " for a, b in zip(words, words[1:]) if weight_of(a) or weight_of(b)}

    clean = _counted(rows, phrases).where("toxic = 0 and texts >= 3")
    return {phrase: -sum(map(weight_of, phrase.split())) for phrase in clean.toPandas()["pattern"]}


def matcher(weights: dict[str, float]):
    """A function that gives a text's total weight of hits and its weight for each 100 words."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for pattern, weight in weights.items():
        words = [at + 1 - len(pattern) for at, sign in enumerate(pattern[:-1]) if sign == " "]  # from the pattern's end
        automaton.add_word(pattern, (weight, words))
    if weights:
        automaton.make_automaton()

    def hits(text: str | None) -> tuple[float, float]:
        folded = fold(text)
        found, excepted = [], set()
        for end, (weight, words) in automaton.iter(folded) if weights else ():
            if weight < 0:
                excepted.update(end + word for word in words)
            else:
                found.append((end + words[0], weight))
        total = sum((weight for word, weight in found if word not in excepted), 0.0)
        return total, 100 * total / max(100, folded.count(" ")) if total else 0.0

    return hits


def _features(hits: np.ndarray) -> np.ndarray:
    return np.column_stack((np.ones(len(hits)), np.log1p(hits)))


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from labelled documents (doc_id, text) and labels (doc_id, toxic).

    Labels other than 0 and 1 are passed over. Without labels of both kinds the
    lexicon is empty and every text gets the share of toxic labels as its score.
    """
    rows = training_rows(docs, labels)
    counts = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, float(np.log((toxic + 0.5) / (clean + 1.0))), 0.0, 0.0)
    lexicon = learn_lexicon(rows, toxic, clean)
    weights = lexicon | learn_exceptions(rows, lexicon)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = matcher(weights)
        for frame in frames:
            found = pd.DataFrame(map(hits, frame["text"]), columns=["total", "density"])
            yield found.assign(toxic=frame["toxic"].to_numpy())

    table = rows.mapInPandas(scan, "total double, density double, toxic long").toPandas()
    x, y = _features(table[["total", "density"]].to_numpy()), table["toxic"].to_numpy(float)
    beta = np.zeros(3)
    for _ in range(50):  # Newton's steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        ridge = np.array([1e-3, 1e-1, 1e-1])
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * beta)
    return ToxicityModel(weights, *map(float, beta))


def toxicity(model: ToxicityModel):
    """A column function: the probability from 0 to 1 that a text is toxic.

    Null, empty and wordless texts have no hits and get the score of a clean text.
    """
    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hits = matcher(model.weights)
        for part in texts:
            found = np.array([hits(text) for text in part]).reshape(-1, 2)
            z = _features(found) @ np.array([model.bias, model.total, model.density])
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -500, 500))))

    return scored


def is_held_out():
    """A fifth of the documents, by a checksum of their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, from labels of the documents that are not held out."""
    docs = read_table(spark, root, "documents")
    model = learn(docs.where(~is_held_out()), read_table(spark, root, "labels"))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
