"""Licences of files: from their own notices, or inherited from a licence file above them.

Each line of a file, the file as a whole, and its runs of as many words as a notice
has, also across lines, are compared with licence notices by the cosine of their
TF-IDF vectors. Only words of the notices have places in these vectors, so they stay
sparse. A long notice counts before a short one, which other licences may share. A file without a notice takes the licence of the
licence file in the nearest directory above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainledger.llm.hashing import Texts, Words, text_slices, words
from chainledger.llm.licence_texts import TEXTS
from chainledger.session import new_work_dir

# Customary short notices of common licences, by SPDX identifier.
SHORT_NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License"],
    "ISC": ["Released under the ISC License."],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
NOTICES = {name: SHORT_NOTICES.get(name, []) + TEXTS.get(name, []) for name in sorted({*SHORT_NOTICES, *TEXTS})}
LONG_NOTICE = 30  # words
SIMILARITY = 0.8
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[a-z]+)?$"
NEWLINE = 10


class Notices:
    """TF-IDF vectors of the notices and their comparison with texts."""

    def __init__(self, notices: dict[str, list[str]]):
        self.names = [name for name, texts in notices.items() for _ in texts]
        column = pa.array([text.lower() for texts in notices.values() for text in texts])
        found = [words(texts) for texts in text_slices(column, 1 << 30)][0]
        self.terms = np.unique(found.hashes)
        self.counts = np.zeros((len(self.names), len(self.terms)))
        np.add.at(self.counts, (found.row_of, np.searchsorted(self.terms, found.hashes)), 1)
        self.long = self.counts.sum(axis=1) >= LONG_NOTICE

    def of(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sparse counts of the notices' terms (row, term, count) and each row's number of other words."""
        place = np.minimum(np.searchsorted(self.terms, found.hashes), len(self.terms) - 1)
        known = self.terms[place] == found.hashes
        row = found.row_of
        keys, counts = np.unique(row[known] * len(self.terms) + place[known], return_counts=True)
        others = np.bincount(row[~known], minlength=len(found.bounds) - 1)
        return keys // len(self.terms), keys % len(self.terms), counts, others

    def best(self, found: Words, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's most similar notice and the cosine; words of no notice weigh 1."""
        row, term, count, others = self.of(found)
        notices = self.counts * idf
        notices /= np.linalg.norm(notices, axis=1, keepdims=True)
        weight = count * idf[term]
        rows = np.unique(row)  # rows without a known word stay at 0
        at = np.searchsorted(rows, row)
        dots = np.zeros((len(rows), len(notices)))
        np.add.at(dots, at, weight[:, None] * notices[:, term].T)
        norm = np.sqrt(np.bincount(at, weight ** 2, len(rows)) + others[rows])
        similarity, best = np.zeros(len(others)), np.zeros(len(others), np.int64)
        similarity[rows] = dots.max(axis=1, initial=0) / np.where(norm > 0, norm, 1)
        best[rows] = dots.argmax(axis=1) if len(rows) else 0
        return best, similarity

    def runs(self, found: Words, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, notice and cosine of every run of words, as long as a notice, that is similar to it.

        Beside long notices runs start at every fiftieth part of their length.
        """
        place = np.minimum(np.searchsorted(self.terms, found.hashes), len(self.terms) - 1)
        known = self.terms[place] == found.hashes
        row = found.row_of
        notices = self.counts * idf
        notices /= np.linalg.norm(notices, axis=1, keepdims=True)
        squares = np.concatenate(([0.0], np.cumsum(np.where(known, idf[place] ** 2, 1))))
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for number, length in enumerate(self.counts.sum(axis=1).astype(int)):
            start = np.arange(0, len(row) - length + 1, max(1, length // 50))
            start = start[row[start] == row[start + length - 1]]
            dots = np.concatenate(([0.0], np.cumsum(np.where(known, (idf * notices[number])[place], 0))))
            dot = dots[start + length] - dots[start]
            # A repeated word only makes a run's vector longer, so this leaves out no similar run.
            likely = dot >= (SIMILARITY - 1e-9) * np.sqrt(squares[start + length] - squares[start])
            start, dot = start[likely], dot[likely]
            for part in np.array_split(np.arange(len(start)), len(start) * length // 1_000_000 + 1):
                at = start[part][:, None] + np.arange(length)
                keys = (np.arange(len(part))[:, None] * len(self.terms) + place[at])[known[at]]
                keys, counts = np.unique(keys, return_counts=True)
                norm = np.bincount(keys // len(self.terms), (counts * idf[keys % len(self.terms)]) ** 2, len(part))
                cosine = np.minimum(1, dot[part] / np.sqrt(norm + (~known[at]).sum(axis=1)))
                similar = cosine >= SIMILARITY
                hits.append((row[start[part]][similar], np.full(similar.sum(), number), cosine[similar]))
        return tuple(np.concatenate(x) for x in zip(*hits))


def inverse_frequencies(files: DataFrame, notices: Notices) -> np.ndarray:
    """The notices' terms weighted by how few of all files have them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files_with, files_seen = np.zeros(len(notices.terms), np.int64), 0
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                files_with += np.bincount(notices.of(words(texts))[1], minlength=len(files_with))
                files_seen += texts.rows
        yield pa.record_batch([pa.array(np.arange(-1, len(files_with))), pa.array([files_seen, *files_with], pa.int64())],
                              names=["term", "n"])

    sums = files.select(F.lower("text").alias("text")).mapInArrow(count, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n")).collect()
    n = {row["term"]: row["n"] for row in sums}
    return np.array([1 + np.log((1 + n.get(-1, 0)) / (1 + n.get(t, 0))) for t in range(len(notices.terms))])


def _by_line(texts: Texts) -> tuple[Texts, np.ndarray]:
    """The lines of some texts as texts, and the row of each line."""
    ends = np.flatnonzero(texts.data == NEWLINE) + 1
    bounds = np.union1d(texts.bounds, ends)
    return Texts(0, texts.data, bounds), np.searchsorted(texts.bounds, bounds[:-1], "right") - 1


def own_licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES, kept: tuple[str, ...] = ()) -> DataFrame:
    """path, ``own_licence`` (null without a notice) and its ``similarity`` for every row of ``files`` (path, text).

    Columns named in ``kept`` stay with their row.
    """
    known = Notices(notices)
    idf = inverse_frequencies(files, known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(known.names, object)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                lines, row = _by_line(texts)
                found = words(texts)
                line_best, line_similarity = known.best(words(lines), idf)
                similar = line_similarity >= SIMILARITY
                at, notice, similarity = (np.concatenate(x) for x in zip(
                    (np.arange(texts.rows), *known.best(found, idf)),
                    (row[similar], line_best[similar], line_similarity[similar]), known.runs(found, idf)))
                order = np.lexsort((similarity, known.long[notice] & (similarity >= SIMILARITY), at))
                last = order[np.searchsorted(at[order], np.arange(texts.rows), "right") - 1]
                best, similarity = notice[last], similarity[last]
                found = similarity >= SIMILARITY
                yield pa.record_batch([
                    batch.column(0).slice(texts.first_row, texts.rows), pa.array(names[best], pa.string(), mask=~found),
                    pa.array(similarity, pa.float64()), *(column.slice(texts.first_row, texts.rows) for column in batch.columns[2:])],
                    names=["path", "own_licence", "similarity", *kept])

    schema = StructType([*StructType.fromDDL("path string, own_licence string, similarity double"), *(files.schema[name] for name in kept)])
    return files.select("path", F.lower("text").alias("text"), *kept).mapInArrow(scan, schema)


def file_licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES, kept: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``files`` (path, text): ``licence``, ``own_licence``, ``similarity`` and ``inherited_from``.

    ``inherited_from`` is the directory whose licence file applies, null for a
    file with its own notice. Where a directory has several licence files, the
    most similar one counts, then the first by path. Null or wordless texts have
    no notice; a null path inherits nothing. Columns named in ``kept`` stay with their
    row; others are not read.
    """
    path = new_work_dir(files.sparkSession, "licences")
    own_licences(files, notices, kept).write.parquet(path)  # used three times below
    own = files.sparkSession.read.parquet(path)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    granted = own.where(F.col("own_licence").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy(
        folder.alias("folder")).agg(F.min_by("own_licence", F.struct(-F.col("similarity"), "path")).alias("above"))
    levels = F.split(folder, "/")
    above = own.where("own_licence is null and path is not null").select("path").distinct().select(
        "path", F.explode(F.transform(F.sequence(F.lit(0), F.size(levels)), lambda n: F.array_join(
            F.slice(levels, F.lit(1), n), "/"))).alias("folder")).distinct()
    nearest = above.join(granted, "folder").groupBy("path").agg(
        F.max_by(F.struct("above", "folder"), F.length("folder")).alias("nearest"))
    return own.join(nearest, "path", "left").select(
        "path", F.coalesce("own_licence", "nearest.above").alias("licence"), "own_licence", "similarity",
        F.col("nearest.folder").alias("inherited_from"), *kept)
