"""A training corpus from raw documents: filtered, deduplicated, decontaminated and packed.

Each stage takes the session, the documents left so far and the folder of the
tables, and returns what it keeps. ``run`` writes each stage's result below the
cluster's shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm import decontamination, languages, near_duplicates, packing, toxicity
from chainledger.llm.tables import read_table
from chainledger.llm.tokens import read_tokenizer
from chainledger.session import new_work_dir

# Of 2,499 clean documents that were not learned from, the least certain had 0.59; random letters have 0.35 on average.
LANGUAGE_CERTAINTY = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.learn(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.toxicity(model)("text") < 0.5)


def drop_without_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is recognised with some certainty.

    Where no document has a known language to learn from, all with any letters stay.
    """
    model = languages.learn(docs)
    if not model.groups[""][0]:
        return docs.where(languages.has_letter("text"))
    return docs.where(languages.language(model)("text")["score"] >= LANGUAGE_CERTAINTY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Of rows that repeat a document one stays. Documents without an id have no
    group and all stay.
    """
    found = near_duplicates.near_duplicates(docs.where("doc_id is not null"), new_work_dir(spark, "near-duplicates"))
    dropped = found.where("class_id != doc_id").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti")
    repeated = found.where("class_id = doc_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.contamination(
        docs, read_table(spark, root, "benchmark"), new_work_dir(spark, "decontamination"))
    hit = found.where("n_hit > 0").select("doc_id").distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["doc_id"]), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All pieces of the documents with their place in training sequences."""
    pieces = packing.tokenised_pieces(docs, read_tokenizer("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents below ``root``; returns the packed pieces."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
