"""Token counts through a cache of text digests.

A cache table maps (digest of the normalised text, digest of the tokenizer) to a
token count. A run looks its texts up, encodes each distinct missing text once
and appends the new counts, so copies and texts of earlier runs cost a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.tables import read_table
from chainledger.llm.tokens import encoder, read_tokenizer
from chainledger.session import new_work_dir

CACHE_SCHEMA = "digest STRING, tokenizer STRING, n_tokens BIGINT"
CONTEXT_TOKENS = 2048


def _stored(spark: SparkSession, cache: str) -> DataFrame:
    """The cache table; an empty one before the first append."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_json: str, cache: str, text_col: str = "text",
                 same_count=lambda text: text) -> DataFrame:
    """``docs`` with ``n_tokens``; new counts are appended to the table at ``cache``.

    ``same_count`` normalises a text column in a way that cannot change a count
    (default: not at all). A null text counts as an empty one. Repeated rows all
    get their count; a column that is already called ``n_tokens`` is replaced.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    content = same_count(F.coalesce(F.col(text_col), F.lit("")))
    digest = F.sha2(content, 256)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).encode
        for batch in batches:
            counts = [len(encode(text.as_py())) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    known = _stored(spark, cache).where(F.col("tokenizer") == version)
    texts = docs.select(digest.alias("digest"), content.alias("content"))
    # Copies meet before the shuffle: a text that is a third of all rows leaves each task once.
    missing = texts.join(known, "digest", "left_anti").groupBy("digest").agg(F.first("content").alias("content"))
    counted = missing.mapInArrow(encoded, "digest string, n_tokens long")
    counted.select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    # Two runs at once may both have appended a text; their counts are the same.
    counts = _stored(spark, cache).where(F.col("tokenizer") == version).groupBy("digest").agg(
        F.max("n_tokens").alias("n_tokens"))
    plain = docs.drop("n_tokens").withColumn("__digest", digest)
    return plain.join(counts.withColumnRenamed("digest", "__digest"), "__digest", "left").drop("__digest")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counts = count_tokens(
        docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")),
        read_tokenizer("word_bpe_49k.json"), new_work_dir(spark, "token-counts"),
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
