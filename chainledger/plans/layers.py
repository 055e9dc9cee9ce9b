"""Building the lake's layers from a folder of landed inputs.

Each function takes a SparkSession and the folder holding the landed tables
and returns a lazy DataFrame. They are the building blocks of the stage jobs
in ``chainledger.plans.jobs`` and the tables users query directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger import schemas
from chainledger.operators import bronze as bronze_ops
from chainledger.operators import calldata
from chainledger.operators import silver as silver_ops
from chainledger.operators.registry import token_registry as normalize_registry
from chainledger.session import new_work_dir
from chainledger.sources import explorer
from chainledger.sources.tables import landed


def registry(spark: SparkSession, root: str) -> DataFrame:
    """Registered tokens with normalised address and decimals."""
    return normalize_registry(landed(spark, root).registry)


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of successful explorer pages, with page lineage."""
    src = landed(spark, root)
    return explorer.read_txlist_pages(src.pages, src.raw_txs)


def error_pages(spark: SparkSession, root: str) -> DataFrame:
    return explorer.explorer_error_pages(landed(spark, root).pages)


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of registered tokens: approvals and failed calls dropped, ten fields and a month."""
    return bronze_ops.bronze_transactions(landed_rows(spark, root), registry(spark, root))


def silver(spark: SparkSession, root: str, exact: bool = False) -> silver_ops.SilverLayers:
    return silver_ops.silver_layers(bronze(spark, root), registry(spark, root), exact=exact)


def silver_transfers(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root).transfers


def saved_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Silver transfers written once to the shared folder, for queries that read them in several branches.

    Column pruning makes each branch's decoding differ, so without this Spark
    would scan, deduplicate and decode the landed rows once per branch. Every
    call reads the landed data afresh.
    """
    work = new_work_dir(spark, "transfers")
    silver_transfers(spark, root).write.parquet(f"{work}/transfers")
    return spark.read.schema(schemas.SILVER_TRANSFERS).parquet(f"{work}/transfers")


def silver_non_transfers(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root).non_transfers


def rejected_transactions(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root).rejected


def method_sample(spark: SparkSession, root: str) -> DataFrame:
    return silver_ops.method_sample(silver(spark, root).calls)


def signature_params(spark: SparkSession, root: str) -> DataFrame:
    return calldata.signature_params(bronze(spark, root))


def decoded_call_params(spark: SparkSession, root: str) -> DataFrame:
    return calldata.decoded_call_params(silver(spark, root).calls)


def decoded_params(spark: SparkSession, root: str) -> DataFrame:
    return silver_ops.decoded_params(silver(spark, root).calls)


def transfer_fields(spark: SparkSession, root: str) -> DataFrame:
    return calldata.transfer_fields(decoded_params(spark, root))


def transfers_with_names(spark: SparkSession, root: str) -> DataFrame:
    """Silver transfers with each call's lowercased function name, for audits."""
    layers = silver(spark, root)
    names = layers.calls.select("token", "hash", "functionName")
    return layers.transfers.join(names, ["token", "hash"])
