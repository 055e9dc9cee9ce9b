"""Readers for the landed input tables, always with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chainledger import schemas
from chainledger.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed input table below ``root``, read with its declared schema."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Landed:
    """The landed inputs of one lake: explorer responses plus small lookups."""

    registry: DataFrame
    creation_lookups: DataFrame
    ingest_runs: DataFrame
    cursor_state: DataFrame
    pages: DataFrame
    raw_txs: DataFrame


def landed(spark: SparkSession, root: str) -> Landed:
    configure(spark)
    return Landed(**{
        field: read_input(spark, root, name)
        for field, name in [
            ("registry", "token_registry"),
            ("creation_lookups", "creation_lookups"),
            ("ingest_runs", "ingest_runs"),
            ("cursor_state", "cursor_state"),
            ("pages", "explorer_pages"),
            ("raw_txs", "raw_txs"),
        ]
    })
