"""Bronze: landed calls trimmed to what the later layers need.

Approvals and failed calls carry no token movement, so they are dropped here.
Values are copied unchanged as text; types are imposed once, in Silver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainledger.functions.calendar import utc_month
from chainledger.functions.numbers import to_long
from chainledger.functions.text import name_before_paren, strip_whitespace
from chainledger.operators.registry import registered
from chainledger.schemas import BRONZE_TX_FIELDS

APPROVE = "approve"


def is_approval(function_name: Column) -> Column:
    """The name before '(' is exactly 'approve' after lowercasing and stripping; null names are not."""
    bare = strip_whitespace(F.lower(name_before_paren(F.coalesce(function_name, F.lit("")))))
    return bare == F.lit(APPROVE)


def is_failed(is_error: Column) -> Column:
    """A failed call, or one whose error flag is missing."""
    return is_error.isNull() | (is_error == F.lit("1"))


def drop_approvals(df: DataFrame) -> DataFrame:
    return df.where(~is_approval(F.col("functionName")))


def drop_failed(df: DataFrame) -> DataFrame:
    return df.where(~is_failed(F.col("isError")))


def trim_landed(landed_rows: DataFrame, *kept: str) -> DataFrame:
    """Filter and prune landed rows to Bronze columns and those ``kept``; ``mode`` becomes ``ingest_mode``."""
    return (
        landed_rows.transform(drop_approvals)
        .transform(drop_failed)
        .select(
            "token",
            *BRONZE_TX_FIELDS,
            utc_month(to_long(F.col("timeStamp"))).alias("month"),
            F.col("mode").alias("ingest_mode"),
            *kept,
        )
    )


def bronze_transactions(landed_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Bronze rows of registered tokens, one per kept landed copy."""
    return trim_landed(registered(landed_rows, registry))


# Bronze in plain SQL over the landed tables: registered tokens, successful
# pages, approvals and failed calls dropped, every landed copy kept.
BRONZE_TRANSACTIONS_SQL = """
SELECT p.token, r.blockNumber, r.blockHash, r.timeStamp, r.hash, r."from", r."to", r.value, r.input,
       r.methodId, r.functionName,
       CASE WHEN regexp_full_match(r.timeStamp, '[+-]?[0-9]+')
            THEN strftime(DATE '1970-01-01' + CAST(floor(CAST(r.timeStamp AS HUGEINT) / 86400) AS INTEGER), '%Y-%m')
       END AS month,
       p.mode AS ingest_mode
FROM explorer_pages p
JOIN raw_txs r ON r.page_id = p.page_id
WHERE p.status = '1'
  AND p.token IN (SELECT token FROM token_registry)
  AND r.isError IS NOT NULL AND r.isError <> '1'
  AND (r.functionName IS NULL
       OR regexp_replace(lower(split_part(r.functionName, '(', 1)), '^\\s+|\\s+$', '', 'g') <> 'approve')
"""
