"""Landed explorer responses: pages and the transaction rows they carried.

A landed page is one ``txlist`` response. Status '1' carries rows; a page
saying 'No transactions found' is a genuine empty answer; anything else is a
failed request, which must never be read as "no more history".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.schemas import EXPLORER_TX_FIELDS
from chainledger.functions.text import strip_whitespace

NO_TRANSACTIONS = "no transactions found"
PAGE_LINEAGE = ["page_id", "token", "run_id", "fetched_at", "mode"]


def is_ok_page(status):
    return status == F.lit("1")


def is_empty_page(message):
    return F.lower(strip_whitespace(message)) == F.lit(NO_TRANSACTIONS)


def read_txlist_pages(pages: DataFrame, raw_txs: DataFrame) -> DataFrame:
    """Raw transaction rows of successful pages, with the page's lineage.

    Repeated transactions stay repeated: one row per landed copy. The page side
    is one row per response; the join lets adaptive execution broadcast it
    when its measured size is small and fall back to a shuffle join otherwise.
    """
    ok = pages.where(is_ok_page(F.col("status"))).select(*PAGE_LINEAGE)
    rows = raw_txs.select("page_id", *EXPLORER_TX_FIELDS)
    return ok.join(rows, "page_id").select(*PAGE_LINEAGE, *EXPLORER_TX_FIELDS)


def explorer_error_pages(pages: DataFrame) -> DataFrame:
    """Pages whose request failed (status not '1', null counted as failed), empty answers excluded."""
    failed = ~F.coalesce(is_ok_page(F.col("status")), F.lit(False)) & ~F.coalesce(
        is_empty_page(F.col("message")), F.lit(False)
    )
    return pages.where(failed).select(
        "page_id", "token", "run_id", "fetched_at", "mode", "start_block", "end_block",
        "message", "result_error",
    )


# Rows of successful pages with the page lineage, in plain SQL over the landed tables.
READ_TXLIST_PAGES_SQL = """
SELECT p.page_id, p.token, p.run_id, p.fetched_at, p.mode,
       r.blockNumber, r.timeStamp, r.hash, r.nonce, r.blockHash, r.transactionIndex, r."from", r."to",
       r.value, r.gas, r.gasPrice, r.isError, r.txreceipt_status, r.input, r.contractAddress,
       r.cumulativeGasUsed, r.gasUsed, r.confirmations, r.methodId, r.functionName
FROM explorer_pages p JOIN raw_txs r ON r.page_id = p.page_id
WHERE p.status = '1'
"""
