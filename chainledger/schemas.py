"""Declared schemas of the landed inputs and of the lake's own tables.

Readers always pass these, so a stray file can never change a column's type.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 20 fields of one transaction in an explorer `txlist` response, in the
# order the explorer returns them. All are strings.
EXPLORER_TX_FIELDS = [
    "blockNumber", "timeStamp", "hash", "nonce", "blockHash", "transactionIndex",
    "from", "to", "value", "gas", "gasPrice", "isError", "txreceipt_status", "input",
    "contractAddress", "cumulativeGasUsed", "gasUsed", "confirmations", "methodId",
    "functionName",
]

# The ten explorer fields Bronze keeps; gas, nonce, position, receipt,
# confirmation, contract-address and error fields are dropped.
BRONZE_TX_FIELDS = [
    "blockNumber", "blockHash", "timeStamp", "hash", "from", "to", "value", "input",
    "methodId", "functionName",
]


def _strings(names):
    return [StructField(n, StringType()) for n in names]


TOKEN_REGISTRY = StructType([
    StructField("token", StringType()),
    StructField("address", StringType()),
    StructField("supply", LongType()),
    StructField("decimals", IntegerType()),
])

CREATION_LOOKUPS = StructType(_strings(["token", "contract_address", "tx_hash", "creator", "block_hex"]))

INGEST_RUNS = StructType([
    StructField("run_id", LongType()),
    StructField("started_at", TimestampType()),
    StructField("tip_block_hex", StringType()),
])

CURSOR_STATE = StructType([
    StructField("token", StringType()),
    StructField("initialized", BooleanType()),
    StructField("max_ingested_block", LongType()),
    StructField("min_ingested_block", LongType()),
    StructField("history_status", StringType()),
    StructField("creation_block", LongType()),
])

EXPLORER_PAGES = StructType([
    StructField("page_id", LongType()),
    StructField("token", StringType()),
    StructField("run_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("mode", StringType()),
    StructField("sort", StringType()),
    StructField("start_block", LongType()),
    StructField("end_block", LongType()),
    StructField("status", StringType()),
    StructField("message", StringType()),
    StructField("result_error", StringType()),
])

RAW_TXS = StructType(
    [StructField("page_id", LongType()), StructField("token", StringType())]
    + _strings(EXPLORER_TX_FIELDS)
)

# Landed rows with the lineage of the page that carried them.
LANDED_TXS = StructType(
    [
        StructField("page_id", LongType()),
        StructField("token", StringType()),
        StructField("run_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("mode", StringType()),
    ]
    + _strings(EXPLORER_TX_FIELDS)
)

BRONZE = StructType(
    [StructField("token", StringType())]
    + _strings(BRONZE_TX_FIELDS)
    + _strings(["month", "ingest_mode"])
)

SILVER_TRANSFERS = StructType([
    StructField("token", StringType()),
    StructField("blockNumber", LongType()),
    StructField("blockHash", StringType()),
    StructField("timeStamp", LongType()),
    StructField("hash", StringType()),
    StructField("caller", StringType()),
    StructField("to", StringType()),
    StructField("value", DoubleType()),
    StructField("month", StringType()),
    StructField("from", StringType()),
])

SILVER_NON_TRANSFERS = StructType(
    SILVER_TRANSFERS.fields + _strings(["input", "methodId", "functionName", "decoded_params"])
)

REJECTED = StructType(_strings(["token", "hash", "blockNumber", "timeStamp", "value", "reason"]))

LEDGER = StructType([
    StructField("token", StringType()),
    StructField("address", StringType()),
    StructField("date_utc", DateType()),
    StructField("daily_change", DoubleType()),
    StructField("balance", DoubleType()),
    StructField("wealth_class", StringType()),
    StructField("status_simple", StringType()),
    StructField("action_class", StringType()),
    StructField("month_str", StringType()),
])

LIFETIME_STATS = StructType([
    StructField("token", StringType()),
    StructField("address", StringType()),
    StructField("in_tx_count", LongType()),
    StructField("in_vol", DoubleType()),
    StructField("first_in_date", DateType()),
    StructField("last_in_date", DateType()),
    StructField("out_tx_count", LongType()),
    StructField("out_vol", DoubleType()),
    StructField("first_out_date", DateType()),
    StructField("last_out_date", DateType()),
    StructField("total_tx_count", LongType()),
    StructField("total_volume", DoubleType()),
    StructField("current_balance_approx", DoubleType()),
    StructField("net_flow", DoubleType()),
    StructField("entity_type", StringType()),
])

CLOSING_BALANCES = StructType([
    StructField("token", StringType()),
    StructField("address", StringType()),
    StructField("date_utc", DateType()),
    StructField("balance", DoubleType()),
    StructField("month_str", StringType()),
])

MONTHLY_ACTIVITY = StructType([
    StructField("token", StringType()),
    StructField("month_str", StringType()),
    StructField("tx_count", LongType()),
    StructField("total_volume", DoubleType()),
    StructField("avg_transfer_size", DoubleType()),
    StructField("med_transfer_size", DoubleType()),
    StructField("active_callers", LongType()),
    StructField("active_senders", LongType()),
    StructField("active_receivers", LongType()),
    StructField("new_callers", LongType()),
    StructField("new_senders", LongType()),
    StructField("new_receivers", LongType()),
    StructField("cum_tx_count", LongType()),
    StructField("cum_volume", DoubleType()),
    StructField("total_unique_callers", LongType()),
    StructField("total_unique_senders", LongType()),
    StructField("total_unique_receivers", LongType()),
])

FIRST_SEEN = StructType(_strings(["token", "role", "address", "first_month"]))

# What each step of a refresh did to each token.
JOURNAL = StructType([
    StructField("refresh_no", LongType()),
    StructField("step", StringType()),
    StructField("token", StringType()),
    StructField("loaded_rows", LongType()),
    StructField("months", ArrayType(StringType())),
    StructField("transfers", LongType()),
    StructField("total_volume", DoubleType()),
    StructField("wallets", LongType()),
])

REPORT = StructType([
    StructField("token", StringType()),
    StructField("section", StringType()),
    StructField("item", StringType()),
    StructField("metric", StringType()),
    StructField("value", DoubleType()),
    StructField("date_value", DateType()),
])

ADDRESS_LABELS = StructType([
    StructField("label_id", LongType()),
    StructField("address", StringType()),
    StructField("entity_type", StringType()),
    StructField("entity_name", StringType()),
    StructField("labelled_at", TimestampType()),
])

INPUT_SCHEMAS = {
    "address_labels": ADDRESS_LABELS,
    "token_registry": TOKEN_REGISTRY,
    "creation_lookups": CREATION_LOOKUPS,
    "ingest_runs": INGEST_RUNS,
    "cursor_state": CURSOR_STATE,
    "explorer_pages": EXPLORER_PAGES,
    "raw_txs": RAW_TXS,
}
