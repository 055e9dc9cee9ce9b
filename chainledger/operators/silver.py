"""Silver: one typed, decoded row per transaction.

Steps, in order: lowercase the text keys (not ``blockHash``), keep one row per
(token, hash), quarantine rows whose block, time or native value does not
parse, then split the rest into token transfers and all other calls. For a
transfer the true sender, receiver and amount come from the calldata: the
explorer's ``from`` is only the caller (a relayer for ``transferFrom``) and
its ``to`` is the token contract.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainledger.functions.calendar import utc_month
from chainledger.functions.numbers import power_of_ten, to_decimal, to_double, to_long
from chainledger.functions.uint256 import uint256_text
from chainledger.operators import calldata
from chainledger.operators.registry import registered

LOWERCASED = ["hash", "from", "to", "input", "methodId", "functionName"]
TRANSFER_PREFIXES = ("transfer(", "transferfrom(")

TRANSFER_COLUMNS = ["token", "blockNumber", "blockHash", "timeStamp", "hash", "caller", "to", "value", "month", "from"]
NON_TRANSFER_COLUMNS = TRANSFER_COLUMNS + ["input", "methodId", "functionName", "decoded_params"]


def lowercase_keys(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns({c: F.lower(c) for c in LOWERCASED})


def deduplicate(df: DataFrame, keys=("token", "hash"), faults: Column | None = None) -> DataFrame:
    """One row per key: the copy with the fewest ``faults``, and of equal ones the smallest."""
    others = [c for c in df.columns if c not in keys]
    order = [] if faults is None else [faults.alias("__faults")]
    kept = df.groupBy(*keys).agg(F.min(F.struct(*order, *others)).alias("__row"))
    return kept.select(*keys, *[F.col("__row")[c].alias(c) for c in others])


def unreadable_fields() -> Column:
    """How many of a call's block, time, native value and function name are missing or unreadable."""
    return sum((field.isNull().cast("int") for field in (
        to_long(F.col("blockNumber")), to_long(F.col("timeStamp")), to_double(F.col("value")),
        F.nullif(F.trim("functionName"), F.lit("")))), F.lit(0))


def is_transfer(function_name: Column) -> Column:
    """A call to ``transfer(`` or ``transferfrom(``; a null name is not a transfer."""
    cond = function_name.startswith(TRANSFER_PREFIXES[0]) | function_name.startswith(TRANSFER_PREFIXES[1])
    return F.coalesce(cond, F.lit(False))


def typed_calls(bronze: DataFrame) -> DataFrame:
    """Lowercased, deduplicated calls with parsed numbers next to the original text."""
    calls = deduplicate(lowercase_keys(bronze.drop("ingest_mode", "month")), faults=unreadable_fields())
    return calls.withColumns({
        "__block": to_long(F.col("blockNumber")),
        "__time": to_long(F.col("timeStamp")),
        "__native": to_double(F.col("value")),
    })


def is_rejected() -> Column:
    return F.col("__block").isNull() | F.col("__time").isNull() | F.col("__native").isNull()


def rejected_transactions(typed: DataFrame) -> DataFrame:
    """Calls whose block, time or native value cannot be read as numbers, with the failing fields."""
    reason = F.concat_ws(
        ",",
        F.when(F.col("__block").isNull(), F.lit("blockNumber")),
        F.when(F.col("__time").isNull(), F.lit("timeStamp")),
        F.when(F.col("__native").isNull(), F.lit("value")),
    )
    return typed.where(is_rejected()).select(
        "token", "hash", "blockNumber", "timeStamp", "value", reason.alias("reason")
    )


def accepted_calls(typed: DataFrame) -> DataFrame:
    """Calls with parsed numbers, in Silver's column names; ``value`` is the native amount."""
    return typed.where(~is_rejected()).select(
        "token",
        F.col("__block").alias("blockNumber"),
        "blockHash",
        F.col("__time").alias("timeStamp"),
        "hash",
        F.col("from").alias("caller"),
        "to",
        F.col("__native").alias("value"),
        utc_month(F.col("__time")).alias("month"),
        "input",
        "methodId",
        "functionName",
        F.col("value").alias("__value_text"),
    )


def resolve_transfers(transfers: DataFrame, registry: DataFrame, exact: bool = False) -> DataFrame:
    """True sender, receiver and scaled amount of transfer calls with signature plans.

    ``from`` is the decoded 'from' when it is an address, else the caller;
    ``to`` the decoded 'to' when an address, else the called contract;
    ``value`` the decoded 'value', else 'amount', divided by 10^decimals, else
    the native value. Error markers count as absent. With ``exact`` a
    ``value_exact`` DECIMAL(38,18) column is added, null when it does not fit.
    """
    scaled = transfers.join(registry.select("token", "decimals"), "token", "left")
    word = calldata.amount_word()
    decimals = F.coalesce(F.col("decimals"), F.lit(18))
    resolved = scaled.select(
        *[c for c in scaled.columns if c not in ("to", "value")],
        F.coalesce(calldata.role_address("to"), F.col("to")).alias("to"),
        F.coalesce(calldata.role_address("from"), F.col("caller")).alias("from"),
        F.coalesce(calldata.word_to_double(word) / power_of_ten(decimals), F.col("value")).alias("value"),
        F.col("value").alias("__native_value"),
        word.alias("__amount_word"),
        decimals.alias("__decimals"),
    )
    if not exact:
        return resolved
    with_text = resolved.withColumn("__amount_int", uint256_text(F.col("__amount_word")))
    exact_value = F.when(
        F.col("__amount_int").isNotNull(),
        F.concat(F.col("__amount_int"), F.lit("e-"), F.col("__decimals").cast("string")).try_cast("decimal(38,18)"),
    ).otherwise(to_decimal(F.col("__value_text")))
    return with_text.withColumn("value_exact", exact_value)


@dataclass(frozen=True)
class SilverLayers:
    """The Silver outputs of one Bronze input, as lazy DataFrames."""

    calls: DataFrame  # accepted calls with signature plans, before the split
    rejected: DataFrame
    transfers: DataFrame
    non_transfers: DataFrame


def silver_layers(bronze: DataFrame, registry: DataFrame, exact: bool = False) -> SilverLayers:
    bronze = registered(bronze, registry)
    typed = typed_calls(bronze)
    plans = calldata.signature_plans(calldata.signature_params(bronze))
    calls = calldata.with_plans(accepted_calls(typed), plans)
    transfer_rows = calls.where(is_transfer(F.col("functionName")))
    resolved = resolve_transfers(transfer_rows, registry, exact=exact)
    transfers = resolved.select(*TRANSFER_COLUMNS, *(["value_exact"] if exact else []))
    others = calls.where(~is_transfer(F.col("functionName"))).drop("__value_text")
    non_transfers = calldata.with_decoded_params(others.withColumn("from", F.col("caller"))).select(
        *NON_TRANSFER_COLUMNS
    )
    return SilverLayers(calls=calls, rejected=rejected_transactions(typed), transfers=transfers,
                        non_transfers=non_transfers)


def method_sample(calls: DataFrame) -> DataFrame:
    """One example call per token and selector: the earliest block, ties broken by the smallest hash.

    The sample is picked with a partial aggregate, so even a selector that
    holds most calls sends one row per partition through the shuffle; only the
    picked calls are then decoded.
    """
    picked = calls.groupBy("token", "methodId").agg(
        F.min_by(F.struct("hash", "functionName", "input", "params", *[c for c in calls.columns if c.endswith("_param")]),
                 F.struct("blockNumber", "hash")).alias("__pick")
    ).select("token", "methodId", "__pick.*")
    decoded = calldata.with_decoded_params(picked)
    return decoded.select("token", "methodId", "functionName", "decoded_params", "hash", "input")


def decoded_params(calls: DataFrame) -> DataFrame:
    """Each call's parameters as a JSON object text, one row per (token, hash)."""
    return calldata.with_decoded_params(calls.select("token", "hash", "input", "functionName", "params")).select(
        "token", "hash", "decoded_params"
    )
