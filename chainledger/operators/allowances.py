"""Open allowances: what spenders may still move from wallets, after all approvals and what was spent.

Amounts are whole 256-bit numbers. They are summed in three columns of 26
decimal digits each, so that an unlimited approval and small payments from it
stay exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainledger.functions.numbers import power_of_ten, to_long
from chainledger.functions.text import name_before_paren, strip_whitespace
from chainledger.functions.uint256 import is_hex_word, uint256_text
from chainledger.operators import calldata
from chainledger.operators.bronze import drop_failed
from chainledger.operators.registry import registered
from chainledger.operators.running import STRETCH_BLOCKS, running_sums
from chainledger.operators.silver import deduplicate, unreadable_fields

PAIR = ["token", "owner", "spender"]
DIGITS = 26
PARTS = ["high", "mid", "low"]

# Position of owner, spender and amount among each method's parameters; None is the caller.
SETS = {"approve": (None, 0, 1), "approveandcall": (None, 0, 1), "permit": (0, 1, 2)}
ADDS = {"increaseallowance": (None, 0, 1)}
TAKES = {"decreaseallowance": (None, 0, 1), "transferfrom": (0, None, 2)}
METHODS = SETS | ADDS | TAKES


def _address(position: int | None) -> Column:
    if position is None:
        return F.col("from")
    word = calldata.word_at(F.col("input"), F.lit(position))
    is_address = F.get("params", F.lit(position))["param_type"].contains("address") & calldata.is_full_word(word)
    return F.when(is_address, calldata.decode_address(word))


def _amount_word(position: int) -> Column:
    word = calldata.word_at(F.col("input"), F.lit(position))
    kind = F.get("params", F.lit(position))["param_type"]
    return F.when(kind.contains("int") & ~kind.contains("address") & is_hex_word(word), word)


def _by_method(value) -> Column:
    """``value(owner, spender, amount)`` of the row's method."""
    return F.coalesce(*[F.when(F.col("method") == name, value(*places)) for name, places in METHODS.items()])


def allowance_changes(landed_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Every readable call that sets or changes an allowance, in parts of ``DIGITS`` digits, negative where it takes."""
    method = strip_whitespace(F.lower(name_before_paren(F.col("functionName"))))
    rows = drop_failed(registered(landed_rows, registry)).select(
        "token", "blockNumber", "timeStamp", "value", "transactionIndex",
        *[F.lower(c).alias(c) for c in ("hash", "from", "input", "functionName")])
    calls = deduplicate(rows, faults=unreadable_fields()).withColumn("method", method).where(F.col("method").isin(*METHODS))
    planned = calldata.with_plans(calls, calldata.signature_plans(calldata.signature_params(calls)))
    found = planned.select(
        "token", "hash", "method", to_long(F.col("blockNumber")).alias("blockNumber"),
        F.coalesce(to_long(F.col("transactionIndex")), F.lit(0)).alias("place"),
        _by_method(lambda owner, *_: _address(owner)).alias("owner"),
        _by_method(lambda _, spender, __: _address(spender)).alias("spender"),
        _by_method(lambda *places: _amount_word(places[2])).alias("word"))
    digits = F.lpad("amount", len(PARTS) * DIGITS, "0")
    sign = F.when(F.col("method").isin(*TAKES), -1).otherwise(1)
    # Filtered before the digits are worked out: a filter on them would repeat that work many times over.
    readable = found.where("blockNumber is not null and owner is not null and spender is not null and word is not null")
    return readable.withColumn("amount", uint256_text(F.col("word"))).select(
        *PAIR, "blockNumber", "place", "hash", F.col("method").isin(*SETS).alias("sets"),
        *[(F.substring(digits, i * DIGITS + 1, DIGITS).cast(f"decimal({DIGITS},0)") * sign).cast("decimal(28,0)").alias(part)
          for i, part in enumerate(PARTS)])


def _carried(high: Column, mid: Column, low: Column) -> Column:
    """The same number with ``mid`` and ``low`` from 0 to below 10^26, so that structs compare like numbers."""
    base = F.lit(Decimal(10 ** DIGITS))

    def rest(part: Column) -> Column:
        return F.pmod(part.cast("decimal(38,0)"), base).cast("decimal(38,0)")

    def carry(part: Column) -> Column:
        # Whole multiples of the base leave no rounding in the quotient.
        return ((part - rest(part)).cast("decimal(38,0)") / base).cast("decimal(38,0)")

    mid = (mid + carry(low)).cast("decimal(38,0)")
    return F.struct((high + carry(mid)).cast("decimal(38,0)").alias("high"), rest(mid).alias("mid"), rest(low).alias("low"))


def final_allowances(changes: DataFrame, stretch_blocks: int = STRETCH_BLOCKS) -> DataFrame:
    """What is left of each allowance above 0, as the text ``units``.

    Only the last call that sets an allowance and those after it matter. An
    allowance never falls below 0, so what the running sum lacks at its lowest
    point is added to its end.
    """
    order = F.struct("blockNumber", "place", "hash")
    last_set = changes.where("sets").groupBy(*PAIR).agg(F.max(order).alias("set_at"))
    counted = changes.join(last_set, PAIR, "left").where(F.col("set_at").isNull() | (order >= F.col("set_at")))
    summed = running_sums(counted.drop("set_at"), PAIR, ["place", "hash"], PARTS, stretch_blocks)
    sums = summed.select(*PAIR, order.alias("order"), _carried(*map(F.col, PARTS)).alias("sum"))
    ends = sums.groupBy(*PAIR).agg(F.max_by("sum", "order").alias("end"), F.min("sum").alias("lowest"))
    lacking = F.col("lowest.high") < 0
    left = _carried(*[F.col(f"end.{p}") - F.when(lacking, F.col(f"lowest.{p}")).otherwise(0) for p in PARTS])
    return ends.select(*PAIR, left.alias("left")).where("left.high > 0 or left.mid > 0 or left.low > 0").select(
        *PAIR, F.concat(*[F.lpad(F.col(f"left.{p}").cast("string"), DIGITS, "0") for p in PARTS]).alias("units"))


def open_allowances(changes: DataFrame, registry: DataFrame, wallets: DataFrame) -> DataFrame:
    """Per token, owner and spender with an allowance: how much, whether it exceeds the supply, and what is at risk.

    ``wallets`` holds each wallet's current balance. Without a positive one
    nothing is at risk now.
    """
    tokens = registry.select("token", F.coalesce("decimals", F.lit(18)).alias("decimals"), "supply")
    balances = wallets.select("token", F.col("address").alias("owner"), "balance")
    allowance = F.col("units").cast("double") / power_of_ten(F.col("decimals"))
    left = final_allowances(changes).join(tokens, "token").withColumn("allowance", allowance)
    return left.join(balances, ["token", "owner"], "left").select(
        *PAIR, "allowance", (F.col("allowance") > F.col("supply")).alias("unlimited"),
        F.greatest(F.least("allowance", F.coalesce("balance", F.lit(0.0))), F.lit(0.0)).alias("at_risk"))
