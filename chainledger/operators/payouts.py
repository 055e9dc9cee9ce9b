"""Token payments inside batch calls, such as airdrops to many wallets at once.

A batch call carries two arrays in its calldata: recipients and amounts. The first
two words tell where each array begins; there stands its length, then one word for
each element. Surplus data is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainledger.functions.numbers import power_of_ten
from chainledger.functions.uint256 import word_to_double
from chainledger.operators.calldata import SELECTOR_CHARS, WORD_CHARS, signature_params

ARRAY_TYPES = ["address[]", "uint256[]"]
ARRAYS = ("recipients", "amounts")


def batch_signatures(calls: DataFrame) -> DataFrame:
    """Function names whose parameters are exactly an array of addresses and one of amounts."""
    types = F.transform(F.array_sort(F.collect_list(F.struct("position", "param_type"))), lambda p: p["param_type"])
    return signature_params(calls).groupBy("functionName").agg(types.alias("types")).where(
        F.col("types") == F.array(*map(F.lit, ARRAY_TYPES))).select("functionName")


def _number(arguments: Column, start: Column) -> Column:
    """The number in the word after ``start`` characters; null if it is incomplete or far beyond any calldata."""
    word = arguments.substr((start + 1).cast("int"), F.lit(WORD_CHARS))
    return F.when(word.rlike("^0{56}[0-9a-f]{8}$"), F.conv(F.substring(word, WORD_CHARS - 7, 8), 16, 10).cast("long"))


def batch_calls(non_transfers: DataFrame) -> DataFrame:
    """Batch calls with the text of both arrays, and the ``reason`` why a call cannot be read (null if it can)."""
    calls = non_transfers.join(batch_signatures(non_transfers), "functionName", "left_semi")
    arguments, size = F.col("arguments"), F.length("arguments")
    found = calls.select("token", "hash", "caller", "month", F.col("input").substr(F.lit(SELECTOR_CHARS + 1), F.length("input")).alias("arguments"))
    for number, name in enumerate(ARRAYS):
        start = 2 * _number(arguments, F.lit(number * WORD_CHARS))  # two digits a byte
        found = found.withColumn(f"{name}_start", F.when(start < size, start))
        found = found.withColumn(f"{name}_length", _number(arguments, F.col(f"{name}_start")))
        wanted = F.col(f"{name}_length") * WORD_CHARS
        found = found.withColumn(name, F.when(wanted <= size, arguments.substr(
            (F.col(f"{name}_start") + WORD_CHARS + 1).cast("int"), F.when(wanted <= size, wanted).cast("int"))))
    complete = [F.coalesce(F.length(name) == F.col(f"{name}_length") * WORD_CHARS, F.lit(False)) for name in ARRAYS]
    reason = (
        F.when(F.col("recipients_start").isNull() | F.col("amounts_start").isNull(), "no readable array position")
        .when(F.col("recipients_length").isNull() | F.col("amounts_length").isNull(), "no readable array length")
        .when(F.col("recipients_length") != F.col("amounts_length"), "arrays of different length")
        .when(~(complete[0] & complete[1]), "array cut short")
        .when(~(F.col("recipients").rlike("^[0-9a-f]*$") & F.col("amounts").rlike("^[0-9a-f]*$")), "array with other signs than hex digits")
    )
    return found.select("token", "hash", "caller", "month", *ARRAYS, reason.alias("reason"))


def batch_payouts(batches: DataFrame, registry: DataFrame) -> DataFrame:
    """One row for each payment of the readable ``batches``, in whole tokens."""
    words = [F.regexp_extract_all(name, F.lit(f".{{{WORD_CHARS}}}"), F.lit(0)).alias(name) for name in ARRAYS]
    payments = batches.where("reason is null").select("token", "hash", "caller", "month", *words).select(
        "token", "hash", "caller", "month", F.posexplode(F.arrays_zip(*ARRAYS)).alias("position", "payment"))
    return payments.join(registry.select("token", "decimals"), "token").select(
        "token", "hash", "position", "caller",
        F.concat(F.lit("0x"), F.substring("payment.recipients", WORD_CHARS - 39, 40)).alias("recipient"),
        (word_to_double(F.col("payment.amounts")) / power_of_ten(F.col("decimals"))).alias("value"), "month")
