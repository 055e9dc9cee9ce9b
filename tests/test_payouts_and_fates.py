"""Payments inside batch calls, and the account of all landed rows."""

from chainledger.operators import payouts
from chainledger.plans import jobs
from chainledger.sources.tables import landed


def word(number: int) -> str:
    return f"{number:064x}"


def test_payments_are_read_from_their_arrays(spark):
    """Calldata made up for the test."""
    good = word(64) + word(160) + word(2) + word(0xAB) + word(0xCD) + word(2) + word(1500) + word(10**30) + "surplus"
    swapped = word(128) + word(64) + word(1) + word(7) + word(1) + word(0xEE)
    calls = {
        "good": good, "swapped": swapped, "empty": word(64) + word(64) + word(0), "cut": good[:-80], "other signs": good.replace("ab", "xy"),
        "lengths": good.replace(word(2) + word(1500), word(1) + word(1500)), "far": word(2**200) + good[64:], "nothing": "", "beyond": word(2**31) * 2,
        "long": word(64) + word(160) + word(2**32 - 1) + good[192:],
    }
    name = "airdrop(address[] to, uint256[] amounts)"
    rows = [("T", key, "0xc", "2024-01", "0x12345678" + data, name) for key, data in calls.items()]
    rows += [("T", "other", "0xc", "2024-01", "0x12345678" + good, "airdrop(address[] to, uint256 amount)")]
    table = spark.createDataFrame(rows, "token string, hash string, caller string, month string, input string, functionName string")
    registry = spark.createDataFrame([("T", 3)], "token string, decimals int")
    batches = payouts.batch_calls(table)
    found = {(r["hash"], r["position"], r["recipient"][-3:], r["value"]) for r in payouts.batch_payouts(batches, registry).collect()}
    assert found == {("good", 0, "0ab", 1.5), ("good", 1, "0cd", 1e27), ("swapped", 0, "0ee", 0.007)}
    reasons = {row["hash"]: row["reason"] for row in batches.collect()}
    assert {key for key, reason in reasons.items() if reason is None} == {"good", "swapped", "empty"} and "other" not in reasons
    assert reasons["lengths"] == "arrays of different length" and reasons["cut"] == "array cut short"


def test_landed_batches_pay_someone(spark, data_root):
    found = jobs.batch_payouts(spark, f"{data_root}/sf0.01")
    assert found.count() > 0 and found.where("value is null or recipient is null or position < 0").count() == 0
