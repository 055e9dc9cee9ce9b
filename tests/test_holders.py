"""Holder base, stays, retention, entity flows and the report, on small made-up tables."""

import datetime
import random
from collections import defaultdict
from decimal import Decimal

from chainledger.operators import flows, holders, ledger, silver

DAY = datetime.date(2024, 1, 1)


def made_up_ledger(spark, seed=3):
    """Random ledger days of a few wallets, with the classes drawn at random."""
    rng = random.Random(seed)
    rows = []
    for wallet in "abcdefg":
        for day in sorted(rng.sample(range(30), rng.randint(1, 9))):
            wealth = rng.choice(holders.WEALTH_CLASSES)
            rows.append(("TK", wallet, DAY + datetime.timedelta(day), rng.uniform(0, 1e6), wealth,
                         "Out" if wealth == "Dust" else "In"))
    schema = "token string, address string, date_utc date, balance double, wealth_class string, status_simple string"
    return rows, spark.createDataFrame(rows, schema)


def test_daily_holder_base_equals_a_day_by_day_count(spark):
    rows, table = made_up_ledger(spark)
    got = {(r["date_utc"], r["wealth_class"]): (r["wallets"], r["balance"])
           for r in holders.daily_holder_base(table).collect()}
    first, last = min(r[2] for r in rows), max(r[2] for r in rows)
    assert len(got) == 4 * ((last - first).days + 1)
    for (day, wealth), (wallets, balance) in got.items():
        state = {r[1]: r for r in rows if r[2] <= day}  # rows are in order of day within a wallet
        held = [r[3] for r in state.values() if r[4] == wealth]
        assert wallets == len(held) and abs(balance - sum(held)) < 1e-6


def test_holding_periods_equal_a_walk_through_each_wallet(spark):
    rows, table = made_up_ledger(spark, seed=5)
    last, expected = max(r[2] for r in rows), set()
    for wallet in {r[1] for r in rows}:
        start, peak = None, 0.0
        for _, _, day, balance, _, status in (r for r in rows if r[1] == wallet):
            if status == "In":
                start, peak = start or day, max(peak, balance)
            elif start:
                expected.add(("TK", wallet, start, day, (day - start).days, peak))
                start, peak = None, 0.0
        if start:
            expected.add(("TK", wallet, start, None, (last - start).days, peak))
    assert {tuple(r) for r in holders.holding_periods(table).collect()} == expected


def test_wallet_retention_lists_idle_months(spark):
    moves = [("2023-11", "a", "b"), ("2024-01", "a", "c"), ("2024-01", "a", "c"), ("2024-02", "d", "c")]
    transfers = spark.createDataFrame([("TK", *m) for m in moves], "token string, month string, `from` string, `to` string")
    got = {tuple(r)[1:] for r in holders.wallet_retention(transfers).collect()}
    assert got == {
        ("2023-11", 0, 2, 2, 1.0), ("2023-11", 1, 2, 0, 0.0), ("2023-11", 2, 2, 1, 0.5), ("2023-11", 3, 2, 0, 0.0),
        ("2024-01", 0, 1, 1, 1.0), ("2024-01", 1, 1, 1, 1.0), ("2024-02", 0, 1, 1, 1.0)}


def test_entity_flows_use_the_newest_tag_and_skip_internal_moves(spark):
    old, new = datetime.datetime(2023, 1, 1), datetime.datetime(2024, 1, 1)
    labels = spark.createDataFrame([
        (1, " 0xA1", "pool", "Wrong", old), (2, "0xa1", "Exchange ", "North", new), (3, "0xa2", "exchange", "North", None),
        (4, "0xb1", "spam", "Nobody", new), (5, "0xb1", "pool", "Lake", old),
    ], "label_id long, address string, entity_type string, entity_name string, labelled_at timestamp")
    transfers = spark.createDataFrame(
        [("TK", "2024-01", *t) for t in (("0xa1", "0xa2", 9.0), ("0xa1", "0xb1", 2.0), ("0xu", "0xa2", 5.0), ("0xu", "0xv", 1.0))],
        "token string, month string, `from` string, `to` string, value double")
    got = {tuple(r)[2:] for r in flows.entity_flows(transfers, labels).collect()}
    assert got == {("exchange", "North", 1, 1, 5.0, 2.0, 3.0), ("pool", "Lake", 1, 0, 2.0, 0.0, 2.0)}


def test_exact_ledger_keeps_other_wallets_when_a_sum_does_not_fit(spark):
    huge, second = Decimal("9e19"), 1_704_067_200
    transfers = spark.createDataFrame(
        [("TK", "a", "b", huge, second), ("TK", "c", "b", huge, second), ("TK", "b", "d", Decimal(1), second + 86400)],
        "token string, `from` string, `to` string, value_exact decimal(38,18), timeStamp long")
    registry = spark.createDataFrame([("TK", 1000)], "token string, supply long")
    got = defaultdict(list)
    for r in ledger.classified_ledger_exact(transfers, registry).orderBy("date_utc").collect():
        got[r["address"]].append((r["balance"], r["wealth_class"]))
    assert got == {"a": [(-huge, "Dust")], "c": [(-huge, "Dust")], "b": [(None, None)] * 2, "d": [(Decimal(1), "Whale")]}


def test_readable_copy_of_a_transaction_is_kept(spark):
    calls = spark.createDataFrame(
        [("TK", "h", None, "5", "1", "transfer(address to)"), ("TK", "h", "7", "5", "1", "transfer(address to)"),
         ("TK", "h", "7", "5", "1", "")],
        "token string, hash string, blockNumber string, timeStamp string, value string, functionName string")
    kept = silver.deduplicate(calls, faults=silver.unreadable_fields()).collect()
    assert [tuple(r) for r in kept] == [tuple(calls.collect()[1])]
