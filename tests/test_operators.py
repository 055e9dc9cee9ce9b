"""Operators checked against brute-force Python on small rows built here, odd rows included."""

import datetime
import random

import pandas as pd
from pyspark.sql import Row
from pyspark.sql import functions as F

from chainledger.functions.uint256 import uint256_text
from chainledger.operators import ledger, silver, wallets
from chainledger.operators.registry import token_registry
from chainledger.plans import layers


def test_uint256_text_is_exact(spark):
    rng = random.Random(7)
    words = ["0" * 64, "f" * 64, "F" * 64, "0" * 63 + "1", "1" + "0" * 63]
    words += ["".join(rng.choice("0123456789abcdef") for _ in range(64)) for _ in range(200)]
    words += [f"{rng.getrandbits(bits):064x}" for bits in range(1, 256, 3)] + [f"{(1 << 120) + d:064x}" for d in (-1, 0, 1)]
    bad = ["0" * 63, "g" * 64, "", None, "0x" + "0" * 62]
    df = spark.createDataFrame([(w,) for w in words + bad], "w string")
    got = {r["w"]: r["n"] for r in df.select("w", uint256_text(F.col("w")).alias("n")).collect()}
    for w in words:
        assert got[w] == str(int(w, 16))
    for w in bad:
        assert got[w] is None


def _take_brute(counts, budget, newest_first):
    taken, total = {}, {}
    for token in sorted({t for t, _, _ in counts}):
        blocks = sorted(((b, n) for t, b, n in counts if t == token), reverse=newest_first)
        before = 0
        for block, n in blocks:
            if before >= budget:
                break
            taken.setdefault(token, set()).add(block)
            before += n
        total[token] = before
    return taken


def test_deduplicate_keeps_one_smallest_row_per_key(spark):
    df = spark.createDataFrame(
        [("T", "h1", "2", "b"), ("T", "h1", "1", "z"), ("T", "h2", None, "a"), ("U", "h1", "5", "c")],
        "token string, hash string, x string, y string",
    )
    got = sorted(tuple(r) for r in silver.deduplicate(df).collect())
    assert got == [("T", "h1", "1", "z"), ("T", "h2", None, "a"), ("U", "h1", "5", "c")]


def _word(value: int) -> str:
    return format(value, "064x")


def _address_word(address: str) -> str:
    return "0" * 24 + address[2:]


def test_transfers_resolve_sender_receiver_and_scaled_amount(spark):
    # Made-up addresses, hashes and calldata for the test.
    contract, alice, bob, relayer = ("0x" + c * 40 for c in "cab9")
    amount = 2**200 + 12345
    rows = [
        # transfer(to, amount): sender is the caller.
        ("TK", "100", "bh1", "1700000000", "0xAA01", alice, contract, "0", "0xa9059cbb" + _address_word(bob) + _word(amount),
         "0xa9059cbb", "transfer(address to, uint256 amount)"),
        # transferFrom by a relayer: sender is the decoded 'from'.
        ("TK", "101", "bh2", "1700086400", "0xaa02", relayer, contract, "0",
         "0x23b872dd" + _address_word(alice) + _address_word(bob) + _word(5 * 10**18),
         "0x23b872dd", "transferFrom(address from, address to, uint256 value)"),
        # Underscored names are not the names Silver reads: caller and contract stand in, native value too.
        ("TK", "103", "bh4", "1700172800", "0xaa04", alice, contract, "0",
         "0xa9059cbb" + _address_word(bob) + _word(3 * 10**18), "0xa9059cbb", "transfer(address _to, uint256 _value)"),
        # Truncated calldata: amount falls back to the native value, receiver to the contract.
        ("TK", "102", "bh3", "1700172800", "0xaa03", alice, contract, "7", "0xa9059cbb" + _address_word(bob)[:30],
         "0xa9059cbb", "transfer(address recipient, uint256 amount)"),
        # The same transaction again with an upper-case hash: a landed copy.
        ("TK", "100", "bh1", "1700000000", "0xaa01", alice, contract, "0", "0xa9059cbb" + _address_word(bob) + _word(amount),
         "0xa9059cbb", "transfer(address to, uint256 amount)"),
    ]
    cols = "token string, blockNumber string, blockHash string, timeStamp string, hash string, `from` string, " \
           "`to` string, value string, input string, methodId string, functionName string"
    bronze = spark.createDataFrame(rows, cols).withColumns({"month": F.lit("2023-11"), "ingest_mode": F.lit("inc")})
    registry = token_registry(spark.createDataFrame([("TK", "0x" + "C" * 40, 1000, None)],
                                                    "token string, address string, supply long, decimals int"))
    got = {r["hash"]: r for r in silver.silver_layers(bronze, registry).transfers.collect()}
    assert set(got) == {"0xaa01", "0xaa02", "0xaa03", "0xaa04"}
    assert (got["0xaa01"]["from"], got["0xaa01"]["to"]) == (alice, bob)
    assert abs(got["0xaa01"]["value"] - amount / 10**18) <= 1e-12 * amount / 10**18
    assert (got["0xaa02"]["caller"], got["0xaa02"]["from"], got["0xaa02"]["to"]) == (relayer, alice, bob)
    assert got["0xaa02"]["value"] == 5.0
    assert (got["0xaa03"]["to"], got["0xaa03"]["value"]) == (contract, 7.0)
    assert (got["0xaa04"]["from"], got["0xaa04"]["to"], got["0xaa04"]["value"]) == (alice, contract, 0.0)
    assert got["0xaa01"]["blockNumber"] == 100 and got["0xaa01"]["month"] == "2023-11"


def test_ledger_balances_match_pandas_running_sum(spark, sf_small):
    transfers = layers.silver_transfers(spark, sf_small)
    registry = layers.registry(spark, sf_small)
    got = ledger.classified_ledger(transfers, registry).toPandas()
    pdf = transfers.select("token", "from", "to", "value", "timeStamp").toPandas()
    pdf["date_utc"] = pd.to_datetime(pdf["timeStamp"], unit="s").dt.date
    legs = pd.concat([
        pdf.assign(address=pdf["from"], delta=-pdf["value"]),
        pdf.assign(address=pdf["to"], delta=pdf["value"]),
    ])
    daily = legs.groupby(["token", "address", "date_utc"], as_index=False)["delta"].sum().sort_values("date_utc")
    daily["balance"] = daily.groupby(["token", "address"])["delta"].cumsum()
    want = daily.set_index(["token", "address", "date_utc"])["balance"]
    have = got.set_index(["token", "address", "date_utc"])["balance"].reindex(want.index)
    assert len(got) == len(want)
    assert ((have - want).abs() <= 1e-6 * (1 + want.abs())).all()


def test_supply_conservation_and_reconciliation(spark, sf_small):
    transfers = layers.silver_transfers(spark, sf_small)
    latest = wallets.latest_wallet_state(ledger.classified_ledger(transfers, layers.registry(spark, sf_small)))
    total = latest.groupBy("token").agg(F.sum("balance").alias("s"), F.max(F.abs("balance")).alias("m")).collect()
    for r in total:
        assert abs(r["s"]) <= 1e-9 * max(1.0, r["m"]) * 1000
    stats = wallets.wallet_lifetime_stats(transfers)
    flagged = wallets.balance_reconciliation(latest, stats)
    assert flagged.count() == latest.count()


def test_ledger_exact_balances_are_exact_sums(spark, odd):
    transfers = layers.silver(spark, odd, exact=True).transfers
    got = ledger.classified_ledger_exact(transfers, layers.registry(spark, odd))
    assert dict(got.dtypes)["balance"] == "decimal(38,18)"
    last = got.groupBy("token", "address").agg(F.max_by("balance", "date_utc").alias("b"))
    legs = transfers.select(
        "token", F.inline(F.array(
            F.struct(F.col("from").alias("address"), (-F.col("value_exact")).alias("d")),
            F.struct(F.col("to").alias("address"), F.col("value_exact").alias("d")),
        )))
    sums = legs.groupBy("token", "address").agg(F.sum("d").alias("s")).collect()
    want = {(r["token"], r["address"]): r["s"] for r in sums if r["s"] is not None}
    have = {(r["token"], r["address"]): r["b"] for r in last.collect()}
    assert have == want


def test_top_k_is_per_token_and_whole(spark):
    rows = [Row(token=t, address=f"a{i}", current_balance_approx=float(i % 7)) for t in "XY" for i in range(120)]
    stats = spark.createDataFrame(rows)
    for col in ["in_tx_count", "in_vol", "first_in_date", "last_in_date", "out_tx_count", "out_vol",
                "first_out_date", "last_out_date", "total_tx_count", "total_volume", "net_flow"]:
        stats = stats.withColumn(col, F.lit(None).cast("double") if "date" not in col else F.lit(datetime.date(2024, 1, 1)))
    top = wallets.top_holders(stats, k=50).collect()
    assert sorted({r["token"] for r in top}) == ["X", "Y"]
    assert all(sum(1 for r in top if r["token"] == t) == 50 for t in "XY")
    assert all(r["current_balance_approx"] == 6.0 for r in top if r["rank"] <= 17)
