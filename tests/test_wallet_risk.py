"""Lots, traces, allowances and concentration against plain Python walks over made-up transfers."""

import datetime
import random
from collections import defaultdict
from decimal import Context, Decimal

from chainledger.operators import allowances, concentration, lots, tracing

DAY = 86_400
UINT = 2**256 - 1


def units(value: Decimal) -> int:
    return int(value.scaleb(18, Context(prec=60)))


def test_lots_equal_queues_of_units(spark):
    rng = random.Random(4)
    rows = [("TK", f"h{i:03}", rng.randint(0, 40), i * DAY, rng.choice("abc"), rng.choice("abcd"),
             Decimal(rng.choice([0, 1, 5, 10**18, 99 * 10**36 + 7, rng.randint(1, 10**20)])).scaleb(-18, Context(prec=60))) for i in range(150)]
    rows.append(("TK", "none", 1, DAY, "a", "b", None))
    table = spark.createDataFrame(
        rows, "token string, hash string, blockNumber long, timeStamp long, `from` string, `to` string, value_exact decimal(38,18)")
    received, sent = defaultdict(list), defaultdict(list)
    for _, key, _, _, sender, receiver, value in sorted((r for r in rows if r[6]), key=lambda r: (r[2], r[1])):
        if sender != receiver:
            received[receiver].append([key, units(value)])
            sent[sender].append([key, units(value)])
    expected = set()
    for wallet in "abcd":
        ins, outs = received[wallet], sent[wallet]
        while ins or outs:
            shared = min(queue[0][1] for queue in (ins, outs) if queue)
            expected.add((wallet, ins[0][0] if ins else None, outs[0][0] if outs else None, shared))
            for queue in filter(None, (ins, outs)):
                queue[0][1] -= shared
                if not queue[0][1]:
                    queue.pop(0)
    for busy_rows, stretch in ((3, 7), (1000, 5000)):
        found = lots.holding_lots(table, busy_rows, stretch).collect()
        assert {(r["address"], r["in_hash"], r["out_hash"], units(r["amount"])) for r in found} == expected
        assert len(found) == len(expected)
        assert all(r["days_held"] == int(r["out_hash"][1:]) - int(r["in_hash"][1:]) for r in found if r["in_hash"] and r["out_hash"])
    assert lots.holding_lots(table.limit(0)).count() == 0


def test_trace_takes_the_shortest_chain_and_its_first_arrival(spark):
    rng = random.Random(9)
    names = [f"w{i}" for i in range(25)]
    moves = [("TK", *rng.sample(names, 2), rng.randint(0, 60), rng.choice([0.0, 1.0])) for _ in range(90)]
    # Only the slower way to y arrives there in time for z.
    moves += [("T2", "w0", "y", 9, 1.0), ("T2", "w0", "x", 1, 1.0), ("T2", "x", "y", 2, 1.0), ("T2", "y", "z", 5, 1.0), ("T2", "y", "same", 9, 1.0)]
    expected = {}
    for token in ("TK", "T2"):
        arrivals = {("w0", -1), ("w1", -1)}
        for hops in range(1, len(moves)):
            arrivals = {(to, time) for t, sender, to, time, value in moves for at, since in arrivals
                        if t == token and value > 0 and sender == at and time > since}
            for address in {a for a, _ in arrivals} - {"w0", "w1"}:
                expected.setdefault((token, address), (hops, min(time for a, time in arrivals if a == address)))
    table = spark.createDataFrame(moves, "token string, `from` string, `to` string, timeStamp long, value double")
    sources = spark.createDataFrame([("w0",), ("w1",), ("w0",), (None,)], "address string")
    epoch = datetime.datetime(1970, 1, 1)
    found = {(r["token"], r["address"]): (r["hops"], (r["reached_at"] - epoch).seconds) for r in tracing.fund_trace(table, sources).collect()}
    assert found == expected and found["T2", "z"] == (3, 5)
    assert max(hops for hops, _ in found.values()) >= 3
    assert tracing.fund_trace(table, sources.limit(0)).count() == 0


def word(number: int) -> str:
    return f"{number:064x}"


def test_allowances_are_exact_and_never_negative(spark):
    """Calls made up for the test."""
    rng = random.Random(2)
    owners, spenders = ["0x" + f"{i:040x}" for i in (1, 2, 3)], ["0x" + f"{i:040x}" for i in (11, 12, 13, 14)]
    signatures = {
        "approve": "Approve(address spender, uint256 amount)", "increaseallowance": "increaseAllowance(address s, uint256 a)",
        "decreaseallowance": "decreaseAllowance(address s, uint256 a)", "transferfrom": "transferFrom(address f, address t, uint256 v)",
        "permit": "permit(address o, address s, uint256 v, uint256 deadline)"}
    left, rows = defaultdict(int), []
    for i in range(260):
        method, owner, spender = rng.choice(list(signatures)), rng.choice(owners), rng.choice(spenders)
        if method in ("approve", "permit") and rng.random() < 0.8:
            method = "transferfrom"
        amount = rng.choice([UINT, 10**26, 10**52 - 1, rng.randint(0, 10**30), rng.randint(0, 10**60), 0])
        words = {"transferfrom": [int(owner, 16), 5, amount], "permit": [int(owner, 16), int(spender, 16), amount, 9]}.get(
            method, [int(spender, 16), amount])
        caller = {"transferfrom": spender, "permit": "0xrelay"}.get(method, owner)
        rows.append(("TK", str(i // 3), str(i % 3), str(i), "0", f"0xH{i}", caller, "0x12345678" + "".join(map(word, words)), signatures[method], "0"))
        sign = {"increaseallowance": 1, "decreaseallowance": -1, "transferfrom": -1}.get(method)
        left[owner, spender] = amount if sign is None else max(0, left[owner, spender] + sign * amount)
    cut, failed, unreadable = rows[0][:7] + ("0x1234567800", signatures["approve"], "0"), rows[0][:9] + ("1",), ("TK", "x", *rows[0][2:])
    rows += [cut[:1] + ("999",) + cut[2:5] + ("0xa",) + cut[6:], failed[:1] + ("999",) + failed[2:5] + ("0xb",) + failed[6:],
             unreadable[:5] + ("0xc",) + unreadable[6:], rows[5][:5] + (rows[5][5].lower(),) + rows[5][6:]]
    table = spark.createDataFrame(rows, "token string, blockNumber string, transactionIndex string, timeStamp string, value string, hash string, "
                                        "`from` string, input string, functionName string, isError string")
    registry = spark.createDataFrame([("TK", "0xt", 1000, 3)], "token string, address string, supply long, decimals int")
    changes = allowances.allowance_changes(table, registry).cache()
    expected = {pair: amount for pair, amount in left.items() if amount}
    for stretch in (10, 5000):
        assert {(r["owner"], r["spender"]): int(r["units"]) for r in allowances.final_allowances(changes, stretch).collect()} == expected
    wallets = spark.createDataFrame([("TK", owners[0], 7.5), ("TK", owners[1], -1.0)], "token string, address string, balance double")
    found = allowances.open_allowances(changes, registry, wallets).collect()
    balance = {owners[0]: 7.5}
    assert len(found) == len(expected) > 2
    for r in found:
        amount = expected[r["owner"], r["spender"]] / 1000
        assert abs(r["allowance"] - amount) <= 1e-15 * amount and r["unlimited"] == (amount > 1000)
        assert r["at_risk"] == min(r["allowance"], balance.get(r["owner"], 0.0))


def test_concentration_equals_all_pairs_of_holders(spark):
    rng = random.Random(8)
    rows = []
    for wallet in range(30):
        for month in sorted(rng.sample([1, 2, 3, 6, 7], rng.randint(1, 3))):
            balance = float(rng.choice([0, 1, 2, 2, 64, 1000]))
            rows.append(("TK", f"w{wallet}", datetime.date(2023, 10 + month, 5) if month < 3 else datetime.date(2024, month - 2, 5),
                         balance, "In" if balance else "Out"))
    rows += [("T2", "only", datetime.date(2024, 1, 1), 3.0, "In"), ("T2", "only", datetime.date(2024, 2, 1), 0.0, "Out")]
    table = spark.createDataFrame(rows, "token string, address string, date_utc date, balance double, status_simple string")
    found = concentration.supply_concentration(table).orderBy("token", "month_str").collect()
    assert [r["month_str"] for r in found if r["token"] == "TK"] == ["2023-11", "2023-12", "2024-01", "2024-02", "2024-03", "2024-04", "2024-05"]
    for r in found:
        state = {row[1]: row for row in sorted(rows, key=lambda row: row[2]) if row[0] == r["token"] and f"{row[2]:%Y-%m}" <= r["month_str"]}
        held = sorted((row[3] for row in state.values() if row[4] == "In"), reverse=True)
        assert (r["holders"], r["held"]) == (len(held), sum(held))
        if not held:
            assert r["gini"] is r["top10_share"] is r["half_holders"] is None
            continue
        gini = sum(abs(a - b) for a in held for b in held) / (2 * len(held) * sum(held))
        assert abs(r["gini"] - gini) < 1e-12 and abs(r["top10_share"] - sum(held[:10]) / sum(held)) < 1e-12
        assert r["half_holders"] == next(k for k in range(1, len(held) + 1) if sum(held[:k]) >= sum(held) / 2)
