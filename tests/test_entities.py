"""Entity types on a small made-up token: a relayer, a pool, an exchange, a contract and people."""

from pyspark.sql import functions as F

from chainledger.operators.entities import wallet_entity_type


def test_entity_types(spark):
    # Made-up addresses for the test.
    contract, relayer, pool, exchange = "0xc0", "0xr1", "0xp1", "0xe1"
    people = [f"0xu{i:02d}" for i in range(40)]
    rows = []
    # The relayer moves people's tokens to each other (transferFrom on their behalf).
    for i in range(30):
        rows.append((relayer, people[i], people[(i + 1) % 40]))
    # Everyone trades with the pool, which pays back out: a large share of all transfers.
    for i, p in enumerate(people):
        rows += [(p, p, pool), (pool, pool, p)]
    # The exchange takes deposits from 25 people and pays 25 others, a small share.
    for i in range(25):
        rows += [(people[i], people[i], exchange), (exchange, exchange, people[39 - i])]
    # Someone sends to the token contract itself.
    rows.append((people[0], people[0], contract))
    for _ in range(1200):  # background traffic: the pool keeps >5% of transfers, the exchange <5%
        rows.append((people[1], people[1], people[2]))
    transfers = spark.createDataFrame(rows, "caller string, `from` string, `to` string").withColumns(
        {"token": F.lit("TK"), "value": F.lit(1.0), "timeStamp": F.lit(1_700_000_000).cast("bigint")})
    calls = transfers.select("token", "caller")
    registry = spark.createDataFrame([("TK", contract, 1000, 18)], "token string, address string, supply long, decimals int")
    got = {r["address"]: r["entity_type"] for r in wallet_entity_type(calls, transfers, registry).collect()}
    assert got[contract] == "contract"
    assert got[relayer] == "bot"
    assert got[pool] == "pool"
    assert got[exchange] == "exchange"
    assert {got[p] for p in people} == {"person"}
    assert len(got) == 44


def test_busy_people_of_a_large_token_are_no_exchanges(spark):
    # Made-up traffic of 40,000 wallets; one person deals with 25 of them, an exchange with 100.
    def dealings(name: str, partners: int):
        partner = F.concat(F.lit("0xu"), F.col("id"))
        both = F.array(F.struct(partner.alias("from"), F.lit(name).alias("to")), F.struct(F.lit(name).alias("from"), partner.alias("to")))
        return spark.range(partners).select(F.inline(both))

    crowd = spark.range(40_000).select(
        F.concat(F.lit("0xu"), F.col("id")).alias("from"), F.concat(F.lit("0xu"), F.col("id") + 1).alias("to"))
    transfers = crowd.union(dealings("0xbusy", 25)).union(dealings("0xexchange", 100)).select(
        F.lit("TK").alias("token"), F.col("from").alias("caller"), "from", "to", F.lit(1.0).alias("value"),
        F.lit(1_700_000_000).cast("bigint").alias("timeStamp"))
    registry = spark.createDataFrame([("TK", "0xc0")], "token string, address string")
    found = wallet_entity_type(transfers.select("token", "caller"), transfers, registry)
    named = found.where("address in ('0xbusy', '0xexchange')").collect()
    assert {row["address"]: row["entity_type"] for row in named} == {"0xbusy": "person", "0xexchange": "exchange"}
