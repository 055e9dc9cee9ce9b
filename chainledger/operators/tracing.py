"""Tracing funds: which wallets tokens from given addresses could have reached, transfer by transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fund_trace(transfers: DataFrame, sources: DataFrame) -> DataFrame:
    """Per token and address: ``hops`` of the shortest chain from ``sources`` (address), and when such a chain first arrives.

    Each transfer of a chain is strictly later than the one before. Every round
    follows all wallets that were reached, or reached earlier than by shorter
    chains, by one more transfer, and saves what is known in the checkpoint
    folder. A longer chain that does not arrive earlier opens no new way.
    """
    known = sources.select("address").where("address is not null").distinct().checkpoint()
    moves = transfers.where("value > 0").select(
        "token", F.col("from").alias("sender"), F.col("to").alias("address"), "timeStamp").where(
        "sender is not null and address is not null")
    # A chain through a source is no shorter or earlier than the one that starts there.
    moves = moves.join(known, "address", "left_anti").distinct().checkpoint()
    arrivals = moves.join(known.withColumnRenamed("address", "sender"), "sender", "left_semi").groupBy(
        "token", "address").agg(F.min("timeStamp").alias("arrival"))
    reached = arrivals.select("token", "address", F.lit(1).alias("hops"), F.col("arrival").alias("first_arrival"),
                              F.col("arrival").alias("earliest"), F.lit(1).alias("changed")).checkpoint()
    hops = 1
    while not (front := reached.where(F.col("changed") == hops)).isEmpty():
        hops += 1
        arrivals = moves.join(front.select("token", F.col("address").alias("sender"), "earliest"), ["token", "sender"]).where(
            "timeStamp > earliest").groupBy("token", "address").agg(F.min("timeStamp").alias("arrival"))
        earlier = F.col("arrival") < F.coalesce("earliest", F.col("arrival") + 1)
        reached = reached.join(arrivals, ["token", "address"], "full").select(
            "token", "address", F.coalesce("hops", F.lit(hops)).alias("hops"),
            F.coalesce("first_arrival", "arrival").alias("first_arrival"), F.least("earliest", "arrival").alias("earliest"),
            F.when(earlier, hops).otherwise(F.col("changed")).alias("changed")).checkpoint()
    return reached.select("token", "address", "hops", F.timestamp_seconds("first_arrival").alias("reached_at"))
