"""Wallet profiles: lifetime statistics, current state, leaderboards and daily class panels.

Inbound and outbound statistics come from one conditional aggregate over
both legs of each transfer instead of two aggregates and a full outer join,
so each wallet is shuffled once and appears once, in one merged column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger.functions.calendar import utc_date
from chainledger.operators.topk import top_k

TOP_HOLDERS = 50
TOP_PEAK_WALLETS = 30


def transfer_legs(transfers: DataFrame) -> DataFrame:
    """Each transfer as an inbound leg for ``to`` and an outbound leg for ``from``."""
    legs = F.array(
        F.struct(F.col("to").alias("address"), F.lit("in").alias("side"), F.col("from").alias("counterparty")),
        F.struct(F.col("from").alias("address"), F.lit("out").alias("side"), F.col("to").alias("counterparty")),
    )
    return transfers.select("token", "value", utc_date(F.col("timeStamp")).alias("date_utc"), F.inline(legs))


def wallet_lifetime_stats(transfers: DataFrame) -> DataFrame:
    legs = transfer_legs(transfers)
    inbound, outbound = F.col("side") == "in", F.col("side") == "out"
    stats = legs.groupBy("token", "address").agg(
        F.count_if(inbound).alias("in_tx_count"),
        F.coalesce(F.sum(F.when(inbound, F.col("value"))), F.lit(0.0)).alias("in_vol"),
        F.min(F.when(inbound, F.col("date_utc"))).alias("first_in_date"),
        F.max(F.when(inbound, F.col("date_utc"))).alias("last_in_date"),
        F.count_if(outbound).alias("out_tx_count"),
        F.coalesce(F.sum(F.when(outbound, F.col("value"))), F.lit(0.0)).alias("out_vol"),
        F.min(F.when(outbound, F.col("date_utc"))).alias("first_out_date"),
        F.max(F.when(outbound, F.col("date_utc"))).alias("last_out_date"),
    )
    balance = F.col("in_vol") - F.col("out_vol")
    return stats.select(
        "token", "address", "in_tx_count", "in_vol", "first_in_date", "last_in_date",
        "out_tx_count", "out_vol", "first_out_date", "last_out_date",
        (F.col("in_tx_count") + F.col("out_tx_count")).alias("total_tx_count"),
        (F.col("in_vol") + F.col("out_vol")).alias("total_volume"),
        balance.alias("current_balance_approx"),
        F.abs(balance).alias("net_flow"),
        F.lit("unknown").alias("entity_type"),
    )


def wallet_counterparties(transfers: DataFrame) -> DataFrame:
    legs = transfer_legs(transfers)
    inbound, outbound = F.col("side") == "in", F.col("side") == "out"
    return legs.groupBy("token", "address").agg(
        F.count_distinct(F.when(outbound, F.col("counterparty"))).alias("receivers_sent_to"),
        F.count_distinct(F.when(inbound, F.col("counterparty"))).alias("senders_received_from"),
        F.coalesce(F.sum(F.when(outbound, F.col("value"))), F.lit(0.0)).alias("value_sent"),
        F.coalesce(F.sum(F.when(inbound, F.col("value"))), F.lit(0.0)).alias("value_received"),
    )


def top_holders(stats: DataFrame, k: int = TOP_HOLDERS) -> DataFrame:
    ranked = top_k(stats, ["token"], [F.col("current_balance_approx").desc(), F.col("address").asc()], k)
    return ranked.select(
        "token", "rank", "address", "current_balance_approx", "in_tx_count", "in_vol", "first_in_date",
        "last_in_date", "out_tx_count", "out_vol", "first_out_date", "last_out_date", "total_tx_count",
        "total_volume", "net_flow",
    )


def latest_wallet_state(ledger: DataFrame) -> DataFrame:
    """Each wallet's newest ledger row, picked with a partial aggregate."""
    others = [c for c in ledger.columns if c not in ("token", "address")]
    return (
        ledger.groupBy("token", "address")
        .agg(F.max_by(F.struct(*others), F.col("date_utc")).alias("__last"))
        .select("token", "address", "__last.*")
    )


def holder_kpis(latest: DataFrame) -> DataFrame:
    wealth = F.col("wealth_class")
    return latest.groupBy("token").agg(
        F.count("*").alias("wallets"),
        F.count_if(wealth == "Whale").alias("whales"),
        F.count_if(wealth == "Retail").alias("retail"),
        F.count_if(wealth == "Dust").alias("dust"),
    )


def peak_balance(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("token", "address").agg(F.max("balance").alias("max_balance"))


def top_peak_wallets(peaks: DataFrame, k: int = TOP_PEAK_WALLETS) -> DataFrame:
    ranked = top_k(peaks, ["token"], [F.col("max_balance").desc(), F.col("address").asc()], k)
    return ranked.select("token", "rank", "address", "max_balance")


def top_wallet_history(ledger: DataFrame, top: DataFrame) -> DataFrame:
    """Ledger rows of each token's top wallets; the top table holds at most k rows per token."""
    return ledger.join(top.select("token", "address"), ["token", "address"], "left_semi")


def daily_class_counts(ledger: DataFrame, class_col: str) -> DataFrame:
    return ledger.groupBy("token", "date_utc", class_col).agg(F.count("*").alias("wallets"))


def daily_status_counts(ledger: DataFrame) -> DataFrame:
    counts = daily_class_counts(ledger, "status_simple")
    return counts.withColumn(
        "plot_val", F.when(F.col("status_simple") == "Out", -F.col("wallets")).otherwise(F.col("wallets"))
    )


def daily_share(counts: DataFrame) -> DataFrame:
    """Each class as a percentage of the wallets active that token-day."""
    day = Window.partitionBy("token", "date_utc")
    return counts.withColumn("pct", F.lit(100.0) * F.col("wallets") / F.sum("wallets").over(day))


def balance_reconciliation(latest: DataFrame, stats: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    ledger_side = latest.select("token", "address", F.col("balance").alias("ledger_balance"))
    stats_side = stats.select("token", "address", F.col("current_balance_approx").alias("stats_balance"))
    joined = ledger_side.join(stats_side, ["token", "address"], "full")
    both = F.col("ledger_balance").isNotNull() & F.col("stats_balance").isNotNull()
    close = F.abs(F.col("ledger_balance") - F.col("stats_balance")) <= F.lit(tolerance) * F.greatest(
        F.lit(1.0), F.abs(F.col("stats_balance"))
    )
    return joined.select(
        "token", "address", "ledger_balance", "stats_balance",
        F.coalesce(both & close, F.lit(False)).alias("matches"),
    )


def supply_conservation(latest: DataFrame, transfers: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    balances = latest.groupBy("token").agg(
        F.count("*").alias("wallets"), F.sum("balance").alias("net_balance_sum")
    )
    volume = transfers.groupBy("token").agg(F.sum("value").alias("gross_volume"))
    joined = volume.join(balances, "token", "left")
    net, gross = F.col("net_balance_sum"), F.col("gross_volume")
    balanced = (F.abs(net) <= F.lit(tolerance) * gross) | ((net == 0) & (gross == 0))
    return joined.select(
        "token",
        F.coalesce("wallets", F.lit(0)).cast("bigint").alias("wallets"),
        "gross_volume",
        "net_balance_sum",
        F.coalesce(balanced, F.lit(False)).alias("balanced"),
    )


def whale_activity(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Wallets whose latest row is 'Whale', with how often they accumulated or distributed."""
    action = F.col("action_class")
    per_wallet = ledger.groupBy("token", "address").agg(
        F.max_by(F.struct("date_utc", "balance", "action_class", "wealth_class"), F.col("date_utc")).alias("__last"),
        F.count_if(action == "Accumulating").alias("accumulating_days"),
        F.count_if(action == "Distributing").alias("distributing_days"),
    )
    whales = per_wallet.where(F.col("__last.wealth_class") == "Whale").join(
        registry.select("token", "supply"), "token"
    )
    return whales.select(
        "token", "address",
        F.col("__last.date_utc").alias("last_date"),
        F.col("__last.balance").alias("balance"),
        F.col("__last.action_class").alias("last_action"),
        (F.col("__last.balance") / F.col("supply").cast("double")).alias("share_of_supply"),
        "accumulating_days", "distributing_days",
    )
