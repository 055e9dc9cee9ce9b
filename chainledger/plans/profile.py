"""The wallet-profiling stage's tables, computed from Silver transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainledger.operators import allowances, concentration, entities, flows, holders, lots, tracing
from chainledger.operators import ledger as ledger_ops
from chainledger.operators import wallets
from chainledger.plans import layers
from chainledger.session import new_work_dir
from chainledger.sources.tables import read_input


def classified_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger_ops.classified_ledger(layers.saved_transfers(spark, root), layers.registry(spark, root))


def classified_ledger_exact(spark: SparkSession, root: str) -> DataFrame:
    transfers = layers.silver(spark, root, exact=True).transfers
    return ledger_ops.classified_ledger_exact(transfers, layers.registry(spark, root))


def wallet_lifetime_stats(spark: SparkSession, root: str) -> DataFrame:
    return wallets.wallet_lifetime_stats(layers.silver_transfers(spark, root))


def wallet_counterparties(spark: SparkSession, root: str) -> DataFrame:
    return wallets.wallet_counterparties(layers.silver_transfers(spark, root))


def top_holders(spark: SparkSession, root: str) -> DataFrame:
    return wallets.top_holders(wallet_lifetime_stats(spark, root))


def latest_wallet_state(spark: SparkSession, root: str) -> DataFrame:
    return wallets.latest_wallet_state(classified_ledger(spark, root))


def holder_kpis(spark: SparkSession, root: str) -> DataFrame:
    return wallets.holder_kpis(latest_wallet_state(spark, root))


def peak_balance(spark: SparkSession, root: str) -> DataFrame:
    return wallets.peak_balance(classified_ledger(spark, root))


def top_peak_wallets(spark: SparkSession, root: str) -> DataFrame:
    return wallets.top_peak_wallets(peak_balance(spark, root))


def top_wallet_history(spark: SparkSession, root: str) -> DataFrame:
    ledger = classified_ledger(spark, root)
    return wallets.top_wallet_history(ledger, wallets.top_peak_wallets(wallets.peak_balance(ledger)))


def daily_wealth_counts(spark: SparkSession, root: str) -> DataFrame:
    return wallets.daily_class_counts(classified_ledger(spark, root), "wealth_class")


def daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return wallets.daily_status_counts(classified_ledger(spark, root))


def daily_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return wallets.daily_class_counts(classified_ledger(spark, root), "action_class")


def daily_wealth_share(spark: SparkSession, root: str) -> DataFrame:
    return wallets.daily_share(daily_wealth_counts(spark, root))


def daily_action_share(spark: SparkSession, root: str) -> DataFrame:
    return wallets.daily_share(daily_action_counts(spark, root))


def balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    transfers = layers.saved_transfers(spark, root)
    latest = wallets.latest_wallet_state(ledger_ops.classified_ledger(transfers, layers.registry(spark, root)))
    return wallets.balance_reconciliation(latest, wallets.wallet_lifetime_stats(transfers))


def supply_conservation(spark: SparkSession, root: str) -> DataFrame:
    transfers = layers.saved_transfers(spark, root)
    latest = wallets.latest_wallet_state(ledger_ops.classified_ledger(transfers, layers.registry(spark, root)))
    return wallets.supply_conservation(latest, transfers)


def whale_activity(spark: SparkSession, root: str) -> DataFrame:
    return wallets.whale_activity(classified_ledger(spark, root), layers.registry(spark, root))


def wallet_entity_type(spark: SparkSession, root: str) -> DataFrame:
    """Entity type of every wallet per token, from its calls and transfers."""
    layer = layers.silver(spark, root)
    return entities.wallet_entity_type(layer.calls, layer.transfers, layers.registry(spark, root))


def entity_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly flows into and out of each named exchange, pool or other entity."""
    return flows.entity_flows(layers.silver_transfers(spark, root), read_input(spark, root, "address_labels"))


def daily_holder_base(spark: SparkSession, root: str) -> DataFrame:
    """How all holders of a token split into wealth classes at the end of every day."""
    return holders.daily_holder_base(classified_ledger(spark, root))


def holding_periods(spark: SparkSession, root: str) -> DataFrame:
    """How long each wallet held a token before it sold out."""
    return holders.holding_periods(classified_ledger(spark, root))


def wallet_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's new wallets are active in every later month."""
    return holders.wallet_retention(layers.saved_transfers(spark, root))


def holding_lots(spark: SparkSession, root: str) -> DataFrame:
    """What each wallet sent, matched with what it received first, for holding times and tax lots."""
    work = new_work_dir(spark, "lots")
    exact = layers.silver(spark, root, exact=True).transfers
    exact.select("token", "hash", "blockNumber", "timeStamp", "from", "to", "value_exact").write.parquet(f"{work}/transfers")
    return lots.holding_lots(spark.read.parquet(f"{work}/transfers"))


def fund_trace(spark: SparkSession, root: str, sources: DataFrame | None = None) -> DataFrame:
    """Which wallets tokens from ``sources`` (address), by default all exchanges, could have reached."""
    if sources is None:
        sources = wallet_entity_type(spark, root).where("entity_type = 'exchange'")
    return tracing.fund_trace(layers.saved_transfers(spark, root), sources)


def open_allowances(spark: SparkSession, root: str) -> DataFrame:
    """Which spenders may still move a wallet's tokens, and how much is at risk."""
    work, registry = new_work_dir(spark, "allowances"), layers.registry(spark, root)
    allowances.allowance_changes(layers.landed_rows(spark, root), registry).write.parquet(f"{work}/changes")
    return allowances.open_allowances(
        spark.read.parquet(f"{work}/changes"), registry, latest_wallet_state(spark, root))


def supply_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How concentrated each token's holdings are at the end of every month."""
    return concentration.supply_concentration(classified_ledger(spark, root))
