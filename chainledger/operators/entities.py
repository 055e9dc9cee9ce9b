"""Entity resolution: what kind of party each wallet of a token is.

Labels come from behaviour in the token's own calls and transfers, checked
in this order:

* ``contract``: a registered token contract address.
* ``bot``: mostly moves other wallets' tokens (``transferFrom`` on their
  behalf), such as a relayer or aggregator.
* ``pool``: a hub that takes a large share of the token's transfers from many
  different senders and pays out to many receivers, such as an AMM pool.
* ``exchange``: many distinct counterparties in both directions.
* ``person``: everything else.

All features are aggregates keyed by (token, address). A hot wallet that
takes part in a large share of rows is combined map-side before the shuffle,
and the distinct counts are computed over (token, address, counterparty)
first, so no task ever holds one wallet's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.operators.wallets import wallet_counterparties

BOT_MIN_RELAYED = 10  # calls on behalf of others before a caller counts as a bot
BOT_RELAYED_SHARE = 0.5  # share of the caller's calls that move others' tokens
POOL_TRANSFER_SHARE = 0.05  # share of the token's transfers a pool takes part in
HUB_MIN_COUNTERPARTIES = 20  # distinct senders and receivers of a pool or exchange, at least
HUB_WALLET_SHARE = 0.001  # and this share of the token's wallets, so that busy people stay people as a token grows


def caller_activity(calls: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per (token, caller): calls made, and transfers it made that moved another wallet's tokens."""
    made = calls.groupBy("token", F.col("caller").alias("address")).agg(F.count("*").alias("calls_made"))
    relayed = (
        transfers.where(F.col("caller") != F.col("from"))
        .groupBy("token", F.col("caller").alias("address"))
        .agg(F.count("*").alias("relayed_transfers"))
    )
    return made.join(relayed, ["token", "address"], "full")


def transfer_roles(transfers: DataFrame) -> DataFrame:
    """Per (token, address): transfers it took part in, their share of the token's transfers, and the token's wallets."""
    legs = transfers.select("token", F.inline(F.array(
        F.struct(F.col("from").alias("address")), F.struct(F.col("to").alias("address"))
    )))
    per_wallet = legs.groupBy("token", "address").agg(F.count("*").alias("transfer_legs"))
    per_token = transfers.groupBy("token").agg(F.count("*").alias("token_transfers"))
    wallets = per_wallet.groupBy("token").agg(F.count("*").alias("token_wallets"))
    return per_wallet.join(per_token.join(wallets, "token"), "token").select(
        "token", "address", "transfer_legs", (F.col("transfer_legs") / F.col("token_transfers")).alias("transfer_share"),
        "token_wallets",
    )


def wallet_entity_type(calls: DataFrame, transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per (token, address) seen as caller, sender or receiver, with its entity type and evidence."""
    contracts = registry.select(F.col("address").alias("address")).distinct().withColumn("is_contract", F.lit(True))
    features = (
        transfer_roles(transfers)
        .join(wallet_counterparties(transfers), ["token", "address"], "full")
        .join(caller_activity(calls, transfers), ["token", "address"], "full")
        .join(F.broadcast(contracts), "address", "left")
        .where(F.col("address").isNotNull())
    )
    zero = F.lit(0)
    calls_made = F.coalesce(F.col("calls_made"), zero)
    relayed = F.coalesce(F.col("relayed_transfers"), zero)
    senders = F.coalesce(F.col("senders_received_from"), zero)
    receivers = F.coalesce(F.col("receivers_sent_to"), zero)
    share = F.coalesce(F.col("transfer_share"), F.lit(0.0))
    least = F.greatest(F.lit(HUB_MIN_COUNTERPARTIES), F.coalesce("token_wallets", zero) * HUB_WALLET_SHARE)
    hub = (senders >= least) & (receivers >= least)
    entity = (
        F.when(F.coalesce(F.col("is_contract"), F.lit(False)), "contract")
        .when((relayed >= BOT_MIN_RELAYED) & (relayed >= calls_made * BOT_RELAYED_SHARE), "bot")
        .when(hub & (share >= POOL_TRANSFER_SHARE), "pool")
        .when(hub, "exchange")
        .otherwise("person")
    )
    return features.select(
        "token", "address", entity.alias("entity_type"),
        calls_made.alias("calls_made"), relayed.alias("relayed_transfers"),
        F.coalesce(F.col("transfer_legs"), zero).alias("transfer_legs"), share.alias("transfer_share"),
        senders.alias("senders_received_from"), receivers.alias("receivers_sent_to"),
    )
