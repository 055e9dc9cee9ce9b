"""Token flows into and out of named entities, by the public name tags of their addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTITY_TYPES = ["exchange", "pool", "bot", "contract", "person"]


def named_addresses(labels: DataFrame) -> DataFrame:
    """The newest tag of each address: address, entity_type and entity_name.

    Tags of an unknown kind or without a name do not count. An undated tag is
    older than any other, and of equally new ones the largest ``label_id`` holds.
    """
    tags = labels.select(
        F.lower(F.trim("address")).alias("address"), F.lower(F.trim("entity_type")).alias("entity_type"),
        "entity_name", "labelled_at", "label_id",
    ).where(F.col("entity_type").isin(ENTITY_TYPES) & F.col("entity_name").isNotNull() & F.col("address").isNotNull())
    newest = F.max_by(F.struct("entity_type", "entity_name"), F.struct("labelled_at", "label_id"))
    return tags.groupBy("address").agg(newest.alias("entity")).select("address", "entity")


def entity_flows(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Monthly flows of each entity per token; moves between its own addresses count for neither side.

    Transfers are summed per pair of addresses first, so a pool that takes part
    in a large share of them sends few rows into the joins.
    """
    names = named_addresses(labels)
    pairs = transfers.groupBy("token", "month", "from", "to").agg(F.count("*").alias("n"), F.sum("value").alias("value"))
    known = pairs.join(names.select(F.col("address").alias("from"), F.col("entity").alias("giver")), "from", "left").join(
        names.select(F.col("address").alias("to"), F.col("entity").alias("taker")), "to", "left")
    zero, nothing = F.lit(0).cast("bigint"), F.lit(0.0)
    sides = known.where(~F.col("giver").eqNullSafe(F.col("taker"))).select("token", "month", F.inline(F.array(
        F.struct(F.col("giver").alias("entity"), zero.alias("n_in"), F.col("n").alias("n_out"),
                 nothing.alias("value_in"), F.col("value").alias("value_out")),
        F.struct(F.col("taker").alias("entity"), F.col("n").alias("n_in"), zero.alias("n_out"),
                 F.col("value").alias("value_in"), nothing.alias("value_out")),
    ))).where(F.col("entity").isNotNull())
    return sides.groupBy("token", "month", "entity").agg(
        F.sum("n_in").alias("in_transfers"), F.sum("n_out").alias("out_transfers"),
        F.sum("value_in").alias("inflow"), F.sum("value_out").alias("outflow"),
    ).select("token", "month", "entity.*", "in_transfers", "out_transfers", "inflow", "outflow",
             (F.col("inflow") - F.col("outflow")).alias("net_flow"))
