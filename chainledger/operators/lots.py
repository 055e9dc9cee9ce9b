"""Holding lots: what a wallet sends, matched with what it received first.

Per wallet, received units are numbered in order of arrival and sent units in
order of departure. Each transfer then covers a stretch of numbers, and the ends
of all stretches cut the numbers into lots: a lot lies in one received and one
sent transfer. Numbers are kept as a whole and a fractional part, so that the
units of a wallet may add up to more than one decimal holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainledger.functions.calendar import utc_date
from chainledger.operators.running import STRETCH_BLOCKS, running_sums

WALLET = ["token", "address"]
BUSY_ROWS = 100_000  # a wallet with more lots is cut into parts
PARTS = 200


def transfer_ends(transfers: DataFrame, stretch_blocks: int = STRETCH_BLOCKS) -> DataFrame:
    """Where each transfer's stretch of units ends: token, address, ``end``, and ``received`` or ``sent`` (hash, date)."""
    legs = F.array(F.struct(F.col("to").alias("address"), F.lit(True).alias("incoming")),
                   F.struct(F.col("from").alias("address"), F.lit(False).alias("incoming")))
    moved = transfers.where((F.col("value_exact") > 0) & ~F.col("from").eqNullSafe(F.col("to"))).select(
        "token", "hash", "blockNumber", utc_date(F.col("timeStamp")).alias("date"),
        F.floor("value_exact").cast("decimal(28,0)").alias("whole"),
        (F.col("value_exact") % 1).cast("decimal(19,18)").alias("part"), F.inline(legs)).where("address is not null")
    summed = running_sums(moved, [*WALLET, "incoming"], ["hash"], ["whole", "part"], stretch_blocks)
    end = F.struct((F.col("whole") + F.floor("part")).cast("decimal(38,0)").alias("whole"),
                   (F.col("part") % 1).cast("decimal(19,18)").alias("part"))
    transfer = F.struct("hash", "date")
    return summed.groupBy(*WALLET, end.alias("end")).agg(
        F.max(F.when(F.col("incoming"), transfer)).alias("received"),
        F.max(F.when(~F.col("incoming"), transfer)).alias("sent"))


def _difference(end: Column, start: Column) -> Column:
    """``end - start`` as DECIMAL(38,18), put together as text because adding the parts would round them."""
    part = end["part"] - start["part"]
    borrow = F.when(part < 0, 1).otherwise(0)
    # From 1 to below 2, so that its text has all digits and no exponent.
    digits = (part + borrow + 1).cast("decimal(19,18)").cast("string")
    return F.concat((end["whole"] - start["whole"] - borrow).cast("decimal(38,0)").cast("string"),
                    F.substring(digits, 2, 19)).cast("decimal(38,18)")


def holding_lots(transfers: DataFrame, busy_rows: int = BUSY_ROWS, stretch_blocks: int = STRETCH_BLOCKS) -> DataFrame:
    """One row per received and sent transfer of a wallet that share units, first in, first out.

    ``transfers`` carry ``value_exact``; those without an amount above 0 and those
    to the sender itself do not count. Units still held have no ``out_hash``, and
    units sent without having been received no ``in_hash``.
    """
    ends = transfer_ends(transfers, stretch_blocks)
    size = (F.col("end.whole").cast("double") + F.col("end.part").cast("double"))
    bounds = ends.groupBy(*WALLET).agg(
        F.count("*").alias("n"), F.percentile_approx(size, [i / PARTS for i in range(1, PARTS)], 10 * PARTS).alias("bounds")
    ).where(F.col("n") > busy_rows).drop("n")
    dealt = ends.join(bounds, WALLET, "left").withColumn(
        "piece", F.coalesce(F.size(F.filter("bounds", lambda b: b < size)), F.lit(0)))
    # What a busy wallet's part must know of the parts after and before it.
    parts = dealt.where("bounds is not null").groupBy(*WALLET, "piece").agg(
        *[F.min_by(side, F.when(F.col(side).isNotNull(), F.col("end"))).alias(side) for side in ("received", "sent")],
        F.max("end").alias("end"))
    later = Window.partitionBy(*WALLET).orderBy(F.desc("piece"))
    parts = parts.select(
        *WALLET, "piece", F.lead("end").over(later).alias("end_before"),
        *[F.last(side, ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{side}_after")
          for side in ("received", "sent")])

    down = Window.partitionBy(*WALLET, "piece").orderBy(F.desc("end"))
    so_far = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.struct(F.lit(0).cast("decimal(38,0)").alias("whole"), F.lit(0).cast("decimal(19,18)").alias("part"))
    lots = dealt.drop("bounds").join(parts, [*WALLET, "piece"], "left").select(
        *WALLET, "end", F.coalesce(F.lead("end").over(down), "end_before", none).alias("start"),
        *[F.coalesce(F.last(side, ignorenulls=True).over(so_far), f"{side}_after").alias(side) for side in ("received", "sent")])
    return lots.select(
        *WALLET, F.col("received.hash").alias("in_hash"), F.col("sent.hash").alias("out_hash"),
        _difference(F.col("end"), F.col("start")).alias("amount"),
        F.col("received.date").alias("in_date"), F.col("sent.date").alias("out_date"),
        F.datediff("sent.date", "received.date").cast("bigint").alias("days_held"))
