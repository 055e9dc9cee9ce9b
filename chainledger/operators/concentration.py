"""How concentrated a token's holdings are, month by month.

Equal balances of a month are counted together. Their ranks come from counts of
narrow ranges of balances, so no task sorts all holders of a token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_DOUBLING = 32  # ranges into which balances between x and 2x fall
TOP = 10
MONTH = ["token", "month"]


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def month_end_holdings(ledger: DataFrame) -> DataFrame:
    """How many holders have which balance at the end of each month: token, month number, balance, ``n``."""
    dated = ledger.where("date_utc is not null").withColumn("month", _month_number(F.col("date_utc")))
    last = dated.groupBy("token").agg(F.max("month").alias("last_month"))
    states = dated.groupBy("token", "address", "month").agg(
        F.max_by(F.struct("balance", "status_simple"), "date_utc").alias("state"))
    following = F.lead("month").over(Window.partitionBy("token", "address").orderBy("month"))
    lasting = states.withColumn("following", following).join(last, "token").where("state.status_simple = 'In'")
    return lasting.select(
        "token", "state.balance",
        F.explode(F.sequence("month", F.coalesce(F.col("following") - 1, "last_month"))).alias("month")
    ).groupBy(*MONTH, "balance").agg(F.count("*").alias("n"))


def supply_concentration(ledger: DataFrame) -> DataFrame:
    """Per token and calendar month: holders, what they hold, Gini index, share of the 10 largest, and how few hold half.

    Idle months count, from the token's first to its last ledger month. The last
    three are null where nothing is held.
    """
    held = month_end_holdings(ledger).withColumn(
        "range", F.coalesce(F.floor(F.log2("balance") * RANGES_PER_DOUBLING), F.lit(-(1 << 20))))
    amount = F.col("balance") * F.col("n")
    ranges = held.groupBy(*MONTH, "range").agg(F.sum("n").alias("range_n"), F.sum(amount).alias("range_held"))
    month, above = Window.partitionBy(*MONTH), Window.partitionBy(*MONTH).orderBy(F.desc("range")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = ranges.select(
        *MONTH, "range", F.sum("range_n").over(month).alias("holders"), F.sum("range_held").over(month).alias("held"),
        F.coalesce(F.sum("range_n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("range_held").over(above), F.lit(0.0)).alias("held_above"))
    larger = Window.partitionBy(*MONTH, "range").orderBy(F.desc("balance")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = held.join(ranges, [*MONTH, "range"]).withColumns({
        "n_above": F.col("n_above") + F.coalesce(F.sum("n").over(larger), F.lit(0)),
        "held_above": F.col("held_above") + F.coalesce(F.sum(amount).over(larger), F.lit(0.0))})
    # A holder's balance counts once for each smaller and against each larger one.
    n, n_above, holders = F.col("n"), F.col("n_above"), F.col("holders")
    spread = amount * (holders - 2 * n_above - n)
    in_top = F.col("balance") * F.least(n, F.greatest(TOP - n_above, F.lit(0)))
    missing = F.col("held") / 2 - F.col("held_above")
    reaches = n_above + F.least(n, F.greatest(F.ceil(missing / F.nullif("balance", F.lit(0.0))), F.lit(1)))
    figures = ranked.groupBy(*MONTH).agg(
        F.first("holders").alias("holders"), F.first("held").alias("held"), F.sum(spread).alias("spread"),
        F.sum(in_top).alias("in_top"), F.min(F.when(missing <= amount, reaches)).alias("half_holders"))
    months = ledger.where("date_utc is not null").groupBy("token").agg(
        F.min("date_utc").alias("first"), F.max("date_utc").alias("last")).select(
        "token", F.explode(F.sequence(_month_number(F.col("first")), _month_number(F.col("last")))).alias("month"))
    total, holders = F.nullif("held", F.lit(0.0)), F.coalesce("holders", F.lit(0))
    return months.join(figures, MONTH, "left").select(
        "token", F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month_str"),
        holders.alias("holders"), F.coalesce("held", F.lit(0.0)).alias("held"),
        (F.col("spread") / (holders * total)).alias("gini"),
        F.when(holders <= TOP, total / total).otherwise(F.col("in_top") / total).alias("top10_share"),
        F.when(total.isNotNull(), F.col("half_holders")).alias("half_holders"))
