"""The holder base over time: classes at every day's end, stays from entry to exit, and retention.

All three work on rows per wallet and active day or month, so a busy wallet
holds no more of them than the calendar has days or months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEALTH_CLASSES = ["Dust", "Retail", "Holder", "Whale"]
# Balances are summed as decimals here: what a wallet adds to a class it takes away again exactly.
SUMMED = "decimal(38,12)"


def daily_holder_base(ledger: DataFrame) -> DataFrame:
    """Wallets and balance of every wealth class at the end of every day, idle wallets included.

    Each ledger row moves its wallet from its previous class to its new one.
    The moves of a day are summed, and then added up over the token's calendar.
    A class total of 10^26 or more has a null balance. Undated ledger rows do not count.
    """
    w = Window.partitionBy("token", "address").orderBy("date_utc")
    amount = F.col("balance").try_cast(SUMMED)
    dated = ledger.where(F.col("date_utc").isNotNull()).select(
        "token", "date_utc", "wealth_class", amount.alias("amount"),
        F.lag("wealth_class").over(w).alias("old_class"), F.lag(amount).over(w).alias("old_amount"))
    moves = dated.select("token", "date_utc", F.inline(F.array(
        F.struct("wealth_class", F.lit(1).alias("wallets"), "amount"),
        F.struct(F.col("old_class").alias("wealth_class"), F.lit(-1).alias("wallets"), (-F.col("old_amount")).alias("amount")),
    ))).where(F.col("wealth_class").isNotNull())
    by_day = moves.groupBy("token", "date_utc", "wealth_class").agg(
        F.sum("wallets").alias("wallets"), F.try_sum("amount").alias("amount"))
    days = by_day.groupBy("token").agg(F.min("date_utc").alias("first"), F.max("date_utc").alias("last")).select(
        "token", F.explode(F.sequence("first", "last")).alias("date_utc"))
    grid = days.withColumn("wealth_class", F.explode(F.array(*map(F.lit, WEALTH_CLASSES))))
    so_far = Window.partitionBy("token", "wealth_class").orderBy("date_utc").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    wallets = F.coalesce(F.sum("wallets").over(so_far), F.lit(0))
    return grid.join(by_day, ["token", "date_utc", "wealth_class"], "left").select(
        "token", "date_utc", "wealth_class", wallets.alias("wallets"),
        F.when(wallets == 0, 0.0).otherwise(F.try_sum("amount").over(so_far).cast("double")).alias("balance"))


def holding_periods(ledger: DataFrame) -> DataFrame:
    """One row per stay of a wallet: from the day it is 'In' until the next day it is 'Out'.

    A stay that has not ended has a null ``end_date`` and lasts until the
    token's last ledger date. Undated ledger rows do not count.
    """
    dated = ledger.where(F.col("date_utc").isNotNull())
    w = Window.partitionBy("token", "address").orderBy("date_utc")
    is_in = F.col("status_simple") == "In"
    enters = is_in & (F.coalesce(F.lag("status_simple").over(w), F.lit("Out")) == "Out")
    stays = (
        dated.withColumn("enters", enters.cast("int"))
        .withColumn("stay", F.sum("enters").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(F.col("stay") > 0)
        .groupBy("token", "address", "stay")
        .agg(F.min("date_utc").alias("start_date"), F.min(F.when(~is_in, F.col("date_utc"))).alias("end_date"),
             F.max(F.when(is_in, F.col("balance"))).alias("peak_balance"))
    )
    last = dated.groupBy("token").agg(F.max("date_utc").alias("last_date"))
    held = F.datediff(F.coalesce("end_date", "last_date"), "start_date").cast("bigint")
    return stays.join(last, "token").select(
        "token", "address", "start_date", "end_date", held.alias("days_held"), "peak_balance")


def _month_number(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def wallet_retention(transfers: DataFrame) -> DataFrame:
    """Of the wallets first active in a month, how many are active in each later month.

    Senders and receivers are active, callers are not. Months without any of
    them are listed with 0, up to the token's last month with transfers.
    """
    legs = transfers.where(F.col("month").isNotNull()).select(
        "token", "month", F.explode(F.array("from", "to")).alias("address")).where(F.col("address").isNotNull())
    months = legs.groupBy("token", "address").agg(F.collect_set("month").alias("months"))
    active = months.select("token", F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy("token", "cohort_month", "month").agg(F.count("*").alias("active_wallets")).withColumn(
        "months_since", _month_number(F.col("month")) - _month_number(F.col("cohort_month")))
    last = legs.groupBy("token").agg(F.max("month").alias("last_month"))
    grid = counts.where("months_since = 0").join(last, "token").select(
        "token", "cohort_month", F.col("active_wallets").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), _month_number(F.col("last_month")) - _month_number(F.col("cohort_month"))))
        .alias("months_since"))
    found = F.coalesce("active_wallets", F.lit(0))
    return grid.join(counts.drop("month"), ["token", "cohort_month", "months_since"], "left").select(
        "token", "cohort_month", "months_since", "cohort_size", found.alias("active_wallets"),
        (found / F.col("cohort_size")).alias("retention"))
