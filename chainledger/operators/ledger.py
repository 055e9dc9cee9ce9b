"""The classified daily ledger: running balances and wealth, status and action classes.

Every transfer posts ``-value`` to its sender and ``+value`` to its receiver
on its UTC date. Postings are summed per wallet and day before the running
sum, so a wallet's window holds one row per active day however busy it is.
Only top-level calls are loaded, so balances can go negative; such wallets
are 'Dust' and 'Out'.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainledger.functions.calendar import month_of, utc_date

# Wealth thresholds as fractions of total supply.
DUST_FRACTION = 1e-8
RETAIL_FRACTION = 1e-5
WHALE_FRACTION = 1e-3

LEDGER_COLUMNS = [
    "token", "address", "date_utc", "daily_change", "balance", "wealth_class", "status_simple",
    "action_class", "month_str",
]


def postings(transfers: DataFrame, amount: str = "value") -> DataFrame:
    """Double-entry postings: (token, address, date_utc, delta), two per transfer."""
    legs = F.array(
        F.struct(F.col("from").alias("address"), (-F.col(amount)).alias("delta")),
        F.struct(F.col("to").alias("address"), F.col(amount).alias("delta")),
    )
    return transfers.select("token", utc_date(F.col("timeStamp")).alias("date_utc"), F.inline(legs))


def daily_net_change(transfers: DataFrame, amount: str = "value") -> DataFrame:
    return postings(transfers, amount).groupBy("token", "address", "date_utc").agg(
        F.sum("delta").alias("daily_change")
    )


def classify(daily: DataFrame, registry: DataFrame, dust: Column, retail: Column, whale: Column) -> DataFrame:
    """Running balance, previous active-day balance and the three classes.

    A balance that its type cannot hold is null from that day on, and so are its classes.
    """
    w = Window.partitionBy("token", "address").orderBy("date_utc")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_balance = (
        daily.join(registry.select("token", "supply"), "token")
        .withColumn("balance", F.when(
            F.count_if(F.col("daily_change").isNull()).over(running) == 0, F.try_sum("daily_change").over(running)))
        .withColumn("prev", F.coalesce(F.lag("balance").over(w), F.lit(0).cast(daily.schema["daily_change"].dataType)))
        .withColumns({"__dust": dust, "__retail": retail, "__whale": whale})
    )
    balance, prev = F.col("balance"), F.col("prev")
    below_dust = balance < F.col("__dust")
    wealth = (
        F.when(balance.isNull(), None)
        .when(below_dust, F.lit("Dust"))
        .when(balance < F.col("__retail"), F.lit("Retail"))
        .when(balance >= F.col("__whale"), F.lit("Whale"))
        .otherwise(F.lit("Holder"))
    )
    status = F.when(balance.isNull(), None).when(below_dust, F.lit("Out")).otherwise(F.lit("In"))
    action = (
        F.when(balance.isNull(), None)
        .when(prev == 0, F.lit("Just Joined"))
        .when(balance > prev, F.lit("Accumulating"))
        .when(below_dust, F.lit("Completely Sold"))
        .when(balance < prev, F.lit("Distributing"))
        .otherwise(F.lit("Holding"))
    )
    return with_balance.select(
        "token", "address", "date_utc", "daily_change", "balance",
        wealth.alias("wealth_class"), status.alias("status_simple"), action.alias("action_class"),
        month_of(F.col("date_utc")).alias("month_str"),
    )


def _classify_doubles(daily: DataFrame, registry: DataFrame) -> DataFrame:
    supply = F.col("supply").cast("double")
    return classify(daily, registry, supply * F.lit(DUST_FRACTION), supply * F.lit(RETAIL_FRACTION), supply * F.lit(WHALE_FRACTION))


def classified_ledger(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """The ledger on double amounts; thresholds are double fractions of supply."""
    return _classify_doubles(daily_net_change(transfers), registry)


def closing_balances(ledger: DataFrame) -> DataFrame:
    """Each wallet's balance after its last active day of every month."""
    return ledger.groupBy("token", "month_str", "address").agg(F.max_by(F.struct("date_utc", "balance"), "date_utc").alias("last")).select(
        "token", "address", "last.*", "month_str")


def continued_ledger(transfers: DataFrame, closings: DataFrame, registry: DataFrame) -> DataFrame:
    """Ledger rows of ``transfers``, which follow the months of ``closings``.

    A wallet's newest closing balance stands first in its running sum, so that all
    figures are those of a ledger built from the first transfer on.
    """
    daily = daily_net_change(transfers)
    opening = closings.join(daily.select("token", "address").distinct(), ["token", "address"], "left_semi").groupBy(
        "token", "address").agg(F.max_by(F.struct("date_utc", "balance"), "date_utc").alias("last")).select(
        "token", "address", "last.date_utc", F.col("last.balance").alias("daily_change"))
    rows = _classify_doubles(daily.unionByName(opening), registry)
    return rows.join(opening.select("token", "address", "date_utc"), ["token", "address", "date_utc"], "left_anti").select(*LEDGER_COLUMNS)


def classified_ledger_exact(transfers_exact: DataFrame, registry: DataFrame) -> DataFrame:
    """The ledger on DECIMAL(38,18) amounts, so labels never depend on summation order.

    ``transfers_exact`` carries ``value_exact``; transfers whose amount does
    not fit are left out. A sum that does not fit is null, see ``classify``.
    """
    # Rows are dropped after the daily sum, not before: a filter on the exact
    # amount would be pushed into the decoding projections and inline them.
    daily = (
        postings(transfers_exact, "value_exact")
        .groupBy("token", "address", "date_utc")
        .agg(F.try_sum("delta").cast("decimal(38,18)").alias("daily_change"), F.count("delta").alias("__kept"))
        .where(F.col("__kept") > 0)
        .drop("__kept")
    )
    supply = F.col("supply").cast("decimal(20,0)")

    def threshold(fraction: str) -> Column:
        return (supply * F.lit(Decimal(fraction))).cast("decimal(38,18)")

    ledger = classify(daily, registry, threshold("0.00000001"), threshold("0.00001"), threshold("0.001"))
    return ledger.withColumn("balance", F.col("balance").cast("decimal(38,18)"))
