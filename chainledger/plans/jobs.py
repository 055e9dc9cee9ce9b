"""The stage jobs a scheduler runs, in order: ingest, process, report, profile.

Each job reads and writes one lake root (see ``chainledger.sources.lake``).
Multi-output jobs persist the shared intermediate once so that every sink
reads the same rows; a lost executor only recomputes its own partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.operators import activity, payouts, wallets
from chainledger.operators import ledger as ledger_ops
from chainledger.operators import silver as silver_ops
from chainledger.operators.registry import token_registry
from chainledger.plans import ingest as ingest_plan
from chainledger.session import configure, new_work_dir
from chainledger.sources import lake
from chainledger.sources.tables import landed


def process_stage(spark: SparkSession, bronze: DataFrame, registry: DataFrame, lake_root: str) -> None:
    """Bronze -> Silver: write both Silver tables, the quarantine, the method sample and the JSON export."""
    layers = silver_ops.silver_layers(bronze, registry)
    # Persisting the decoded calls lets all four sinks reuse them: Spark swaps
    # cached data in wherever the same plan appears.
    calls = layers.calls.persist(StorageLevel.MEMORY_AND_DISK)
    transfers = layers.transfers.persist(StorageLevel.MEMORY_AND_DISK)
    lake.write_silver(transfers, layers.non_transfers, lake_root)
    lake.write_rejected(layers.rejected, lake_root)
    lake.write_method_sample(silver_ops.method_sample(calls), lake_root)
    lake.export_transfers_json(transfers, lake_root)
    transfers.unpersist()
    calls.unpersist()


def upsert_silver(spark: SparkSession, months: lake.Months, registry: DataFrame, lake_root: str) -> None:
    """Rebuild both Silver tables for the token-months that newly landed Bronze rows touch.

    The new rows must already be appended to the lake's Bronze. All Bronze rows of
    each touched token-month are read back, from their folders only, and the Silver
    partitions are replaced; other months are left as they were. Running it again
    changes nothing.
    """
    if months:
        bronze = lake.read_bronze(spark, lake_root).where(lake.in_months(months))
        layers = silver_ops.silver_layers(bronze, registry)
        lake.write_silver(layers.transfers, layers.non_transfers, lake_root)


def report_tables(transfers: DataFrame) -> dict[str, DataFrame]:
    """The monthly report's sections, from one read of Silver transfers."""
    monthly = activity.monthly_activity(transfers)
    return {
        "monthly_report": activity.monthly_report(monthly),
        "transfer_summary": activity.transfer_summary(transfers),
        "transfer_size_stats": activity.transfer_size_stats(transfers),
        "top_active_addresses": activity.top_active_addresses(activity.address_activity(transfers)),
        "activity_heatmap": activity.activity_heatmap(transfers),
    }


def readable_report(sections: dict[str, DataFrame]) -> DataFrame:
    """All sections in one table: a row for each figure, named by section, item and metric.

    The item is the figure's month or address, or 'all'. Dates are in ``date_value``.
    """
    parts = []
    for name, table in sections.items():
        item = next((c for c in ("month_str", "address") if c in table.columns), None)
        figures = [
            F.struct(
                F.lit(column).alias("metric"),
                (F.lit(None) if kind == "date" else F.col(column)).cast("double").alias("value"),
                (F.col(column) if kind == "date" else F.lit(None)).cast("date").alias("date_value"))
            for column, kind in table.dtypes if column not in ("token", item)
        ]
        parts.append(table.select("token", F.lit(name).alias("section"), (F.col(item) if item else F.lit("all")).alias("item"),
                                  F.inline(F.array(*figures))))
    return reduce(DataFrame.unionByName, parts)


def report_stage(spark: SparkSession, lake_root: str, tokens: list[str] | None = None) -> DataFrame:
    """Silver -> the whole report, written per token in place of the token's previous one."""
    lake.write_report(readable_report(report_tables(scan_transfers(spark, lake_root, tokens))), lake_root)
    return lake.read_report(spark, lake_root)


def scan_transfers(spark: SparkSession, lake_root: str, tokens: list[str] | None = None,
                   months: list[str] | None = None) -> DataFrame:
    """Silver transfers with a declared schema, pruned to the given tokens and months."""
    transfers = lake.read_silver_transfers(spark, lake_root)
    if tokens is not None:
        transfers = transfers.where(F.col("token").isin(tokens))
    if months is not None:
        transfers = transfers.where(F.col("month").isin(months))
    return transfers


def wallet_panels(ledger: DataFrame, stats: DataFrame) -> dict[str, DataFrame]:
    """The wallet dashboard's panel tables."""
    latest = wallets.latest_wallet_state(ledger)
    top = wallets.top_peak_wallets(wallets.peak_balance(ledger))
    wealth = wallets.daily_class_counts(ledger, "wealth_class")
    action = wallets.daily_class_counts(ledger, "action_class")
    return {
        "holder_kpis": wallets.holder_kpis(latest),
        "top_holders": wallets.top_holders(stats),
        "top_peak_wallets": top,
        "top_wallet_history": wallets.top_wallet_history(ledger, top),
        "daily_wealth_counts": wealth,
        "daily_wealth_share": wallets.daily_share(wealth),
        "daily_status_counts": wallets.daily_status_counts(ledger),
        "daily_action_counts": action,
        "daily_action_share": wallets.daily_share(action),
    }


def profile_stage(spark: SparkSession, registry: DataFrame, lake_root: str,
                  tokens: list[str] | None = None) -> dict[str, DataFrame]:
    """Silver -> wallet stats and classified ledger (written), plus the dashboard panels.

    Silver is read once, pruned by token; registered tokens without
    transfers produce no rows and write nothing.
    """
    transfers = scan_transfers(spark, lake_root, tokens).join(registry.select("token"), "token", "left_semi")
    transfers = transfers.persist(StorageLevel.MEMORY_AND_DISK)
    lake.write_wallet_stats(wallets.wallet_lifetime_stats(transfers), lake_root)
    lake.write_ledger(ledger_ops.classified_ledger(transfers, registry), lake_root)
    transfers.unpersist()
    ledger = lake.read_ledger(spark, lake_root)
    stats = lake.read_wallet_stats(spark, lake_root)
    return {"ledger": ledger, "wallet_stats": stats, **wallet_panels(ledger, stats)}


# --- queries that run a job in a fresh folder below spark.checkpoint.dir -----

def process_into(spark: SparkSession, root: str, lake_root: str) -> DataFrame:
    """Write Bronze from the landed data, then process it to Silver."""
    from chainledger.plans import layers as layer_plans

    registry = token_registry(landed(spark, root).registry)
    lake.append_bronze(layer_plans.bronze(spark, root), lake_root)
    process_stage(spark, lake.read_bronze(spark, lake_root), registry, lake_root)
    return registry


def write_panels(outputs: dict[str, DataFrame], lake_root: str) -> list[str]:
    """Write each dashboard panel below ``panels/``; returns the panel names."""
    names = [name for name in outputs if name not in ("ledger", "wallet_stats")]
    for name in names:
        outputs[name].write.mode("overwrite").parquet(lake.path(lake_root, f"panels/{name}"))
    return names


def wallet_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Process the landed data to Silver, run the profiling stage, and return the written ledger."""
    configure(spark)
    work = new_work_dir(spark, "profile")
    registry = process_into(spark, root, work)
    outputs = profile_stage(spark, registry, work)
    write_panels(outputs, work)
    return outputs["ledger"]


def wallet_report(spark: SparkSession, root: str) -> DataFrame:
    """Build and write every wallet dashboard panel; returns rows per token and panel as written."""
    configure(spark)
    work = new_work_dir(spark, "wallet-report")
    registry = process_into(spark, root, work)
    names = write_panels(profile_stage(spark, registry, work), work)
    counts = [
        spark.read.parquet(lake.path(work, f"panels/{name}")).groupBy("token").agg(F.count("*").alias("rows"))
        .select("token", F.lit(name).alias("panel"), "rows")
        for name in names
    ]
    inventory = counts[0]
    for part in counts[1:]:
        inventory = inventory.unionByName(part)
    return inventory


def silver_month_upsert(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    """Build Silver from the pages of runs up to ``k``, then merge in the later runs' Bronze rows.

    ``k`` defaults to the second-largest run that landed pages. Only the
    token-months holding a later row are rebuilt; the result is the final
    Silver transfers.
    """
    from chainledger.operators.bronze import bronze_transactions
    from chainledger.plans import layers as layer_plans

    configure(spark)
    work = new_work_dir(spark, "upsert")
    registry = token_registry(landed(spark, root).registry)
    rows = layer_plans.landed_rows(spark, root)
    if k is None:
        runs = rows.select("run_id").distinct().orderBy(F.col("run_id").desc()).limit(2).collect()
        k = runs[-1]["run_id"] if len(runs) > 1 else -1
    old = bronze_transactions(rows.where(F.col("run_id") <= F.lit(k)), registry)
    new = bronze_transactions(rows.where(F.col("run_id") > F.lit(k)), registry)
    lake.append_bronze(old, work)
    layers = silver_ops.silver_layers(lake.read_bronze(spark, work), registry)
    lake.write_silver(layers.transfers, layers.non_transfers, work)
    lake.append_bronze(new, work)
    upsert_silver(spark, lake.months_of(new), registry, work)
    return lake.read_silver_transfers(spark, work)


def ingest_all_runs(spark: SparkSession, root: str) -> DataFrame:
    """Replay every scheduled ingest run into a fresh lake; returns all Bronze rows with their run."""
    configure(spark)
    return ingest_plan.ingest_all_runs_job(spark, root, new_work_dir(spark, "ingest"))


def transfers_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Export Silver transfers as JSON Lines per token and read the export back."""
    configure(spark)
    work = new_work_dir(spark, "export")
    process_into(spark, root, work)
    return lake.read_transfers_json(spark, work)


def transfer_report(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Process the landed transfers, publish the report of every token below ``lake_root`` and return it as written."""
    from chainledger.plans import layers as layer_plans

    configure(spark)
    work = lake_root or new_work_dir(spark, "report")
    transfers = layer_plans.silver_transfers(spark, root)
    lake.write_silver_transfers(transfers, work)
    return report_stage(spark, work)


def batch_payouts(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Payments inside batch calls; calls that cannot be read are written to ``unreadable_batches`` of the lake."""
    from chainledger.plans import layers as layer_plans

    configure(spark)
    work = new_work_dir(spark, "payouts")
    payouts.batch_calls(layer_plans.silver_non_transfers(spark, root)).write.parquet(f"{work}/batch_calls")
    batches = spark.read.parquet(f"{work}/batch_calls")
    lake.write_unreadable_batches(
        batches.where("reason is not null").select("token", "hash", "caller", "month", "reason"), lake_root or work)
    return payouts.batch_payouts(batches, token_registry(landed(spark, root).registry))
