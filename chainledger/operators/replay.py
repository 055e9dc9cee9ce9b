"""Many ingest runs at once: which block range each run takes, then one read of the rows.

Slices are whole contiguous block ranges, so running row counts per block are
enough to follow the cursors through all runs. Each run is one aggregate over the
counts with a row per token; the landed transactions are read once at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainledger import schemas
from chainledger.operators.cursors import BLOCK_RANGE, BOOTSTRAP_ROWS, RUN_ROWS

RANGES = "run_id long, token string, mode string, first_block long, last_block long"


def running_counts(counts: DataFrame) -> DataFrame:
    """``counts`` (token, blockNumber, rows) with ``before``, the token's rows in earlier blocks.

    Sums run over fixed block ranges first, then inside each, so that no window
    holds a token's whole history.
    """
    ranged = counts.withColumn("__range", F.floor(F.col("blockNumber") / BLOCK_RANGE))
    earlier = Window.partitionBy("token").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("token", "__range").agg(F.sum("rows").alias("__rows")).select(
        "token", "__range", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("token", "__range").orderBy("blockNumber").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(ranges, ["token", "__range"]).select(
        "token", "blockNumber", "rows", (F.col("__before") + F.coalesce(F.sum("rows").over(inside), F.lit(0))).alias("before"))


def _slices(running: DataFrame, cursors: list[dict], tip: int) -> list[dict]:
    """Per token with landed blocks: first and last block of each slice, and the oldest block since its creation."""
    state = F.broadcast(running.sparkSession.createDataFrame(
        [(c["token"], not c["initialized"], c["history_status"] == "filled", c["max_ingested_block"] or 0,
          c["min_ingested_block"] or 0, c["creation_block"] or 0) for c in cursors],
        "token string, is_new boolean, filled boolean, head long, floor long, creation long"))
    block, upto = F.col("blockNumber"), F.col("before") + F.col("rows")
    seen = running.where(block <= tip).join(state, "token")
    totals = seen.groupBy("token").agg(
        F.sum("rows").alias("all_rows"),
        F.coalesce(F.sum(F.when(block <= F.col("head"), F.col("rows"))), F.lit(0)).alias("head_rows"),
        F.coalesce(F.sum(F.when(block < F.col("floor"), F.col("rows"))), F.lit(0)).alias("floor_rows"))
    taken = {
        "init": F.col("is_new") & (F.col("all_rows") - upto < BOOTSTRAP_ROWS),
        "inc": ~F.col("is_new") & (block > F.col("head")) & (F.col("before") - F.col("head_rows") < RUN_ROWS),
        "bf": ~F.col("is_new") & ~F.col("filled") & (block >= F.col("creation")) & (block < F.col("floor"))
              & (F.col("floor_rows") - upto < RUN_ROWS),
    }
    ends = [end(F.when(cond, block)).alias(f"{mode}_{name}") for mode, cond in taken.items()
            for name, end in (("first", F.min), ("last", F.max))]
    return [row.asDict() for row in seen.join(totals, "token").groupBy("token").agg(
        *ends, F.min(F.when(block >= F.col("creation"), block)).alias("oldest")).collect()]


def follow_cursors(running: DataFrame, cursors: list[dict], runs: list[tuple[int, int]]) -> tuple[DataFrame, DataFrame]:
    """Block ranges of all ``runs`` (run_id, tip), in order, and the cursor table after the last.

    ``cursors`` has one row for each registered token; a new token's
    ``creation_block`` is the one looked up.
    """
    spark = running.sparkSession
    taken = []
    for run_id, tip in runs:
        slices = {row["token"]: row for row in _slices(running, cursors, tip)}
        for cursor in cursors:
            found = slices.get(cursor["token"], {})
            taken += [(run_id, cursor["token"], mode, found[f"{mode}_first"], found[f"{mode}_last"])
                      for mode in ("init", "inc", "bf") if found.get(f"{mode}_first") is not None]
            if not cursor["initialized"]:
                cursor |= {"initialized": True, "history_status": "unfilled",
                           "max_ingested_block": found.get("init_last") or 0,
                           "min_ingested_block": found.get("init_first") or 0}
            else:
                for column, end in (("max_ingested_block", "inc_last"), ("min_ingested_block", "bf_first")):
                    cursor[column] = cursor[column] if found.get(end) is None else found[end]
            oldest = found.get("oldest")
            if oldest is not None and oldest >= (cursor["min_ingested_block"] or 0):
                cursor |= {"history_status": "filled", "min_ingested_block": cursor["creation_block"]}
    names = schemas.CURSOR_STATE.fieldNames()
    final = spark.createDataFrame([tuple(c[n] for n in names) for c in cursors], schemas.CURSOR_STATE)
    return spark.createDataFrame(taken, RANGES), final
