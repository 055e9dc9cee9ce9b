"""Running sums that stay spread over many tasks when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH_BLOCKS = 5_000  # under a day of blocks


def running_sums(rows: DataFrame, keys: list[str], order: list[str], columns: list[str],
                 stretch_blocks: int = STRETCH_BLOCKS) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by its running sum per ``keys``, in order of block, then ``order``.

    Every stretch of blocks is summed first. Its rows then add up within the
    stretch, on top of the stretches before, so no task needs all rows of a key.
    ``keys`` must not be null.
    """
    rows = rows.withColumn("__stretch", F.floor(F.col("blockNumber") / stretch_blocks))
    earlier = Window.partitionBy(*keys).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "__stretch").agg(*[F.sum(c).alias(c) for c in columns])
    # Cast back, as a decimal's type grows with each sum until it has to give up digits.
    before = sums.select(*keys, "__stretch", *[
        F.sum(c).over(earlier).cast(sums.schema[c].dataType).alias(f"__before_{c}") for c in columns])
    within = Window.partitionBy(*keys, "__stretch").orderBy("blockNumber", *order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.join(before, [*keys, "__stretch"]).withColumns({
        c: F.sum(c).over(within) + F.coalesce(f"__before_{c}", F.lit(0)) for c in columns
    }).drop("__stretch", *[f"__before_{c}" for c in columns])
