"""Resharding: bring the shards of a stored table to new sizes by moving as few bytes as possible.

Within each shard rows lie in blocks whose sizes fall by powers of two down to single
rows, so that blocks can make up any amount. A minimum-cost flow from the old shard
sizes to the new capacities says how much each shard passes on to which other one;
blocks are chosen to match. Only shards that lose rows are written again, and
the moved rows are written to their new shards. All other files stay as they are.

The solver sees block sizes only: a few hundred for each shard, whatever the table's size.
"""

from __future__ import annotations

from collections import defaultdict, deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainledger.llm.tables import read_table
from chainledger.session import new_work_dir

SHARDS = 16
SIBLINGS = 16  # blocks of each size in a shard


def write_shards(table: DataFrame, path: str, shards: int, size: Column) -> DataFrame:
    """Deal the rows of ``table`` by chance to ``shards`` folders below ``path``, each row with its block and ``size``.

    Rows that are equal in all columns are dealt out too. Columns may have any names.
    Returns the stored table.
    """
    dice = F.xxhash64(F.monotonically_increasing_id())  # drawn and written in one stage, so a repeated task loses nothing
    fraction = (F.pmod(F.xxhash64("dice", F.lit(1)), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    halvings = F.floor(-F.log2(fraction))
    shard = F.pmod("dice", F.lit(shards)).cast("int")
    dealt = table.select(F.struct("*").alias("row"), size.cast("long").alias("bytes"), dice.alias("dice")).select(
        shard.alias("shard"), ((shard * 64 + halvings) * SIBLINGS + F.pmod(F.xxhash64("dice", F.lit(2)), F.lit(SIBLINGS))).alias("block"),
        "bytes", "row")
    dealt.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(dealt.schema).parquet(path)


def least_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to move from each shard to each other one so that all match ``capacities``; the sums must be equal.

    A minimum-cost flow by shortest augmenting paths: keeping a byte is free, moving one costs 1.
    """
    n = len(sizes)
    source, hub, sink = 2 * n, 2 * n + 1, 2 * n + 2
    room, cost, leads = defaultdict(int), {}, defaultdict(set)

    def edge(a: int, b: int, most: int, price: int) -> None:
        room[a, b], cost[a, b], cost[b, a] = most, price, -price
        leads[a].add(b)
        leads[b].add(a)

    for i in range(n):
        edge(source, i, sizes[i], 0)
        edge(i, n + i, sizes[i], 0)
        edge(i, hub, sizes[i], 1)
        edge(hub, n + i, capacities[i], 0)
        edge(n + i, sink, capacities[i], 0)
    while True:
        distance, before, waiting = {source: 0}, {}, deque([source])
        while waiting:
            a = waiting.popleft()
            for b in leads[a]:
                if room[a, b] > 0 and distance[a] + cost[a, b] < distance.get(b, float("inf")):
                    distance[b], before[b] = distance[a] + cost[a, b], a
                    waiting.append(b)
        if sink not in distance:
            break
        path = [sink]
        while path[-1] != source:
            path.append(before[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min(room[step] for step in steps)
        for a, b in steps:
            room[a, b] -= amount
            room[b, a] += amount
    given, taken = ([[i, amount] for i in range(n) if (amount := room[back(i)])] for back in (
        lambda i: (hub, i), lambda i: (n + i, hub)))
    moves = {}
    while given and taken:
        (i, more), (j, space) = given[-1], taken[-1]
        moves[i, j] = amount = min(more, space)
        for side in (given, taken):
            side[-1][1] -= amount
            if not side[-1][1]:
                side.pop()
    return moves


@dataclass(frozen=True)
class Block:
    shard: int
    block: int
    bytes: int
    rows: int


def place_blocks(blocks: list[Block], capacities: list[int]) -> dict[int, int]:
    """The new shard of every block.

    Blocks follow the least transfers, the largest first. Then single blocks move from
    the shard furthest above its capacity to the one furthest below, until none is
    smaller than the gap between the two.
    """
    sizes = [0] * len(capacities)
    for block in blocks:
        sizes[block.shard] += block.bytes
    place, over = {b.block: b.shard for b in blocks}, [size - most for size, most in zip(sizes, capacities)]
    held = defaultdict(list)
    for block in sorted(blocks, key=lambda b: (-b.bytes, b.block)):
        held[block.shard].append(block)

    def move(block: Block, there: int) -> None:
        here = place[block.block]
        held[here].remove(block)
        held[there].append(block)
        over[here] -= block.bytes
        over[there] += block.bytes
        place[block.block] = there

    for (here, there), amount in least_transfers(sizes, capacities).items():
        for block in [b for b in held[here] if b.shard == here]:
            if block.bytes <= amount:
                move(block, there)
                amount -= block.bytes
    while True:
        high, low = max(range(len(over)), key=over.__getitem__), min(range(len(over)), key=over.__getitem__)
        gap = over[high] - over[low]
        fitting = [b for b in held[high] if 0 < b.bytes < gap]
        if not fitting:
            return place
        move(min(fitting, key=lambda b: (abs(2 * b.bytes - gap), b.block)), low)


def reshard(old: DataFrame, target: str, shares: list[float]) -> DataFrame:
    """A table that ``write_shards`` stored, in shards of new sizes; what changes is written to ``target``.

    ``shares`` gives the part of all bytes that each shard is to hold; there may be more
    shards than before. Returns the rows as ``row``, with ``bytes``, ``shard``, and
    ``block`` and ``first_slot``: the number of rows that stand before the block in its shard.
    """
    spark = old.sparkSession
    blocks = [Block(*row) for row in old.groupBy("shard", "block").agg(F.sum("bytes"), F.count("*")).collect()]
    total = sum(b.bytes for b in blocks)
    edges = [round(total * sum(shares[:i]) / sum(shares)) for i in range(len(shares) + 1)]
    place = place_blocks(blocks, [b - a for a, b in zip(edges, edges[1:])])

    filled, plan = [0] * len(shares), []
    for block in sorted(blocks, key=lambda b: b.block):
        plan.append((block.block, place[block.block], filled[place[block.block]]))
        filled[place[block.block]] += block.rows
    # A few hundred rows for each shard.
    plan = F.broadcast(spark.createDataFrame(plan, "block long, new_shard int, first_slot long"))
    losing = sorted({b.shard for b in blocks if place[b.block] != b.shard})
    old.where(F.col("shard").isin(losing)).join(plan, "block").drop("shard", "first_slot").withColumnRenamed(
        "new_shard", "shard").write.partitionBy("shard").option("compression", "zstd").parquet(target)
    now = old.where(~F.col("shard").isin(losing)).unionByName(spark.read.schema(old.schema).parquet(target))
    return now.join(plan.drop("new_shard"), "block")


def with_slots(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``slot``, each row's place in its shard from 0; blocks in turn, and rows of a block by ``order``."""
    inside = Window.partitionBy("shard", "block").orderBy(*order)
    return rows.withColumn("slot", F.col("first_slot") + F.row_number().over(inside) - 1)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, after dealing them by chance and evening the shards out."""
    work = new_work_dir(spark, "shards")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    dealt = write_shards(read_table(spark, root, "documents"), f"{work}/dealt", SHARDS, size)
    rows = reshard(dealt, f"{work}/evened", [1.0] * SHARDS).select(
        "row.doc_id", F.col("bytes").alias("size"), F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
        "shard", "block", "first_slot")
    return with_slots(rows, "doc_id", "text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
