"""Approximate nearest neighbours with forests of random-projection trees.

One tree, fitted on a bounded sample, deals all vectors into cells. Each cell is a
task that grows its own forest over all its vectors. A query visits the cells on
its side of the splits and those just beyond; there one priority queue over all
trees opens the leaves nearest to it, and their vectors are ranked by exact
distance. Where there are more cells, the query then searches the forest of each
other cell that can hold a nearer vector, judged by the splits before the cell and
by its centre and radius, as far as its leaves can.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainledger.llm.tables import read_table
from chainledger.operators.topk import top_k
from chainledger.session import new_work_dir

SAMPLE_VECTORS = 20_000  # the dealing tree is fitted on so many at most
CELL_VECTORS = 16_000
CELLS_VISITED = 16  # at first
TREES, LEAF_VECTORS = 12, 32
CANDIDATES = 12_000  # ranked exactly in each cell visited


class Tree:
    """Halves points by the plane between two random ones until ``leaf`` are left."""

    def __init__(self, points: np.ndarray, leaf: int, rng: np.random.Generator):
        self.normals: list[np.ndarray] = []
        self.offsets: list[float] = []
        self.children: list[tuple[int, int]] = []  # a node's number, or ~number for a leaf
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(points, np.arange(len(points)), leaf, rng)

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        if len(rows) > leaf:
            for _ in range(5):
                a, b = points[rng.choice(rows, 2, replace=False)]
                normal = a - b
                length = np.linalg.norm(normal)
                if not length:
                    continue
                normal = normal / length
                offset = float(-(a + b) @ normal / 2)
                left = points[rows] @ normal + offset > 0
                if 0.05 < left.mean() < 0.95:
                    node = len(self.normals)
                    self.normals.append(normal)
                    self.offsets.append(offset)
                    self.children.append((0, 0))
                    self.children[node] = (self._grow(points, rows[left], leaf, rng),
                                           self._grow(points, rows[~left], leaf, rng))
                    return node
        self.leaves.append(rows)
        return ~(len(self.leaves) - 1)


def nearest_leaves(trees: list[Tree], query: np.ndarray):
    """Yields (distance, tree, leaf number) in order of the distance to the splits that part them from ``query``."""
    queue = [(-np.inf, number, tree.root) for number, tree in enumerate(trees)]
    heapq.heapify(queue)
    while queue:
        far, number, node = heapq.heappop(queue)
        tree = trees[number]
        if node < 0:
            yield far, tree, ~node
            continue
        side = float(query @ tree.normals[node]) + tree.offsets[node]
        left, right = tree.children[node]
        heapq.heappush(queue, (max(far, -side), number, left))
        heapq.heappush(queue, (max(far, side), number, right))


def search_cell(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest found vectors of one cell for each query in it, as far as they lie within its ``limit``."""
    is_query = rows["is_query"].to_numpy(bool)
    ids = rows["vec_id"].to_numpy()
    queries, own = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(own):
        points = np.stack(rows["embedding"].to_numpy()[own]).astype(np.float64)
        own = ids[own]
        rng = np.random.default_rng(len(own))
        forest = [Tree(points, LEAF_VECTORS, rng) for _ in range(TREES)]
        for row in queries:
            query = np.asarray(rows["embedding"].iloc[row], np.float64)
            limit = rows["limit"].iloc[row]
            reach = limit + 1e-6 * (1 + np.linalg.norm(query))  # more than rounding can amount to
            seen, count = [np.zeros(0, int)], 0
            for far, tree, leaf in nearest_leaves(forest, query):
                if far > reach or count >= CANDIDATES:
                    break
                seen.append(tree.leaves[leaf])
                count += len(seen[-1])
            near = np.unique(np.concatenate(seen))
            near = near[own[near] != ids[row]]
            distance = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
            near, distance = near[distance <= limit], distance[distance <= limit]
            best = np.lexsort((own[near], distance))[:k]
            found["query_id"] += [ids[row]] * len(best)
            found["vec_id"] += own[near][best].tolist()
            found["score"] += distance[best].tolist()
    return pd.DataFrame(found)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score, the Euclidean distance, of each query's ``k`` nearest found.

    ``vectors`` has vec_id and embedding, all of one length. Ties go to the
    smaller vec_id. Null, zero and non-finite vectors take no part. Every other
    row is a candidate; of equal vectors only the ``k + 1`` with the smallest ids
    can be among the nearest, so the others need not be carried along.
    """
    good = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(usable(F.col("embedding")))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = good.withColumn("__n", F.row_number().over(copies)).where(F.col("__n") <= k + 1).select(
        "vec_id", "embedding")
    total = good.count()
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toPandas()["embedding"]
    points = np.stack(sample.to_numpy()).astype(np.float64) if len(sample) else np.zeros((0, 1))
    share = max(16, int(CELL_VECTORS * len(points) / max(1, total)))
    dealer = Tree(points, share, np.random.default_rng(1))

    @F.pandas_udf("array<int>")
    def cells(part: pd.Series, count: pd.Series) -> pd.Series:
        def visited(vector: np.ndarray, n: int) -> list[int]:
            return [leaf for (_, _, leaf), _ in zip(nearest_leaves([dealer], np.asarray(vector, np.float64)), range(n))]
        return pd.Series([visited(vector, n) for vector, n in zip(part, count)])

    own = candidates.select(
        F.explode(cells("embedding", F.lit(1))).alias("cell"), "vec_id", "embedding", F.lit(False).alias("is_query"),
        F.lit(float("inf")).alias("limit"))
    # A cell that holds too many vectors is searched in parts, each by all its queries.
    parts = own.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_VECTORS)).cast("int").alias("parts"))
    own = own.join(F.broadcast(parts), "cell").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    asked = good.where("is_query").select(
        F.explode(cells("embedding", F.lit(CELLS_VISITED))).alias("cell"), "vec_id", "embedding", "is_query",
        F.lit(float("inf")).alias("limit"))
    asked = asked.join(F.broadcast(parts), "cell").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    ranking = [F.col("score"), F.col("vec_id")]
    if len(dealer.leaves) > CELLS_VISITED:
        own = _written(own)
    found = own.unionByName(asked).groupBy("cell", "part").applyInPandas(
        lambda rows: search_cell(rows, k), "query_id long, vec_id long, score double").distinct()
    if len(dealer.leaves) > CELLS_VISITED:
        found = _written(top_k(found, ["query_id"], ranking, k).drop("rank"))
        found = found.unionByName(_search_further(own, good.where("is_query"), found, dealer, points, k))
    return top_k(found, ["query_id"], ranking, k).select("query_id", "rank", "vec_id", "score")


def _written(df: DataFrame) -> DataFrame:
    """``df`` from files, so that several uses compute it once."""
    path = new_work_dir(df.sparkSession, "neighbours")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _search_further(own: DataFrame, queries: DataFrame, found: DataFrame, dealer: Tree, points: np.ndarray,
                    k: int) -> DataFrame:
    """query_id, vec_id and score of nearer vectors in the cells that ``found`` does not cover.

    A query with fewer than ``k`` neighbours so far goes to every other cell.
    """
    centres = np.stack([points[rows].mean(axis=0) for rows in dealer.leaves])

    @F.pandas_udf("double")
    def from_centre(cell: pd.Series, vector: pd.Series) -> pd.Series:
        return pd.Series(np.linalg.norm(np.stack(vector.to_numpy()) - centres[cell.to_numpy()], axis=1))

    radii = np.full(len(centres), -np.inf)  # a cell without vectors is never visited
    for row in own.groupBy("cell").agg(F.max(from_centre("cell", "embedding")).alias("radius")).collect():
        radii[row["cell"]] = row["radius"]

    @F.pandas_udf("array<int>")
    def further(part: pd.Series, limits: pd.Series) -> pd.Series:
        def open_cells(vector: np.ndarray, limit: float) -> list[int]:
            vector = np.asarray(vector, np.float64)
            least = np.linalg.norm(centres - vector, axis=1) - radii
            reach = limit + 1e-6 * (1 + np.linalg.norm(vector))  # more than rounding can amount to
            cells = list(nearest_leaves([dealer], vector))[CELLS_VISITED:]
            return [cell for far, _, cell in cells if max(far, least[cell]) <= reach]
        return pd.Series([open_cells(vector, limit) for vector, limit in zip(part, limits)])

    limits = found.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.max("score")).otherwise(float("inf")).alias("limit"))
    queries = queries.join(limits, queries["vec_id"] == limits["query_id"], "left").select(
        "vec_id", "embedding", F.coalesce("limit", F.lit(float("inf"))).alias("limit"))
    # Many queries may go to one cell, which is then searched by one block of them at a time.
    blocks = -(-queries.count() // CELL_VECTORS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).cast("int")
    asked = queries.select(
        F.explode(further("embedding", "limit")).alias("cell"), "vec_id", "embedding", F.lit(True).alias("is_query"), "limit",
        block.alias("block"))
    parts = own.select("cell", "part").distinct()
    asked = asked.join(F.broadcast(parts), "cell")
    own = own.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1))).alias("block"))
    return own.unionByName(asked).groupBy("cell", "part", "block").applyInPandas(
        lambda rows: search_cell(rows, k), "query_id long, vec_id long, score double").distinct()


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
