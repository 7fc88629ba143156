"""Hard negatives for training embeddings: vectors with another label that score almost as high as a positive.

Scores are inner products. The candidates are dealt at random into blocks, and each block is stored as a cover tree:
a node's centre is one of its points and its radius covers all points beneath it; its children's centres are chosen
farthest first, so they lie apart, until their radii are half as large. Distances are taken after one coordinate is
added that gives all vectors of a block the same length: then the nearest vector has the greatest inner product, and
a node's radius bounds the scores beneath it. A set of searches goes down a tree best bound first, skips nodes whose
scores lie outside what a search can still use, and compares the points of the leaves exactly.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.session import run_path

LEAF = 128  # points
CHILDREN = 128
COPIES = 32  # equal points of one label that a tree keeps; more can never be among fewer best ones
BLOCKS = 64  # of candidates, unless they would be smaller or larger than these sizes
BLOCK_ROWS = (4096, 131_072)
SET = 2048  # searches that go down a tree together
BATCH = 65_536  # searches that meet a tree in one task
EXACT = 1 << 24  # whole numbers below this are exact in single precision

SEARCHES = "anchor_id long, positive_id long, label int, vector array<double>, other boolean, low double, high double"
FOUND = "anchor_id long, positive_id long, id long, score double"


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows, filled up with zeros to the longest one or to ``width``."""
    lists = column.combine_chunks()
    n, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(n)), n)
    out = np.zeros((len(n), max(n.max(initial=0), width)))
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)] = values
    return out


def _spread_centres(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Points chosen farthest first until all others lie within ``radius``, and the nearest one of each point."""
    square = (points ** 2).sum(1)
    nearest, distance = np.zeros(len(points), int), np.full(len(points), np.inf)
    centres, far = [], 0
    while len(centres) < CHILDREN and distance[far] > radius ** 2:
        new = np.maximum(square + square[far] - 2 * (points @ points[far]), 0)
        new[far] = 0
        closer = new < distance
        nearest[closer], distance[closer] = len(centres), new[closer]
        centres.append(far)
        far = int(distance.argmax())
    return np.array(centres), nearest


class CoverTree:
    """Points with ids and labels; ``order`` lists them leaf by leaf, ``span`` the children or points of each node."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        square = (vectors ** 2).sum(1)
        points = np.c_[vectors, np.sqrt(square.max(initial=0) - square)]
        self.order = order = np.arange(len(points))
        nodes, radii, spans, leaves = [(0, len(points), 0)], [], [], []
        for start, stop, centre in nodes:  # grows while it is read
            rows = order[start:stop]
            radius = np.sqrt(((points[rows] - points[centre]) ** 2).sum(1).max(initial=0))
            leaves.append(stop - start <= LEAF or radius == 0)
            if not leaves[-1]:
                centres, nearest = _spread_centres(points[rows], radius / 2)
                order[start:stop] = rows[np.argsort(nearest, kind="stable")]
                ends = start + np.cumsum(np.bincount(nearest, minlength=len(centres)))
                spans.append((len(nodes), len(nodes) + len(centres)))
                nodes += zip(np.r_[start, ends[:-1]].tolist(), ends.tolist(), rows[centres].tolist())
            else:
                if radius == 0:
                    rows = rows[np.lexsort((ids[rows], labels[rows]))]
                    first = np.searchsorted(labels[rows], labels[rows])
                    rows = rows[np.arange(len(rows)) - first < COPIES]
                    order[start:start + len(rows)] = rows
                spans.append((start, start + len(rows)))
            radii.append(radius)
        self.radius, self.span, self.leaf = np.array(radii), np.array(spans), np.array(leaves)
        self.centre = np.array([centre for _, _, centre in nodes])


class Searches:
    """Searches for the ``k`` best points: of the same label, or of others, with scores from ``low`` to ``high``."""

    def __init__(self, own: np.ndarray, labels: np.ndarray, other: np.ndarray, vectors: np.ndarray, low: np.ndarray,
                 high: np.ndarray, k: int) -> None:
        if k >= COPIES:
            raise ValueError(f"at most {COPIES - 1} results per search")
        self.own, self.labels, self.other, self.vectors = own, labels, other, vectors
        self.low, self.high, self.k = low.copy(), high, k  # ``low`` rises to the k-th best score
        self.search, self.id, self.score = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)

    def _compare(self, tree: CoverTree, some: np.ndarray, points: np.ndarray) -> None:
        score = (self.exact[some] @ tree.exact[points].T).astype(np.float64)
        i, j = np.nonzero((score >= self.low[some, None]) & (score <= self.high[some, None]))
        search, point, score = some[i], points[j], score[i, j]
        fits = ((tree.labels[point] != self.labels[search]) == self.other[search]) & (tree.ids[point] != self.own[search])
        if not fits.any():
            return
        changed = np.zeros(len(self.own), bool)
        changed[search[fits]] = True
        again = changed[self.search]
        search = np.r_[self.search[again], search[fits]]
        ids, score = np.r_[self.id[again], tree.ids[point[fits]]], np.r_[self.score[again], score[fits]]
        order = np.lexsort((ids, -score, search))
        search, ids, score = search[order], ids[order], score[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        last = rank == self.k - 1
        self.low[search[last]] = score[last]
        best = rank < self.k
        self.search = np.r_[self.search[~again], search[best]]
        self.id, self.score = np.r_[self.id[~again], ids[best]], np.r_[self.score[~again], score[best]]

    def run(self, tree: CoverTree) -> None:
        length = np.sqrt((self.vectors ** 2).sum(1))
        longest = np.sqrt((tree.vectors ** 2).sum(1).max(initial=0))
        whole = all((v == np.rint(v)).all() for v in (self.vectors, tree.vectors))
        kind = np.float32 if whole and length.max(initial=0) * longest < EXACT else np.float64
        self.exact, tree.exact = self.vectors.astype(kind), tree.vectors.astype(kind)
        waiting = [(-np.inf, 0, np.arange(len(self.own)), np.full(len(self.own), np.inf))]
        while waiting:
            _, node, some, bound = heapq.heappop(waiting)
            some = some[bound >= self.low[some]]
            start, stop = tree.span[node].tolist()
            if tree.leaf[node] or not len(some):
                if len(some) and stop > start:
                    self._compare(tree, some, tree.order[start:stop])
                continue
            score = self.vectors[some] @ tree.vectors[tree.centre[start:stop]].T
            # A little more than the radius allows, for rounding.
            reach = length[some, None] * (tree.radius[start:stop] * (1 + 1e-9) + longest * 1e-7)
            useful = (score + reach >= self.low[some, None]) & (score - reach <= self.high[some, None])
            for i in np.flatnonzero(useful.any(0)).tolist():
                rows = np.flatnonzero(useful[:, i])
                bound = score[rows, i] + reach[rows, i]
                heapq.heappush(waiting, (-float(bound.max()), start + i, some[rows], bound))


def build_index(rows: DataFrame) -> DataFrame:
    """Cover trees over the distinct rows ``id``, ``label``, ``vector``: one row ``block``, ``tree`` for each block."""
    spark = rows.sparkSession
    path = run_path(spark, "candidates")
    # Equal rows are merged first, so none is frequent and all blocks get about equally many.
    rows.distinct().write.parquet(path + "/rows")
    stored = spark.read.parquet(path + "/rows")
    count = stored.count()
    size = min(max(count // BLOCKS, BLOCK_ROWS[0]), BLOCK_ROWS[1])

    def build(block: tuple, table: pa.Table) -> pa.Table:
        tree = CoverTree(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"]))
        return pa.table({"block": [block[0].as_py()], "tree": pa.array([pickle.dumps(tree.__dict__)], pa.binary())})

    dealt = stored.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(-(-count // size) or 1)))
    dealt.groupBy("block").applyInArrow(build, "block long, tree binary").write.parquet(path + "/trees")
    return spark.read.parquet(path + "/trees")


def search(index: DataFrame, searches: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows (``FOUND`` and ``rank``) of each of the stored ``searches`` (``SEARCHES``); ties by smaller id."""
    batches = -(-searches.count() // BATCH) or 1
    blocks = index.select("block")
    asked = searches.withColumn("batch", F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(batches)))
    last = blocks.agg(F.max("block")).first()[0] or 0
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    trees = index.withColumn("batch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long"))))

    def meet(asked: pa.Table, trees: pa.Table) -> pa.Table:
        parts = []
        for stored in trees["tree"]:
            tree = CoverTree.__new__(CoverTree)
            tree.__dict__ = pickle.loads(stored.as_py())
            for at in range(0, len(asked), SET):
                some = asked.slice(at, SET)
                vectors = _matrix(some["vector"], tree.vectors.shape[1])
                if vectors.shape[1] > tree.vectors.shape[1]:
                    tree.vectors = np.pad(tree.vectors, ((0, 0), (0, vectors.shape[1] - tree.vectors.shape[1])))
                values = (some[c].to_numpy() for c in ("anchor_id", "label", "other"))
                found = Searches(*values, vectors, some["low"].to_numpy(), some["high"].to_numpy(), k)
                found.run(tree)
                parts.append(some.select(["anchor_id", "positive_id"]).take(pa.array(found.search))
                             .append_column("id", pa.array(found.id)).append_column("score", pa.array(found.score)))
        empty = pa.table({"anchor_id": pa.array([], pa.int64()), "positive_id": pa.array([], pa.int64()),
                          "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.concat_tables([empty, *parts])

    met = asked.groupBy("block", "batch").cogroup(trees.groupBy("block", "batch")).applyInArrow(meet, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchor: Column, k: int = 5, least: float = 80, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each row where ``anchor`` holds its ``k`` best rows of the same label, and for each of these positives the
    ``k`` best rows of other labels that score at most as high, and at least ``least`` percent of it.

    Rows: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Ties go to the smaller
    id. Rows with a NULL key, label or vector, or with a NULL or infinite component or NaN, take no part; equal rows
    count once; of several anchors with one key one is used. Shorter vectors are filled up with zeros. Scores of whole
    numbers are exact below 2^53. Other columns are left out; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    columns = [F.col(key).cast("long").alias("id"), F.col(label).cast("int").alias("label"),
               F.col(vector).cast("array<double>").alias("vector")]
    index = build_index(rows.select(*columns))
    anchors = rows.where(anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"))
    path = run_path(spark, "searches")

    def store(searches: DataFrame, name: str) -> DataFrame:
        searches.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    infinity = F.lit(float("inf"))
    like = store(anchors.select(F.col("id").alias("anchor_id"), F.lit(None).cast("long").alias("positive_id"), "own.*",
                                F.lit(False).alias("other"), (-infinity).alias("low"), infinity.alias("high")), "same")
    positives = search(index, like, k).select("anchor_id", F.col("id").alias("positive_id"), "score")
    bounds = positives.join(like.select("anchor_id", "label", "vector"), "anchor_id")
    near = store(bounds.select("anchor_id", "positive_id", "label", "vector", F.lit(True).alias("other"),
                               (F.col("score") * least / 100).alias("low"), F.col("score").alias("high")), "other")
    found = search(index, near, k).join(near.select("anchor_id", "positive_id", "high"), ["anchor_id", "positive_id"])
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
