"""Deal rows into shards on a consistent-hash ring whose shards have bounded loads.

Each shard owns many points of a ring. A row hashes to a place on the ring and belongs to the next point
clockwise; when that point's shard is full, the row goes on clockwise to the next shard with room. A changed
number of shards therefore moves few rows, and no shard holds more than its bound.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RING = 1 << 32


def ring(shards: int, points: int) -> list[tuple[int, int]]:
    """(place, shard) of every virtual node, clockwise."""
    place = lambda s, p: int.from_bytes(hashlib.blake2b(f"{s}/{p}".encode(), digest_size=4).digest(), "big")
    return sorted((place(s, p), s) for s in range(shards) for p in range(points))


def allot(counts: list[int], owners: list[int], bounds: list[int]) -> list[list[tuple[int, int]]]:
    """For each arc of the ring the (shard, rows) it fills, from its rows and the shards' bounds.

    Every arc first fills its own shard; what overflows moves on clockwise, one arc at a time.
    """
    room, n = list(bounds), len(owners)
    left, out = list(counts), [[] for _ in counts]
    for step in range(n):
        if not any(left):
            break
        for arc in range(n):
            shard = owners[(arc + step) % n]
            taken = min(left[arc], room[shard])
            if taken:
                out[arc].append((shard, taken))
                left[arc] -= taken
                room[shard] -= taken
    if any(left):
        raise ValueError("the shards' bounds leave no room for all rows")
    return out


def bounds(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard may hold: the mean and a share ``slack`` of it; without slack all end up full."""
    if slack:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def assign_shards(docs: DataFrame, key: Column, shards: int, points: int = 128, slack: float = 0.0) -> DataFrame:
    """The rows with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    With ``slack`` 0 the shards' row counts differ by one at most; otherwise none exceeds (1 + slack) times
    the mean. Returns the input in the struct ``doc``. ``key`` places a row on the ring; rows with equal or
    NULL keys lie at one place and are dealt on from there, so the bound holds for them as well. The result
    depends on the rows alone, not on their order or partitions. An empty table gives no rows.

    Only the number of rows of each of the shards * points arcs reaches the driver.
    """
    nodes = ring(shards, points)
    places, owners = [p for p, _ in nodes], [s for _, s in nodes]
    cells = 1 << max(12, (4 * len(nodes)).bit_length())  # equal parts of the ring; a node owns those up to its place
    arc_of = [bisect_left(places, (c + 1) * (RING // cells) - 1) % len(nodes) for c in range(cells)]
    place = F.xxhash64(key)
    placed = docs.select(F.struct("*").alias("doc"), place.alias("place"),
                         F.shiftrightunsigned(place, 64 - (cells.bit_length() - 1)).cast("int").alias("cell"))
    found = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}

    # Cells keep their clockwise order; each is an arc of its own that starts at its node.
    counts = [found.get(c, 0) for c in range(cells)]
    by_node = [0] * len(nodes)
    for c, n in enumerate(counts):
        by_node[arc_of[c]] += n
    dealt = allot(by_node, owners, bounds(sum(counts), shards, slack))

    rows, filled, at = [], [0] * shards, [0] * len(nodes)
    for c, n in enumerate(counts):
        node, first = arc_of[c], 0
        while first < n:
            shard, room = dealt[node][at[node]]
            taken = min(n - first, room)
            rows.append((c, first, first + taken, shard, filled[shard] - first))
            filled[shard] += taken
            first += taken
            dealt[node][at[node]] = (shard, room - taken)
            at[node] += room == taken
    spark = docs.sparkSession
    table = spark.createDataFrame(rows, "cell int, first long, stop long, shard int, shift long")

    order = Window.partitionBy("cell").orderBy("place", F.xxhash64("doc"))
    ranked = placed.withColumn("rank", F.row_number().over(order).cast("long") - 1)
    # At most one row for each cell and one more for each shard that fills up.
    return ranked.join(F.broadcast(table), (ranked["cell"] == table["cell"]) & (F.col("rank") >= F.col("first"))
                       & (F.col("rank") < F.col("stop"))).select(
        "doc", "shard", (F.col("rank") + F.col("shift")).alias("slot"))
