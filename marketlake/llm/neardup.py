"""Group near-duplicate documents: MinHash bands propose pairs, sequential Bayesian tests and full sets decide.

Documents are sets of word shingles. Sets that agree in a band of their MinHash signatures are candidates. Their
signatures are compared in batches; a pair is dropped as soon as its similarity is almost certainly below the
threshold, and the others are confirmed on the full sets.

A band's bucket may hold very many documents. So first each member is compared with one leader of its bucket,
the member with most companions; that joins most copies. Then members of different groups are compared, in
blocks of limited size that give back only the links that join groups. No pair of a bucket is left out, unless
both are in one group already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.passages import word_units
from marketlake.llm.repeated import mix, text_pieces
from marketlake.session import run_path

BANDS, ROWS = 40, 6  # a pair of similarity 0.8 shares no band with a chance of 5 in a million
HASHES = BANDS * ROWS
BATCH = 40  # hashes compared before each test
BLOCK_MEMBERS, BLOCK_ITEMS = 2000, 1_000_000  # members of a bucket, and their shingles, in a block
_random = np.random.default_rng(20)
FACTORS = (_random.integers(0, 2**31, HASHES, dtype=np.uint32) * 2 + 1)[:, None]
SHIFTS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)[:, None]


def shingles(raw: np.ndarray, ends: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles, as hashes; A-Z count as lower case.

    A text with fewer words than ``size`` has one shingle, all its words; one without words has none.
    """
    lower = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    words, n = word_units(lower, ends)
    out = []
    for stop, count in zip(np.cumsum(n).tolist(), n.tolist()):
        own, width = words[stop - count:stop], min(size, count)
        total = np.full(max(count - width + 1, 0) if count else 0, width, np.uint64)
        for k in range(width):
            total = mix(total, own[k:k + len(total)])
        out.append(np.unique(total))
    return out


def signature(items: np.ndarray) -> np.ndarray:
    """MinHash values, 16 bits of each."""
    low = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 4096):
        least = np.minimum(least, (low[i:i + 4096] * FACTORS + SHIFTS).min(axis=1))
    return (least >> np.uint32(8)).astype(np.uint16)


def fewest_matches(threshold: float, miss: float) -> list[int]:
    """After each batch, the fewest equal hashes with which a pair stays.

    With a flat prior, m of n equal hashes leave the chance P(Binomial(n + 1, threshold) <= m) that the
    similarity is ``threshold`` or more; pairs with a chance below ``miss`` are dropped.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def plausible(one: np.ndarray, others: np.ndarray, fewest: list[int]) -> np.ndarray:
    """Places of the signatures in ``others`` that may reach the threshold with ``one``, most equal first."""
    left, equal = np.arange(len(others)), np.zeros(len(others), np.int64)
    for i, least in enumerate(fewest):
        part = slice(i * BATCH, (i + 1) * BATCH)
        equal = equal + (others[left, part] == one[part]).sum(axis=1)
        left, equal = left[equal >= least], equal[equal >= least]
        if not len(left):
            break
    return left[np.argsort(-equal, kind="stable")]


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    same = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * same >= percent * (len(x) + len(y) - same)


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80,
                          miss: float = 1e-6) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row; groups are linked through similar pairs.

    Two texts are linked if their sets of ``size``-word shingles share ``percent`` of their union. The component is
    the least ``key`` (an integer) that links lead to. NULL and empty texts have no shingles and are linked with
    nothing, nor are rows with a NULL key. Rows with equal sets are one node, however many there are.
    """
    spark = docs.sparkSession
    path = run_path(spark, "near-duplicates")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def sets_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for raw, ends in text_pieces(batch["text"]):
            yield from shingles(raw, ends, size)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), int((s.sum() + np.uint64(len(s))).view(np.int64)), signature(s).tobytes()) for s in sets_of(batch)]
            n, ids, signatures = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(n, pa.int32()), pa.array(ids, pa.int64()),
                                              pa.array(signatures, pa.binary())], ["doc", "n", "node", "signature"])

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            s = _signatures(batch["signature"]).reshape(len(batch), BANDS, ROWS).astype(np.uint64)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(batch), 1))
            for r in range(ROWS):
                keys = mix(keys, s[:, :, r])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(batch["node"].to_numpy(), BANDS)),
                 pa.array(np.repeat(batch["n"].to_numpy(), BANDS))], ["band", "node", "n"])

    texts = docs.select(docs[key].cast("long").alias("doc"), docs[text].alias("text"))
    signed = store(texts.mapInArrow(sign, "doc long, n int, node long, signature binary"), "signatures")

    # Buckets that hold different sets.
    rows = signed.where("n > 0 and doc is not null").select("node", "n", "signature").mapInArrow(bands, "band long, node long, n int")
    shared = rows.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = store(rows.join(shared.select("band"), "band").distinct(), "members")

    # Full sets, once for each node in such a bucket.
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in sets_of(batch)]
            yield pa.RecordBatch.from_arrays([batch["node"], batch["signature"], pa.array(sets, pa.binary())],
                                             ["node", "signature", "items"])

    one = signed.join(members.select("node").distinct(), "node").groupBy("node").agg(F.min_by("signature", "doc").alias("signature"),
                                                                                    F.min("doc").alias("doc"))
    full = store(texts.join(one, "doc").mapInArrow(collect, "node long, signature binary, items binary"), "sets")

    fewest = fewest_matches(percent / 100, miss)
    close = lambda a, b: (100 * F.least(a, b) >= percent * F.greatest(a, b))

    def confirm(pairs: DataFrame) -> DataFrame:
        def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = []
                for s, t, x, y in zip(batch["s"], batch["t"], batch["x"], batch["y"]):
                    s, t = np.frombuffer(s.as_buffer(), np.uint16), np.frombuffer(t.as_buffer(), np.uint16)
                    if good.append(False) or not len(plausible(s, t[None, :], fewest)):
                        continue
                    x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                    good[-1] = similar(x, y, percent)
                yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

        left = full.select(F.col("node").alias("a"), F.col("signature").alias("s"), F.col("items").alias("x"))
        right = full.select(F.col("node").alias("b"), F.col("signature").alias("t"), F.col("items").alias("y"))
        return pairs.join(left, "a").join(right, "b").select("a", "b", "s", "t", "x", "y").mapInArrow(test, "a long, b long")

    # First each member with its bucket's leader.
    sizes = members.groupBy("band").agg(F.count("*").alias("size"))
    sized = members.join(sizes, "band")
    ranked = sized.join(sized.groupBy("node").agg(F.sum("size").alias("company")), "node")
    leaders = ranked.groupBy("band").agg(F.max(F.struct("company", "node", "n")).alias("leader"))
    pairs = members.join(leaders, "band").where((F.col("node") != F.col("leader.node")) & close(F.col("n"), F.col("leader.n")))
    pairs = pairs.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct()
    links = store(confirm(pairs), "leader-links")
    groups = components(links)

    # Then members of different groups, block by block.
    labelled = members.join(groups, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")
    mixed = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                         F.count("*").alias("size"), F.sum("n").alias("items")).where("low < high")
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK_MEMBERS), F.ceil(F.col("items") / BLOCK_ITEMS)).cast("int")
    placed = labelled.join(mixed.select("band", blocks.alias("blocks")), "band").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "label", "n")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch[c].to_pylist() for c in (*order, "own", "node", "label", "n", "signature", "items")))

        for (_, i, j), members in groupby(rows(), lambda r: r[:3]):
            _, _, _, own, node, label, n, signatures, items = zip(*members)
            own, node, label, n = map(np.array, (own, node, label, n))
            signatures = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(node), -1)
            items = [np.frombuffer(x, np.uint64) for x in items]
            found = []
            for k in np.flatnonzero(own == i).tolist():
                near = (own == j) & (label != label[k]) & (100 * np.minimum(n, n[k]) >= percent * np.maximum(n, n[k]))
                near = np.flatnonzero(near & (node > node[k]) if i == j else near)
                for m in near[plausible(signatures[k], signatures[near], fewest)].tolist():
                    if label[m] != label[k] and similar(items[k], items[m], percent):
                        found.append((node[k], node[m]))
                        label[label == label[m]] = label[k]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    order = ["band", "i", "j"]
    placed = placed.join(full, "node").repartition(*order).sortWithinPartitions(*order).select(
        *order, "own", "node", "label", "n", "signature", "items")
    more = store(placed.mapInArrow(compare, "a long, b long").distinct(), "other-links")
    if not more.isEmpty():
        groups = components(links.union(more))

    # The least key of each group, through its nodes.
    known = signed.where("n > 0 and doc is not null")
    nodes = known.groupBy("node").agg(F.min("doc").alias("least")).join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = nodes.join(least, "component").select("node", "component_id")
    grouped = known.join(ids, "node").select("doc", "n", "component_id")
    alone = signed.where("n = 0 or doc is null").select("doc", "n", F.col("doc").alias("component_id"))
    return grouped.unionAll(alone).select(F.col("doc").alias(key), F.col("n").cast("long").alias("n_shingles"), "component_id")


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), np.uint16)
