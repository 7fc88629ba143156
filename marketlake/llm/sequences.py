"""Pack documents into training sequences of a fixed length with as little padding as possible.

Documents are encoded and stored; only those longer than a sequence are cut. The pieces are dealt at random
into groups of a few thousand sequences, so no group depends on one source or one repeated text, and each group
is packed in one task: best fit first, then a local search. The search exchanges pieces between the emptiest
sequences and fuller ones, one for one, two for one or by moving them, always so that the fuller one gains. That
raises the sum of squared fills until the emptiest sequences are used up. A group wastes less than a sequence
when enough short pieces are about.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm import tokens
from marketlake.session import run_path

GROUP = 4096  # sequences
PIECES = "{key} {type}, piece int, start long, length long, ids binary"


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Pieces of each bin: longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    free: list[list[int]] = [[] for _ in range(size + 1)]  # bins by room left
    rooms = 0  # bit r is set when a bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        enough = rooms >> n
        if enough:
            room = n + (enough & -enough).bit_length() - 1
            b = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, b = size, len(bins)
            bins.append([])
        bins[b].append(i)
        free[room - n].append(b)
        rooms |= 1 << (room - n)
    return bins


def _sums(pieces: list[int], lengths: np.ndarray) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Lengths of no, one and two pieces together, and which they are. Equal lengths stand for each other."""
    pieces = sorted(pieces, key=lengths.__getitem__)
    some = [p for i, p in enumerate(pieces) if i < 2 or lengths[pieces[i - 2]] != lengths[p]]
    sets = [(), *((p,) for p in some), *combinations(some, 2)]
    return np.array([sum(int(lengths[p]) for p in s) for s in sets]), sets


def _exchange(small: list[int], full: list[int], lengths: np.ndarray, room: int) -> int:
    """Make the exchange that moves the most from ``small`` to ``full``; returns how much."""
    (give, given), (take, taken) = _sums(small, lengths), _sums(full, lengths)
    gain = give[:, None] - take
    two = np.array([len(s) == 2 for s in given])[:, None] & np.array([len(s) == 2 for s in taken])
    gain[two | (gain > room)] = 0
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    if gain[i, j] <= 0:
        return 0
    small[:] = [p for p in small if p not in given[i]] + list(taken[j])
    full[:] = [p for p in full if p not in taken[j]] + list(given[i])
    return int(gain[i, j])


def fill_bins(lengths: np.ndarray, size: int, givers: int = 4) -> list[list[int]]:
    """Pieces of each bin, in as few bins as best fit and exchanges reach.

    The ``givers`` emptiest bins give to all fuller ones, until a round changes nothing or no bin can be spared.
    """
    bins = best_fit(lengths, size)
    fewest = -(-int(lengths.sum()) // size)
    moved = True
    while moved and len(bins) > fewest:
        moved = False
        bins.sort(key=lambda b: lengths[b].sum())
        fill = [int(lengths[b].sum()) for b in bins]
        for small in range(min(givers, len(bins))):
            for full in range(len(bins) - 1, small, -1):
                while fill[small] <= fill[full] < size and bins[small]:
                    gain = _exchange(bins[small], bins[full], lengths, size - fill[full])
                    if not gain:
                        break
                    fill[full] += gain
                    fill[small] -= gain
                    moved = True
        bins = [b for b in bins if b]
    return bins


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence of at most ``size`` ids.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that the driver can read. Rows: ``key``, piece (from 0),
    start (ids of the document before the piece), length, ids (little-endian unsigned 32-bit), sequence_id and offset.
    Each document is closed by ``end_id``, which is all that a NULL or empty text gives. Rows are packed one by one:
    missing and repeated keys and equal texts make no difference. Very long texts are cut into full sequences and a
    rest. Other columns of ``docs`` are left out. An empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.worker_object(lambda: tokens.WordEncoder(definition.value), definition.value)
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, rows in tokens.slices(batch["text"]):
                ids, n = encoder.encode(batch["text"].slice(at, rows))
                ids, n = np.insert(ids, np.cumsum(n), end_id).astype("<u4"), n + 1
                pieces = -(-n // size)
                doc = np.repeat(np.arange(rows), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(n[doc] - start, size)
                # Pieces lie one after another in ``ids``, so their lengths are the offsets of an Arrow column.
                ends = np.r_[0, np.cumsum(length) * 4].astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(at, rows).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(length), data, pa.array(place + np.arange(len(doc)))],
                    [key, "piece", "start", "length", "ids", "place"])
                place += len(doc)

    columns = PIECES.format(key=f"`{key}`", type=docs.schema[key].dataType.simpleString())
    path = run_path(spark, "pieces")
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    rows.mapInArrow(cut, columns + ", place long").write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = -(-total // (GROUP * size)) or 1

    def pack(group: tuple, table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins = fill_bins(lengths, size)
        order = np.array([i for b in bins for i in b])
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        first = np.r_[True, np.diff(number) > 0]
        before = np.cumsum(lengths[order]) - lengths[order]
        offset = before - before[first][number]
        packed = table.drop_columns(["place", "group"]).take(pa.array(order))
        sequence = (group[0].as_py() << 32) + number
        return packed.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(pack, columns + ", sequence_id long, offset long")
