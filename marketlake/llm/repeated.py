"""Find windows of consecutive units (bytes or words) that occur more than once in a corpus.

Comparing every window would move many times the corpus. Instead each window is represented by its minimizer:
of the short grams inside the window, the one with the least hash. Equal windows have equal minimizers at
equal places, so windows can only be repeated where the minimizer is. Three steps narrow the search:

1. A count-min sketch of the minimizers, merged over all partitions, overestimates how often each occurs.
   Runs of windows whose minimizer is estimated to be unique end here; no repeated window is lost.
2. The other runs (neighbouring windows with one minimizer) are grouped by it exactly. Runs that equal another
   are settled, with all their windows at once.
3. Of groups with differing runs, one run of each kind remains; their windows are grouped one by one.

A gram's identifier comes from the identifiers of its two halves, beginning with single units: each doubling
refines the groups by the identifier found at a later offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import run_path

RUNS = "start int, length int, gram long, content long"
WINDOWS = "start int, gram long"
TOP = np.uint64(2**64 - 1)
PIECE = 400_000  # units handled at once


@dataclass(frozen=True)
class Windows:
    """``units`` turns the bytes of some texts, and where each ends, into one array of hashes and units per text."""

    units: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    length: int
    gram: int


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of pairs."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0x7F4A7C15D6E8FEB8))
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def identifiers(units: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length (ascending) the identifier of the gram that starts at each place."""
    out, ids, n = [], units, 1
    for length in lengths:
        while 2 * n <= length:
            ids, n = mix(ids[:-n], ids[n:]) if len(ids) > n else ids[:0], 2 * n
        rest = length - n
        out.append(mix(ids[:-rest], ids[rest:]) if 0 < rest < len(ids) else ids[:0] if rest else ids)
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, from running minima of blocks, forwards and backwards."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, TOP)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts, and where each text ends in them; NULL has none."""
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets[1:] - offsets[0]


def text_pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As ``text_bytes``, for a few texts at a time."""
    raw, ends = text_bytes(column)
    part = ends // PIECE
    first = done = 0
    for stop in np.r_[np.flatnonzero(np.diff(part)) + 1, len(ends)] if len(ends) else []:
        yield raw[done:ends[stop - 1]], ends[first:stop] - done
        first, done = stop, ends[stop - 1]


def pieces(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    """(batch, first row, units, units per row) of a few rows at a time."""
    for batch in batches:
        first = 0
        for raw, ends in text_pieces(batch["text"]):
            yield batch, first, *windows.units(raw, ends)
            first += len(ends)


def runs_of(units: np.ndarray, n: np.ndarray, windows: Windows):
    """Runs of windows with one minimizer: row, start within the row, length, gram, and all windows' identifiers."""
    w = windows.length
    empty = np.zeros(0, np.int64)
    if len(units) < w:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64), empty
    gram, whole = identifiers(units, windows.gram, w)
    # Half hash, half place: the least is also the leftmost, so equal windows that overlap stay apart.
    placed = gram & np.uint64(0xFFFFFFFF00000000) | np.arange(len(gram), dtype=np.uint64)
    least = (sliding_min(placed, w - windows.gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = np.cumsum(n) - n
    row = np.repeat(np.arange(len(n)), np.maximum(n - w + 1, 0))
    inside = np.arange(len(row)) - np.repeat(np.cumsum(np.maximum(n - w + 1, 0)) - np.maximum(n - w + 1, 0),
                                             np.maximum(n - w + 1, 0))
    at = begin[row] + inside
    if not len(at):
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64), empty
    least = least[at]
    first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (row[1:] != row[:-1])])
    length = np.diff(np.r_[first, len(at)])
    return row[first], inside[first], length, gram[least[first]], whole, at[first]


def sketch(docs: DataFrame, windows: Windows, bits: int) -> np.ndarray:
    """Two arrays of 2**bits flags: cells that at least two minimizers of the corpus fall into.

    Each task counts its own minimizers and sends, per block of cells, which were hit once and which more
    often. The merged table has a fixed size, whatever the corpus holds: 2**bits / 4 bytes.
    """
    block = min(bits, 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            grams = np.concatenate(waiting) if waiting else np.zeros(0, np.uint64)
            waiting.clear()
            for salt in range(2):
                cells, times = np.unique(cell(grams, salt, bits), return_counts=True)
                codes = (cells.astype(np.uint32) & np.uint32((1 << block) - 1)) | ((times > 1).astype(np.uint32) << np.uint32(31))
                number = cells >> block
                first = np.flatnonzero(np.r_[True, number[1:] != number[:-1]]) if len(cells) else []
                parts = np.split(codes, first[1:]) if len(cells) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([salt << 16 | int(number[f]) for f in first], pa.int32()),
                     pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "cells"])

        held = 0
        for _, _, units, n in pieces(batches, windows):
            waiting.append(runs_of(units, n, windows)[3])
            held += len(waiting[-1])
            if held > 4_000_000:
                yield from flush()
                held = 0
        yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, times = None, np.zeros(1 << block, np.uint8)

        def merged() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([np.packbits(times > 1).tobytes()])],
                                              ["block", "flags"])

        for batch in batches:
            for now, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                if now != number and number is not None:
                    yield merged()
                    times[:] = 0
                number = now
                codes = np.frombuffer(cells.as_buffer(), np.uint32)
                at = codes & np.uint32((1 << block) - 1)
                times[at] = np.minimum(times[at] + 1 + (codes >> np.uint32(31)).astype(np.uint8), 2)
        if number is not None:
            yield merged()

    flags = np.zeros((2, (1 << bits) // 8), np.uint8)
    found = docs.select("text").mapInArrow(count, "block int, cells binary").repartition("block").sortWithinPartitions(
        "block").mapInArrow(merge, "block int, flags binary")
    for r in found.toLocalIterator():
        at = (r["block"] & 0xFFFF) * ((1 << block) // 8)
        flags[r["block"] >> 16, at:at + (1 << block) // 8] = np.frombuffer(r["flags"], np.uint8)
    return flags


def cell(grams: np.ndarray, salt: int, bits: int) -> np.ndarray:
    return (mix(grams, np.full(1, salt + 1, np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def repeated_windows(docs: DataFrame, windows: Windows, earlier: bool = False, bits: int = 27) -> DataFrame:
    """Runs of windows that occur elsewhere: ``doc``, ``start`` and ``length`` (in windows).

    ``docs`` has ``doc`` (a number of its own for each text) and ``text``. With ``earlier``, only windows count that
    also occur in a document with a smaller ``rank``, a further column; otherwise any other occurrence counts, in the same text too. ``bits`` sets
    the size of the sketch; a sketch too small for the corpus sends more runs on to the exact steps but changes
    no result.
    """
    names = ["doc", "rank"] if earlier else ["doc"]
    typed = "".join(f"{n} long, " for n in names)
    flags = docs.sparkSession.sparkContext.broadcast(sketch(docs, windows, bits).tobytes())

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(flags.value, np.uint8).reshape(2, -1)
        for batch, first, units, n in pieces(batches, windows):
            row, start, length, gram, whole, at = runs_of(units, n, windows)
            often = np.ones(len(gram), bool)
            for salt in range(2):
                c = cell(gram, salt, bits)
                often &= (table[salt][c >> 3] >> (7 - (c & 7)).astype(np.uint8)) & 1 == 1
            row, start, length, gram, at = (x[often] for x in (row, start, length, gram, at))
            content = mix(whole[at], whole[at + length - 1]) + length.astype(np.uint64)
            yield _batch(batch, names, first, row, start=start.astype(np.int32), length=length.astype(np.int32),
                         gram=gram.view(np.int64), content=content.view(np.int64))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of the runs listed in each row, one by one."""
        for batch, first, units, n in pieces(batches, windows):
            (whole,) = identifiers(units, windows.length)
            count = np.maximum(n - windows.length + 1, 0)
            per_row, start, length = listed_runs(batch["runs"].slice(first, len(n)))
            row = np.repeat(np.repeat(np.arange(len(n)), per_row), length)
            start = np.repeat(start - np.cumsum(length) + length, length) + np.arange(int(length.sum()))
            good = start < count[row]
            row, start = row[good], start[good]
            ids = whole[(np.cumsum(n) - n)[row] + start]
            yield _batch(batch, names, first, row, start=start.astype(np.int32), gram=ids.view(np.int64))

    # Read three times below, so it is written once; it holds runs of repeated text only.
    path = run_path(docs.sparkSession, "repeated-runs")
    _known(docs.select(*names, "text").mapInArrow(runs, typed + RUNS), earlier).write.parquet(path)
    known = docs.sparkSession.read.parquet(path)
    mixed = known.where(~F.col("same"))
    kinds = mixed.groupBy("content").agg(F.count("*").alias("times"), F.min(F.struct("rank") if earlier else F.struct("doc", "start")).alias("first"))
    mixed = mixed.join(kinds, "content")
    settled = F.col("first.rank") < F.col("rank") if earlier else F.col("times") > 1
    remains = ~settled if earlier else F.col("first") == F.struct("doc", "start")
    open_runs = by_document(mixed.where(remains))
    # All columns take part, so that a caller who joins the same rows again shares this shuffle of the texts.
    singles = _known(docs.join(open_runs, "doc").mapInArrow(single, typed + WINDOWS), earlier)
    columns = ["doc", "start", "length"]
    return known.where("same and repeated").select(columns).unionAll(mixed.where(settled).select(columns)).unionAll(singles.where("repeated").select(columns))


def by_document(runs: DataFrame) -> DataFrame:
    """All runs of each ``doc`` in a list ``runs``, each as one number: start * 2**32 + length."""
    return runs.groupBy("doc").agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("length")).alias("runs"))


def listed_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From the lists of ``by_document``: runs per row, and all starts and lengths."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.array([len(x) if x.is_valid else 0 for x in column], np.int64)
    return sizes, flat >> 32, flat & 0xFFFFFFFF


def covered(size: int, start: np.ndarray, length: np.ndarray, width: int) -> np.ndarray:
    """Which of ``size`` units lie in a window, ``width`` wide, of the runs."""
    edges = np.bincount(np.minimum(start, size), minlength=size + 1) - np.bincount(
        np.minimum(start + length + width - 1, size), minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def _batch(batch: pa.RecordBatch, names: list[str], first: int, row: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """``columns``, after the columns ``names`` of the rows that they belong to."""
    own = [batch[n].to_numpy(zero_copy_only=False)[first + row] if len(row) else np.zeros(0, np.int64) for n in names]
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in own), *map(pa.array, columns.values())],
                                      [*names, *columns])


def _known(runs: DataFrame, earlier: bool) -> DataFrame:
    """Runs whose gram occurs elsewhere; ``same`` if all runs of the gram are equal, ``repeated`` if this one counts.

    Single windows come without ``length`` and ``content``. Counting first, with partial sums in each task, and
    joining the few repeated grams back leaves no group of equal runs to one task.
    """
    single = "content" not in runs.columns
    sums = [F.count("*").alias("times")]
    if earlier:
        sums.append(F.min("rank").alias("least"))
    if not single:
        sums += [F.min("content").alias("low"), F.max("content").alias("high")]
    groups = runs.groupBy("gram").agg(*sums).where("times > 1")
    same = F.lit(True) if single else F.col("low") == F.col("high")
    groups = groups.select("gram", same.alias("same"), *(["least"] if earlier else []))
    counts = F.col("least") < F.col("rank") if earlier else F.lit(True)
    length = F.lit(1).alias("length") if single else F.col("length")
    content = [] if single else ["content"]
    rank = ["rank"] if earlier else []
    return runs.join(groups, "gram").select("doc", *rank, "start", length, *content, "same", counts.alias("repeated"))
