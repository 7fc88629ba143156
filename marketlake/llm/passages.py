"""Remove word passages that an earlier document holds already.

A count-min sketch, merged from one per task, first rules out nearly all passages that occur once; only those
it estimates to be repeated are grouped exactly (see ``repeated``), so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.repeated import Windows, by_document, covered, listed_runs, mix, repeated_windows

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LAST = (1 << 63) - 1


def word_units(raw: np.ndarray, ends: np.ndarray, blank: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word: the sum of random numbers that stand for its bytes and their places.

    Words end at the bytes that ``blank`` marks.
    """
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    filled = ~blank[raw]
    opens = filled & np.r_[True, ~filled[:-1]]
    cuts = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(raw))]
    opens[cuts] = filled[cuts]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    place = np.arange(len(raw)) - np.maximum.accumulate(np.where(opens, np.arange(len(raw)), 0))
    codes = mix(raw.astype(np.uint64), place.astype(np.uint64))
    codes[~filled] = 0
    words = mix(np.add.reduceat(codes, starts), np.full(1, 3, np.uint64))
    return words, np.diff(np.r_[0, np.searchsorted(starts, ends)])


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 13, gram: int = 6,
                             bits: int = 28) -> DataFrame:
    """``key``, ``n_words``, ``kept`` (the words left, joined by blanks) and ``n_removed`` of every row.

    A word goes if a window of ``length`` words around it also starts in a row with a smaller ``key``, an integer;
    windows are judged on the input. NULL keys come last. NULL and shorter texts lose nothing. Rows with equal keys,
    or without one, don't count as copies of each other.
    """
    # Keys may be missing or repeated, so they only say which row is earlier.
    texts = docs.select(F.xxhash64(docs[key], docs[text]).alias("doc"),
                        F.coalesce(docs[key].cast("long"), F.lit(LAST)).alias("rank"), docs[text].alias("text"))
    found = repeated_windows(texts, Windows(word_units, length, gram), earlier=True, bits=bits)
    runs = by_document(found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            sizes, start, many = listed_runs(batch["runs"])
            for text, size, stop in zip(batch["text"], sizes, np.cumsum(sizes)):
                part = slice(stop - size, stop)
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                gone = covered(len(words), start[part], many[part], length)
                counts.append((len(words), int(gone.sum())))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if size else b" ".join(words))
            n = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch["rank"], pa.array(kept, pa.binary()).cast(pa.string()), *map(pa.array, n.T)],
                ["rank", "kept", "n_words", "n_removed"])

    cleaned = texts.join(runs, "doc", "left").select("rank", "text", "runs").mapInArrow(
        cut, "rank long, kept string, n_words long, n_removed long")
    return cleaned.select(F.nullif("rank", F.lit(LAST)).alias(key), "kept", "n_words", "n_removed")
