"""Remove long byte strings that occur more than once in the corpus.

Suffixes are not sorted. Every string of the asked length is hashed where it stands, and only those whose least
short gram occurs several times are compared across the corpus (see ``repeated``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.repeated import Windows, by_document, covered, listed_runs, mix, repeated_windows, text_bytes

CODES = mix(np.arange(256, dtype=np.uint64), np.full(1, 1, np.uint64))


def byte_units(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return CODES[raw], np.diff(np.r_[0, ends])


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200,
                          gram: int = 128, bits: int = 27) -> DataFrame:
    """``key``, ``n_bytes``, ``kept`` (the bytes left), ``n_removed`` and ``n_spans`` of every row.

    A byte goes if a string of ``length`` bytes around it starts anywhere else too, in the same text or another;
    strings overlap freely and are judged on the input. All copies go. NULL and shorter texts stay as they are
    (NULL: no bytes). Repeated rows count as copies of each other.
    """
    rows = docs.select(docs[key].alias("key"), F.xxhash64(docs[key], docs[text]).alias("doc"), docs[text].alias("text"))
    found = repeated_windows(rows, Windows(byte_units, length, gram), bits=bits)
    runs = by_document(found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            raw, ends = text_bytes(batch["text"])
            sizes, start, many = listed_runs(batch["runs"])
            for i, stop in enumerate(np.cumsum(sizes)):
                part = slice(stop - sizes[i], stop)
                own = raw[ends[i - 1] if i else 0:ends[i]]
                gone = covered(len(own), start[part], many[part], length)
                kept.append(own[~gone].tobytes())
                counts.append((len(own), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())))
            n = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(kept, pa.binary()), *map(pa.array, n.T)],
                                             ["key", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema[key].dataType.simpleString()
    return rows.join(runs, "doc", "left").mapInArrow(
        cut, f"key {kind}, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("key", key)

