"""Turn documents into token ids and store them in compact blocks, in order of their ids.

A token set is a folder of Parquet files; each row holds a run of documents: their ids and lengths, the packed
token ids (see ``packing``) and the index of the blocks. Parquet is only the container: Spark commits the
files of finished tasks alone, on any store, so a lost executor leaves no half-written file behind.
"""

from __future__ import annotations

import json
import re
import sys
import types
from collections.abc import Callable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm import packing

RUNS = "part int, first long, doc_ids array<long>, lengths array<long>, blocks binary, block_index binary"
RUN_IDS = 1 << 20  # token ids in a row of the set, unless one document has more
MARK = "\x01"
CONTROLS = re.compile("[\x02-\x1f\x7f]")
REMEMBERED = 600_000  # words


class WordTable:
    """Token ids of words; ``encode(words)``, which gives all ids and the number of each word's, sees a word once."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> None:
        self.encode = encode
        self.numbers: dict[str, int] = {}
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def take(self, words: list[str], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` in ``order`` (places, repeats allowed), and how many each has."""
        if len(self.numbers) > REMEMBERED or len(self.ids) > 8 * REMEMBERED:
            # The words learned first are kept: frequent words are learned early.
            keep = len(self.numbers) // 2
            self.numbers = dict(islice(self.numbers.items(), keep))
            self.lengths = self.lengths[:keep]
            self.ids = self.ids[:self.lengths.sum()]
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(numbers < 0)
        if len(unknown):
            # Words of one kind together, as some kinds can be encoded faster.
            kind = np.fromiter((2 * words[i].isascii() + words[i].isalpha() for i in unknown.tolist()), np.int8, len(unknown))
            unknown = unknown[np.argsort(kind, kind="stable")]
            new = [words[i] for i in unknown.tolist()]
            ids, lengths = self.encode(new)
            first = len(self.numbers)
            self.numbers.update(zip(new, range(first, first + len(new))))
            numbers[unknown] = np.arange(first, first + len(new))
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(self.lengths)], pa.int32()), pa.array(self.ids))
        taken = lists.take(pa.array(numbers[order]))
        return taken.flatten().to_numpy(), taken.value_lengths().to_numpy()


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words between single blanks, which of them each word is, and the number of words in each text."""
    lists = pc.split_pattern(texts, " ")
    words = lists.flatten().dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), lists.value_lengths().to_numpy()


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    Right for tokenizers that never join characters across a blank or a line end, which is tested for each
    vocabulary in use. New words are encoded together. Where tokens at the end of a word are spelled differently, they
    show where a word of letters ends; other words have a mark between them.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer, normalizers

        self.tokenizer, self.ascii = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        # Normalising is slow and often means no more than lower case in plain English words.
        letters = "".join(map(chr, range(33, 127)))
        rule = self.tokenizer.normalizer
        self.lower = rule is not None and rule.normalize_str(f"{letters} {letters}") == f"{letters} {letters}".lower()
        if self.lower:
            self.ascii.normalizer = normalizers.Sequence([])
        self.mark = self._ids(MARK)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.words = WordTable(self._learn)

    def _ids(self, text: str) -> list[int]:
        tokenizer = self.tokenizer
        if self.lower and text.isascii() and not CONTROLS.search(text):
            tokenizer, text = self.ascii, text.lower()
        (encoded,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return encoded.ids

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found, at = [], 0
        while at < len(words):
            some = words[at:at + 250]
            at += len(some)
            if some[-1].isalpha() and some[0].isalpha():
                ids = np.array(self._ids(" ".join(some)), np.uint32)
                last = np.flatnonzero(self.last[ids])
                if len(last) == len(some) and last[-1] == len(ids) - 1:
                    found.append((ids, np.diff(last, prepend=-1)))
                    continue
            ids = np.array(self._ids(f" {MARK} ".join(some)), np.uint32)
            marks = np.flatnonzero(ids == self.mark[0])
            if len(self.mark) == 1 and len(marks) == len(some) - 1:
                found.append((np.delete(ids, marks), np.diff(np.r_[-1, marks, len(ids)]) - 1))
            else:  # a word holds the mark
                each = [self._ids(w) for w in some]
                found.append((np.array([i for ids in each for i in ids], np.uint32), np.array([len(ids) for ids in each])))
        return tuple(np.concatenate(part) for part in zip(*found))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another (NULL: none), and the number of ids of each text."""
        words, order, n = split_words(pc.replace_substring(texts.fill_null(""), "\n", " "))
        ids, lengths = self.words.take(words, order)
        return ids, np.diff(np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(n)]])


def worker_object(make: Callable, *key):
    """What ``make`` returned in this Python worker for ``key``, so that tasks profit from the words of earlier ones."""
    # A function that is sent to workers by value gets new globals for each task; modules stay.
    kept = sys.modules.setdefault("marketlake_kept", types.ModuleType("marketlake_kept"))
    if getattr(kept, "key", None) != key:
        kept.key, kept.value = key, make()
    return kept.value


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of all documents to the new folder ``path``, each document closed by ``end_id``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that the driver can read. Documents are in ascending
    order of ``key``, NULL first; rows with equal keys are in order of a hash of their text. A NULL or empty
    text has the end id alone. An empty table gives an empty set.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = worker_object(lambda: WordEncoder(definition.value), definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, counts = [], []
            keys = batch["key"].to_pylist()
            for at in slices(batch["text"]):
                some, n = encoder.encode(batch["text"].slice(*at))
                ends = np.cumsum(n)
                ids.append(np.insert(some, ends, end_id))
                counts.append(n + 1)
            if not ids:
                continue
            all_ids, n = np.concatenate(ids), np.concatenate(counts)
            ends = np.cumsum(n)
            run = (ends - 1) // RUN_IDS
            bounds = np.r_[0, np.flatnonzero(np.diff(run)) + 1, len(n)]
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                start, stop = int(ends[lo] - n[lo]), int(ends[hi - 1])
                blocks, index = packing.pack(all_ids[start:stop])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([first + start], pa.int64()),
                     pa.array([keys[lo:hi]], pa.list_(pa.int64())), pa.array([n[lo:hi]], pa.list_(pa.int64())),
                     pa.array([blocks], pa.binary()), pa.array([index.tobytes()], pa.binary())],
                    ["part", "first", "doc_ids", "lengths", "blocks", "block_index"])
            first += len(all_ids)

    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("tie"))
    rows = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    rows.mapInArrow(encode, RUNS).write.option("compression", "none").parquet(path)


def slices(column: pa.Array, characters: int = 12_000_000) -> Iterator[tuple[int, int]]:
    """(offset, rows) of pieces with about ``characters`` bytes, so that work space stays bounded."""
    size = np.array([len(x.as_buffer() or b"") if x.is_valid else 0 for x in column], np.int64)
    piece = np.cumsum(size) // characters
    bounds = np.r_[0, np.flatnonzero(np.diff(piece)) + 1, len(size)] if len(size) else np.zeros(1, int)
    yield from ((int(a), int(b - a)) for a, b in zip(bounds[:-1], bounds[1:]))


def map_documents(spark: SparkSession, path: str, function, schema: str) -> DataFrame:
    """Read a token set back: ``function(ids)`` gives a document's values for ``schema``.

    Rows have doc_id, start (number of ids of all documents before it), n_tokens, and those values.
    """
    runs = spark.read.schema(RUNS).parquet(path)
    names = [c.split()[0] for c in schema.split(",")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.array(row["lengths"])
                ends = np.cumsum(n)
                ids = packing.unpack(row["blocks"], np.frombuffer(row["block_index"], np.uint32), int(ends[-1]))
                values = list(zip(*(function(ids[e - k:e]) for e, k in zip(ends, n))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(n), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["first"] + ends - n), pa.array(n), *[pa.array(v) for v in values]],
                    ["part", "doc_id", "at", "n_tokens", *names])

    found = runs.mapInArrow(decode, f"part int, doc_id long, at long, n_tokens long, {schema}")
    sizes = runs.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    before = sizes.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    # One row for each partition that the set was written from.
    return found.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", *names)
