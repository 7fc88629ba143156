"""Align two tokenizers' tokens of the same texts and find which of their ids stand for each other.

Both token lists of a text spell the same bytes. Where both have a token that ends at the same byte, the text is cut;
the tokens between two cuts form a group, and each token of one tokenizer is linked to each of the other in its
group. To find the cuts, the two sorted lists of ends are merged: binary searches along diagonals divide the merge into
pieces of equal work, whatever the texts are, each piece finds the ends that both lists hold, and groups that reach
over the edge of a piece are put together from the pieces' cuts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from marketlake.llm.tokens import WordTable, slices, split_words, worker_object

PIECE = 1 << 16  # ends in a piece of the merge
PAIR = 1 << 20  # more than the ids of a vocabulary; a batch has fewer than 2^23 texts
LINKED = 1 << 22  # links that are written out at a time


def merge_path(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many of the first ``steps`` elements of the merge come from ``a``; equal ones come from ``a`` first."""
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        i, j = np.minimum(middle, len(a) - 1), np.clip(steps - middle - 1, 0, len(b) - 1)
        from_a = open_ & (a[i] <= b[j])
        low = np.where(from_a, middle + 1, low)
        high = np.where(open_ & ~from_a, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both hold. Both are ascending without repeats."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    steps = np.r_[0:len(a) + len(b):piece, len(a) + len(b)]
    i = merge_path(a, b, steps)
    j = steps - i
    found = []
    for a0, a1, b0, b1 in zip(i[:-1], i[1:], j[:-1], j[1:]):
        # An end may lie on both sides of an edge: the piece that has it in ``a`` also looks at the next of ``b``.
        part = b[b0:b1 + 1]
        at = np.searchsorted(part, a[a0:a1])
        same = np.flatnonzero(part[np.minimum(at, len(part) - 1)] == a[a0:a1]) if len(part) else np.zeros(0, np.int64)
        found.append((a0 + same, b0 + at[same]))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


class Vocabulary:
    """A tokenizer that reads a text with a blank before it: ``encode`` gives ids, ``spelled`` the bytes of each id.

    A text is encoded at once or word by word, whichever is sure to give the ids of the whole text.
    """

    def __init__(self, spelled: list[bytes], encode: Callable[[str], list[int]], last: str) -> None:
        self.spelled, self.encode = spelled, encode
        self.lengths = np.array([len(s) for s in spelled])
        # Each id as text: with a comma, with ``last`` (at the end of its side of a group), and alone (end of a text).
        self.written = pa.array([str(i) + end for end in (",", last, "") for i in range(len(spelled))])
        self.words = WordTable(self._learn)

    def _spell(self, text: str) -> list[int]:
        """The ids of a text; none where their bytes differ from it."""
        ids = self.encode(text)
        return ids if b"".join(map(self.spelled.__getitem__, ids)) == b" " + text.encode() else []

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found, lengths = [], []
        for i in range(0, len(words), 500):
            some = words[i:i + 500]
            ids = np.array([], np.int64)
            if all(w and not w[0].isspace() and not w[-1].isspace() for w in some):
                ids = np.array(self._spell(" ".join(some)), np.int64)
            ends = np.cumsum([len(w.encode()) + 1 for w in some])
            n = np.searchsorted(np.cumsum(self.lengths[ids]), ends, side="right")
            if not len(ids) or (np.cumsum(self.lengths[ids])[n - 1] != ends).any():
                each = [self._spell(w) for w in some]
                ids, n = np.array([i for ids in each for i in ids], np.int64), np.cumsum([len(ids) for ids in each])
            found.append(ids.astype(np.uint32))
            lengths.append(np.diff(n, prepend=0))
        return np.concatenate(found), np.concatenate(lengths)


def byte_level(definition: str) -> Vocabulary:
    """A byte-level ``tokenizers`` vocabulary."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # Printable bytes stand for themselves; the others are numbered from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    spelled = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        spelled[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()

    def encode(text: str) -> list[int]:
        (encoded,) = tokenizer.encode_batch_fast([" " + text], add_special_tokens=False)
        return encoded.ids

    return Vocabulary(spelled, encode, "|")


def piece_level(model: bytes) -> Vocabulary:
    """A ``sentencepiece`` vocabulary, which puts the blank before each text itself."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)

    def spell(piece: str) -> bytes:
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    spelled = [spell(processor.id_to_piece(i)) for i in range(processor.get_piece_size())]
    return Vocabulary(spelled, lambda text: processor.encode(text, num_threads=1), ";")


# Neither kind of vocabulary joins characters across a single blank, but both may join several blanks.
JOINED_BLANKS = r"^ |  |[\s\pZ\x1c-\x1f\x{85}] ([\s\pZ\x1c-\x1f\x{85}]|$)| $"


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts`` rows of each index: the index and the place among its rows."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def _repeats(ids: np.ndarray, size: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and how often it occurs there. Only in ``long`` groups are equal ids put together."""
    group = np.repeat(np.arange(len(size)), size)
    key, n = group * PAIR + ids, np.ones(len(ids), np.int64)
    if long.any():
        merged, times = np.unique(key[long[group]], return_counts=True)
        key, n = np.r_[key[~long[group]], merged], np.r_[n[~long[group]], times]
        order = np.argsort(key // PAIR, kind="stable")
        key, n = key[order], n[order]
    return key // PAIR, key % PAIR, n


def _sums(key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their ``n``."""
    if (n == 1).all():
        return np.unique(key, return_counts=True)
    distinct, place = np.unique(key, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, place, n)
    return distinct, total


class Alignment:
    """The tokens of some texts, one after another, with their groups."""

    def __init__(self, texts: pa.Array, a: Vocabulary, b: Vocabulary) -> None:
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, JOINED_BLANKS).to_numpy(zero_copy_only=False)
        words, order, n = split_words(pc.if_else(pa.array(whole), "", texts))
        # A text that must be encoded at once is a word of its own.
        rows = np.flatnonzero(whole)
        order = order.copy()
        order[(np.cumsum(n) - n)[rows]] = len(words) + np.arange(len(rows))
        words += texts.take(pa.array(rows)).to_pylist()
        word_text = np.repeat(np.arange(len(n)), n)
        sides = [v.words.take(words, order) for v in (a, b)]
        wrong = np.zeros(len(n), bool)
        for _, length in sides:
            wrong[word_text[length == 0]] = True
        wrong |= pc.equal(texts, "").to_numpy(zero_copy_only=False)
        ids, counts = [], []
        for found, length in sides:
            text = np.repeat(word_text, length)
            ids.append(found[~wrong[text]].astype(np.int64))
            counts.append(np.where(wrong, 0, np.bincount(text, minlength=len(n))))
        (self.a, self.b), (self.n_a, self.n_b) = ids, counts
        # Texts lie one after another, so each ends with a cut and no group reaches from one into the next.
        cut_a, cut_b = common_ends(np.cumsum(a.lengths[self.a]), np.cumsum(b.lengths[self.b]))
        self.size_a, self.size_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
        self.last_a, self.last_b = cut_a, cut_b
        ends = np.searchsorted(cut_a, np.cumsum(self.n_a) - 1, side="right")
        self.n_groups = np.diff(ends, prepend=0)
        self.text = np.repeat(np.arange(len(n)), self.n_groups)

    def written(self, a: Vocabulary, b: Vocabulary) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        # Every token's text in order of the groups; what they spell together is the answer for all texts.
        parts = np.empty(len(self.a) + len(self.b), np.int64)
        ids_a, ids_b = self.a.copy(), self.b + len(a.written)
        ids_a[self.last_a] += len(a.spelled)
        ids_b[self.last_b] += len(b.spelled)
        ids_b[np.cumsum(self.n_b)[self.n_b > 0] - 1] += len(b.spelled)
        parts[np.arange(len(ids_a)) + np.repeat(self.last_b + 1 - self.size_b, self.size_a)] = ids_a
        parts[np.arange(len(ids_b)) + np.repeat(self.last_a + 1, self.size_b)] = ids_b
        spelled = pa.concat_arrays([a.written, b.written]).take(pa.array(parts))
        _, offsets, data = spelled.buffers()
        ends = np.frombuffer(offsets, np.int32)[np.r_[0, np.cumsum(self.n_a + self.n_b)]]
        return pa.Array.from_buffers(pa.string(), len(self.n_a), [None, pa.py_buffer(ends), data])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's linked pairs of ids (a * PAIR + b), how often each is linked, and the number of pairs per text."""
        long = self.size_a * self.size_b > 64
        (group, x, nx), (group_b, y, ny) = _repeats(self.a, self.size_a, long), _repeats(self.b, self.size_b, long)
        size = np.bincount(group_b, minlength=len(long))
        first = np.cumsum(size) - size
        # Each id of ``a`` meets all ids of ``b`` in its group.
        part = np.cumsum(size[group]) // LINKED
        edges = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(group)]
        keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for lo, hi in zip(edges[:-1], edges[1:]):
            left, nth = _spread(size[group[lo:hi]])
            left += lo
            right = first[group[left]] + nth
            key, n = _sums(self.text[group[left]] * PAIR ** 2 + x[left] * PAIR + y[right], nx[left] * ny[right])
            keys.append(key)
            times.append(n)
        # A text may lie in several parts.
        key, n = (keys[-1], times[-1]) if len(keys) <= 2 else _sums(np.concatenate(keys), np.concatenate(times))
        return key % PAIR ** 2, n, np.bincount(key // PAIR ** 2, minlength=len(self.n_a))


ALIGNED = ("{key} {type}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, "
           "times array<long>, part long")


def align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's tokens in two vocabularies, put into groups that spell the same bytes.

    ``byte_tokenizer`` is a byte-level ``tokenizers`` JSON file (A), ``piece_tokenizer`` a ``sentencepiece`` model (B);
    the driver reads both. Rows: ``key``, n_a, n_b, n_groups, groups (``a1,a2|b1;a3|b2,b3``), n_links, pairs (each
    distinct linked pair as a * 2^20 + b), times (how often each is linked) and part, a number shared by a few
    documents that were aligned together. Texts that are NULL or empty, or that a tokenizer cannot spell, have no
    tokens. Rows are aligned one by one, so missing and repeated keys make no difference, and other columns are left
    out. A very long text is held by one task, its links in pieces.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_tokenizer, encoding="utf-8") as f, open(piece_tokenizer, "rb") as g:
        files = context.broadcast((f.read(), g.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = worker_object(lambda: (byte_level(files.value[0]), piece_level(files.value[1])), *files.value)
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, rows in slices(batch["text"], 2_000_000):
                found = Alignment(batch["text"].slice(at, rows), a, b)
                pairs, times, n = found.links()
                ends = pa.array(np.r_[0, np.cumsum(n)], pa.int32())
                links = np.bincount(found.text, found.size_a * found.size_b, minlength=rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(at, rows), pa.array(found.n_a), pa.array(found.n_b), pa.array(found.n_groups),
                     pa.array(links), found.written(a, b), pa.ListArray.from_arrays(ends, pairs),
                     pa.ListArray.from_arrays(ends, times), pa.array(np.full(rows, part))],
                    [key, "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times", "part"])
                part += 1

    schema = ALIGNED.format(key=f"`{key}`", type=docs.schema[key].dataType.simpleString())
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Every linked pair with the number of documents that hold it, and whether no pair with the same A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    same = Window.partitionBy(F.shiftright("pair", 20))  # at most one row for each id of B
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(same))


def rate_links(aligned: DataFrame, key: str = "doc_id") -> DataFrame:
    """``aligned`` (stored, as it is read twice) with n_best, the links whose pair is the best for its A id, and count_sum.

    Both use how many documents hold a pair. The counts come back once for each part, not for each document.
    """
    wanted = aligned.select(F.col("part").alias("of"), F.explode("pairs").alias("pair")).distinct()
    counts = wanted.join(count_pairs(aligned), "pair")
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "part")]

    def rate(docs: pa.Table, counts: pa.Table) -> pa.Table:
        pair = counts["pair"].to_numpy()
        order = np.argsort(pair)
        documents, best = counts["documents"].to_numpy()[order], counts["best"].to_numpy()[order]
        lists, times = docs["pairs"].combine_chunks(), docs["times"].combine_chunks().flatten().to_numpy()
        at = np.searchsorted(pair[order], lists.flatten().to_numpy())
        doc = np.repeat(np.arange(len(docs)), lists.value_lengths().to_numpy())
        sums = []
        for value in (best[at], documents[at]):
            total = np.zeros(len(docs), np.int64)
            np.add.at(total, doc, times * value)
            sums.append(pa.array(total))
        return docs.select(kept).append_column("n_best", sums[0]).append_column("count_sum", sums[1])

    schema = StructType([aligned.schema[c] for c in kept]).add("n_best", "long").add("count_sum", "long")
    return aligned.groupBy("part").cogroup(counts.groupBy("of")).applyInArrow(rate, schema)
