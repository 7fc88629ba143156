"""Find passages of test items in training texts.

The items form an inverted index with BM25 weights. Every passage of every document is a query; upper bounds
per block of items (block-max) leave out the blocks that cannot reach the threshold, and the retrieved items
are confirmed by the overlap of their question and of their answer with the document. Words count for a question
if they follow each other in its order, so single words may be changed, added or missing.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PUNCTUATION = ".,;:!?\"'()[]{}<>#*$%&|-–—«»¿¡…"
HITS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
GRAM = 5
BLOCK = 8
TABLE = 1 << 22  # cells of the table of passages by blocks of items that is filled at a time


def terms(text: str) -> list[str]:
    """Lower-case words without punctuation at their ends."""
    return [w for w in (x.strip(PUNCTUATION) for x in text.lower().split()) if w]


def split_item(text: str) -> tuple[list[str], list[str]]:
    """Question and answer: the answer is the last sentence; an item of one sentence is all question."""
    parts = [terms(p) for p in re.split(r"(?<=[.?!:])\s+|\n", text)]
    parts = [p for p in parts if p]
    if len(parts) < 2:
        return (parts[0] if parts else []), []
    return [w for p in parts[:-1] for w in p], parts[-1]


def grams(words: list[str]) -> set[tuple[str, ...]]:
    n = min(GRAM, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def aligned(item: list[int], words: list[int]) -> int:
    """The most words of ``item`` that occur in ``words`` in the same order, whatever stands between them.

    The bits of a whole number hold one row of the table of longest common subsequences.
    """
    places: dict[int, int] = defaultdict(int)
    for i, w in enumerate(item):
        places[w] |= 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        if w in places:
            here = row & places[w]
            row = (row + here) | (row - here)
    return len(item) - (row & full).bit_count()


class ItemIndex:
    """BM25 index of items of similar length; an item's weights are divided by their sum, so a score is the share found.

    ``frequency`` (of each term), ``many`` and ``mean`` (number of items and their mean length) describe all items, also
    those of other indexes, so an item's score doesn't depend on how they are divided.
    """

    def __init__(self, parts: list[tuple[int, list[str], list[str]]], frequency: dict[str, int], many: int, mean: float,
                 vocabulary: dict[str, int], least: float, k1: float = 1.2, b: float = 0.75) -> None:
        self.parts, self.least = parts, least
        bags = [Counter(q + a) for _, q, a in parts]
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for n, bag in enumerate(bags):
            norm = k1 * (1 - b + b * sum(bag.values()) / mean)
            weights = {t: math.log(1 + (many - frequency[t] + 0.5) / (frequency[t] + 0.5)) * f * (k1 + 1) / (f + norm)
                       for t, f in bag.items()}
            whole = sum(weights.values())
            for t, w in weights.items():
                postings[vocabulary[t]].append((n, w / whole))
        empty = np.zeros(0, np.int64)
        self.items = [np.array([n for n, _ in postings[t]]) if t in postings else empty for t in range(len(vocabulary) + 1)]
        self.weights = [np.array([w for _, w in postings[t]]) if t in postings else empty for t in range(len(vocabulary) + 1)]
        self.span = max(sum(bag.values()) for bag in bags)
        # The most frequent terms are left out of the first look at a passage, as long as they make up no more than
        # half of what a hit needs; ``rest`` is what they can add in each block. The last term stands for all unknown words.
        self.rare = np.array([len(items) > 0 for items in self.items])
        common = np.zeros(len(bags))
        for t in sorted(postings, key=lambda t: -len(self.items[t])):
            if (common[self.items[t]] + self.weights[t]).max() > least / 2:
                break
            common[self.items[t]] += self.weights[t]
            self.rare[t] = False
        self.blocks = -(-len(bags) // BLOCK)
        self.rest = np.zeros(self.blocks)
        np.maximum.at(self.rest, np.arange(len(bags)) // BLOCK, common)
        # Highest weight of each term in each block of items that holds it, one term after another.
        blocks, bounds = [], []
        for items, weights in zip(self.items, self.weights):
            first = np.flatnonzero(np.diff(items // BLOCK, prepend=-1))
            blocks.append(items[first] // BLOCK)
            bounds.append(np.maximum.reduceat(weights, first) if len(first) else weights)
        self.held = np.array([len(b) for b in blocks])
        self.start = np.cumsum(self.held) - self.held
        self.block, self.bound = np.concatenate(blocks), np.concatenate(bounds)

    def candidates(self, words: np.ndarray) -> dict[int, tuple[float, list[int]]]:
        """Items (by number) with a score of ``least`` or more in some passage: the best score, and where these begin.

        Passages are two neighbouring chunks as long as the longest item of this index, so each item fits into one.
        """
        found: dict[int, tuple[float, list[int]]] = {}
        at = np.flatnonzero(self.rare[words])
        if not len(at):
            return found
        many = len(self.items)
        chunk, term = at // self.span, words[at]
        keys = distinct(np.concatenate([chunk * many + term, (chunk[chunk > 0] - 1) * many + term[chunk > 0]]))
        passage, term = keys // many, keys % many
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        rows = max(1, TABLE // self.blocks)
        for lo in range(0, len(starts), rows):
            some = starts[lo:lo + rows]
            terms_ = term[some[0]:starts[lo + rows] if lo + rows < len(starts) else len(term)]
            row = np.repeat(np.arange(len(some)), np.diff(np.r_[some - some[0], len(terms_)]))
            held = self.held[terms_]
            place = np.repeat(self.start[terms_] - np.cumsum(held) + held, held) + np.arange(held.sum())
            reach = np.bincount(np.repeat(row, held) * self.blocks + self.block[place], self.bound[place],
                                minlength=len(some) * self.blocks).reshape(-1, self.blocks) + self.rest >= self.least - 1e-4
            for k in np.flatnonzero(reach.any(axis=1)).tolist():
                begin = int(passage[some[k]]) * self.span
                present = distinct(words[begin:begin + 2 * self.span])
                number = np.concatenate([self.items[t] for t in present])
                score = np.bincount(number, np.concatenate([self.weights[t] for t in present]))
                for n in np.flatnonzero(score >= self.least).tolist():
                    if reach[k, n // BLOCK]:
                        best, begins = found.get(n, (0.0, []))
                        found[n] = max(best, float(score[n])), [*begins, begin]
        return found


def index_items(items: list[tuple[int, str]], frequency: dict[str, int], many: int, mean: float,
                least: float) -> tuple[dict[str, int], list[ItemIndex]]:
    """The terms' numbers, and an index for each doubling of the items' length: a long item makes no other one's passage longer."""
    by_length = defaultdict(list)
    for i, text in items:
        q, a = split_item(text)
        if q:
            by_length[(len(q) + len(a)).bit_length()].append((i, q, a))
    vocabulary = {t: n for n, t in enumerate(dict.fromkeys(t for parts in by_length.values() for _, q, a in parts for t in q + a))}
    return vocabulary, [ItemIndex(parts, frequency, many, mean, vocabulary, least) for _, parts in sorted(by_length.items())]


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]]


class TermNumbers(dict):
    """Numbers of raw words in the index's vocabulary, remembered per word; -1 for mere punctuation."""

    def __init__(self, vocabulary: dict[str, int]) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        word_only = word.strip(PUNCTUATION)
        n = self[word] = self.vocabulary.get(word_only, len(self.vocabulary)) if word_only else -1
        return n


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", least: float = 0.5, question: float = 0.8, answer: float = 0.5,
               slice_rows: int = 20_000) -> DataFrame:
    """One row per document and test item that it contains: doc_id, item_id, score and overlaps.

    ``question`` is the least share of the question in the document: of its words, in order within a stretch half as long
    again as the item, or of its five-word sequences anywhere. If a single edit takes more than that from a short question,
    the words of its answer count with it. ``answer`` is the least share of the answer's words in the document. NULL and
    empty texts or items match nothing. Repeated rows are reported each. Very long texts are searched in pieces; other
    columns are left out, and an empty table of either kind gives no rows. An index holds ``slice_rows`` items at most; with
    more items, the documents are read once for each slice. What an item matches doesn't depend on the slices.
    """
    items = items.where(items[item_key].isNotNull() & items[item_text].isNotNull()).select(
        items[item_key].cast("long").alias("id"), items[item_text].alias("text"))
    slices = max(1, -(-items.count() // slice_rows))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [[w for part in split_item(t) for w in part] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.string()))], ["terms"])

    bags = items.select("text").mapInArrow(words, "terms array<string>").where(F.size("terms") > 0)
    many, mean = bags.agg(F.count("*"), F.avg(F.size("terms"))).first()
    counts = bags.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count()
    out = None
    for s in range(slices):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(slices)) == s) if slices > 1 else items
        own = part.select("text").mapInArrow(words, "terms array<string>").select(F.explode("terms").alias("term")).distinct()
        frequency = dict(map(tuple, (counts.join(own, "term") if slices > 1 else counts).collect()))
        built = index_items([tuple(r) for r in part.collect()], frequency, many, mean, least)
        # Pickled with its code, as executors may not have this package.
        index = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(built))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            yield from _search(batches, *cloudpickle.loads(index.value), question, answer)

        hits = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text")).mapInArrow(search, HITS)
        out = hits if out is None else out.unionByName(hits)
    return out


def _in_order(item: list[int], words: np.ndarray) -> int:
    """The most words of the item in order within any stretch of ``words`` half as long again as the item."""
    step = len(item) // 4 + 1
    stretch = len(item) + 2 * step
    return max(aligned(item, words[b:b + stretch].tolist()) for b in range(0, max(1, len(words) - stretch + step), step))


def _search(batches: Iterator[pa.RecordBatch], vocabulary: dict[str, int], indexes: list[ItemIndex], question: float,
            answer: float) -> Iterator[pa.RecordBatch]:
    numbers = TermNumbers(vocabulary)
    asked = [[grams(q) for _, q, _ in index.parts] for index in indexes]
    ordered = [[[vocabulary[w] for w in (q if len(q) - 1 >= question * len(q) else q + a)] for _, q, a in index.parts]
               for index in indexes]
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py()
            if not text or not indexes:
                continue
            raw = text.lower().split()
            ids = np.fromiter(map(numbers.__getitem__, raw), np.int64, len(raw))
            ids = ids[ids >= 0]
            found = [(k, n, *hit) for k, index in enumerate(indexes) for n, hit in index.candidates(ids).items()]
            if not found:
                continue
            words = [w for w in (x.strip(PUNCTUATION) for x in raw) if w]
            there: dict[int, set] = {}
            for k, n, score, begins in found:
                item, q, a = indexes[k].parts[n]
                size = min(GRAM, len(q))
                if size not in there:
                    there[size] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
                q_share = len(asked[k][n] & there[size]) / len(asked[k][n])
                if q_share < 1:
                    # Added words may push an item's end out of its passage, so a quarter more is read.
                    reach = 2 * indexes[k].span + len(ordered[k][n]) // 4
                    most = max(_in_order(ordered[k][n], ids[b:b + reach]) for b in begins)
                    q_share = max(q_share, most / len(ordered[k][n]))
                a_share = len(set(a) & set(words)) / len(set(a)) if a else 1.0
                if q_share >= question and a_share >= answer:
                    rows.append((doc, item, score, q_share, a_share))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64(), pa.int64()] + 3 * [pa.float64()])],
            ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
