"""Sequence packing, token alignment and hard negatives against brute force. All texts and vectors are made up."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlake.llm import alignment, negatives, queries, sequences
from marketlake.session import ship_python_code

FILES = {name: os.path.join(os.environ["TOKENIZER_DIR"], name)
         for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")}


def some_texts() -> list:
    r = random.Random(3)
    long = " ".join("".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 9))) for _ in range(9000))
    return [None, "", " ", "one", "one", "Two  words\n\tand 12,345 – çé ü", "a▁b", "<|endoftext|></s>", "\x00\x01 nul",
            "日本語 🙂🙂 end", "x" * 3000, "=-" * 900, long, "\r\n mixed  blanks 　"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts under missing and repeated keys, with columns whose names the operators use themselves."""
    ship_python_code()
    keys = [None, None, 2, 3, 3, *range(5, len(some_texts()))]
    rows = [(k, t, "clash", i) for i, (k, t) in enumerate(zip(keys, some_texts()))]
    return spark.createDataFrame(rows, "doc_id long, text string, pairs string, part long").repartition(3)


def test_best_fit_and_exchanges_keep_all_pieces():
    r = np.random.default_rng(5)
    for low, high, size in ((1, 60, 100), (30, 100, 100), (30, 45, 100), (100, 101, 100), (1, 2, 100)):
        lengths = r.integers(low, high, 400)
        bins = sequences.fill_bins(lengths, size)
        assert sorted(i for b in bins for i in b) == list(range(400)) and max(lengths[b].sum() for b in bins) <= size
        assert -(-lengths.sum() // size) <= len(bins) <= len(sequences.best_fit(lengths, size))
    # Best fit takes three bins here; exchanging 5 for 4 and 3 for 2 leaves two full ones.
    assert len(sequences.best_fit(np.array([5, 4, 4, 3, 2, 2]), 10)) == 3
    assert len(sequences.fill_bins(np.array([5, 4, 4, 3, 2, 2]), 10)) == 2
    assert sequences.fill_bins(np.zeros(0, int), 10) == []


def test_sequences_hold_every_token_once(docs):
    size = 64
    rows = sequences.pack_documents(docs, FILES["word_bpe_49k.json"], end_id=0, size=size).collect()
    whole = Tokenizer.from_file(FILES["word_bpe_49k.json"])
    expected = []
    for text in some_texts():
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        expected += [(p // size, p, ids[p:p + size]) for p in range(0, len(ids), size)]
    got = [(r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows]
    assert sorted(got) == sorted(expected) and all(r["length"] * 4 == len(r["ids"]) for r in rows)
    filled: dict = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= size and len(filled) == -(-sum(filled.values()) // size)
    assert sequences.pack_documents(docs.where("part < 0"), FILES["word_bpe_49k.json"], end_id=0).count() == 0


def test_merge_pieces_find_the_common_ends():
    r = np.random.default_rng(2)
    for n, m in ((0, 5), (1, 1), (300, 40), (500, 500)):
        a, b = (np.sort(r.choice(900, k, replace=False)) for k in (n, m))
        both = np.intersect1d(a, b)
        for piece in (1, 2, 7, 10_000):
            i, j = alignment.common_ends(a, b, piece)
            assert (a[i] == both).all() and (b[j] == both).all()


def plain_groups(text, a, b):
    """Tokens between common ends, one end at a time."""
    ids_a, ids_b = a.encode(text) if text else [], b.encode(text) if text else []
    spelled = [b"".join(v.spelled[i] for i in ids) for v, ids in ((a, ids_a), (b, ids_b))]
    if not text or spelled != [b" " + text.encode()] * 2:
        return []
    groups, left, right = [], [], []
    at_a = at_b = 0
    ids_a, ids_b = list(ids_a), list(ids_b)
    while ids_a or ids_b:
        if at_a <= at_b:
            left.append(ids_a.pop(0))
            at_a += len(a.spelled[left[-1]])
        else:
            right.append(ids_b.pop(0))
            at_b += len(b.spelled[right[-1]])
        if at_a == at_b:
            groups.append((left, right))
            left, right = [], []
    return groups


@pytest.mark.parametrize("linked", [1 << 22, 50])
def test_alignment_equals_plain_merge(docs, monkeypatch, linked):
    monkeypatch.setattr(alignment, "LINKED", linked)
    with open(FILES["byte_bpe_50k.json"], encoding="utf-8") as f, open(FILES["piece_bpe_32k.model"], "rb") as g:
        a, b = alignment.byte_level(f.read()), alignment.piece_level(g.read())
    texts = [t if t is None else t[:6000] for t in some_texts()]
    expected, held = [], Counter()
    for text in texts:
        groups = plain_groups(text, a, b)
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        held.update(links.keys())
        expected.append((groups, links))
    assert [bool(g) for g, _ in expected][:8] == [False, False, True, True, True, True, False, True]
    best: dict = {}
    for (x, _), n in held.items():
        best[x] = max(n, best.get(x, 0))
    found = alignment.Alignment(pa.array(texts), a, b)
    pairs, times, n = found.links()
    assert found.written(a, b).to_pylist() == [";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g) for g, _ in expected]
    flat = [((x << 20 | y), k) for _, links in expected for (x, y), k in sorted(links.items())]
    assert list(zip(pairs.tolist(), times.tolist())) == flat and n.tolist() == [len(v) for _, v in expected]
    if linked > 50:
        rows = docs.withColumn("text", F.substring("text", 1, 6000))
        stored = alignment.align(rows, FILES["byte_bpe_50k.json"], FILES["piece_bpe_32k.model"]).cache()
        got = Counter((r["n_groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in alignment.rate_links(stored).collect())
        assert got == Counter((len(g), sum(v.values()), sum(k for p, k in v.items() if held[p] == best[p[0]]),
                               sum(k * held[p] for p, k in v.items())) for g, v in expected)
        stored.unpersist()


def test_words_apart_give_the_ids_of_whole_texts():
    with open(FILES["byte_bpe_50k.json"], encoding="utf-8") as f, open(FILES["piece_bpe_32k.model"], "rb") as g:
        vocabularies = alignment.byte_level(f.read()), alignment.piece_level(g.read())
    r = random.Random(8)
    parts = [" ", " ", " ", "  ", "\n", "\t", "\u3000", "\x85", "\xa0", "\x1c", "'s", "it", "The", "12", ",", "...", "é", "语", "\u0301", "▁", "ab"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(1, 12))) for _ in range(4000)]
    found = alignment.Alignment(pa.array(texts), *vocabularies)
    for v, ids, n in zip(vocabularies, (found.a, found.b), (found.n_a, found.n_b)):
        split = np.split(ids, np.cumsum(n)[:-1])
        for text, some in zip(texts, split):
            whole = v.encode(text) if "▁" not in text else []
            assert some.tolist() == whole, repr(text)


def test_vocabularies_read_texts_as_their_libraries_do():
    with open(FILES["byte_bpe_50k.json"], encoding="utf-8") as f:
        a = alignment.byte_level(f.read())
    b = SentencePieceProcessor(model_file=FILES["piece_bpe_32k.model"])
    assert b"".join(a.spelled[i] for i in a.encode("çé <|endoftext|>")) == " çé <|endoftext|>".encode()
    assert "".join(b.id_to_piece(b.encode("two words"))) == "▁two▁words"


def brute_negatives(rows, anchors, k):
    """Every score, one anchor at a time."""
    found = set()
    for i, label, v in anchors:
        score = lambda row: sum(x * y for x, y in zip(v, row[2]))
        like = sorted((-score(r), r[0]) for r in rows if r[1] == label and r[0] != i)[:k]
        for s, positive in like:
            near = sorted((-score(r), r[0]) for r in rows if r[1] != label and -80 * s <= 100 * score(r) <= -100 * s)[:k]
            found |= {(i, positive, n + 1, other, -s, -t) for n, (t, other) in enumerate(near)}
    return found


@pytest.mark.parametrize("blocks", [(4096, 131_072), (90, 90)])
def test_negatives_equal_all_scores(spark, monkeypatch, blocks):
    """Close clusters, many equal vectors, opposite and zero vectors; small blocks meet small batches."""
    ship_python_code()
    monkeypatch.setattr(negatives, "BLOCK_ROWS", blocks)
    monkeypatch.setattr(negatives, "BATCH", 20 if blocks[0] == 90 else negatives.BATCH)
    r = np.random.default_rng(4)
    base = r.integers(-99, 99, (8, 6))
    vectors = [*(base[r.integers(8, size=500)] + r.integers(-4, 5, (500, 6))), *np.repeat(base[:1], 300, 0), np.zeros(6, int), -base[0]]
    rows = [(i, int(r.integers(3)), [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(9001, None, rows[0][2]), (9002, 1, None), (9003, 1, [1.0, None]), (9004, 1, [float("nan")]), (9005, 1, [float("inf")]),
           (None, 1, rows[0][2]), rows[5], rows[5]]
    table = spark.createDataFrame([(*x, "clash") for x in rows + odd], "vec_id long, label int, embedding array<double>, score string")
    got = negatives.mine_negatives(table, F.col("vec_id") % 25 == 0).collect()
    expected = brute_negatives(rows, [x for x in rows if x[0] % 25 == 0], 5)
    assert len(got) == len(expected) and {tuple(x) for x in got} == expected
    assert negatives.mine_negatives(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_queries_give_digests(spark, sf0001):
    packed = queries.packed_sequences(spark, sf0001).where("piece = 0").limit(5).collect()
    whole = Tokenizer.from_file(FILES["word_bpe_49k.json"])
    texts = {r["doc_id"]: r["text"] for r in queries.read_documents(spark, sf0001).collect()}
    for r in packed:
        ids = (whole.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0])[:2048]
        assert (r["length"], r["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    aligned = queries.aligned_tokens(spark, sf0001).collect()
    assert len(aligned) == len(texts) and all(len(r["groups_sha256"]) == (64 if r["n_a"] else 0) for r in aligned)
    assert {r["anchor_id"] % 100 for r in queries.hard_negatives(spark, sf0001).collect()} <= {0}
