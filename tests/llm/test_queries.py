"""What the corpus jobs return, against plain Python over all stored documents."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r["doc_id"]: (r["text"] or "", r["source"]) for r in queries.read_documents(spark, sf0001).collect()}


def test_mix_meets_the_targets_of_all_sources(spark, sf0001, texts):
    rows = queries.mix_sources(spark, sf0001).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(WORDS.findall(t)) for i, (t, _) in texts.items()}
    sizes, taken, target, longest = Counter(), Counter(), {}, Counter()
    for r in rows:
        source = texts[r["doc_id"]][1]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
        longest[source] = max(longest[source], r["size"])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    assert all(r["source_size"] == sizes[texts[r["doc_id"]][1]] for r in rows)
    # The common level at which the weights 3, 1, 2, ... use up 150 % of all words, none above twice its source.
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    low, high = 0.0, 2.0 * sum(sizes.values())
    for _ in range(200):
        level = (low + high) / 2
        used = sum(min(level * weight[s], 2 * sizes[s]) for s in names)
        low, high = (level, high) if used < 1.5 * sum(sizes.values()) else (low, level)
    assert [target[s] for s in names] == pytest.approx([min(low * weight[s], 2 * sizes[s]) for s in names])
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in names)
    assert sorted(queries.mix_sources(spark, sf0001).collect()) == sorted(rows)


def test_shards_slots_and_checksums(spark, sf0001, texts):
    rows = queries.shard_documents(spark, sf0001).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, (t, _) in texts.items()}
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(24)}
    assert all(v == list(range(len(v))) for v in slots.values()) and len({len(v) for v in slots.values()}) <= 2


def test_token_checksums(spark, sf0001, texts):
    tokenizer, at = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    for r in queries.token_blocks(spark, sf0001).orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[r["doc_id"]][0], add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_near_duplicate_groups_equal_all_comparisons(spark, sf0001, texts):
    sets = {}
    for i, (text, _) in texts.items():
        words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if 5 * min(len(sets[a]), len(sets[b])) >= 4 * max(len(sets[a]), len(sets[b])):
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((root(a), root(b)))
                    group[y] = x
    got = queries.near_duplicates(spark, sf0001).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), root(i)) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
