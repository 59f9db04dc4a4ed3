"""Resampling towards a target collection, against a plain reading of the same rule."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from loadlens.llm import resampling

BUCKETS = 50


def plain_draw(rows, target, longest, percent, least_words):
    def features(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        return len(words), [zlib.crc32(b" ".join(words[i : i + n])) % BUCKETS for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    corpus, wanted = Counter(b for _, t in rows for b in features(t)[1]), Counter(b for t in target for b in features(t)[1])
    s_all, t_all = corpus.total() + BUCKETS, wanted.total() + BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in range(BUCKETS)]
    out = []
    for doc_id, text in rows:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    for rank, r in enumerate(able[: len(able) * percent // 100], 1):
        r[5] = rank
    return sorted(map(tuple, out), key=str)


def test_equals_plain_rule(docs, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_WORDS", 64)
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choices("abcÉß7", k=rnd.randrange(1, 4))) + rnd.choice(["", ".", "X"])
    rows = [(i, rnd.choice(" \n-").join(word() for _ in range(rnd.randrange(0, 40)))) for i in range(200)]
    rows += [(300, None), (301, ""), (302, "a b " * 2000), rows[7], rows[7], (303, "Z" * 100_000)]
    target = [" ".join(word() for _ in range(30)) for _ in range(5)] + [None]
    for longest in (1, 3):
        found = resampling.draw_like(docs(rows, extra=["rank", "_id"]), docs(enumerate(target)), longest, BUCKETS, 30, 5, 7)
        assert sorted(map(tuple, found.collect()), key=str) == plain_draw(rows, target, longest, 30, 5)


def test_draws_follow_the_target(docs):
    rows = [(i, ("storage latency report " if i % 4 == 0 else "summer garden flowers ") * 10) for i in range(400)]
    found = resampling.draw_like(docs(rows), docs([(1, "latency of the storage report " * 3000)]), seed=1).where("rank is not null").collect()
    assert len(found) == 40 and sum(r.doc_id % 4 == 0 for r in found) >= 35


def test_empty_tables_and_null_ids(docs):
    assert resampling.draw_like(docs([]), docs([])).count() == 0
    found = resampling.draw_like(docs([(None, "a b c"), (1, None)]), docs([]), percent=100, least_words=0).collect()
    assert sorted(r.rank for r in found) == [1, 2]


def test_slots_of_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", len)
    grams = [b"aa", b"bb", b"aa", b"c", b"bb", b"dd"]
    table = resampling.Interned(grams, 1000)
    assert len({*table.slot}) == 4 and table.slot[0] == table.slot[2] and table.count[table.slot[1]] == 2
    assert [table.bucket[s] for s in table.slot] == [zlib.crc32(g) % 1000 for g in grams]
