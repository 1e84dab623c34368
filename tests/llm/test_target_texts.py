"""Importance resampling and lexical search against plain Python, on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from ledgerlens.llm import lexical_search, resampling, texts

SCHEMA = "doc_id long, text string, score string, n_words int"
ITEMS = [(1, "w1 w2 w3 W4 w5 é"), (2, None), (3, ""), (1, "w1 w2 w3 W4 w5 é"), (None, "w7, w7 w9"), (4, "never-seen")]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randrange(1, 60)))) for i in range(150)]
    made += [(900, None), (901, ""), (902, " .,\0!"), (903, "é\0É w1 " + "x" * 70 + " w2 Ünï"), (None, "w1 " * 30), (7, made[7][1]),
             (904, "w3 w4 w5 " * 400), (905, "w1 w2")]
    return made


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def buckets(text):
    own = words(text)
    return [crc32(" ".join(own[i:i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(own) - k + 1)]


@pytest.mark.parametrize("piece,range_rows", [(texts.PIECE, 50_000), (16, 20)])
def test_resampling(spark, monkeypatch, rows, piece, range_rows):
    """Also with pieces of a few words and several ranges of scores."""
    monkeypatch.setattr(texts, "PIECE", piece)
    monkeypatch.setattr(resampling, "RANGE_ROWS", range_rows)
    source, target = (Counter(b for _, t in table for b in buckets(t)) for table in (rows, ITEMS))
    ours, theirs = source.total() + 10_000, target.total() + 10_000
    want = []
    for i, text in rows:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * ours / ((source[b] + 1) * theirs))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), len(words(text))))
    pool = sorted((w for w in want if w[4] >= 20), key=lambda w: (-w[3], w[0] is None, w[0]))
    drawn = pool[:30 * len(pool) // 100]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = resampling.resample(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), percent=30).collect()
    assert sorted(str(tuple(r)[:4]) for r in got) == sorted(str(w[:4]) for w in want)
    assert [(r.doc_id, r.score) for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == [(w[0], w[3]) for w in drawn]
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1))


@pytest.mark.parametrize("piece,block,query_chars", [(texts.PIECE, 2048, 1 << 20), (16, 9, 10)])
def test_search(spark, monkeypatch, rows, piece, block, query_chars):
    """Also with blocks of a few documents and one query for each pass."""
    monkeypatch.setattr(texts, "PIECE", piece)
    monkeypatch.setattr(lexical_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", query_chars)
    counts = [(i, Counter(words(t))) for i, t in rows if words(t)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    want = []
    for item, text in ITEMS:
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in o for _, o in counts) + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(words(text)) if t in c)
            if score:
                scored.append((-score, i is None, i))
        want += [(item, r, i, -s) for r, (s, _, i) in enumerate(sorted(scored)[:10], 1)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = lexical_search.search(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), best=10)
    assert sorted(str(tuple(r)) for r in got.collect()) == sorted(map(str, want))


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert resampling.resample(docs.limit(0), items).count() == 0
    assert resampling.resample(docs, items.limit(0)).count() == len(rows)
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
