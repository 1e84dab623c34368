"""The text operators against brute force, on small tables with odd rows. All texts are made up."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, decontamination, exact_dedup, language_id, language_model, simhash

LONG = "one two three four five six seven eight nine ten eleven twelve "
TEXTS = [None, "", " ", "a", "A\t a", "a a", LONG, LONG, LONG.upper(), LONG * 12, LONG * 12 + "x", "É é <|endoftext|> ß",
         "x " + LONG + "y", "two three four five six seven eight nine ten eleven", "short item", "has a short item inside"]


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated ids and rows, a null id, and columns named as the operators' own."""
    rows = [(i, t, "en", f"r{i}") for i, t in enumerate(TEXTS)] + [(3, "a", "en", "again"), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string").repartition(3)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("options", [{}, {"block_chars": 7}, {"block_chars": 7, "key": F.char_length}])
def test_equal_texts(docs, options):
    """Also with many levels of blocks, and with a key under which nearly all blocks clash."""
    got = exact_dedup.equal_texts(docs, **options).collect()
    groups = {}
    for r in docs.collect():
        groups.setdefault(plain(r.text), []).append(r.doc_id)
    want = sorted((str(i), str(min((x for x in ids if x is not None), default=None)), len(ids), sha(text))
                  for text, ids in groups.items() for i in ids)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_near_groups(docs):
    got = simhash.near_groups(docs, shingle=3, distance=2).collect()
    prints = np.array([int(r.fingerprint, 16) for r in got], np.uint64)
    group = list(range(len(got)))
    for _ in got:
        group = [min(group[j] for j in np.flatnonzero(np.bitwise_count(prints[i] ^ prints) <= 2)) for i in range(len(got))]
    for i, r in enumerate(got):
        ids = [got[j].doc_id for j in range(len(got)) if group[j] == group[i] and got[j].doc_id is not None]
        assert r.component_id == min(ids, default=None)
    by_id = {r.doc_id: r.fingerprint for r in got}
    assert by_id[0] == by_id[1] == "0" * 16
    assert by_id[3] == f"{xxhash.xxh64_intdigest(b'a', 42):016x}"
    assert simhash.drop_near_copies(docs).count() == len(set(group))


def test_connect_joins_chains_and_dense_groups():
    chain = np.array([0, 3, 15, 63, 7 << 40], np.uint64)
    a, b = simhash.connect(chain, None, 2)
    assert len(a) == 3 and set(b.tolist()) == {0}
    a, b = simhash.connect(np.zeros(0, np.uint64), chain, 2)
    assert len(a) == 0


def brute_hits(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, content in items:
        there = words(content)
        n = min(10, len(there))
        for i in range(len(there) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == there[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item))
    return len(own), len(hit), ",".join(sorted(found))


@pytest.mark.parametrize("broadcast", [True, False])
def test_contamination(spark, docs, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 1 << 20 if broadcast else 0)
    items = [(1, "zero " + LONG.title()), (20, "Short, item!"), (3, None), (4, ""), (5, "eleven twelve one two three"), (20, "Short, item!")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    small = docs.filter("length(text) < 1000 or text is null")
    texts = {r.doc_id: r.text for r in small.collect()}
    got = decontamination.contamination(small, bench).collect()
    assert len(got) == small.count()
    for r in got:
        n_words, n_hit, ids = brute_hits(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.items_sha256, r.contaminated) == (n_words, n_hit, sha(ids), n_hit > 0)
    clean = decontamination.drop_contaminated(small, bench)
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in got)
    assert not decontamination.contamination(small, bench.limit(0)).filter("contaminated").count()


def test_contamination_at_text_ends_and_in_other_cases(spark):
    """Made-up passages: at both ends, in capitals, with repeated words, too short by one, and in rows without ids or texts."""
    plain, accents = LONG.split()[:10], "été ÉTÉ le le le soir on y danse encore".split()
    texts = [" ".join(t) for t in (plain, ["x", *plain], [*plain, "x"], plain[:9], plain[1:], accents, ["le", *accents, "le"],
                                   [w.lower() for w in accents], ["a"] * 30, ["a"] * 9)]
    rows = [(i % 7 or None, t) for i, t in enumerate([*texts, *(t.upper() for t in texts[:3]), texts[0], None, "", "--"])]
    items = [(1, " ".join(plain)), (2, " ".join(accents)), (3, " ".join(["a"] * 12)), (4, "x one"), (4, "zero")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for used in (items, items[:3]):
        got = decontamination.contamination(docs, bench.filter(bench.text.isin([t for _, t in used]))).collect()
        want = [(i, n_words, n_hit, sha(ids)) for i, t in rows for n_words, n_hit, ids in [brute_hits(t, used)]]
        assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, r.n_hit, r.items_sha256)) for r in got)


@pytest.mark.parametrize("short", [[], ["one", "one two", "one two three", "one two three four five six seven"]])
def test_contamination_compiles_to_short_methods(spark, short):
    """The JVM never compiles methods of over 8,000 bytes to machine code."""
    docs = spark.createDataFrame([(1, LONG)], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate([LONG, *short])), "item_id long, text string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = decontamination.contamination(docs, bench)._jdf.queryExecution()
        code = spark._jvm.PythonSQLUtils.explainString(plan, "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_rows_without_own_ids_are_told_apart(spark):
    """Null and repeated ids: only near copies and the row with a benchmark passage go."""
    words = ["red green blue", "north south east west", "salt pepper sugar flour", LONG, LONG]
    rows = [(i, t) for i in (None, 7) for t in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in simhash.drop_near_copies(docs).collect()) == sorted(set(words))
    bench = spark.createDataFrame([(1, LONG)], "item_id long, text string")
    left = decontamination.drop_contaminated(docs, bench).collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in docs.collect() if r.text != LONG)


def test_tokens_equal_the_library(docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(bpe.vocabulary_file())
    got = bpe.encode_texts(docs).select("doc_id", "n_tokens", "tokens")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in got.collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids and r.n_tokens == len(ids)
    for r in bpe.round_trip_digests(docs).collect():
        assert r.decoded_sha256 == sha(texts[r.doc_id])


def test_languages(spark):
    english, german = "the house and the garden with a tree", "das Haus und der Garten mit einem Baum"
    rows = [(i, f"{english if i % 2 else german} {i}", "en" if i % 2 else "de") for i in range(60)]
    rows += [(100, None, "en"), (101, "123 !?", "de"), (102, "the tree", None), (None, "der Baum", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.languages_of(docs).collect()}
    assert all(got[i].lang_pred == ("en" if i % 2 else "de") for i in range(60))
    assert got[100].lang_pred == got[101].lang_pred == "und" and got[102].lang_pred == "en" and got[None].lang_pred == "de"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.drop_unidentified(docs).count() == len(rows) - 2
    assert {r.lang_pred for r in language_id.languages_of(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_languages_with_many_copies_are_learned(spark):
    """Copies don't crowd out a language's other texts, nor does a language of few texts go missing."""
    rows = [("der Baum", "de")] * 3000 + [(f"das Haus {i}", "de") for i in range(400)] + [("the tree", "en")] * 3000
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    drawn = [tuple(r) for r in language_id._sampled(docs, 100).collect()]
    assert len(drawn) == len(set(drawn)) and ("the tree", "en") in drawn
    assert 60 < sum(lang == "de" for _, lang in drawn) < 140


def test_forward_sums_all_segmentations():
    model = language_id.PieceModel(["x"], {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁a": 4},
                                   np.array([[.1], [.2], [.3], [.15], [.25], [0], [1e-7]]))
    scores = language_id.WordScores(model)
    scores.add(["ab", "q"])
    assert np.isclose(np.exp(scores.table[scores["ab"], 0]), .1 * .2 * .3 + .1 * .15 + .25 * .3)
    assert np.isclose(np.exp(scores.table[scores["q"], 0]), .1 * 1e-7)


def test_text_scores(docs):
    got = language_model.score_texts(docs.withColumn("held_out", F.col("doc_id") % 5 == 2)).collect()
    assert len(got) == docs.count()
    assert all(r.score <= 0 and r.n_known <= r.n_tokens and r.n_tokens >= 1 for r in got)
    assert {r.n_tokens for r in got if r.doc_id in (0, 1, 2)} == {1}
    nothing = language_model.score_texts(docs.withColumn("held_out", F.lit(True))).collect()
    assert all(r.n_known == r.train_tokens == r.score == 0 for r in nothing)


def test_probabilities_of_every_state_add_up_to_one():
    """Over all words and the end, with arcs read where there are some and failure arcs followed elsewhere."""
    texts = ["a b a b c", "a b c", "", "c a b a", "b b b"]
    words, tokens = np.unique(np.concatenate([language_model._words(t) for t in texts]), return_inverse=True)
    found = language_model.grams(tokens, words)
    counts = found.counts(np.ones(len(tokens), bool))
    model = language_model.automaton(found, counts, len(tokens), len(words))
    unseen = language_model.DISCOUNT * len(words) / len(tokens)
    arcs = dict(zip(model.arcs.tolist(), model.weights))

    def chance(state, word):
        if state * len(words) + word in arcs:
            return 10 ** arcs[state * len(words) + word]
        return 10 ** model.failure_weights[state] * chance(model.failures[state], word)

    for state in {0, *model.targets.tolist()}:
        weight = 1.0  # of a word never seen
        at = state
        while at:
            weight, at = weight * 10 ** model.failure_weights[at], model.failures[at]
        assert np.isclose(sum(chance(state, w) for w in range(len(words))) + weight * unseen, 1)


def test_text_scores_count_every_pair_and_triple(spark, monkeypatch):
    """Against counts in plain Python, with rare words, several shards, ranges of keys and places to start reading."""
    monkeypatch.setattr(language_model, "SHARD_CHARS", 300)
    monkeypatch.setattr(language_model, "RANGE_TOKENS", 50)
    monkeypatch.setattr(language_model, "STEPS", 7)
    texts = [" ".join(f"w{(i * k) % 97}" for k in range(1, 40)) for i in range(60)] + ["", None, "rare pair", "rare pair", "rare pair too"]
    rows = [(i, t, i % 7 == 2) for i, t in enumerate(texts)]
    tokens = [["", *(t or "").split(), ""] for t in texts]
    seen = Counter()
    for (_, _, held_out), own in zip(rows, tokens):
        if not held_out:
            seen.update((w,) for w in own[1:])
            seen.update(zip(own, own[1:]))
            seen.update(zip(own, own[1:], own[2:]))
    words = {gram: n for gram, n in seen.items() if len(gram) == 1}
    total, priors = sum(words.values()), (0, *language_model.PRIORS)

    def chance(*gram):
        if len(gram) == 1:
            return (seen[gram] - .5 if seen[gram] else .5 * len(words)) / total
        prior = priors[len(gram) - 1]
        return (seen[gram] + prior * chance(*gram[1:])) / (seen[gram[:-1]] + prior)

    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own) - 1, sum(seen[w,] > 0 for w in own[1:]), total)
        assert np.isclose(r.score, sum(np.log10(chance(*own[max(0, i - 2):i + 1])) for i in range(1, len(own))))
        assert np.isclose(r.base_score, sum(np.log10((seen[w,] + 1) / (total + len(words) + 1)) for w in own[1:]))


@pytest.mark.parametrize("job", [exact_dedup.equal_texts, simhash.near_groups, bpe.round_trip_digests,
                                 language_id.languages_of,
                                 lambda docs: language_model.score_texts(docs.withColumn("held_out", F.lit(False)))])
def test_empty_tables(docs, job):
    assert job(docs.limit(0)).count() == 0


def test_words_of_long_texts(monkeypatch):
    monkeypatch.setattr(language_id, "PIECE_CHARS", 4)
    texts = ["One two, three 4 fourteen", None, "", "12 ²", "a", "Überlang"]
    found = {}
    for block in language_id._word_blocks(texts):
        for place, words in block:
            found.setdefault(place, []).extend(words)
    assert found == {0: ["one", "two", "three", "fourteen"], 4: ["a"], 5: ["überlang"]}
