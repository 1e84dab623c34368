"""Log-probabilities of texts under a word n-gram model of the corpus itself.

The model is a weighted backoff automaton. Its states are the root, every word and every pair of words
of the corpus; each state has an arc for every word that ever follows it. For any other word a failure
arc leads to the state without the oldest word, and at last to the root, which knows every word. The
weights come from a Dirichlet prior around the shorter state, so that the probabilities of a state add
up to one. Each text is read once from left to right, from the state of a text's end, which is where
the next text begins.

Counts of n-grams grow with the corpus, so they are never gathered in one place. Texts are dealt into
shards of some megabytes. A shard sends the keys of its n-grams, cut into ranges, to be added up with
those of other shards, and gets back the counts of its own, which make up the part of the automaton that
its texts can reach. Words have 63-bit keys. Those of pairs and triples are only as long as the corpus
needs for one in a million to share its key with another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import settled
from ledgerlens.llm.texts import word_blocks
from ledgerlens.session import scratch_path

#: The token that ends every text; no word is empty.
END = b""
#: Characters of text per shard, and tokens for each range of keys that is added up in one task.
SHARD_CHARS, RANGE_TOKENS = 12 << 20, 1 << 20
#: Taken off each word's count, for words not seen.
DISCOUNT = 0.5
#: How many sightings of a word, and of a pair, the next shorter state's probabilities weigh as much as.
PRIORS = (1000, 30)
#: Tokens that are read one after the other; longer runs of texts are read in several places at once.
STEPS = 512
#: Bits by which keys of pairs and triples are longer than the number of tokens.
SPARE_BITS = 20
_FACTOR, _LONGER = np.uint64(0x9E3779B97F4A7C15), np.uint64(1 << 63)


def _packed(values: np.ndarray) -> bytes:
    """Compressed, with the first bytes of all values first, then the second ones and so on."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _words(text: str | None) -> np.ndarray:
    """The keys of a text's words and its end; they lack the first bit, which those of longer n-grams have."""
    hashes = map(xxhash.xxh64_intdigest, chain(chain.from_iterable(word_blocks(text)), [END]))
    return np.fromiter(hashes, np.uint64) >> np.uint64(1)


class Grams(NamedTuple):
    """The n-grams of some texts, which follow one another in ``tokens`` (places in ``words``, sorted keys).

    A pair is written as first word * number of words + second word, a triple as place of its first pair
    * number of words + third word. Both lists are sorted. No triple has the end of a text in its middle.
    """
    tokens: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    pair_at: np.ndarray  # the pair that ends at each token
    triples: np.ndarray
    triple_at: np.ndarray  # the triple that ends at each token of ``inner``
    inner: np.ndarray  # tokens that don't start a text

    def keys(self) -> np.ndarray:
        """Of all words, pairs and triples."""
        first, second = np.divmod(self.pairs, len(self.words))
        pairs = (self.words[first] * _FACTOR + self.words[second]) | _LONGER
        pair, third = np.divmod(self.triples, len(self.words))
        return np.concatenate([self.words, pairs, (pairs[pair] * _FACTOR + self.words[third]) | _LONGER])

    def counts(self, trained: np.ndarray) -> np.ndarray:
        """How often each occurs, in the order of ``keys``, where the token is ``trained``."""
        return np.concatenate([np.bincount(self.tokens[trained], minlength=len(self.words)),
                               np.bincount(self.pair_at[trained], minlength=len(self.pairs)),
                               np.bincount(self.triple_at[trained[self.inner]], minlength=len(self.triples))])


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and the place of each code among them in half the bytes of ``np.unique``."""
    order = np.argsort(codes)
    codes = codes[order]
    new = np.ones(len(codes), bool)
    np.not_equal(codes[1:], codes[:-1], out=new[1:])
    places = np.empty(len(codes), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return codes[new], places


def grams(tokens: np.ndarray, words: np.ndarray) -> Grams:
    tokens, n_words = tokens.astype(np.int32), np.int64(len(words))
    before = np.roll(tokens, 1)  # the last token is an end, from which the first text starts
    pairs, pair_at = _distinct(before * n_words + tokens)
    inner = np.flatnonzero(before != tokens[-1]).astype(np.int32)
    triples, triple_at = _distinct(pair_at[inner - 1] * n_words + tokens[inner])
    return Grams(tokens, words, pairs, pair_at, triples, triple_at, inner)


class Automaton(NamedTuple):
    """States are numbered: the root, then all words, then all pairs. Weights are log10 probabilities."""
    n_words: int
    arcs: np.ndarray  # state * n_words + word, sorted
    weights: np.ndarray
    targets: np.ndarray
    failures: np.ndarray  # by state
    failure_weights: np.ndarray

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """The log10 probability of each token, read from left to right; the last one ends a text.

        A state knows no more than the last two words. So a long run of texts can be entered at several
        places, two tokens early each, and read there side by side.
        """
        lanes = -(-len(tokens) // STEPS)
        starts = np.arange(lanes) * STEPS - len(PRIORS)
        state, result = np.zeros(lanes, np.int64), np.zeros((len(PRIORS) + STEPS, lanes))
        for step in range(len(result)):
            words, waiting = tokens[(starts + step) % len(tokens)], np.arange(lanes)
            while len(waiting):
                arc = state[waiting] * self.n_words + words[waiting]
                at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
                found = self.arcs[at] == arc
                done, at = waiting[found], at[found]
                result[step, done] += self.weights[at]
                state[done] = self.targets[at]
                waiting = waiting[~found]
                result[step, waiting] += self.failure_weights[state[waiting]]
                state[waiting] = self.failures[state[waiting]]
        return result[len(PRIORS):].T.ravel()[:len(tokens)]


def automaton(found: Grams, counts: np.ndarray, total: int, distinct: int) -> Automaton:
    """The states and arcs that the texts of ``found`` can reach, by the training counts of its ``keys``.

    ``total`` and ``distinct`` are the numbers of tokens and of different words in training. All words
    never seen share what was taken off the others; they lead back to the root.
    """
    n_words, n_pairs = len(found.words), len(found.pairs)
    word, pair, triple = np.split(counts, [n_words, n_words + n_pairs])
    unseen = DISCOUNT * distinct / total if total else 1.0
    root = np.where(word > 0, (word - DISCOUNT) / max(total, 1), unseen)
    first, second = np.divmod(found.pairs, n_words)
    after_word = (pair + PRIORS[0] * root[second]) / (word[first] + PRIORS[0])
    shorter = np.zeros(len(triple), np.int32)
    shorter[found.triple_at] = found.pair_at[found.inner]
    context = found.triples // n_words
    after_pair = (triple + PRIORS[1] * after_word[shorter]) / (pair[context] + PRIORS[1])

    end = found.tokens[-1]
    of_word = np.where(word > 0, 1 + np.arange(n_words), 0).astype(np.int32)
    of_pair = np.where(second == end, of_word[end], 1 + n_words + np.arange(n_pairs)).astype(np.int32)
    known_pair, known_triple = pair > 0, triple > 0
    weights = np.concatenate([root, after_word[known_pair], after_pair[known_triple]])
    del after_word, after_pair, context
    return Automaton(
        n_words,
        np.concatenate([np.arange(n_words), n_words + found.pairs[known_pair],
                        (1 + n_words) * n_words + found.triples[known_triple]]),
        np.log10(weights, out=weights),
        np.concatenate([of_word, of_pair[known_pair], of_pair[shorter[known_triple]]]),
        np.concatenate([np.zeros(1 + n_words, np.int32), of_word[second]]),
        np.log10(np.concatenate([[1.0], PRIORS[0] / (word + PRIORS[0]), PRIORS[1] / (pair + PRIORS[1])])))


def _by_rank(times: np.ndarray) -> np.ndarray:
    """Places of words, the most frequent first."""
    return np.argsort(-times, kind="stable")


def _shards(docs: DataFrame) -> str:
    """Write each shard as one row and return the table's path.

    Texts are ranks of words by their ``times`` in the shard, which take the fewest bytes.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, rows = TaskContext.get().partitionId() << 32, 0, []
        id_arrow = pa.int64()

        def table() -> pa.RecordBatch:
            ids, held_out, texts = zip(*rows)
            words, places, times = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
            ranks = np.argsort(_by_rank(times)).astype(np.uint32)[places]
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int64()), pa.array([ids], pa.list_(id_arrow)), pa.array([held_out], pa.list_(pa.bool_())),
                pa.array([list(map(len, texts))], pa.list_(pa.int64())), pa.array([_packed(ranks)], pa.binary()),
                pa.array([len(words)], pa.int64()), pa.array([_packed(np.diff(words, prepend=np.uint64(0)))], pa.binary()),
                pa.array([_packed(times)], pa.binary())],
                ["shard", "doc_id", "held_out", "sizes", "ranks", "n_words", "words", "times"])

        for batch in batches:
            id_arrow = batch.schema.field("doc_id").type
            for doc_id, held_out, text in zip(batch["doc_id"], batch["held_out"], batch["text"]):
                content = text.as_py()
                rows.append((doc_id.as_py(), held_out.as_py(), _words(content)))
                size += len(content or "")
                if size > SHARD_CHARS:
                    yield table()
                    shard, size = shard + 1, 0
                    rows.clear()
        if rows:
            yield table()

    path = scratch_path(docs.sparkSession, "shards")
    docs.mapInArrow(deal, f"shard long, doc_id array<{id_type}>, held_out array<boolean>, sizes array<long>, "
                          "ranks binary, n_words long, words binary, times binary").write.parquet(path)
    return path


def _grams_of(shard: dict) -> Grams:
    places = _by_rank(_unpacked(shard["times"], shard["n_words"], np.int64))
    return grams(places[_unpacked(shard["ranks"], sum(shard["sizes"]), np.uint32)],
                 np.cumsum(_unpacked(shard["words"], shard["n_words"], np.uint64)))


def _corpus_counts(shards: DataFrame) -> DataFrame:
    """The training counts of each shard's keys in all shards, by range: shard, range, size, counts and distinct.

    Ranges without keys of a shard have no row. The sum of ``distinct`` is the number of different words
    in training.
    """
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    tokens = shards.agg(F.sum(sizes)).first()[0] or 0
    ranges = 1 + tokens // RANGE_TOKENS  # of pairs and triples; there are fewer words
    word_ranges = 1 + ranges // 8
    unused = np.uint64(max(0, 63 - SPARE_BITS - tokens.bit_length()))
    kinds = "shard long, range long, size long, "

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array([(i << 63) // word_ranges for i in range(1, word_ranges)]
                          + [(1 << 63) + (i << 63) // ranges for i in range(ranges)], np.uint64)
        for batch in batches:
            for row in range(len(batch)):
                shard = {name: batch[name][row].as_py() for name in batch.schema.names}
                found = _grams_of(shard)
                keys = found.keys()
                order = np.argsort(keys, kind="stable")
                keys = keys[order]
                keys[len(found.words):] = keys[len(found.words):] >> unused << unused
                counts = found.counts(np.repeat(np.logical_not(shard["held_out"]), shard["sizes"]))[order]
                at = np.searchsorted(keys, bounds)
                parts = [(i, k, n) for i, (k, n) in enumerate(zip(np.split(keys, at), np.split(counts, at))) if len(k)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard["shard"]] * len(parts), pa.int64()), pa.array([i for i, _, _ in parts], pa.int64()),
                    pa.array([len(k) for _, k, _ in parts], pa.int64()),
                    pa.array([_packed(np.diff(k, prepend=np.uint64(0))) for _, k, _ in parts], pa.binary()),
                    pa.array([_packed(n) for _, _, n in parts], pa.binary())], ["shard", "range", "size", "keys", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        sizes = rows["size"].to_pylist()
        keys = np.concatenate([np.cumsum(_unpacked(k, n, np.uint64)) for k, n in zip(rows["keys"].to_pylist(), sizes)])
        counts = np.concatenate([_unpacked(c, n, np.int64) for c, n in zip(rows["counts"].to_pylist(), sizes)])
        found, place = np.unique(keys, return_inverse=True)
        total = np.bincount(place, counts, len(found)).astype(np.int64)
        distinct = int(((total > 0) & (found < _LONGER)).sum())
        answers = np.split(total[place], np.cumsum(sizes)[:-1])
        return pa.table([rows["shard"], rows["range"], rows["size"], pa.array(map(_packed, answers), pa.binary()),
                         pa.array([distinct] + [0] * (len(sizes) - 1), pa.int64())],
                        ["shard", "range", "size", "counts", "distinct"])

    pieces = shards.drop("doc_id").mapInArrow(cut, kinds + "keys binary, counts binary")
    return settled(pieces.groupBy("range").applyInArrow(add, kinds + "counts binary, distinct long"))


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` that are not ``held_out`` and score all.

    ``docs`` has doc_id, text and held_out (boolean). Returns, one row per row: doc_id, held_out,
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-one word
    probabilities) and score, both log10. Null and blank texts consist of the end token alone. With
    nothing to learn from, every token has probability one under the model. Repeated rows count as
    often as they occur, and an empty table gives an empty one.
    """
    path = _shards(docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "text"))
    shards = docs.sparkSession.read.parquet(path)
    counts = _corpus_counts(shards)
    texts = shards.select(F.explode(F.arrays_zip("held_out", "sizes")).alias("text"))
    total = texts.filter("not text.held_out").agg(F.sum("text.sizes")).first()[0] or 0
    distinct = counts.agg(F.sum("distinct")).first()[0] or 0

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        shard = rows.to_pylist()[0]
        found, sizes = _grams_of(shard), np.array(shard["sizes"])
        known = known.sort_by("range")
        order = np.argsort(found.keys(), kind="stable")
        seen = np.empty(len(order), np.int64)
        seen[order] = np.concatenate(
            [_unpacked(c, n, np.int64) for c, n in zip(known["counts"].to_pylist(), known["size"].to_pylist())])
        tokens, model = found.tokens, automaton(found, seen, total, distinct)
        word, starts = seen[tokens], np.cumsum(sizes) - sizes
        del shard, found, order, seen  # only the automaton is needed from here on
        model = model.read(tokens)
        base = np.log10((word + 1) / (total + distinct + 1))
        return pa.table([pc.list_flatten(rows["doc_id"]), pc.list_flatten(rows["held_out"]), sizes,
                         np.add.reduceat((word > 0).astype(np.int64), starts), np.full(len(sizes), total),
                         np.add.reduceat(base, starts), np.add.reduceat(model, starts)],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return shards.groupBy("shard").cogroup(counts.select("shard", "range", "size", "counts").groupBy("shard")).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
