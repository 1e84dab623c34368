"""The best documents for each query, ranked by the words they share.

Every task turns a few thousand documents at a time into Bloom signatures and stores them by bit: one row of
bits for each place of a signature, with one bit per document. The rows of a query's words, combined, tell
which documents may hold each word, never missing one that does. Such rows exist for words that a document
holds once, twice or four times at least, so their weighted sums are an upper bound of every document's score.
Documents whose bound reaches the worst of the best scores so far get their exact score.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import settled
from ledgerlens.llm.texts import terms

BEST = 50
#: Percentage of a document's length, relative to the average, that makes its words count less.
LENGTH_PERCENT = 50
#: Bits of a signature (a power of two), and the numbers of occurrences from which on a word is in each signature.
SIGNATURE_BITS, LEVELS = 2048, (1, 2, 4)
#: Documents, and bytes of their text, that are looked at together.
BLOCK_ROWS, BLOCK_BYTES = 2048, 1 << 23
#: Characters of queries that are searched for in one pass over the documents.
QUERY_CHARS = 1 << 20


def _frequency(count: int, length: int) -> int:
    return 1_000_000_000 * count // (1000 * count + 20 * length)


class Corpus:
    """Number of documents with words, their words in all, and for each word of the queries its weight."""

    def __init__(self, documents: int, words: int, holding: dict[bytes, int]) -> None:
        self.documents, self.words = documents, words
        self.weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holding.items()}

    def length(self, count: int) -> int:
        """The relative length of a document of ``count`` words."""
        return 100 - LENGTH_PERCENT + LENGTH_PERCENT * count * self.documents // self.words


class Block:
    """Some documents with their word counts and bit-sliced signatures."""

    def __init__(self, corpus: Corpus, rows: list[tuple[object, Counter]]) -> None:
        self.rows = rows
        self.lengths = [corpus.length(counts.total()) for _, counts in rows]
        bits = np.zeros((len(LEVELS), SIGNATURE_BITS, len(rows)), bool)
        steps = np.zeros((len(LEVELS), len(rows)))
        for place, ((_, counts), length) in enumerate(zip(rows, self.lengths)):
            codes = np.fromiter(map(crc32, counts), np.int64, len(counts))
            often = np.fromiter(counts.values(), np.int64, len(counts))
            most = int(often.max())
            below = 0
            for n, level in enumerate(LEVELS):
                found = codes[often >= level] if n else codes
                bits[n, found % SIGNATURE_BITS, place] = bits[n, found // SIGNATURE_BITS % SIGNATURE_BITS, place] = True
                # The most that a word counts for between this level and the next.
                highest = _frequency(min(most, LEVELS[n + 1] - 1) if n + 1 < len(LEVELS) else max(most, level), length)
                steps[n, place], below = max(0, highest - below), max(highest, below)
        self.slices, self.steps = np.packbits(bits, axis=2), steps

    def bounds(self, codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """No document's score for words with these checksums and weights is higher."""
        held = self.slices[:, codes % SIGNATURE_BITS] & self.slices[:, codes // SIGNATURE_BITS % SIGNATURE_BITS]
        sums = weights @ np.unpackbits(held, axis=2, count=len(self.rows)).astype(np.float64)
        return (sums * self.steps).sum(0)

    def score(self, place: int, weights: dict[bytes, int]) -> int:
        counts, length = self.rows[place][1], self.lengths[place]
        return sum(w * _frequency(counts[t], length) for t, w in weights.items() if t in counts)


def _query_blocks(queries: DataFrame) -> Iterator[dict[int, list[bytes]]]:
    """The distinct words of each query, for as many queries as fit one pass."""
    block, size = {}, 0
    for row in queries.select("query", "text").toLocalIterator():
        block[row.query] = sorted(set().union(*terms(row.text)))
        size += len(row.text or "")
        if size > QUERY_CHARS:
            yield block
            block, size = {}, 0
    if block:
        yield block


def corpus_of(docs: DataFrame, wanted: set[bytes]) -> Corpus:
    """Counts over all ``docs`` (column ``text``), with those of the ``wanted`` words."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holding, documents, words = shared.value, Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found, length = set(), 0
                for some in terms(text.as_py()):
                    found |= known.intersection(some)
                    length += len(some)
                documents, words = documents + (length > 0), words + length
                holding.update(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, b"", *holding], pa.binary()), pa.array([documents, words, *holding.values()], pa.int64())], ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    total = {None if r.term is None else bytes(r.term): r.n for r in counted.collect()}
    return Corpus(total.pop(None, 0), total.pop(b"", 0), dict.fromkeys(wanted, 0) | total)


def _search(docs: DataFrame, queries: dict[int, list[bytes]], best: int) -> DataFrame:
    """query, doc_id and score of the best documents of each task, among them the best of all."""
    corpus = corpus_of(docs, set().union(*queries.values()))
    shared = docs.sparkSession.sparkContext.broadcast((corpus, queries))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, queries = shared.value
        wanted = []
        for query, words in queries.items():
            weights = {t: corpus.weight[t] for t in words}
            wanted.append((query, weights, np.array([crc32(t) for t in words], np.int64), np.array([*weights.values()], np.float64)))
        found: dict[int, list[tuple[int, bool, object]]] = {query: [] for query in queries}
        id_arrow = pa.int64()

        def look(rows: list[tuple[object, Counter]]) -> None:
            block = Block(corpus, rows)
            for query, weights, codes, values in wanted:
                ranking, bounds = found[query], block.bounds(codes, values)
                for place in np.argsort(-bounds).tolist():
                    if bounds[place] <= 0 or (len(ranking) == best and bounds[place] < -ranking[-1][0]):
                        break
                    if (score := block.score(place, weights)) > 0:
                        doc_id = rows[place][0]
                        insort(ranking, (-score, doc_id is None, doc_id))
                        del ranking[best:]

        rows, size = [], 0
        for batch in batches:
            id_arrow = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                counts = Counter()
                for some in terms(content := text.as_py()):
                    counts.update(some)
                if counts:
                    rows.append((doc_id.as_py(), counts))
                    size += len(content)
                if len(rows) == BLOCK_ROWS or size > BLOCK_BYTES:
                    look(rows)
                    rows, size = [], 0
        if rows:
            look(rows)
        for query, ranking in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(ranking), pa.int64()), pa.array([r[2] for r in ranking], id_arrow),
                 pa.array([-r[0] for r in ranking], pa.int64())], ["query", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(find, f"query long, doc_id {id_type}, score long")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` rows of ``docs`` for each row of ``queries``.

    ``docs`` has doc_id and text, ``queries`` item_id and text. Only scores above 0 count, equal ones by ascending doc_id,
    null ids last. Null and empty texts find nothing and aren't found; repeated rows count and are found each by itself.
    """
    numbered = settled(queries.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"))
    found = None
    for block in _query_blocks(numbered):
        part = _search(docs, block, best)
        found = part if found is None else found.unionAll(part)
    if found is None:
        found = _search(docs, {}, best)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
