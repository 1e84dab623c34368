"""Draw documents whose wording resembles a target, by importance resampling on hashed word runs.

Every run of one to three words falls into one of ``BUCKETS`` buckets. A bucket's gain tells how much more
frequent it is in the target texts than in the documents, and a document's weight is the sum of its gains.
Noise that depends on the document's id alone is added, so that taking the highest scores is a draw with
chances in proportion to the weights.

The texts of a batch are joined, with a separator between them that no word holds, and one pass of a regular
expression finds all words. The separators' places tell which words belong to the same text. The checksum of
a run follows from those of its words, so runs are never put together as text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import texts as corpus_texts
from ledgerlens.llm.columns import settled

BUCKETS, LONGEST_RUN = 10_000, 3
#: Documents to draw, in hundredths of those with at least so many words.
PERCENT, LEAST_WORDS, SEED = 5, 20, 42
#: Documents that are ranked in one task, about, and ranges of scores at most.
RANGE_ROWS, RANGES = 50_000, 5_000
SEPARATOR = b"\0"
_TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|\0")
_CLEAN = bytes.maketrans(SEPARATOR, b" ")
_SHORT = 64


def _after_zeros(code: int, count: int) -> int:
    """What a checksum contributes to that of a text which goes on for ``count`` more bytes."""
    return crc32(bytes(count), code) ^ crc32(bytes(count))


@lru_cache(1)
def _shift_table() -> np.ndarray:
    """``_after_zeros`` for each count up to ``_SHORT``, byte of the checksum and value of that byte."""
    return np.array([[[_after_zeros(v << 8 * k, n) for v in range(256)] for k in range(4)] for n in range(_SHORT + 1)], np.uint32)


def _shifted(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    table, short = _shift_table(), np.minimum(counts, _SHORT)
    out = table[short, 0, codes & 255]
    for k in (1, 2, 3):
        out ^= table[short, k, codes >> 8 * k & 255]
    for i in np.flatnonzero(counts > _SHORT):
        out[i] = _after_zeros(int(codes[i]), int(counts[i]))
    return out


def joined_checksums(left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of pairs of texts with a space between, from their own checksums and the right ones' sizes in bytes."""
    return _shifted(_shifted(left, np.ones_like(sizes)) ^ np.uint32(crc32(b" ")), sizes) ^ right


def word_runs(texts: Iterable[str | None]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """For each length of run, the text's place and the bucket of all runs of some megabytes of text."""
    content = b"".join((t or "").encode().lower().translate(_CLEAN) + SEPARATOR for t in texts)
    start = ended = 0
    codes, sizes, owner = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    while start < len(content):
        gap = corpus_texts.GAP.search(content, min(start + corpus_texts.PIECE, len(content) - 1))
        tokens = _TOKEN.findall(content, start, gap.end())
        start = gap.end()
        before = min(len(codes), LONGEST_RUN - 1)  # words of the piece before that a run may begin with
        new_codes = np.fromiter(map(crc32, tokens), np.uint32, len(tokens))
        new_sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        separator = (new_sizes == 1) & (new_codes == crc32(SEPARATOR))
        ends, places = np.flatnonzero(separator), np.flatnonzero(~separator)
        codes = np.concatenate([codes[len(codes) - before:], new_codes[places]])
        sizes = np.concatenate([sizes[len(sizes) - before:], new_sizes[places]])
        owner = np.concatenate([owner[len(owner) - before:], ended + np.searchsorted(ends, places)])
        ended += len(ends)
        runs, found = codes, []
        for more in range(LONGEST_RUN):
            if more:
                runs = joined_checksums(runs[:-1], codes[more:], sizes[more:])
            last = owner[more:]
            whole = last == owner[:len(last)]
            whole[:max(0, before - more)] = False
            found.append((last[whole], (runs[whole] % BUCKETS).astype(np.int64)))
        yield found


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of all ``texts`` (column ``text``) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for found in word_runs(batch["text"].to_pylist()):
                for _, buckets in found:
                    total += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down."""
    in_source, in_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * in_source / ((s + 1) * in_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.float64)


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row of ``docs``; null texts have no words."""
    shared = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        gains = shared.value
        out = np.zeros((3, len(texts)))
        for found in word_runs(texts):
            out[0] += np.bincount(found[0][0], minlength=len(texts))
            for owner, buckets in found:
                out[1] += np.bincount(owner, minlength=len(texts))
                out[2] += np.bincount(owner, gains[buckets], len(texts))
        return pd.DataFrame(out.T.astype(np.int64), columns=["n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    return docs.select("doc_id", weighed("text").alias("found")).select("doc_id", "found.*").withColumn(
        "score", (F.col("weight") + noise).cast("bigint"))


def draw(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scored`` with the ``rank`` of the rows drawn: the highest scores, ties to the smaller doc_id; null for others.

    Scores are cut into ranges that are ranked each by itself, as far down as rows are drawn.
    """
    long_enough = F.col("n_words") >= least_words
    number = scored.filter(long_enough).count()
    drawn = number * percent // 100
    shares = np.linspace(0, 1, min(RANGES, 1 + number // RANGE_ROWS) + 1)[1:-1].tolist()
    bounds = scored.filter(long_enough).approxQuantile("score", shares, 0.2 / (len(shares) + 1)) if shares else []
    bounds = sorted({0.0, *bounds})  # one at least
    cut = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="score", outputCol="range")
    ranged = cut.transform(scored.withColumn("score", F.col("score").cast("double"))).withColumns(
        {"range": F.col("range").cast("int"), "score": F.col("score").cast("bigint")})
    rows = {r["range"]: r["count"] for r in ranged.filter(long_enough).groupBy("range").count().collect()}
    above = [sum(n for other, n in rows.items() if other > r) for r in range(len(bounds) + 1)]
    higher = F.get(F.lit(above), F.col("range")).cast("bigint")
    ranking = long_enough & (higher < drawn)
    order = Window.partitionBy("range").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    rank = higher + F.row_number().over(order)
    ranked = ranged.filter(ranking).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(ranged.filter(~ranking).withColumn("rank", F.lit(None).cast("bigint"))).drop("range")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs`` (doc_id, text), ``rank`` only where drawn.

    ``target`` has the texts (column ``text``) to resemble. Null and empty texts have no features and weight 0, and aren't
    drawn. Repeated rows are drawn each by itself, rows without an id last among equal scores. Without target texts, or
    with none at all, the weights say nothing or the result is empty.
    """
    scored = settled(score_documents(docs.select("doc_id", "text"), target))
    return draw(scored, percent, least_words).select("doc_id", "n_features", "weight", "score", "rank")
