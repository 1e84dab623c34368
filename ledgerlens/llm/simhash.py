"""Near duplicates by SimHash fingerprints, compared exactly in tiles.

Distinct fingerprints are grouped into tiles by the number of bits set in each part. Those numbers
differ by no more than the fingerprints do, so only tiles whose numbers are within the distance are
compared, all fingerprints of one with all of the other by exclusive-or and bit counts. A tile pair
yields links that connect the same fingerprints as all its near pairs would, one at most for each
fingerprint, however large a group of near copies is.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import matches, row_key, settled
from ledgerlens.llm.components import roots
from ledgerlens.llm.texts import word_blocks

SHINGLE, DISTANCE, SEED = 3, 2, 42
#: Fingerprints of a tile that are compared in one task; larger tiles are cut.
BLOCK = 8192
#: Distinct fingerprints from which on tiles are formed by four parts, not two. The result is the same.
MANY = 1_000_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """A bit is set if it is in over half of the hashes of ``shingle`` words in a row, as a signed integer."""
    ones, total = np.zeros(64, np.int64), 0
    words: list[bytes] = []
    for words in word_blocks(text, shingle - 1):
        count = len(words) - shingle + 1
        if count > 0:
            rows = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, rows, repeat(SEED)), np.uint64, count)
            ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
            total += count
    if words and not total:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words), SEED)).astype(np.int64))
    return int(np.packbits(2 * ones > total).view(np.int64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return computed(text)


def connect(left: np.ndarray, right: np.ndarray | None, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near fingerprints of two arrays, or of one with itself, into the same groups."""
    nodes = left if right is None else np.concatenate([left, right])
    other, shift = (left, 0) if right is None else (right, len(left))
    group = np.arange(len(nodes))
    for start in range(0, len(left), 32):
        near = np.bitwise_count(left[start:start + 32, None] ^ other) <= distance
        for row in np.flatnonzero(near.sum(1) > (right is None)):
            groups = np.append(group[np.flatnonzero(near[row]) + shift], group[start + row])
            first = groups.min()
            if (groups != first).any():
                group[np.isin(group, groups)] = first
    linked = np.flatnonzero(group != np.arange(len(nodes)))
    return nodes[linked], nodes[group[linked]]


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` (distinct, column ``print``) within the distance."""
    parts = 2 if prints.count() < MANY else 4
    bits = 64 // parts
    counts = [F.bit_count(F.shiftrightunsigned("print", bits * i).bitwiseAND(F.lit((1 << bits) - 1)))
              for i in range(parts)]
    tile = sum((c.cast("long") * (1 << 8 * i) for i, c in enumerate(counts)), F.lit(0).cast("long"))
    tiled = prints.select("print", tile.alias("tile"))
    # At most 33**2 or 17**4 rows, whatever the input.
    tiles = settled(tiled.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    steps = [sum(d << 8 * i for i, d in enumerate(step))
             for step in product(range(-distance, distance + 1), repeat=parts) if sum(map(abs, step)) <= distance]
    own = tiled.join(F.broadcast(tiles), "tile").select(
        "print", F.struct("tile", F.pmod(F.xxhash64("print"), "blocks").cast("int").alias("block")).alias("own"),
        F.explode(F.array(*[F.col("tile") + s for s in steps])).alias("tile"))
    pairs = own.join(F.broadcast(tiles), "tile").select(
        "print", "own", "tile", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    other = F.struct("tile", "block")
    pairs = pairs.select("print", F.least("own", other).alias("one"), F.greatest("own", other).alias("two"),
                         F.when(F.col("own") == other, 0).when(F.col("own") < other, 1).otherwise(2).alias("side"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        values, side = rows["print"].to_numpy(), rows["side"].to_numpy()
        if side[0] == 0:
            a, b = connect(values, None, distance)
        else:
            a, b = connect(values[side == 1], values[side == 2], distance)
        return pd.DataFrame({"a": a, "b": b})

    return pairs.groupBy("one", "two").applyInPandas(compare, "a long, b long")


def near_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    ``component_id`` is the smallest id that can be reached by links of at most ``distance`` bits.
    Texts that are null or have no words have fingerprint zero and are linked like others. A text
    of fewer than ``shingle`` words is one shingle. Null ids are never the smallest, unless a group
    has no other.
    """
    rows = settled(docs.select(F.col(id_column).alias("doc_id"),
                               fingerprints(F.col(text_column), shingle).alias("print")))
    prints = settled(rows.groupBy("print").agg(F.min("doc_id").alias("first")))
    linked = roots(near_links(prints, distance)).withColumnRenamed("node", "print")
    groups = prints.join(linked, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    first = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(groups.join(first, "root").select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of ``docs`` (doc_id, text and other columns) for each group of near duplicates."""
    key = row_key(docs["doc_id"], docs["text"])
    groups = settled(near_groups(docs.select(key.alias("doc_id"), "text"), shingle, distance))
    kept = groups.select(F.col("component_id").alias("kept")).distinct()
    rows = docs.join(kept, matches(key, kept["kept"]), "left_semi")
    if groups.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return rows
    mark = "_key_" + "_".join(docs.columns)
    return rows.withColumn(mark, row_key(F.col("doc_id"), F.col("text"))).dropDuplicates([mark]).drop(mark)
