"""Near-duplicate vectors by cosine, compared exactly in tiles.

Vectors are scaled to length one and turned so that the directions in which they vary most come first
(principal components). Where two of them are similar, each of their coordinates is close, so the first
few coordinates sort them into tiles, and only neighbouring tiles are compared. A comparison adds up the
products of the leading coordinates first. What the others can still add is at most the product of their
lengths, so a pair is given up as soon as it can't reach the similarity any more.

Equal vectors are compared once. A tile pair yields the number of each vector's links and one link at
most for each vector, which joins it to its group, however large a group of near copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import bind, settled
from ledgerlens.llm.components import merge, roots

SIMILARITY = 0.9
#: Vectors of a tile that are compared in one task; larger tiles are cut.
BLOCK = 8192
#: Turned coordinates that form the tiles.
LEADING = 3
#: Products held at a time, and pairs whose whole vectors are.
CELLS, PAIRS = 1 << 20, 1 << 14
#: Room for rounding errors; pairs this close to the similarity are computed anew from the given values.
MARGIN = 1e-9


def usable(vector: Column) -> Column:
    """The vector if it has a direction: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & F.exists(vector, lambda x: x != 0), vector)


def rotation(vectors: DataFrame) -> np.ndarray:
    """The principal components, largest first, of the vectors (column ``vector``) of the most frequent length.

    They are taken around the origin, as if each vector came with its opposite. Any rotation gives the same links.
    """
    sizes = vectors.groupBy(F.size("vector").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), "size").first()
    if most is None:
        return np.eye(1)
    # Divided by the largest component first, so that squares neither overflow nor vanish.
    scaled = vectors.filter(F.size("vector") == most["size"]).select(bind(
        F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))),
        lambda largest: F.transform("vector", lambda x: x.cast("double") / largest)).alias("vector"))
    units = Normalizer(inputCol="given", outputCol="unit").transform(scaled.select(array_to_vector("vector").alias("given")))
    rows = MLUtils.convertVectorColumnsFromML(units.select("unit"), "unit")
    products = RowMatrix(rows, numCols=most["size"]).computeGramianMatrix().toArray()
    return np.linalg.eigh(products)[1][:, ::-1] if np.isfinite(products).all() else np.eye(len(products))


class Tile:
    """Some vectors of one length, as given and turned, with the length of what follows each stop."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray) -> None:
        vectors = vectors.astype(np.float64)
        # By a power of two, which changes no digit, so that squares neither overflow nor vanish.
        self.given = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None])
        self.length = np.sqrt((self.given ** 2).sum(1))
        unit = self.given / self.length[:, None]
        self.turned = unit @ turn if unit.shape[1] == len(turn) else unit
        width = unit.shape[1]
        self.stops = sorted({-(-width // 4), -(-width // 2), width})
        self.rest = np.stack([np.sqrt((self.turned[:, s:] ** 2).sum(1)) for s in self.stops])

    def cosines(self, own: np.ndarray, other: Tile, others: np.ndarray) -> np.ndarray:
        """Cosines of pairs, from the given values."""
        parts = [np.einsum("ij,ij->i", self.given[own[i:i + PAIRS]], other.given[others[i:i + PAIRS]])
                 for i in range(0, len(own), PAIRS)]
        return np.concatenate([*parts, np.zeros(0)]) / (self.length[own] * other.length[others])

    def near(self, other: Tile, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The places, here and there, of all pairs with at least this cosine, some rows at a time."""
        step = max(1, CELLS // len(other.turned))
        for start in range(0, len(self.turned), step):
            rows, sums, done = slice(start, start + step), 0.0, 0
            for n, stop in enumerate(self.stops):
                sums = sums + self.turned[rows, done:stop] @ other.turned[:, done:stop].T
                possible = sums + self.rest[n, rows, None] * other.rest[n] >= similarity - MARGIN
                done = stop
                if np.count_nonzero(possible) * 32 < possible.size:
                    break  # the few pairs left are computed one by one
            own, others = np.nonzero(possible)
            sums, own = sums[own, others], own + start
            open_ = np.flatnonzero((sums < similarity + MARGIN) | (done < self.stops[-1]))
            found = np.ones(len(own), bool)
            found[open_] = self.cosines(own[open_], other, others[open_]) >= similarity
            yield own[found], others[found]


def near_links(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """node, links and root from distinct vectors (node, vector, copies), maybe several rows per node.

    The sum of ``links`` is the number of copies of other vectors that a node is linked with; the pairs (node, root)
    connect the same nodes as all links do. Vectors of different length are never linked.
    """
    turn = rotation(vectors)
    reach = max(np.sqrt(max(0.0, 2 - 2 * similarity)), 0.01) + 1e-6

    @F.pandas_udf("long")
    def tile_of(batch: pd.Series) -> pd.Series:
        sizes = batch.map(len).to_numpy()
        out = np.zeros(len(batch), np.int64)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            leading = Tile(np.stack(batch.iloc[same]), turn).turned[:, :LEADING]
            cells = np.floor(leading / reach).astype(np.int64) + 128
            out[same] = (size << 8 * LEADING) + (cells << 8 * np.arange(cells.shape[1])).sum(1)
        return pd.Series(out)

    tiled = settled(vectors.select("node", "copies", "vector", tile_of("vector").alias("tile")))
    tiles = settled(tiled.groupBy("tile").agg(F.count("*").alias("rows"))).withColumn("blocks", F.ceil(F.col("rows") / BLOCK))
    steps = [sum(d << 8 * i for i, d in enumerate(step)) for step in product((-1, 0, 1), repeat=LEADING)]
    around = tiles.select(F.col("tile").alias("own"), F.col("rows").alias("own_rows"), F.col("blocks").alias("own_blocks"),
                          F.explode(F.array(*[F.col("tile") + s for s in steps])).alias("tile")).join(tiles, "tile")
    blocks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct("tile", b.cast("long").alias("block")))
    partners = settled(around.groupBy("own", "own_rows", "own_blocks").agg(
        F.flatten(F.collect_list(blocks)).alias("partners"), F.sum("rows").alias("others")).withColumnRenamed("own", "tile"))
    pairs = partners.agg(F.sum(F.col("own_rows") * F.col("others"))).first()[0] or 0
    own, other = F.struct("tile", F.pmod(F.xxhash64("node"), "own_blocks").alias("block")), F.col("other")
    dealt = tiled.join(partners, "tile").select("node", "copies", "vector", own.alias("own"), F.explode("partners").alias("other"))
    dealt = dealt.select("node", "copies", "vector", F.least("own", other).alias("one"), F.greatest("own", other).alias("two"),
                         F.when(F.col("own") == other, 0).when(F.col("own") < other, 1).otherwise(2).alias("side"))

    def compare(rows: pa.Table) -> pa.Table:
        node, copies, side = (rows[c].to_numpy() for c in ("node", "copies", "side"))
        values = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(node), -1)
        links, group = np.zeros(len(node), np.int64), np.arange(len(node))
        left, right = np.flatnonzero(side < 2), np.flatnonzero(side != 1)
        if len(left) and len(right):
            one = Tile(values[left], turn)
            two = one if side[0] == 0 else Tile(values[right], turn)
            for a, b in one.near(two, similarity):
                a, b = left[a], right[b]
                if side[0] == 0:
                    a, b = a[a != b], b[a != b]
                else:
                    links += np.bincount(b, copies[a], len(node)).astype(np.int64)
                links += np.bincount(a, copies[b], len(node)).astype(np.int64)
                group = merge(group, a, b)
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked], "root": node[group[linked]]})

    return dealt.repartition(1 + pairs // BLOCK ** 2, "one", "two").groupBy("one", "two").applyInArrow(
        compare, "node long, links long, root long")


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``vectors``.

    Vectors are linked if their cosine is at least ``similarity``; ``n_links`` counts the other rows that a row is linked
    with, repeated rows included. ``component_id`` is the smallest id that can be reached by links, and ``kept`` tells
    whether it is the row's own. Vectors that are null or zero, or hold null or non-finite components, are linked with
    none, nor are vectors of different length. Null ids are never the smallest, unless a group has no other.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), usable(F.col(vector_column)).alias("vector"))
    distinct = settled(rows.filter("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()))
    found = settled(near_links(distinct, similarity))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "node", "left").join(roots(found.select("node", "root")), "node", "left").select(
        "vector", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root"))
    first = known.groupBy("root").agg(F.min("first").alias("component_id"))
    known = known.join(first, "root").select("vector", "n_links", "component_id")
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
