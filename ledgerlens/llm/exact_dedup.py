"""Exact duplicates by deterministic naming of text blocks.

Each text is cut into blocks of fixed size. The distinct blocks are sorted and numbered; the number
is the block's name. Then adjacent names are paired, the distinct pairs sorted and numbered, and so
on until one name is left for each text. Two texts have the same name at the same level exactly if
they are equal: nothing rests on a hash being free of collisions.

Block texts are compared in one shuffle only. Afterwards a block is known by its 64-bit key, except
where that comparison found two blocks with one key; such blocks carry their text along.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import settled

BLOCK_CHARS = 4096


def normalised(text: Column) -> Column:
    """Every run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(text: Column, size: int) -> Column:
    return F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))


def numbered(values: DataFrame) -> DataFrame:
    """The distinct rows in sorted order, each with an integer ``name``."""
    return settled(values.distinct().orderBy(*values.columns)
                   .withColumn("name", F.monotonically_increasing_id()))


def _clashing_keys(texts: DataFrame, size: int, key: Callable[[Column], Column]) -> list[int]:
    """Keys that stand for more than one block text.

    Of n distinct blocks about n * n / 2**65 clash, some hundreds among 10**11, so the list is short.
    """
    blocks = texts.select(F.explode(_blocks(F.col("text"), size)).alias("block"))
    distinct = blocks.select(key(F.col("block")).alias("key"), "block").distinct()
    return [r.key for r in distinct.groupBy("key").count().filter("count > 1").select("key").collect()]


def text_names(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               block_chars: int = BLOCK_CHARS, key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, text_sha256 and the text's name as (level, name)."""
    texts = docs.select(F.col(id_column).alias("doc_id"), normalised(F.col(text_column)).alias("text"))
    clashing = _clashing_keys(texts, block_chars, key)

    def coded(block: Column) -> Column:
        tie = F.when(key(block).isin(clashing), block).otherwise("") if clashing else F.lit("")
        return F.struct(key(block).alias("key"), tie.alias("tie"))

    rows = settled(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_chars), coded).alias("blocks")))
    blocks = rows.select("row", (F.size("blocks") - 1).alias("last"), F.posexplode("blocks").alias("pos", "block"))
    blocks = blocks.select("row", "last", "pos", "block.key", "block.tie")
    named = settled(blocks.join(numbered(blocks.select("key", "tie")), ["key", "tie"])
                    .select("row", "last", "pos", "name"))
    level, finished = 0, []
    while True:
        finished.append(named.filter("last = 0").select("row", F.lit(level).alias("level"), "name"))
        rest = named.filter("last > 0")
        if rest.isEmpty():
            break
        pairs = (rest.groupBy("row", F.shiftright("last", 1).alias("last"), F.shiftright("pos", 1).alias("pos"))
                 .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")))
        named = settled(pairs.join(numbered(pairs.select("left", "right")), ["left", "right"])
                        .select("row", "last", "pos", "name"))
        level += 1
    names = finished[0]
    for more in finished[1:]:
        names = names.unionAll(more)
    return rows.drop("blocks").join(names, "row")


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Mark the copies among ``docs``: doc_id, keep_id, group_size, kept, text_sha256, one row per input row.

    Texts are equal when they are so after ``normalised``; of equal texts the row with the smallest
    id stays. Null texts count as empty. A null id counts as larger than all others. Of repeated
    rows with one id, exactly one is kept. An empty table gives an empty result.
    """
    names = settled(text_names(docs, id_column, text_column, **options))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    groups = names.groupBy("level", "name").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    return names.join(groups, ["level", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``equal_texts`` keeps, with all their columns."""
    marks = settled(equal_texts(docs, id_column, text_column))
    kept = marks.filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256"))
    digest = F.sha2(normalised(docs[text_column]), 256)
    rows = docs.join(kept, docs[id_column].eqNullSafe(kept.kept_id) & (digest == kept.kept_sha256), "left_semi")
    if marks.groupBy("doc_id", "text_sha256").count().filter("count > 1").isEmpty():
        return rows
    mark = "_text_" + "_".join(docs.columns)
    return rows.withColumn(mark, F.sha2(normalised(F.col(text_column)), 256)).dropDuplicates([id_column, mark]).drop(mark)
