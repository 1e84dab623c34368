"""Find benchmark passages in training documents by winnowing.

Every window of ``WINDOW`` words has a few places at which ``GRAM`` of its words can begin. The one
whose first word has the smallest hash is kept, with a hash of the ``GRAM`` words, on both sides. A
passage of ``WINDOW`` words that a document shares with an item has the same place kept in both, so
joining the kept hashes misses none. Each hit is extended word by word; it counts if at least
``WINDOW`` words in a row agree.

Spark compiles the search for places and the join into one method, which the JVM runs slowly once it
is long. So texts are lower-cased as a whole, and each comparison is written once.

Items of fewer words than a window are one window of their own length, looked up whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import lower_ascii, matches, row_key, settled

WINDOW, GRAM = 10, 5
REACH = WINDOW - GRAM
#: Size of the benchmark's fingerprints up to which every executor gets them all; larger ones are shuffled.
BROADCAST_BYTES = 32 << 20


def words(text: Column) -> Column:
    """Runs of digits, letters (A-Z lower-cased) and all non-ASCII characters; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def _agreeing(left: list[Column], right: Column) -> Column:
    """How many words two lists have in common at their start; places beyond a text's end are null."""
    count = F.lit(len(left))
    for k, word in reversed(list(enumerate(left))):
        count = F.when(word == F.get(right, F.lit(k)), count).otherwise(k)
    return count


def fingerprints(texts: DataFrame, short: list[int]) -> DataFrame:
    """The chosen places of all texts, counted from 1: the columns of ``texts`` (with words) and at, need, key.

    ``need`` is the number of words in a row that must agree. ``short`` are the lengths below a
    window for which every place is chosen. One more row for each text, with ``at`` and ``need`` 0,
    stands for the text itself.
    """
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    coded = texts.withColumn("hashes", F.concat(F.array(F.lit(None).cast("long")), hashes))
    places = coded.select("*", F.posexplode("hashes").alias("at", "own"))
    places = places.withColumn("need", F.explode(F.array(*map(F.lit, [WINDOW, *short]))) if short else F.lit(WINDOW))
    # A place is kept if its word has the smallest hash of a window's possible places: counted from it to
    # both sides, enough hashes in a row are no smaller.
    at, need = F.col("at"), F.col("need")

    def not_smaller(step: int) -> Column:
        count = F.lit(REACH)
        for k in reversed(range(1, REACH + 1)):
            count = F.when(F.get("hashes", at + step * k) >= F.col("own"), count).otherwise(k - 1)
        return count

    itself = (at == 0) & (need == WINDOW)
    size = F.when(need == WINDOW, GRAM).otherwise(need)
    fits = (at > 0) & (at + size <= F.size("hashes"))
    chosen = itself | (fits & ((need < WINDOW) | (not_smaller(-1) + not_smaller(1) >= REACH)))
    key = F.when(itself, F.xxhash64("row")).otherwise(F.xxhash64(F.slice("hashes", at + 1, size)))
    return places.filter(chosen).withColumn("key", key).withColumn("need", F.when(itself, 0).otherwise(need))


def _back(at: Column) -> list[Column]:
    return [F.get("words", at - 1 - k) for k in range(1, REACH + 1)]


def _forth(at: Column) -> list[Column]:
    return [F.get("words", at - 1 + k) for k in range(WINDOW)]


def benchmark_fingerprints(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """item_id and the chosen places of all items, each with the words before it (back) and from it on (forth)."""
    items = benchmark.select(F.lit(0).alias("row"), F.col(id_column).cast("string").alias("item_id"),
                             words(F.col(text_column)).alias("words"))
    size = F.size("words")
    found = fingerprints(items, list(range(1, WINDOW))).filter(
        F.col("need") == F.when(size < WINDOW, size).otherwise(WINDOW)).filter("need > 0")
    return found.select("item_id", "key", "need", F.array(*_back(F.col("at"))).alias("back"),
                        F.array(*_forth(F.col("at"))).alias("forth")).distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, spans and item_ids.

    ``spans`` are the shared passages as (first, last) word places counted from 0, which may overlap;
    ``item_ids`` are the ids, as text, of the items they come from. Null and empty texts have no
    words and no hits. Repeated documents each get a row, repeated items count once, an item without
    an id is left out of ``item_ids``. An empty benchmark gives no hits.
    """
    prints = settled(benchmark_fingerprints(benchmark))
    text_bytes = F.octet_length(F.array_join(F.concat("back", "forth"), " "))
    size = prints.agg(F.count("*").alias("rows"), F.sum(text_bytes).alias("bytes"),
                      F.collect_set(F.when(F.col("need") < WINDOW, F.col("need"))).alias("short")).first()
    small = size.rows * 200 + (size.bytes or 0) <= BROADCAST_BYTES
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                        words(F.col(text_column)).alias("words"))
    places = fingerprints(texts, sorted(size.short)).select(
        "row", "doc_id", F.size("words").alias("n_words"), "at", "key", "need",
        *[w.alias(f"back{k}") for k, w in enumerate(_back(F.col("at")))],
        *[w.alias(f"forth{k}") for k, w in enumerate(_forth(F.col("at")))])
    found = places.join(F.broadcast(prints) if small else prints, ["key", "need"], "left").filter(
        "need = 0 or forth is not null")
    before = _agreeing([F.col(f"back{k}") for k in range(REACH)], F.col("back"))
    behind = _agreeing([F.col(f"forth{k}") for k in range(WINDOW)], F.col("forth"))
    found = found.select("row", "doc_id", "n_words", "item_id", "at", "need", before.alias("before"), F.least(behind, "need").alias("behind"))
    found = found.withColumn("before", F.when(F.col("need") < WINDOW, 0).otherwise(F.col("before")))
    hit = (F.col("need") > 0) & (F.col("before") + F.col("behind") >= F.col("need"))
    span = F.struct((F.col("at") - F.col("before") - 1).alias("first"), (F.col("at") + F.col("behind") - 2).alias("last"))
    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.collect_set(F.when(hit, span)).alias("spans"),
        F.collect_set(F.when(hit, F.col("item_id"))).alias("item_ids")).drop("row")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 (ids sorted as text, comma-joined) and contaminated."""
    hits = benchmark_hits(docs, benchmark)
    places = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))
    return hits.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.size(places).cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and other columns) that share no passage with the benchmark."""
    key = row_key(docs["doc_id"], docs["text"])
    hits = benchmark_hits(docs.select(key.alias("doc_id"), "text"), benchmark).filter(F.size("spans") > 0)
    hits = hits.select(F.col("doc_id").alias("hit")).distinct()
    return docs.join(hits, matches(key, hits["hit"]), "left_anti")
