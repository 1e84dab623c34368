"""URL allow and block lists.

A rule names a host and the start of a path. Each URL is expanded into the pairs of host suffix and
path prefix that a rule could have, digests of both sides are joined on a short prefix, the full
digests confirm a match, and the most specific rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.columns import lower_ascii

DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """Text behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text behind the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``urls``, which keeps its other columns.

    ``rules`` has host, path (with its leading slash) and verdict (allow or block). A rule fits its
    host and all subdomains when the URL's path starts with the rule's path. The longest rule wins,
    of equally long ones that with the longer host, and block beats allow for the same rule. URLs
    that no rule fits, null and malformed ones included, are allowed. Columns of ``urls`` that have
    the name of a result column are replaced. Rules with a null field are ignored.
    """
    rules = rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict").dropna().distinct()
    # Only the label counts and path lengths that rules have are expanded.
    shape = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                      F.collect_set(F.char_length("path")).alias("lengths")).first()
    digest = _digest(F.col("host"), F.col("path"))
    keyed = rules.select(
        F.substring(digest, 1, 8).alias("short"), digest.alias("digest"), "verdict",
        F.concat("host", "path").alias("rule"), F.char_length("host").alias("host_chars"))
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    pages = urls.select(F.monotonically_increasing_id().alias("row"),
                        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"),
                        url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    none = F.array().cast("array<int>")
    labels = F.array(*map(F.lit, shape.labels)) if shape.labels else none
    lengths = F.array(*map(F.lit, shape.lengths)) if shape.lengths else none
    size = F.size(F.split("host", r"\."))
    hosts = F.transform(F.filter(labels, lambda n: n <= size), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    paths = F.transform(F.filter(lengths, lambda n: n <= F.char_length("path")),
                        lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = pages.select("*", F.explode_outer(hosts).alias("suffix")).select(
        "*", F.explode_outer(paths).alias("prefix"))
    wanted = expressions.withColumn("wanted", _digest(F.col("suffix"), F.col("prefix")))
    wanted = wanted.withColumn("wanted_short", F.coalesce(F.substring("wanted", 1, 8), F.col("row").cast("string")))
    best = F.when(F.col("digest").isNotNull(), F.struct(
        F.char_length("rule").alias("chars"), "host_chars", (F.col("verdict") == "block").alias("block"),
        "rule", "verdict"))
    fits = (F.col("wanted_short") == F.col("short")) & (F.col("wanted") == F.col("digest"))
    return (wanted.join(keyed, fits, "left").groupBy("row")
            .agg(F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"),
                 F.max(best).alias("best"))
            .select("page.*", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")))
