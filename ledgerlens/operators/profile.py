"""Profiling: missing values, distinct counts, box plots, correlations, histograms.

Each profile is one aggregation over the table (partial aggregates are
combined map-side), followed by an unpivot into a long table with one row
per column. Where a second pass needs first-pass numbers (fences, bin edges),
the first pass returns a single row of a few values per column, which is
inlined into the second pass as literals.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from .ranks import exact_quantiles


def _long(df: DataFrame, cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate with ``<col>__<stat>`` fields into one row per column."""
    rows = []
    for c in cols:
        rows.append(F.struct(F.lit(c).alias("column_name"),
                             *[F.col(f"`{c}__{v}`").alias(v) for v in value_cols]))
    return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _double(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Number of NULLs per column (NaN counts as missing for floating columns)."""
    cols = list(cols or df.columns)
    types = dict(df.dtypes)
    aggs = []
    for c in cols:
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"{c}__nulls"))
    return _long(df.agg(*aggs), cols, ["nulls"])


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-null values per column."""
    aggs = [F.count_distinct(c).alias(f"{c}__distinct_values") for c in cols]
    return _long(df.agg(*aggs), cols, ["distinct_values"])


def keep_low_cardinality(df: DataFrame, cols: Sequence[str], max_distinct: int = 100) -> DataFrame:
    """Distinct counts with ``kept`` true for columns usable as categorical features."""
    return distinct_counts(df, cols).withColumn("kept", F.col("distinct_values") <= max_distinct)


def approx_distinct_counts(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, in one pass.

    Rows are unpivoted into (column, value-as-text) pairs and sketched per
    column, so each aggregation buffer holds one sketch instead of one per
    column (wide buffers of many sketches compile and shuffle badly).
    Binary values are sketched as hex text, other values as their text,
    both one-to-one.
    """
    types = dict(df.dtypes)

    def as_text(c: str) -> Column:
        return F.hex(c) if types[c] == "binary" else F.col(c).cast("string")

    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("v")) for c in cols]))
    return (df.select(pairs.alias("p")).select("p.*")
              .groupBy("column_name").agg(F.approx_count_distinct("v", rsd).alias("estimate")))


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, NULLs, distinct values, range, mean and population deviation per column."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__non_null"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.count_distinct(c).alias(f"{c}__distinct_values"),
                 F.min(c).alias(f"{c}__min_value"),
                 F.max(c).alias(f"{c}__max_value"),
                 F.avg(_double(c)).alias(f"{c}__mean"),
                 F.stddev_pop(_double(c)).alias(f"{c}__stddev")]
    return _long(df.agg(*aggs), cols,
                 ["non_null", "nulls", "distinct_values", "min_value", "max_value", "mean", "stddev"])


def box_stats(df: DataFrame, cols: Sequence[str], whisker: float = 1.5,
              approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Quartiles, whiskers and outlier count per column.

    Exact quartiles interpolate linearly between order statistics and sort
    each column's distinct values across tasks; ``approximate=True`` takes
    ``percentile_approx`` (rank error about n / accuracy), which needs only
    one pass. Whiskers are the extreme values inside the fences
    ``q1 - whisker*iqr`` and ``q3 + whisker*iqr``; outliers are counted exactly.
    """
    shares = [0.25, 0.5, 0.75]
    if approximate:
        quartiles = df.agg(*[F.percentile_approx(_double(c), shares, accuracy).alias(c) for c in cols]).first()
    else:
        quartiles = exact_quantiles(df, {c: _double(c) for c in cols}, shares)
    second = []
    for c in cols:
        q = quartiles[c]
        if q is None:
            second += [F.lit(None).cast("double").alias(f"{c}__{s}")
                       for s in ("lower_whisker", "upper_whisker")]
            second.append(F.lit(0).cast("long").alias(f"{c}__outliers"))
            continue
        q1, q3 = float(q[0]), float(q[2])
        lo, hi = q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1)
        v = _double(c)
        inside = (v >= lo) & (v <= hi)
        second += [F.min(F.when(inside, v)).alias(f"{c}__lower_whisker"),
                   F.max(F.when(inside, v)).alias(f"{c}__upper_whisker"),
                   F.count_if(v.isNotNull() & ~inside).alias(f"{c}__outliers")]
    fences = df.agg(*second)
    q_cols = []
    for c in cols:
        q = quartiles[c]
        for i, s in enumerate(("q1", "median", "q3")):
            q_cols.append(F.lit(None if q is None else float(q[i])).cast("double").alias(f"{c}__{s}"))
    return _long(fences.select(*q_cols, *fences.columns), cols,
                 ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"])


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson coefficient of every ordered column pair, over rows complete in the pair.

    NULL when fewer than two complete rows exist or a column is constant on
    them; the diagonal is exactly 1.0 where defined. All pairs come from one
    aggregation of co-moments.
    """
    aggs = []
    pairs = list(itertools.combinations(cols, 2))
    for a, b in pairs:
        ya, xb = _double(a), _double(b)
        aggs.append(F.try_divide(F.regr_sxy(ya, xb),
                                 F.sqrt(F.regr_sxx(ya, xb) * F.regr_syy(ya, xb))).alias(f"{a}|{b}"))
    for a in cols:
        aggs.append(F.when(F.var_pop(_double(a)) > 0, F.lit(1.0)).alias(f"{a}|{a}"))
    row_df = df.agg(*aggs)
    entries = []
    for a in cols:
        for b in cols:
            name = f"{a}|{b}" if (a, b) in pairs or a == b else f"{b}|{a}"
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    F.col(f"`{name}`").cast("double").alias("pearson")))
    return row_df.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def _bin(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin number 1..bins of ``v`` in [lo, hi]; the maximum in the last bin."""
    if hi == lo:
        return F.lit(1)
    raw = F.floor(F.lit(float(bins)) * (v - F.lit(lo)) / F.lit(hi - lo)).cast("int") + 1
    return F.least(raw, F.lit(bins))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram per column with every bin present, empty ones counted 0."""
    ranges = df.agg(*[x for c in cols for x in (F.min(_double(c)).alias(f"{c}__lo"),
                                                 F.max(_double(c)).alias(f"{c}__hi"))]).first()
    binned = []
    grid = []
    for c in cols:
        lo, hi = ranges[f"{c}__lo"], ranges[f"{c}__hi"]
        if lo is None:
            continue
        binned.append(F.struct(F.lit(c).alias("column_name"),
                               F.when(_double(c).isNotNull(), _bin(_double(c), lo, hi, bins)).alias("bin")))
        w = (hi - lo) / bins
        for b in range(1, bins + 1):
            lower, upper = (lo, lo) if hi == lo else (lo + (b - 1) * w, lo + b * w)
            grid.append((c, b, float(lower), float(upper)))
    spark = df.sparkSession
    edges = spark.createDataFrame(grid, "column_name string, bin int, lower double, upper double")
    if not binned:
        return edges.withColumn("count", F.lit(0).cast("long"))
    counts = (df.select(F.explode(F.array(*binned)).alias("r")).select("r.*")
                .where(F.col("bin").isNotNull())
                .groupBy("column_name", "bin").count())
    return (edges.join(counts, ["column_name", "bin"], "left")
                 .select("column_name", "bin", "lower", "upper",
                         F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def scatter_density(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Counts on a ``bins`` x ``bins`` grid of two columns, non-empty cells only."""
    both = df.select(_double(x).alias("x"), _double(y).alias("y")).na.drop()
    r = both.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if r[0] is None:
        return df.sparkSession.createDataFrame([], f"{x}_bin int, {y}_bin int, count long")
    return (both.select(_bin(F.col("x"), r[0], r[1], bins).alias(f"{x}_bin"),
                        _bin(F.col("y"), r[2], r[3], bins).alias(f"{y}_bin"))
                .groupBy(f"{x}_bin", f"{y}_bin").count())
