"""Column and table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; all other letters stay as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    Inside a lambda a plain column expression would be computed again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def row_key(doc_id: Column, text: Column) -> Column:
    """The same for rows with the same id and text only, also where ids are null or repeated; null ids come last."""
    return F.struct(doc_id.isNull().alias("none"), doc_id.alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("digest"))


def matches(key: Column, other: Column) -> Column:
    """Whether two keys of ``row_key`` are the same."""
    return key["id"].eqNullSafe(other["id"]) & (key["digest"] == other["digest"])


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, so that a lost executor costs no earlier step."""
    return df.checkpoint()
