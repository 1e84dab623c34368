"""Message payload text: decoding binary values and encoding records as JSON."""

from __future__ import annotations


from pyspark.sql import Column, functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_utf8(col: Column | str) -> Column:
    """Binary message key or value to text, invalid bytes as U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(_c(col).cast("string"))


def valid_utf8(col: Column | str) -> Column:
    """Binary message value to text; NULL if it isn't valid UTF-8."""
    return F.try_validate_utf8(_c(col).cast("string"))


_STRING, _COLON = r'"(?:[^"\\]++|\\.)*+"', r"\s*+:\s*+"
# From the end of the last match: everything up to a name that has a bare JSON number, that name, the number.
_BARE_NUMBER = (rf'(?s)\G((?:[^"]++|{_STRING}(?!{_COLON}-?[0-9]))*+{_STRING}{_COLON})'
                r"(-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?)(?![0-9.eE+\-\w])")
# What every text with such a number has, and most payloads of text fields don't.
_MAYBE_NUMBER = rf'"{_COLON}-?[0-9]'


def quote_numbers(json: Column) -> Column:
    """Bare numbers that follow a name as strings, so that parsing leaves their digits as they are."""
    return F.when(json.rlike(_MAYBE_NUMBER), F.regexp_replace(json, _BARE_NUMBER, r'$1"$2"')).otherwise(json)


def encode_string_object(values: dict[str, Column]) -> Column:
    """One-line JSON object whose non-null values are JSON strings.

    Keys keep the given order; NULL values are written as JSON null instead
    of being left out. Quotes and control characters are escaped.
    """
    struct = F.struct(*[v.cast("string").alias(k) for k, v in values.items()])
    return F.to_json(struct, {"ignoreNullFields": "false"})
