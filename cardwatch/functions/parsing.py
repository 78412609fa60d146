"""Strict text-to-value parsing as column expressions.

A raw field is only accepted when it is exactly a value of its type, with no
blanks around it; anything else becomes NULL.  All checks are built-in
expressions, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns anchor with \z: Java's $ would also accept a trailing line break.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# yyyy-MM-dd HH:mm:ss; the optional T form is what JSON producers send.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_PATTERN_T = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def strict_long(text: Column) -> Column:
    """Whole number with an optional minus sign, in 64-bit range; else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_double(text: Column) -> Column:
    """Plain decimal number such as ``-12.50``; else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def strict_timestamp(text: Column, allow_t: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or with a ``T`` when allowed); impossible times such as hour 24 are NULL."""
    pattern = TIMESTAMP_PATTERN_T if allow_t else TIMESTAMP_PATTERN
    normalised = F.regexp_replace(text, "T", " ") if allow_t else text
    return F.when(text.rlike(pattern), F.try_to_timestamp(normalised, F.lit(TIMESTAMP_FORMAT)))


def strip_one_cr(text: Column) -> Column:
    """Drop one trailing carriage return, as left by files written on Windows."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def json_object(text: Column, fields: str) -> Column:
    """The one standard JSON object that makes up ``text``, as a struct of ``fields``; anything else is NULL.

    Spark's reader stops after the first complete value and so accepts what
    comes behind it.  Here the text is read as the first of two elements; the
    second holds a hash of the text, which only comes back if the first one
    ended where the text does.  Single quotes, ``NaN`` and a second object are
    refused; keys may repeat and others may be there.
    """
    check = F.xxhash64(text).cast("string")
    pair = F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"__check":"'), check, F.lit('"}]')),
        f"array<struct<{fields}, __check: string>>",
        {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"},
    )
    whole = lambda read: (F.size(read) == 2) & (F.get(read, 1)["__check"] == check)
    # The lambda's variable holds the parsed text, so it is parsed once.
    found = F.transform(F.array(pair), lambda read: F.when(whole(read), F.get(read, 0)))
    return F.when(text.rlike(r"^[ \t\r\n]*\{"), F.get(found, 0))
