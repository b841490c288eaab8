"""Column expressions that carry the parsing rules of raw text fields.

Raw order tables arrive as text. Every rule here is a built-in Spark expression, so it runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits and nothing else. \A and \z anchor the whole text: Java's $ would
# also accept a trailing line break.
DIGITS = r"\A[0-9]+\z"
# An optional sign, then ASCII digits.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
# Digits, optionally followed by '.' and digits, as in '7.0'; group 1 is the whole part.
DECIMAL_TEXT = r"\A([0-9]+)(\.[0-9]+)?\z"
# Any Unicode white space.
WHITE_SPACE = r"(?U)\s"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits; NULL and anything else give false."""
    return F.coalesce(as_column(c).rlike(DIGITS), F.lit(False))


def digits_to_int(c: str | Column) -> Column:
    """The integer of a plain digit string; NULL for any other text ('x', '', NULL, '3.0').

    A digit string beyond 32 bits also gives NULL rather than an error.
    """
    c = as_column(c)
    return F.when(c.rlike(DIGITS), c.try_cast("int"))


def signed_digits_to_int(c: str | Column) -> Column:
    """The integer of an optionally signed digit string; NULL otherwise."""
    c = as_column(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def lenient_int(c: str | Column) -> Column:
    """A text as an int the lenient way: '15' and '15.0' give 15, '-3' gives -3, other text NULL."""
    return F.regexp_extract(as_column(c), r"\A([+-]?[0-9]+)(\.[0-9]*)?\z", 1).try_cast("int")


def day_gap(c: str | Column) -> Column:
    """Days since the prior order: '' gives 0, '7.0' gives 7, NULL and other text give NULL."""
    c = as_column(c)
    return (F.when(c == "", F.lit(0))
             .when(c.rlike(DECIMAL_TEXT), F.regexp_extract(c, DECIMAL_TEXT, 1).try_cast("int")))


def strip_white_space(c: str | Column) -> Column:
    """Removes every white-space character, inside the text too: ' 1 2' gives '12'."""
    return F.regexp_replace(as_column(c), WHITE_SPACE, "")


def trim_white_space(c: str | Column) -> Column:
    """Removes leading and trailing white space of any kind (Spark's trim removes only ' ')."""
    return F.regexp_replace(as_column(c), r"(?U)\A\s+|\s+\z", "")


@functools.lru_cache(maxsize=1)
def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit, built from the
    Unicode database rather than listed by hand."""
    digits = [chr(cp) for cp in range(0x110000) if unicodedata.category(chr(cp)) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.digit(d)) for d in digits)


def is_int32(c: str | Column) -> Column:
    """True when the text, exactly as stored, is an optional '+' or '-' and decimal digits of
    any script whose value fits a signed 32-bit integer. NULL, '', white space, '3.0' give false.
    """
    source, target = _decimal_digit_map()
    ascii_text = F.translate(as_column(c), source, target)
    return F.coalesce(ascii_text.rlike(SIGNED_DIGITS) & ascii_text.try_cast("int").isNotNull(),
                      F.lit(False))


def numeric_id(c: str | Column) -> Column:
    """An id text as a number for ordering ids numerically ('10' after '9'); NULL if not numeric."""
    return as_column(c).try_cast("decimal(38,0)")


def composite_key(*cols: str | Column, sep: str = "_") -> Column:
    """Joins ids with ``sep``, skipping NULL parts."""
    return F.concat_ws(sep, *[as_column(c) for c in cols])


def split_key(c: str | Column, index: int, sep: str = "_") -> Column:
    """The 0-based ``index``-th part of a composite key; NULL when there is no such part."""
    return F.get(F.split(as_column(c), sep), index)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Division as a double; NULL on a zero or NULL divisor."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator).cast("double"))


def array_to_string(c: str | Column, sep: str = ",") -> Column:
    """Joins the elements of an array with ``sep``; an empty array gives ''."""
    return F.array_join(as_column(c).cast("array<string>"), sep)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_column(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_week(ts: str | Column) -> Column:
    """The Monday of a timestamp's week, in UTC."""
    day = utc_date(ts)
    return F.date_sub(day, F.weekday(day))


def space_tokens(c: str | Column) -> Column:
    """Cuts a line at every single space, dropping empty pieces at the end only.

    An empty line gives one '' token and a line of spaces none; ' a' gives '' and 'a';
    'b  A ' gives 'b', '' and 'A'. Tabs and punctuation stay inside tokens. NULL gives NULL.
    """
    c = as_column(c)
    trimmed = F.rtrim(c)
    return (F.when((c != "") & (trimmed == ""), F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))


def let(value: Column, body) -> Column:
    """``body(v)`` where ``v`` is ``value`` computed once per row.

    Spark evaluates an expression again wherever a lambda refers to it, at every step of a fold;
    passing the value in as a lambda variable makes those references cheap reads.
    """
    return F.get(F.transform(F.array(value), body), 0)
