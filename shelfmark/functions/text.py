"""Column expressions for text: trimming, tokenization, sentence splitting, paths, number formatting and templates."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bround,
    btrim,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    ltrim,
    overlay,
    regexp_extract_all,
    repeat,
    replace,
    rpad,
    rtrim,
    split,
    substring,
    substring_index,
    translate,
    when,
)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The page delimiter in cleaned markdown, without and with its surrounding newlines.
PAGE_MARKER = "== page =="
PAGE_BREAK = "\n== page ==\n"

# Markdown heading prefixes by element type.
HEADING_PREFIXES = {"title": "# ", "section_header": "## "}

PREVIEW_LENGTH = 150


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes plain spaces."""
    return btrim(text, lit(WHITESPACE))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character; null input returns null."""
    return ltrim(text, lit(WHITESPACE)) != ""


def tokens(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens; null input returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)


def token_set(text: Column | str) -> Column:
    """Return the distinct tokens in the text."""
    return array_distinct(tokens(text))


def split_sentences(text: Column | str) -> Column:
    """Split on line feeds and on whitespace after ``.``, ``!`` or ``?``. Sentences are not trimmed."""
    return split(text, r"(?U)\s(?<=\n|[.!?]\s)")


def preview(text: Column | str, length: int = PREVIEW_LENGTH) -> Column:
    """Return the first ``length`` characters followed by an ellipsis, for display."""
    return concat(substring(text, 1, length), lit("..."))


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def local_path(path: Column | str) -> Column:
    """Remove the ``dbfs:`` scheme, which stored paths include inconsistently."""
    return replace(path, lit("dbfs:"), lit(""))


def format_score(score: Column, places: int) -> Column:
    """Format a score with exactly ``places`` decimals, using half-even rounding and no negative zero.

    Rounding to 12 places first removes floating-point noise, so exact halfway values are detected.
    """
    return bround(score.cast("decimal(18,12)"), places).cast("string")


def shortest_decimal(number: Column) -> Column:
    """Format a double in its shortest form, with at least one decimal place and no scientific notation."""
    text = number.cast("string")
    digits = rtrim(translate(substring_index(text, "E", 1), "-.", ""), lit("0"))
    exponent = substring_index(text, "E", -1).try_cast("int")
    sign = when(number < 0, "-").otherwise("")
    small_decimal = concat(sign, lit("0."), repeat(lit("0"), -exponent - 1), digits)
    padded = rpad(digits, greatest(F.length(digits), exponent + 2), lit("0"))
    large_decimal = concat(sign, overlay(padded, lit("."), exponent + 2, 0))
    return (
        when(~text.contains("E"), text)
        .when(exponent < 0, small_decimal)
        .otherwise(large_decimal)
    )


def fill(template: str, **values: Column) -> Column:
    """Substitute column values verbatim into a ``str.format`` template; nulls render as empty strings."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if field:
            parts.append(values[field].cast("string"))
    return concat_ws("", *parts)
