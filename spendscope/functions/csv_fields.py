"""Splitting raw CSV text into fields with JVM-side expressions.

A field is either double-quoted (commas and line breaks are text, a doubled
quote is one quote) or runs up to the next comma. The pattern anchors every
field at the start of the text or just after a separator, so empty fields are
kept and never invented. The quoted branch is possessive: it keeps no place to
go back to, so a note with any number of doubled quotes needs no more stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.settings import MISSING_TOKENS

FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'


def split_fields(text: Column) -> Column:
    """Array of raw field texts (quotes still on); NULL text gives NULL."""
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove the outer quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"')
    return F.when(quoted, body).otherwise(field)


def field_value(field: Column) -> Column:
    """Text of one raw field: unquoted, with the missing-value tokens read as NULL.

    A scalar expression, so it compiles into the surrounding stage; apply it to
    a field after it has been picked out of a record rather than inside an
    array function, whose per-element lambda is interpreted.
    """
    # No token holds a quote, so a quoted token is known before its quotes are removed. The
    # tokens are looked up by hash, where a search in an array compares them one by one.
    missing = field.isin([*MISSING_TOKENS, *[f'"{t}"' for t in MISSING_TOKENS]])
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(missing, F.lit(None).cast("string")).when(quoted, body).otherwise(field)


def field_values(fields: Column) -> Column:
    """Field texts of a record as an array (see ``field_value``)."""
    return F.transform(fields, field_value)


def header_names(line: Column) -> Column:
    """Column names of a raw header line, repeats numbered ``name.k``.

    One leading U+FEFF is dropped before the line is split, as a quoted first
    name would otherwise not start with its quote.
    """
    names = F.transform(split_fields(F.regexp_replace(line, "^\ufeff", "")), unquote)

    def numbered(n: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(names, 1, i), lambda m: m == n))
        return F.when(earlier == 0, n).otherwise(F.concat(n, F.lit("."), earlier.cast("string")))

    return F.transform(names, numbered)
