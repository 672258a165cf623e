"""Column expressions for text clean-up, all evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as a general-purpose string strip understands it: the
# White_Space property plus the four information separators U+001C..U+001F.
# U+FEFF is not white space.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def quote_name(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and marks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote_name(name))


def slug(col_: Column) -> Column:
    """Trim, collapse runs of non-alphanumerics to ``_``, strip ``_``, lowercase; ``unknown`` if empty."""
    s = F.regexp_replace(strip_unicode(col_), r"[^a-zA-Z0-9]+", "_")
    s = F.lower(F.regexp_replace(s, r"^_+|_+$", ""))
    return F.when(s == "", F.lit("unknown")).otherwise(s)


def normalise_header(col_: Column) -> Column:
    """Header normal form: drop U+FEFF, trim, lowercase, non-alphanumeric runs to ``_``."""
    s = F.regexp_replace(col_, "\ufeff", "")
    s = F.lower(strip_unicode(s))
    s = F.regexp_replace(s, r"[.\-]", "_")
    s = F.regexp_replace(s, r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def canonical_header(col_: Column, aliases: dict) -> Column:
    """Canonical column name of a raw header: alias of the normal form, else of its spaced form, else the normal form."""
    lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    norm = normalise_header(col_)
    spaced = F.regexp_replace(norm, "_", " ")
    return F.coalesce(F.try_element_at(lookup, norm), F.try_element_at(lookup, spaced), norm)
