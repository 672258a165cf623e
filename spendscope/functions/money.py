"""Reading published money text as signed amounts, without a Python UDF.

Published amounts look like ``£1,234.56``, ``(£250.50)``, ``-£577.49`` followed by
a line break and a note, `` £12.00 ``, ``Uncapped`` or a missing-value mark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.functions.text import strip_unicode

# The size of an amount: the first run of digits and commas, with an optional decimal part.
AMOUNT_PATTERN = r"[0-9,]+(?:\.[0-9]+)?"


def parse_money(raw: Column) -> Column:
    """Signed double of a money text, or NULL where no amount can be read.

    After trimming, empty text, ``N/A`` and ``uncapped`` (any case) are NULL. The
    amount is negative when the text starts with ``-``, or starts with ``(`` and
    ends with ``)``; anything else in the text does not change the sign.
    """
    # Texts without digits (empty, N/A, uncapped) give no amount. White space matters only
    # for the sign, so the few texts that may be negative are trimmed and no others.
    text = raw.cast("string")
    digits = F.replace(F.regexp_extract(text, AMOUNT_PATTERN, 0), F.lit(","), F.lit(""))
    magnitude = digits.try_cast("double")
    trimmed = strip_unicode(text)
    negative = trimmed.startswith("-") | (trimmed.startswith("(") & trimmed.endswith(")"))
    return F.when((text.contains("-") | text.contains("(")) & negative, -magnitude).otherwise(magnitude)
