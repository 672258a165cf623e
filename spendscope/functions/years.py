"""Financial-year labels: ``YY_YY`` of two consecutive years, such as ``09_10`` and ``99_00``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_year(label: Column) -> Column:
    """The two-digit year in which a label begins; NULL for any other text."""
    begins, ends = (F.regexp_extract(label, r"^([0-9]{2})_([0-9]{2})\z", i).try_cast("int") for i in (1, 2))
    return F.when((begins + 1) % 100 == ends, begins)


def next_year(begins: Column) -> Column:
    return (begins + 1) % 100


def year_label(begins: Column) -> Column:
    return F.format_string("%02d_%02d", begins, next_year(begins))
