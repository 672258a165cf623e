"""Anchor ``href`` values of stored HTML pages.

Tokenising HTML and decoding every character reference (named, numeric and the
legacy forms without a semicolon) is beyond Spark's built-in string functions,
so this one step runs the standard library's HTML parser inside an Arrow-batched
pandas UDF, one page per value. Everything else about links stays in the JVM.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _AnchorCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            # A repeated attribute keeps its last value, as tree builders do.
            hrefs = [value or "" for name, value in attrs if name == "href"]
            if hrefs:
                self.hrefs.append(hrefs[-1])

    handle_startendtag = handle_starttag


def anchor_hrefs(html: str | None) -> list[str]:
    """Decoded ``href`` of every ``<a>`` element that has one, in page order."""
    if html is None:
        return []
    collector = _AnchorCollector()
    collector.feed(html)
    collector.close()
    return collector.hrefs


@F.pandas_udf(T.ArrayType(T.StringType()))
def anchor_hrefs_udf(pages: pd.Series) -> pd.Series:
    return pages.map(anchor_hrefs)
