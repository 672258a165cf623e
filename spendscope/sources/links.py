"""Download links of the stored publication pages, and the manifest of files they name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.html_links import anchor_hrefs_udf
from spendscope.functions.text import slug
from spendscope.operators.ranking import ordered_positions
from spendscope.settings import DEFAULT_SETTINGS, ReviewSettings


def site_root(url: Column) -> Column:
    """``scheme://host`` of a page address."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)


def resolve_link(href: Column, root: Column) -> Column:
    """Resolve an href against the site root: absolute links stay, ``/x`` and ``x`` become ``root/x``."""
    scheme = F.regexp_extract(root, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(root, href))
        .otherwise(F.concat(root, F.lit("/"), href))
    )


def page_links(pages: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS, carry: tuple = ()) -> DataFrame:
    """One row per anchor that carries the marker: page_id, page url, the page columns in ``carry`` and resolved link."""
    hrefs = pages.select("page_id", "url", *carry, F.explode(anchor_hrefs_udf("html")).alias("href"))
    return hrefs.where(F.col("href").contains(settings.link_marker)).select(
        "page_id", "url", *carry, resolve_link(F.col("href"), site_root(F.col("url"))).alias("link")
    )


def discover_links(pages: DataFrame, settings: ReviewSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct resolved download links over all pages (column ``link``)."""
    return page_links(pages, settings).select("link").distinct()


def _query_value(link: Column, key: str) -> Column:
    """First non-blank value of query parameter ``key``, percent-decoded with ``+`` as space."""
    query = F.regexp_extract(link, r"\?([^#]*)", 1)
    pairs = F.filter(F.split(query, "&"), lambda p: p.contains("="))
    decoded = F.transform(
        pairs,
        lambda p: F.struct(
            F.try_url_decode(F.substring_index(p, "=", 1)).alias("k"),
            F.try_url_decode(F.regexp_replace(p, r"^[^=]*=", "")).alias("v"),
        ),
    )
    hits = F.filter(decoded, lambda kv: (kv["k"] == key) & (kv["v"] != ""))
    return F.get(F.transform(hits, lambda kv: kv["v"]), 0)


def source_manifest(links: DataFrame) -> DataFrame:
    """Each distinct link with its 1-based ordinal (links sorted descending), year, type and file name."""
    numbered = ordered_positions(links.select("link").distinct(), [F.col("link").desc()], out="ordinal")
    year = _query_value(F.col("link"), "year")
    rtype = _query_value(F.col("link"), "type")
    year_or_default = F.coalesce(year, F.concat(F.lit("file_"), F.format_string("%02d", F.col("ordinal"))))
    type_or_default = F.coalesce(rtype, F.lit("totalSpend"))
    named = numbered.select("link", "ordinal", year_or_default.alias("year"), type_or_default.alias("type"))
    return named.withColumn(
        "file_name", F.concat(F.lit("ipsa_"), slug(F.col("type")), F.lit("_"), slug(F.col("year")), F.lit(".csv"))
    )
