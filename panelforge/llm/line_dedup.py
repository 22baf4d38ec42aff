"""Boilerplate lines of web sites, by how many of a site's pages have them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line on a larger share of its host's pages than this is boilerplate.
RATIO = 0.3
#: Pages that must have a line before it can be boilerplate.
LEAST_PAGES = 2
#: Parts into which the lines of each host are dealt.
PARTS = 16

_HIDDEN = r"(?is)<!--.*?-->|<(script|style|head|noscript|template)\b.*?</\1\s*>"
_BREAKS = r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|html|li|main|nav|ol|p|pre|section|table|tbody|td|tfoot|th|thead|title|tr|ul)\b[^>]*>"


def page_lines(html: Column) -> Column:
    """Visible lines of a page: its text cut at line ends and block elements, without tags or outer white space; no empty lines."""
    text = F.regexp_replace(F.regexp_replace(html, _HIDDEN, "\n"), _BREAKS, "\n")
    lines = F.split(F.regexp_replace(text, "<[^>]*>", ""), "[\r\n]+")
    return F.filter(F.transform(lines, lambda x: F.trim(x)), lambda x: x != "")


def drop_site_boilerplate(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``page_id, host, n_lines, n_dropped, text``: each page without its site's boilerplate lines.

    A line is dropped if more than ``ratio`` of the host's pages have it, and at least ``least_pages``; repeats in one page count once.
    Hosts are compared in small letters, pages without one form a site of their own (null). Null and empty pages have no lines and ``text`` is empty.

    A host has fewer than (lines of its average page) / ``ratio`` boilerplate lines, so their list fits beside every page.
    """
    host = F.lower(F.regexp_extract(F.col("url"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", F.when(host != "", host).alias("host"), F.coalesce(page_lines(F.col("html")), F.array().cast("array<string>")).alias("lines"))
    hashes = F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))
    site = F.coalesce("host", F.lit(""))
    counts = rows.select(site.alias("site"), F.explode(hashes).alias("line")).groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    # A host's total is repeated for each part of its lines, so that the lines of a large host are compared in several tasks.
    totals = rows.groupBy(site.alias("site")).agg(F.count("*").alias("total")).where(F.col("total") >= least_pages)
    totals = totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)).cast("array<long>")))
    common = counts.withColumn("part", F.pmod("line", F.lit(PARTS).cast("long"))).join(totals, ["site", "part"]).where(f"n > {ratio} * total")
    lists = common.groupBy("site").agg(F.collect_list("line").alias("common"))
    joined = rows.withColumn("site", site).join(lists, "site", "left")
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(F.expr("filter(lines, x -> not array_contains(common, xxhash64(x)))"))
    return joined.withColumn("kept", kept).select(
        "page_id", "host", F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"), F.concat_ws("\n", "kept").alias("text")
    )
