"""Removal of site boilerplate: lines that recur on many pages of one site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlake.llm import near_copies
from packetlake.session import materialize


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n")


def _mark(line: Column) -> Column:
    """A line's identity: its text without white space at either end; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def frequent_lines(pages: DataFrame, site: str, text: str, ratio: float, min_pages: int) -> DataFrame:
    """(site, marks): per site, the marks of lines that occur on more than ``ratio`` of its pages.

    Near copies of a page count as one page.  A site's list has at most 1 / ratio times the
    mean number of lines on its pages.
    """
    marks = F.array_compact(F.array_distinct(F.transform(_lines(text), _mark)))
    own = materialize(near_copies.grouped(pages.select(F.col(site).alias("site"), marks.alias("marks"), F.col(text).alias("text"))), "site_lines")
    totals = own.select(F.col("site").alias("of"), "copies").distinct().groupBy("of").agg(F.count("*").alias("pages"))
    counted = own.select("site", "copies", F.explode("marks").alias("mark")).distinct().groupBy("site", "mark").agg(F.count("*").alias("n"))
    often = counted.where(F.col("n") >= min_pages).join(totals, F.col("site").eqNullSafe(F.col("of")))
    return often.where(F.col("n") > ratio * F.col("pages")).groupBy("site").agg(F.collect_list("mark").alias("marks"))


def drop_site_lines(pages: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.01,
                    min_pages: int = 3) -> DataFrame:
    """``pages`` with the site's boilerplate lines taken out of ``text``; all rows and columns stay.

    A line is boilerplate if it occurs on more than ``ratio`` of the site's pages and on at
    least ``min_pages`` of them; a page counts once however often it has the line, and so do
    all near copies of a page, whose common lines are an article and no frame.  Blank lines
    stay.  A page that has no other lines stays as it is: what it holds is no frame around
    content but the content itself.  Null texts stay null, and pages without a site form a
    site of their own.
    """
    marks = materialize(frequent_lines(pages, site, text, ratio, min_pages), "site_lines").toDF("__site", "__marks")
    joined = pages.join(marks, F.col(site).eqNullSafe(F.col("__site")), "left").withColumn("__own", F.transform(_lines(text), _mark))
    joined = joined.withColumn("__found", F.array_intersect("__own", "__marks"))
    rest = F.array_join(F.filter(_lines(text), lambda x, i: ~F.coalesce(F.array_contains("__found", F.get("__own", i)), F.lit(False))), "\n")
    joined = joined.withColumn("__rest", F.when(F.size("__found") > 0, rest))
    kept = F.when(F.regexp_like("__rest", F.lit(r"\S")), F.col("__rest")).otherwise(F.col(text))
    return joined.select(*(kept.alias(c) if c == text else F.col(f"`{c}`") for c in pages.columns))
