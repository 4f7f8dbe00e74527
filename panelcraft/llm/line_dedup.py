"""Boilerplate lines by their frequency within a site.

A line that stands on many of one site's pages belongs to the site
and not to the page. Shares are taken against the number of the site's own
pages, so a small site's footer is found as surely as a large one's, and a
line that is common on one site stays where it is rare. Copies of an article
share its lines too; they count as one page, so the article keeps its text.
Pages that are alike only because they share much boilerplate are told from
copies by what else they say: text of their own beside all the shared lines,
where an edited copy has its changed lines in place of some.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.columns import row_key, without, word_count
from panelcraft.llm.ngram_join import link_near_copies
from panelcraft.session import scratch_table

MOST_SHARE = 0.01
LEAST_PAGES = 5
# Words beside the shared lines from which on a page is no copy.
OWN_WORDS = 25
_WHITE = " \t\n\x0b\f\r"


def _line_key(line: Column) -> Column:
    """A line's hash without the white space around it; NULL for a blank line."""
    bare = F.btrim(line, F.lit(_WHITE))
    return F.when(bare != "", F.xxhash64(bare))


def _line_keys() -> Column:
    """The keys of a page's lines, each once."""
    return F.array_distinct(F.transform(F.split("text", "\n"), _line_key))


def _count_copies_once(pages: DataFrame) -> DataFrame:
    """(host, page, shared): the pages (host, text, shared, n_own) with copies under one ``page`` number.

    Near copies are one page, unless a page has all lines that most of them
    share and ``OWN_WORDS`` or more of its own beside them.
    """
    linked = scratch_table(link_near_copies(pages.withColumn("doc_id", row_key("host", "text"))).select(
        "host", "doc_id", "component_id", "shared", "n_own"), "linked-pages")
    group = ["host", "component_id"]
    sizes = linked.groupBy(*group).agg(F.count("*").alias("n"))
    usual = linked.select(*group, F.explode("shared").alias("key")).groupBy(*group, "key").agg(F.count("*").alias("with_line")).join(
        sizes, group).where("2 * with_line >= n").groupBy(*group).agg(F.collect_set("key").alias("usual"))
    own = (F.col("n_own") >= OWN_WORDS) & (F.size(F.array_except("usual", "shared")) == 0)
    return linked.join(usual, group, "left").select(
        "host", F.when(own, F.xxhash64("doc_id", F.lit("own"))).otherwise(F.col("component_id")).alias("page"), "shared")


def boilerplate_lines(pages: DataFrame, most_share: float = MOST_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(host, keys): for each host the keys of the lines on over ``most_share`` of its pages.

    pages: (host, text). A line counts once for each page that has it, copies
    of one page count as one, both for the line and for the site, and only
    lines on ``least_pages`` such pages or more are boilerplate. Lines are
    counted as hashes, before anything is shuffled by host; only pages with a
    line that is frequent enough, copies included, are searched for copies. A
    host has at most its mean number of lines a page, divided by
    ``most_share``, of such lines.
    """
    totals = scratch_table(pages.groupBy("host").agg(F.count("*").alias("pages")), "site-pages")

    def frequent(counted: DataFrame, totals: DataFrame) -> DataFrame:
        often = counted.where(F.col("with_line") >= least_pages).join(totals, "host")
        found = often.where(F.col("with_line") > most_share * F.col("pages"))
        return found.groupBy("host").agg(F.collect_set("key").alias("keys"))

    lines = pages.select("host", F.explode(_line_keys()).alias("key")).where("key IS NOT NULL")
    repeated = scratch_table(frequent(lines.groupBy("host", "key").agg(F.count("*").alias("with_line")), totals), "repeated-lines")
    own = F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(F.array_contains("keys", _line_key(line)), F.lit(False)))
    having = pages.join(repeated, "host").select(
        "host", "text", F.array_intersect(_line_keys(), "keys").alias("shared"), word_count(F.array_join(own, "\n")).alias("n_own"))
    once = scratch_table(_count_copies_once(having.where(F.size("shared") > 0)), "pages-once")
    fewer = once.groupBy("host").agg((F.count("*") - F.count_distinct("page")).alias("copies"))
    distinct = totals.join(fewer, "host").select("host", (F.col("pages") - F.col("copies")).alias("pages"))
    on_pages = once.select("host", "page", F.explode("shared").alias("key")).distinct()
    return frequent(on_pages.groupBy("host", "key").agg(F.count("*").alias("with_line")), distinct)


def drop_boilerplate(docs: DataFrame, host: str, most_share: float = MOST_SHARE,
                     least_pages: int = LEAST_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and n_lines and n_dropped added.

    Blank lines stay. A page with nothing but such lines is a copy of other
    pages and no page with boilerplate; it stays whole, for the search for
    duplicates to judge. Rows with a NULL host are one site; a NULL text stays
    NULL and has no lines. Pages that share four fifths of their word 5-grams,
    equal rows among them, count as one page, unless they have
    ``OWN_WORDS`` or more of their own beside all lines that most of them share.
    """
    own = without(docs, ("n_lines", "n_dropped", "_host", "_boiler", "_left"))
    hosted = own.withColumn("_host", F.coalesce(F.concat(F.lit("a"), F.col(host).cast("string")), F.lit("n")))
    found = scratch_table(boilerplate_lines(hosted.select(F.col("_host").alias("host"), "text"), most_share, least_pages),
                          "boilerplate-lines")
    joined = hosted.join(found.select(F.col("host").alias("_host"), F.col("keys").alias("_boiler")), "_host", "left")
    lines = F.split("text", "\n")
    full = lambda array: F.size(F.filter(array, lambda x: F.btrim(x, F.lit(_WHITE)) != ""))
    left = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("_boiler", _line_key(x)), F.lit(False)))
    cut = joined.withColumn("_left", F.when(F.col("_boiler").isNotNull(), left))
    drops = (full(F.col("_left")) > 0) & (F.size("_left") < F.size(lines))
    return cut.withColumns({
        "n_lines": F.greatest(full(lines), F.lit(0)).cast("long"),
        "n_dropped": F.when(drops, full(lines) - full(F.col("_left"))).otherwise(0).cast("long"),
        "text": F.when(drops, F.array_join("_left", "\n")).otherwise(F.col("text")),
    }).select(*own.columns, "n_lines", "n_dropped")
