"""Boilerplate removal by the frequency of a line within its own site.

A footer is boilerplate on the site that repeats it, however rare it is in the whole crawl. Only
built-in functions are used, and lines travel as 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from lakewarden.llm.tables import join_by_row_key, row_key, store
from lakewarden.operators.joins import join_skewed

MAX_RATIO = 0.01
MIN_PAGES = 3

_WHITESPACE = " \t\r\f\v"


def find_boilerplate_lines(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find the lines on more than ``max_ratio`` of a site's pages, and on at least ``min_pages``.

    Returns ``site``, ``line_key``, ``pages`` and ``site_pages``. Every row counts as a page, also
    a repeated one or one without text, and a line counts once per page. Rows with a null site form
    one site. Lines are compared without surrounding blanks, and blank lines never count.
    """
    site_key = xxhash64(site).alias("site_key")
    sites = pages.groupBy(site_key, col(site).alias("site"))
    totals = sites.agg(count("*").alias("site_pages"))
    totals = store(totals.filter(col("site_pages") >= min_pages), "site-totals")
    distinct_keys = array_distinct(_line_keys(site, text))
    lines = pages.select(site_key, explode(distinct_keys).alias("line_key"))
    counts = lines.groupBy("site_key", "line_key").agg(count("line_key").alias("pages"))
    repeated = counts.filter(col("pages") >= min_pages)
    sizes = totals.select("site_key", "site_pages")
    rated = join_skewed(repeated, totals, "site_key", "line_key", sizes)
    frequent = rated.filter(col("pages") / col("site_pages") > max_ratio)
    return frequent.select("site", "line_key", "pages", "site_pages")


def remove_boilerplate(
    pages: DataFrame,
    site: str = "source",
    text: str = "text",
    page_id: str = "doc_id",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    counter: str = "n_lines_removed",
) -> DataFrame:
    """Remove every occurrence of the ``boilerplate_lines``, and count them in column ``counter``.

    The other lines stay exactly as they were, in order. A null text stays null, and a page made
    of boilerplate alone stays with an empty text. Ids may be null or repeated.
    """
    boilerplate = store(
        find_boilerplate_lines(pages, site, text, max_ratio, min_pages), "boilerplate"
    )
    page = row_key(page_id, site, text)
    numbered = posexplode(_line_keys("site", "text")).alias("position", "line_key")
    # The key is made before the lines, or the whole text would be hashed once for each of them.
    lines = (
        pages.select(page, site, text)
        .toDF("page", "site", "text")
        .select("page", numbered)
    )
    sizes = boilerplate.select("line_key", "pages")
    found = join_skewed(
        lines, boilerplate.select("line_key"), "line_key", "page", sizes
    )
    removals = found.groupBy("page").agg(collect_set("position").alias("positions"))
    marked, positions = join_by_row_key(pages, page, store(removals, "line-removals"))
    is_clean = col(positions).isNull()
    changes = {
        text: when(is_clean, col(text)).otherwise(_remove_lines(text, positions)),
        counter: when(is_clean, 0).otherwise(size(positions)).cast("long"),
    }
    return marked.withColumns(changes).drop(positions)


def _line_keys(site: str, text: str) -> Column:
    """A hash of each line together with its site; null for a blank line."""
    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(_WHITESPACE)))
    return transform(trimmed, lambda line: when(line != "", xxhash64(site, line)))


def _remove_lines(text: str, positions: str) -> Column:
    def rejoin(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(kept, lambda position: lines[position]), "\n")

    # The array of one element binds the lines to a variable, so that the text is split once.
    return transform(array(split(text, "\n")), rejoin)[0]
