"""URL filtering using curated rules and association rules mined from labelled URLs.

FP-growth finds URL token sets associated with blocked URLs. Rules are matched through an inverted
index on their rarest token. Only built-in functions and Spark ML are used.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from lakewarden.llm.association_rules import match_rules, mine_minimal_rules
from lakewarden.llm.tables import join_by_row_key, row_key, store

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class CuratedRule(NamedTuple):
    """An allow or block rule matching a host, including subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str


def apply_curated_rules(
    pages: DataFrame, rules: Sequence[CuratedRule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Ties go to the first rule listed. ``rule`` and ``verdict`` are null if no rule matches.
    """
    host, path, _ = _split_url(url_col)
    parsed = pages.withColumns({"host": host, "path": path})
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def url_tokens(url_col: str) -> Column:
    """Return a URL's distinct lowercase words, prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenize(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(*map(tokenize, ("host", "path", "query"), _split_url(url_col)))
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.95,
    min_examples: int = 20,
) -> DataFrame:
    """Mine blocking rules from all ``labelled_urls`` (url, boolean blocked), ignoring null labels.

    A rule's tokens must co-occur in at least ``min_examples`` blocked URLs and in ``min_support``
    of all URLs, and at least ``min_confidence`` of the URLs containing them must be blocked.
    Supersets of other rules are dropped. Returns ``tokens``, ``support``, ``confidence`` and
    ``anchor`` (the rarest token). Rows are not deduplicated and long URLs are not truncated. A null
    URL has no tokens, and empty input produces no rules.
    """
    examples = labelled_urls.dropna(subset="blocked").select(
        "blocked", url_tokens("url").alias("tokens")
    )
    return mine_minimal_rules(examples, min_support, min_confidence, min_examples)


def classify_urls(
    pages: DataFrame,
    curated_rules: Sequence[CuratedRule],
    mined_rules: DataFrame,
    url_col: str = "url",
    page_id_col: str = "page_id",
) -> DataFrame:
    """Add the columns of ``apply_curated_rules``, with a ``verdict`` for every row.

    Curated rules take precedence. Otherwise a URL is blocked if it contains all tokens of a mined
    rule. All other URLs, including nulls, are allowed. ``mined_rule`` and ``confidence`` describe
    the matching mined rule with the highest confidence, with ties broken by higher support and then
    by token sort order. IDs may be null or duplicated.
    """
    page_key = row_key(page_id_col, url_col)
    tokenized = pages.select(
        page_key.alias("page"), url_tokens(url_col).alias("present")
    )
    matches = match_rules(tokenized, mined_rules, "page")
    sort_key = struct((-col("confidence")).alias("doubt"), -col("support"), "tokens")
    best_matches = store(
        matches.groupBy("page").agg(F.min(sort_key).alias("best")), "url-matches"
    )
    joined, match_col = join_by_row_key(pages, page_key, best_matches)
    match = col(match_col)
    output_cols = {
        "verdict": coalesce("verdict", when(match.isNull(), ALLOW).otherwise(BLOCK)),
        "mined_rule": array_join(match.tokens, " "),
        "confidence": -match.doubt,
    }
    return (
        apply_curated_rules(joined, curated_rules, url_col)
        .withColumns(output_cols)
        .drop(match_col)
    )


def _split_url(url_col: str) -> tuple[Column, Column, Column]:
    """Split a URL into host, path and query."""
    host, path, query = (
        regexp_extract(coalesce(url_col, lit("")), _URL_PARTS_PATTERN, k)
        for k in (1, 2, 3)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path, query
