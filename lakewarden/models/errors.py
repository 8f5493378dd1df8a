"""Cluster error messages that share a cause despite different wording.

Messages are normalized to templates, which are reduced to sets of word stems and deduplicated. An
exact cosine similarity join links sets with similar TF-IDF vectors, and each connected component
becomes a cluster. The number of clusters need not be known in advance, and outliers form singleton
clusters instead of being assigned to an unrelated cause.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    lit,
    max_by,
    md5,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from lakewarden.functions.text import error_template
from lakewarden.operators.components import connected_components
from lakewarden.operators.cosine_join import find_similar_sets
from lakewarden.operators.joins import join_skewed
from lakewarden.operators.ordering import number_rows
from lakewarden.schemas import FAILED
from lakewarden.session import materialize

MIN_COSINE = 0.5

# Words common to error messages regardless of cause.
STOP_WORDS = (
    "after and are because could error exception failed for from has not the was were while with"
).split()

_WORD_PATTERN = r"\p{L}{3,}+(?:\.\p{L}++)*+"
_SUFFIX_PATTERN = r"(?<=\p{L}{3})(?:ions?|ing|e[ds]?|s)$"


def cluster_errors(events: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Apply ``cluster_messages`` to the failed events in the run ledger."""
    failures = events.filter(col("status") == FAILED)
    return cluster_messages(failures, "error_message", "started_at", min_cosine)


def cluster_messages(
    df: DataFrame, message_col: str, timestamp_col: str, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return one row per distinct message template with its cluster assignment.

    Clusters are numbered by descending event count. A cluster's ``cause`` is its most frequent
    template. Messages with no tokens left after stop word removal form a single cluster.
    """
    templates = materialize(
        df.groupBy(error_template(col(message_col)).alias("template"))
        .agg(count("*").alias("events"), F.max(timestamp_col).alias("last_seen_at"))
        .withColumn("words", sort_array(_extract_stems(col("template"))))
        .withColumn("node", md5(array_join("words", " ")))
    )
    stem_sets = materialize(templates.select("node", "words").distinct())
    roots = connected_components(find_similar_sets(stem_sets, min_cosine))
    members = templates.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = members.groupBy("root").agg(
        max_by("template", struct("events", "template")).alias("cause"),
        F.sum("events").alias("cluster_events"),
    )
    ranked_clusters = number_rows(
        materialize(clusters), ["cluster_events", "root"], "cluster_id", descending=True
    )
    return join_skewed(
        members, materialize(ranked_clusters), "root", "template"
    ).select(
        "cluster_id", "cause", "cluster_events", "template", "events", "last_seen_at"
    )


def _extract_stems(template: Column) -> Column:
    """Return a template's distinct word stems, keeping dotted host and class names intact."""

    def stem(word: Column) -> Column:
        return when(word.contains("."), word).otherwise(
            regexp_replace(word, _SUFFIX_PATTERN, "")
        )

    words = regexp_extract_all(template, lit(_WORD_PATTERN), 0)
    return array_distinct(transform(array_except(words, lit(STOP_WORDS)), stem))
