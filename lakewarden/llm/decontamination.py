"""Benchmark decontamination by spaced seeds.

A document overlaps the benchmark if some window of an item's words appears in it with at most a
few words substituted. A seed hashes only the words at the ``1`` positions of a mask, so it survives
substitutions at the others (Ma, Tromp and Li, "PatternHunter", 2002). The masks are checked to be
lossless: wherever the substitutions fall, one of them fits between (Kucherov, Noé and Roytberg,
"Multiseed Lossless Filtration", 2005). So the result equals that of comparing all windows.

Only built-in functions are used. Words are runs of letters, marks and digits, in lower case.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from lakewarden.llm.tables import join_by_row_key, apply_bloom_filter, row_key, store
from lakewarden.operators.joins import join_skewed

# Long documents are scanned in overlapping segments, so that no row grows with its document.
SEGMENT_WORDS = 512


@dataclass(frozen=True)
class SeedConfig:
    """What counts as an overlap, and the masks that find it.

    An item shorter than ``window`` is compared whole, with as many substitutions as the masks can
    promise to find at its length. One shorter than ``min_words`` is no evidence of a leak.
    """

    masks: tuple[str, ...] = ("1101111", "111010011")
    window: int = 13
    max_substitutions: int = 2
    min_words: int = 8

    def __post_init__(self) -> None:
        if not self.finds(self.window, self.max_substitutions) or not self.finds(
            self.min_words, 0
        ):
            raise ValueError(f"the masks {self.masks} would miss some overlaps")

    def finds(self, length: int, substitutions: int) -> bool:
        """Whether a seed survives any choice of so many substitutions among so many words."""
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        choices = combinations(range(length), substitutions)
        return all(
            any(placed.isdisjoint(choice) for placed in placements)
            for choice in choices
        )

    def tolerance(self, length: int) -> int:
        """The substitutions allowed in a window of this length."""
        counts = range(min(self.max_substitutions, length) + 1)
        return max((count for count in counts if self.finds(length, count)), default=0)


def _mask_positions(mask: str) -> list[int]:
    return [position for position, flag in enumerate(mask) if flag == "1"]


DEFAULT_SEED_CONFIG = SeedConfig()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, plan: SeedConfig = DEFAULT_SEED_CONFIG
) -> DataFrame:
    """List the windows of ``docs`` (doc_id, text) that match ``benchmark`` (item_id, text).

    Returns ``doc_id``, ``item_id``, the span ``first_word`` to ``last_word`` counted from 0, and
    its ``substitutions``. A window that several items share is credited to the least of them.
    Null, empty and short texts on either side match nothing, and repeated rows add nothing.
    """
    matches = _find_verified_matches(docs, benchmark, plan)
    keys = col("doc.id").alias("doc_id"), "item_id", "first_word", "last_word"
    return matches.groupBy(*keys).agg(F.min("substitutions").alias("substitutions"))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, plan: SeedConfig = DEFAULT_SEED_CONFIG
) -> DataFrame:
    """Add ``contaminated`` and a summary of ``find_overlaps`` to every row.

    The summary is ``item_ids``, the ``first_word`` and ``last_word`` of all overlaps, and the
    fewest ``substitutions`` in any; for a clean row, an empty list and nulls. An empty benchmark
    leaves all rows clean. Ids may be null or repeated.
    """
    marked, name = _with_overlap_summary(docs, benchmark, plan)
    summary = col(name)
    added = {
        "contaminated": summary.isNotNull(),
        "item_ids": coalesce(summary.item_ids, array()),
        **{
            field: summary[field]
            for field in ("first_word", "last_word", "substitutions")
        },
    }
    return marked.withColumns(added).drop(name)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, plan: SeedConfig = DEFAULT_SEED_CONFIG
) -> DataFrame:
    """Keep the rows that ``flag_contaminated`` finds clean, with their columns as they are."""
    marked, name = _with_overlap_summary(docs, benchmark, plan)
    return marked.filter(col(name).isNull()).drop(name)


def _with_overlap_summary(
    docs: DataFrame, benchmark: DataFrame, plan: SeedConfig
) -> tuple[DataFrame, str]:
    summary = struct(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.min("substitutions").alias("substitutions"),
    )
    found = (
        _find_verified_matches(docs, benchmark, plan)
        .groupBy("doc")
        .agg(summary.alias("summary"))
    )
    return join_by_row_key(docs, row_key("doc_id", "text"), store(found, "overlaps"))


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, plan: SeedConfig
) -> DataFrame:
    """Join the seeds of both sides, and compare the two windows around each hit word by word."""
    index = store(_benchmark_seeds(benchmark, plan), "benchmark-seeds")
    seeds = store(_document_seeds(docs, index, plan), "document-seeds")
    hits = join_skewed(seeds, index, "seed", "doc")
    length = size("window")
    start = col("lead") - col("shift")
    fits = (start >= 0) & (start + length <= size("context"))
    substitutions = size(
        F.filter("window", lambda word, k: word != get("context", start + k))
    )
    first_word = col("position") - col("shift")
    return hits.filter(fits & (substitutions <= col("tolerance"))).select(
        "doc",
        "item_id",
        first_word.alias("first_word"),
        (first_word + length - 1).alias("last_word"),
        substitutions.alias("substitutions"),
    )


def _benchmark_seeds(benchmark: DataFrame, plan: SeedConfig) -> DataFrame:
    """One row per distinct window and placement of a mask in it."""
    items = benchmark.select("item_id", _word_hashes("text").alias("words"))
    starts = sequence(lit(1), greatest(size("words") - plan.window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, plan.window))
    distinct = (
        items.filter(size("words") >= plan.min_words)
        .select("item_id", explode(windows).alias("window"))
        .groupBy("window")
        .agg(F.min("item_id").alias("item_id"))
    )
    tolerances = lit([plan.tolerance(length) for length in range(plan.window + 1)])
    placed = _with_seeds(distinct, "window", plan)
    return placed.withColumn("tolerance", tolerances[size("window")])


def _document_seeds(docs: DataFrame, index: DataFrame, plan: SeedConfig) -> DataFrame:
    """The seeds that may be in the index, each with the words around it.

    A Bloom filter of the index discards nearly all seeds in the task that made them.
    """
    words = docs.select(
        row_key("doc_id", "text").alias("doc"), _word_hashes("text").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words"), lit(1)), lit(SEGMENT_WORDS))
    length = SEGMENT_WORDS + plan.window - 1
    cut = transform(starts, lambda start: F.slice("words", start, length))
    segments = words.select("doc", posexplode(cut).alias("segment_number", "segment"))
    passed = apply_bloom_filter(
        _with_seeds(segments, "segment", plan), index, col("seed")
    )
    lead = least("shift", lit(plan.window - min(map(len, plan.masks))))
    return passed.select(
        "doc",
        "seed",
        (col("segment_number").cast("long") * SEGMENT_WORDS + col("shift")).alias(
            "position"
        ),
        lead.alias("lead"),
        F.slice("segment", col("shift") - lead + 1, lead + plan.window).alias(
            "context"
        ),
    )


def _with_seeds(rows: DataFrame, words: str, plan: SeedConfig) -> DataFrame:
    """Repeat each row with the ``seed`` of every mask at every ``shift`` where it fits."""
    shift, seeds = col("shift"), []
    for number, mask in enumerate(plan.masks):
        read = [get(words, shift + position) for position in _mask_positions(mask)]
        seeds.append(
            when(shift + len(mask) <= size(words), xxhash64(lit(number), *read))
        )
    shifted = rows.select("*", posexplode(words).alias("shift", "word")).drop("word")
    placed = shifted.select("*", stack(lit(len(seeds)), *seeds).alias("seed"))
    return placed.filter(col("seed").isNotNull())


def _word_hashes(text: str) -> Column:
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word))
