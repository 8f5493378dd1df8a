"""Test spaced-seed overlap detection against a brute-force comparison of all windows."""

import re
from itertools import combinations
from random import Random

import pytest

from lakewarden.llm import decontamination, queries
from lakewarden.llm.decontamination import (
    DEFAULT_SEED_CONFIG,
    SeedConfig,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    read_input_rows,
    table,
    with_colliding_columns,
    words,
)
from tests.support import collect_tuples, watching


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def reference_window_matches(texts, items):
    windows = {}
    for item_id, item in enumerate(text.split() for text in items):
        for start in range(max(len(item) - 12, 1) if len(item) >= 8 else 0):
            windows.setdefault(tuple(item[start : start + 13]), item_id)
    matches = {}
    for window, item_id in windows.items():
        max_mismatches = DEFAULT_SEED_CONFIG.tolerance(len(window))
        for doc_id, doc in enumerate(text.split() for text in texts):
            for start in range(len(doc) - len(window) + 1):
                if (
                    mismatches := sum(a != b for a, b in zip(doc[start:], window))
                ) <= max_mismatches:
                    key = (doc_id, item_id, start, start + len(window) - 1)
                    matches[key] = min(mismatches, matches.get(key, mismatches))
    return sorted((*key, mismatches) for key, mismatches in matches.items())


@pytest.mark.usefixtures("either_join")
def test_overlaps_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", 16)
    rng = Random(1)
    items = [
        " ".join(rng.choices("ab", k=length)) for length in (7, 8, 9, 12, 13, 20, 20)
    ]
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)
    ] + items
    expected = reference_window_matches(texts, items + items)
    assert len(expected) > 100
    overlaps_df = find_overlaps(
        documents(spark, texts), benchmark(spark, items + items)
    )
    assert collect_tuples(overlaps_df) == expected


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = words(Random(2), 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if k in positions else word for k, word in enumerate(item))
        for positions in substitutions
    ]
    flagged_df = flag_contaminated(
        documents(spark, texts), benchmark(spark, [" ".join(item)])
    )
    expected = [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert collect_tuples(flagged_df, "doc_id", "contaminated") == expected


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SeedConfig(masks=("111111",))


def test_handles_edge_case_rows(spark):
    rng = Random(3)
    item = generate_text(rng, 15)
    leaked_text = item.upper().replace(" ", ",\n")
    rows = [
        (1, None),
        (2, ""),
        (3, leaked_text),
        (3, leaked_text),
        (3, "clean"),
        (None, leaked_text),
        (None, "clean"),
    ]
    rows.append((4, f"{generate_text(rng, 60_000)} {item}"))
    docs_df = with_colliding_columns(
        table(spark, "doc_id long, text string", rows), "contaminated"
    )
    flagged_df = flag_contaminated(docs_df, benchmark(spark, [None, "", item, item]))
    assert collect_tuples(
        flagged_df, "doc_id", "contaminated", "item_ids", "first_word", "last_word"
    ) == [
        (None, False, [], None, None),
        (None, True, [2], 0, 14),
        (1, False, [], None, None),
        (2, False, [], None, None),
        (3, False, [], None, None),
        (3, True, [2], 0, 14),
        (3, True, [2], 0, 14),
        (4, True, [2], 60_000, 60_014),
    ]
    assert_colliding_columns_preserved(flagged_df)


def test_handles_empty_tables(spark):
    text = generate_text(Random(4), 20)
    assert (
        flag_contaminated(documents(spark, []), benchmark(spark, [text])).collect()
        == []
    )
    flagged_df = flag_contaminated(documents(spark, [text]), benchmark(spark, []))
    assert collect_tuples(flagged_df, "contaminated") == [(False,)]


def test_plan_avoids_python_udfs_and_expensive_joins(spark, sample_dir):
    with watching(spark) as activity:
        queries.benchmark_overlaps(spark, sample_dir).collect()
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SortMerge", "".join(activity.plans)
    )


def test_query_flags_documents_containing_a_benchmark_item(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for _, text in read_input_rows(sample_dir, "benchmark", "item_id", "text")
    ]
    docs = [
        (i, normalize(text))
        for i, text in read_input_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    result_df = queries.benchmark_overlaps(spark, sample_dir)
    assert collect_tuples(result_df, "doc_id", "contaminated") == expected
