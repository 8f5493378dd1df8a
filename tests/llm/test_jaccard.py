"""Test the Jaccard similarity join against brute force, and test its Bayesian pruning."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lakewarden.llm import jaccard, minhash, queries
from lakewarden.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from lakewarden.llm.minhash import SimilarityConfig
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    read_input_rows,
    table,
    with_colliding_columns,
    words,
)
from tests.support import settings, collect_tuples, watching


def shingles(text):
    tokens = text.lower().split()
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def reference_similar_pairs(texts):
    shingle_sets = [shingles(text) for text in texts]
    similarities = {}
    for a, b in combinations(range(len(shingle_sets)), 2):
        if overlap := len(shingle_sets[a] & shingle_sets[b]):
            similarities[a, b] = overlap / (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_clusters(texts):
    neighbors = defaultdict(set)
    canonical_ids = list(range(len(texts)))
    for (a, b), similarity in reference_similar_pairs(texts).items():
        neighbors[a].add(b)
        neighbors[b].add(a)
        canonical_ids[b] = (
            min(canonical_ids[b], a) if similarity == 1 else canonical_ids[b]
        )
    cluster_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (doc := stack.pop()) not in cluster_ids:
                cluster_ids[doc] = root
                stack.extend(neighbors[doc])
    return [
        (doc, cluster_ids[doc], len(neighbors[doc]), canonical_ids[doc])
        for doc in range(len(texts))
    ]


def make_near_duplicate_corpus(seed):
    """Generate variants of one text, a chain of cumulative edits, duplicates and unrelated texts."""
    rng, texts = Random(seed), []
    for is_cumulative in (False, True):
        base = words(rng, 90)
        for _ in range(40):
            variant = base if is_cumulative else base.copy()
            for _ in range(rng.randint(1, 2)):
                variant[rng.randrange(90)] = words(rng, 1)[0]
            texts.append(" ".join(variant))
    texts += [texts[0]] * 30 + [generate_text(rng, 90) for _ in range(20)]
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("either_join")
def test_clusters_match_brute_force_when_buckets_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 4)
    texts = make_near_duplicate_corpus(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert collect_tuples(
            cluster_near_duplicates(documents(spark, texts))
        ) == reference_clusters(texts)


def test_returns_each_pair_once_with_exact_similarity(spark):
    boundary_words = words(Random(2), 14)
    texts = [
        *sorted(set(make_near_duplicate_corpus(2))),
        *(" ".join(boundary_words[:n]) for n in (14, 12, 11)),
    ]
    expected = reference_similar_pairs(texts)
    assert 0.8 in expected.values()
    actual = collect_tuples(find_similar_pairs(documents(spark, texts)))
    assert actual == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_common_passage_keeps_shuffle_linear_without_missing_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 2)
    rng = Random(5)
    passage = generate_text(rng, 70)
    texts = [f"{passage} {generate_text(rng, 20)}" for _ in range(400)]
    texts += [f"{texts[0]} more", passage, f"{passage} {generate_text(rng, 16)}"]
    with watching(spark) as activity:
        assert collect_tuples(
            cluster_near_duplicates(documents(spark, texts))
        ) == reference_clusters(texts)
    # Tiling the passage's buckets would shuffle over a thousand rows for each text.
    assert activity.rows_shuffled < 150 * len(texts)


def test_posterior_matches_beta_distribution_tail():
    grid = np.linspace(0, 1, 200_001)
    for n_matches in (10, 24, 30):
        density = grid**n_matches * (1 - grid) ** (32 - n_matches)
        tail = density[grid >= 0.8].sum() / density.sum()
        assert SimilarityConfig().posterior(n_matches, 32) == pytest.approx(
            tail, rel=1e-3
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    rng, config = Random(3), SimilarityConfig()
    bases = [words(rng, 200) for _ in range(200)]
    texts = [
        base[:prefix_len] + words(rng, 200 - prefix_len)
        for prefix_len in (200, 180, 110)
        for base in bases
    ]
    sketches = minhash.sketch(config, pa.array(map(" ".join, texts)))
    signatures = np.frombuffer(
        b"".join(sketches.field("signature").to_pylist()), minhash.SIGNATURE_DTYPE
    )
    shingle_counts = sketches.field("n_shingles").to_numpy()
    first_band = np.zeros(600, int)
    pair_filter = minhash.PairFilter(
        config, signatures.reshape(600, -1), shingle_counts, first_band
    )
    _, right_indices = pair_filter.survivors(np.arange(400) % 200, np.arange(200, 600))
    assert right_indices.tolist() == list(range(200, 400))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(4), 120_000)
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, ""),
        (5, "a b"),
        (6, "A\n b"),
        (7, "a b c"),
    ]
    rows += [
        (5, "a b"),
        (None, "a b"),
        (8, long_text),
        (9, f"{long_text} more"),
        (10, "x"),
        (10, "y"),
    ]
    docs_df = with_colliding_columns(
        table(spark, "doc_id long, text string", rows), "class_id"
    )
    assert collect_tuples(
        cluster_near_duplicates(docs_df), "doc_id", "class_id", "n_links"
    ) == [
        *((doc_id, doc_id, 0) for doc_id in (1, 2, 3, 4)),
        *[
            (5, 5, 1),
            (6, 5, 1),
            (7, 7, 0),
            (8, 8, 1),
            (9, 8, 1),
            (10, 10, 0),
            (10, 10, 0),
        ],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert [doc_id for (doc_id,) in collect_tuples(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        10,
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert_colliding_columns_preserved(deduplicated_df)


def test_query_matches_brute_force(spark, sample_dir):
    texts = [
        text for _, text in read_input_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert collect_tuples(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == reference_clusters(texts)
