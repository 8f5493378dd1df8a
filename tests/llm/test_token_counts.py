"""Tests that incremental token totals match a full recount, even when batches are replayed."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, raise_error

from lakewarden.llm import queries
from lakewarden.llm.bpe import BytePairTokenizer
from lakewarden.llm.token_automaton import compile_merges
from lakewarden.llm.token_counts import (
    TOTAL_COLUMNS,
    TokenRollup,
    count_deltas,
    deletes_to_changes,
    inserts_to_changes,
    cdc_to_changes,
)
from tests.llm.corpora import (
    generate_text,
    read_input_rows,
    table,
    with_colliding_columns,
)
from tests.support import collect_tuples

DOCUMENT_SCHEMA = "source string, lang string, text string"
BYTES = [bytes([byte]) for byte in range(256)]
BYTEWISE_TOKENIZER = BytePairTokenizer("bytewise", compile_merges(BYTES, []), BYTES, {})


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path))


def reference_token_counts(docs, count_tokens):
    totals = defaultdict(lambda: np.zeros(3, int))
    for source, lang, text in docs:
        totals[source, lang] += (
            1,
            count_tokens(text or ""),
            len((text or "").encode()),
        )
    return {group: tuple(sums) for group, sums in totals.items()}


def collect_by_group(df, columns=TOTAL_COLUMNS):
    return {row[:2]: row[2:] for row in collect_tuples(df, "source", "lang", *columns)}


def test_totals_match_recount_after_inserts_updates_and_deletes(
    spark, rollup, tokenizer, library_tokenizer
):
    rng, corpus = Random(1), {}
    for batch_id in range(3):
        changes = []
        for doc_id in rng.sample(range(30), 20):
            text = rng.choice([None, "", "é", generate_text(rng, 20)])
            new_doc = (rng.choice(["a", "b", None]), rng.choice(["en", None]), text)
            changes.append((corpus.get(doc_id), rng.choice([None, new_doc, new_doc])))
            corpus[doc_id] = changes[-1][1]
        cdc_df = table(
            spark,
            f"before struct<{DOCUMENT_SCHEMA}>, after struct<{DOCUMENT_SCHEMA}>",
            changes,
        )
        deltas_df = count_deltas(
            cdc_to_changes(cdc_df), [tokenizer, BYTEWISE_TOKENIZER]
        )
        assert [
            rollup.commit(deltas_df, attempted_id)
            for attempted_id in (batch_id, batch_id, 0)
        ] == [1, 0, 0]

    current_docs = [doc for doc in corpus.values() if doc]
    totals_df = rollup.totals()
    expected = reference_token_counts(
        current_docs, lambda text: len(library_tokenizer.encode(text))
    )
    assert (
        collect_by_group(totals_df.filter(col("tokenizer") == tokenizer.version))
        == expected
    )
    expected = reference_token_counts(current_docs, lambda text: len(text.encode()))
    assert collect_by_group(totals_df.filter("tokenizer = 'bytewise'")) == expected


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(spark, rollup):
    deltas = count_deltas(
        inserts_to_changes(table(spark, DOCUMENT_SCHEMA, [("a", "en", "abc")])),
        [BYTEWISE_TOKENIZER],
    )
    with pytest.raises(Exception, match="stopped"):
        rollup.commit(deltas.withColumn("n_tokens", raise_error("stopped")), "day 1/2")
    assert rollup.totals().collect() == []
    assert rollup.commit(deltas, "day 1/2")
    assert collect_by_group(rollup.totals()) == {("a", "en"): (1, 3, 3)}


def test_each_batch_is_written_as_one_parquet_partition(spark, tmp_path):
    rollup_dir = tmp_path / "new"
    rollup = TokenRollup(spark, str(rollup_dir))
    assert rollup.totals().collect() == []
    deltas = count_deltas(
        inserts_to_changes(table(spark, DOCUMENT_SCHEMA, [("a", "en", "abc")])),
        [BYTEWISE_TOKENIZER],
    )
    assert [
        rollup.commit(deltas, batch_id) for batch_id in ("07", "day=1/2", "07")
    ] == [1, 1, 0]
    assert len(list(rollup_dir.iterdir())) == 2
    # Simulate the staging directory left by a writer that crashed just before the rename.
    rollup.history().write.parquet(str(rollup_dir / "_stopped"))
    stored_df = spark.read.parquet(str(rollup_dir))
    assert collect_tuples(stored_df, "batch_id", "n_tokens") == [
        ("07", 3),
        ("day=1/2", 3),
    ]
    assert collect_by_group(TokenRollup(spark, str(rollup_dir)).totals()) == {
        ("a", "en"): (2, 6, 6)
    }


def test_rejects_directory_with_unrelated_data(spark, tmp_path):
    (tmp_path / "000000000001").mkdir()
    with pytest.raises(ValueError, match="not a batch partition"):
        TokenRollup(spark, str(tmp_path))


def test_handles_edge_case_rows_and_delete_before_insert(spark, rollup):
    rows = [
        (None, None, None),
        ("a", "en", "x " * 400_000),
        ("a", "en", "y"),
        ("a", "en", "y"),
    ]
    docs_df = with_colliding_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "sign", "tokenizer"
    )
    rollup.commit(
        count_deltas(deletes_to_changes(docs_df), [BYTEWISE_TOKENIZER]), "delete"
    )
    assert collect_by_group(rollup.totals()) == {
        (None, None): (-1, 0, 0),
        ("a", "en"): (-3, -800_002, -800_002),
    }
    assert rollup.commit(
        count_deltas(inserts_to_changes(docs_df.limit(0)), [BYTEWISE_TOKENIZER]),
        "nothing",
    )
    rollup.commit(
        count_deltas(inserts_to_changes(docs_df), [BYTEWISE_TOKENIZER]), "insert"
    )
    assert rollup.totals().collect() == []


def test_query_matches_recount_before_and_after_cleaning(
    spark, sample_dir, library_tokenizer
):
    def count_tokens(text):
        return len(library_tokenizer.encode(text))

    budget_df = queries.token_budget(spark, sample_dir)
    docs = read_input_rows(sample_dir, "documents", "doc_id", "source", "lang", "text")
    ingested_cols = [f"{name}_ingested" for name in TOTAL_COLUMNS]
    assert collect_by_group(budget_df, ingested_cols) == reference_token_counts(
        [doc[1:] for doc in docs], count_tokens
    )
    clean_texts = dict(
        collect_tuples(
            queries.documents_without_boilerplate(spark, sample_dir), "doc_id", "text"
        )
    )
    clean_docs = [
        (source, lang, clean_texts[doc_id])
        for doc_id, source, lang, _ in docs
        if clean_texts[doc_id]
    ]
    assert collect_by_group(
        budget_df.filter("n_documents > 0")
    ) == reference_token_counts(clean_docs, count_tokens)
