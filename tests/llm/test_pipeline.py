"""Test the pipeline on a synthetic corpus that exercises every stage, and on empty tables."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakewarden.llm import queries
from lakewarden.llm.__main__ import main
from lakewarden.llm.tables import store
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    table,
    with_colliding_columns,
    words,
)
from tests.support import collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for filename in (
        f"{name}.parquet" for name in ("documents", "pages", "labels", "benchmark")
    ):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{filename}").empty_table(),
            corpus_dir / filename,
        )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, library_tokenizer):
    rng = Random(1)
    vocabulary = words(rng, 500, "aeklmnos")

    def make_text(word_count=80):
        return " ".join(rng.choices(vocabulary, k=word_count))

    clean_texts = [make_text() for _ in range(40)] + [make_text(100_000)]
    footer = make_text(8)
    item = make_text(20)
    texts = [
        f"{body}\n{footer}" if i % 2 else body for i, body in enumerate(clean_texts)
    ]
    rejected_by_stage = {
        "language_id": [None, "", "1 2 3", "совсем другой язык " * 5],
        "line_dedup": [footer],
        "jaccard_join": [clean_texts[0], f"{clean_texts[1]} {make_text(1)}"],
        "decontamination": [f"{make_text()} {item} {make_text()}"],
    }
    rows = [
        (doc_id, body, "aa", "site", len(body)) for doc_id, body in enumerate(texts)
    ]
    drop_stage_by_id = {}
    for stage, body in (
        (stage, body)
        for stage, stage_texts in rejected_by_stage.items()
        for body in stage_texts
    ):
        drop_stage_by_id[len(rows)] = stage
        rows.append((len(rows), body, None, "site", None))
    rows += [rows[2], (None, make_text(), None, None, None)]
    table(spark, "item_id long, text string", [(0, item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs_df = with_colliding_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "n_lines_removed", "decoded", "n_tokens"
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = {row[0] for row in rows}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = store(stage(spark, docs_df, str(tmp_path)), name)
        expected_ids -= {
            doc_id
            for doc_id, drop_stage in drop_stage_by_id.items()
            if drop_stage == name
        }
        assert {
            doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")
        } == expected_ids

    actual = collect_tuples(
        docs_df.dropna(), "doc_id", "text", "n_chars", "token_ids", "round_trips"
    )
    assert actual == [
        (doc_id, body, len(body), library_tokenizer.encode(body).ids, True)
        for doc_id, body in enumerate(clean_texts)
    ]
    assert set(collect_tuples(docs_df, "decoded")) == {("theirs",)}
    assert_colliding_columns_preserved(docs_df)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_preserve_null_and_empty_texts(spark, sample_dir, stage):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate([None, ""] * 3)
    ]
    docs_df = table(spark, DOCUMENT_SCHEMA, rows)
    assert collect_tuples(stage(spark, docs_df, sample_dir), *docs_df.columns) == rows


@pytest.mark.parametrize("query", [corpus_pipeline.run, *queries.CORPUS_QUERIES])
def test_empty_tables_produce_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_runs_query_and_writes_result(spark, sample_dir, tmp_path):
    main(["documents_without_boilerplate", sample_dir, str(tmp_path / "result")])
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert output_df.count() == queries.read(spark, sample_dir, "documents").count()
