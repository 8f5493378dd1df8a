"""Filter, deduplicate and tokenize raw documents with ``lakewarden.llm``.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. ``DATA_DIR`` must contain
``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the full output of the previous
one. Intermediate results are written to shared scratch storage, so losing an executor does not
recompute earlier stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from lakewarden.llm import bpe, language
from lakewarden.llm.decontamination import drop_contaminated
from lakewarden.llm.jaccard import drop_near_duplicates
from lakewarden.llm.line_dedup import remove_boilerplate
from lakewarden.llm.queries import load_corpus_tokenizer, held_out, read
from lakewarden.llm.tables import store
from lakewarden.operators.joins import unique_column_name
from lakewarden.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose dominant language is not among the language labels in ``docs``.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes the row
    from training. With no usable training data, every text containing a letter is kept. Duplicate
    rows get the same result.
    """
    return language.filter_known_languages(
        docs, language.train(docs.filter(~held_out()))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged, null
    sources are grouped as one source, and each duplicate row counts as a separate page.
    """
    count_col = unique_column_name(docs, "n_lines_removed")
    is_changed = col(count_col) > 0
    df = remove_boilerplate(docs, counter=count_col).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return df.withColumn("n_chars", n_chars).drop(count_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact or near duplicates.

    Identical rows are reduced to one. Texts that are null or contain no words never match other
    documents and are kept, as are rows without an id.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark. Null, empty and short texts are always kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    Null text is treated as empty. Existing columns with these names are overwritten.
    """
    decoded_col = unique_column_name(docs, "decoded")
    tokenized_df = bpe.round_trip(docs, load_corpus_tokenizer(), decoded=decoded_col)
    new_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": col(decoded_col) == coalesce("text", lit("")),
    }
    return tokenized_df.withColumns(new_columns).drop(decoded_col)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = read(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
