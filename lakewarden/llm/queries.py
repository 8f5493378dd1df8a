"""Predefined queries over the corpus tables in a directory: documents, pages, labels and benchmark."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    regexp_extract,
    sha2,
    size,
    struct,
    when,
)

from lakewarden.llm import bpe, language, url_filter, warc
from lakewarden.llm.decontamination import flag_contaminated
from lakewarden.llm.jaccard import cluster_near_duplicates
from lakewarden.llm.line_dedup import remove_boilerplate
from lakewarden.llm.quality import apply_quality_rules
from lakewarden.llm.token_counts import (
    GROUP,
    TOTAL_COLUMNS,
    TokenRollup,
    count_deltas,
    inserts_to_changes,
    cdc_to_changes,
)
from lakewarden.llm.toxicity import score_toxicity
from lakewarden.llm.toxicity_training import learn_lexicon
from lakewarden.llm.url_filter import ALLOW, BLOCK, CuratedRule
from lakewarden.operators.joins import join_skewed, lookup
from lakewarden.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"

CURATED_RULES = (
    CuratedRule(ALLOW, "com", "/"),
    CuratedRule(BLOCK, "example.com", "/en/"),
    CuratedRule(ALLOW, "www.example.com", "/en/"),
    CuratedRule(BLOCK, "net", "/es/"),
    CuratedRule(BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> bpe.BytePairTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.load_tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def held_out() -> Column:
    """Flag documents in the 20% holdout split, which is excluded from model training."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that leak benchmark items, even with some words replaced."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read(spark, data_dir, "benchmark")).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a lexicon learned from the training split."""
    docs = read(spark, data_dir, "documents")
    lexicon = learn_lexicon(docs, read(spark, data_dir, "labels").filter(~held_out()))
    scored = score_toxicity(docs, lexicon)
    return scored.select(
        "doc_id", held_out(), "score", "predicted", "n_words", "n_hits", "terms"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC with deduplicated payloads, then read the records back."""
    chunks = warc.pages_to_chunks(read(spark, data_dir, "pages"), datetime.now(UTC))
    archives = warc.write_archives(
        chunks, scratch_path(spark, "archives"), in_order=True
    )
    return warc.resolve_records(warc.read_chunks(archives))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 80% of their five-word shingles, and count the edges."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model fitted on the training split."""
    docs = read(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.train(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", "languages", "proportions"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests for cheap comparison of tokenizers."""
    tokenized = bpe.round_trip(
        read(spark, data_dir, "documents"), load_corpus_tokenizer()
    )
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 1% of a source's documents."""
    return remove_boilerplate(
        read(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using curated rules, falling back to mined rules.

    Rules are mined from URLs whose path ends in the id of a labelled document. Each example takes
    its label from the matching curated rule, if any. Otherwise it is labelled as blocked if the
    document is toxic or low quality.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract("path", r"/([0-9]++)[^0-9/]*+/?$", 1).try_cast("long")
    curated_verdicts = url_filter.apply_curated_rules(pages, CURATED_RULES).withColumn(
        "doc_id", doc_id
    )
    is_unwanted = (col("toxic") == 1) | (col("quality") == 0)
    labels = read(spark, data_dir, "labels").select(
        "doc_id", is_unwanted.alias("unwanted")
    )
    is_blocked = coalesce(col("verdict") == BLOCK, "unwanted").alias("blocked")
    examples = join_skewed(curated_verdicts, labels, "doc_id", "page_id").select(
        "url", is_blocked
    )
    return url_filter.classify_urls(
        pages, CURATED_RULES, url_filter.mine_rules(examples)
    ).drop("url")


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report token totals by source and language, before and after boilerplate removal.

    The first batch inserts every document. The second updates documents that had boilerplate lines
    removed, and deletes those left blank.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    rollup = TokenRollup(spark, scratch_path(spark, "tokens"))
    tokenizers = [load_corpus_tokenizer()]
    rollup.commit(count_deltas(inserts_to_changes(docs), tokenizers), "ingest")
    ingested = rollup.totals().toDF(
        *GROUP, *(f"{name}_ingested" for name in TOTAL_COLUMNS)
    )

    row_image = struct("source", "lang", "text")
    cleaned = remove_boilerplate(docs.withColumn("before", row_image)).filter(
        "n_lines_removed > 0"
    )
    change_feed = cleaned.withColumn("after", when(col("text").rlike(r"\S"), row_image))
    rollup.commit(count_deltas(cdc_to_changes(change_feed), tokenizers), "boilerplate")
    return lookup(ingested, rollup.totals(), GROUP).fillna(0, TOTAL_COLUMNS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules certified to reject at most 5% of each language's good documents."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdict_cols = "base_failed", "kept", "failed_rules", "risk_bound"
    return apply_quality_rules(docs, labels).select(
        "doc_id", *count_cols, *verdict_cols
    )


CORPUS_QUERIES = (
    archived_pages,
    url_verdicts,
    document_languages,
    documents_without_boilerplate,
    quality_verdicts,
    toxicity_scores,
    near_duplicate_classes,
    benchmark_overlaps,
    token_digests,
    token_budget,
)
