"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

Totals are additive, so each batch tokenizes only its changed documents and is stored as one
aggregated row per group. Batch commits are atomic and idempotent.
"""

import hashlib
import uuid
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    octet_length,
    struct,
)

from lakewarden.llm.batches import make_arrow_udf, sanitize_text
from lakewarden.llm.bpe import TOKENIZER_SLICE_SIZE, BytePairTokenizer
from lakewarden.schemas import LONG, TEXT, TableSpec, optional, required
from lakewarden.sources import files
from lakewarden.sources.inputs import empty_df

GROUP = ("source", "lang", "tokenizer")
TOTAL_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_PARTITION_PREFIX = "batch="
_DELTAS = TableSpec(
    "token_deltas",
    (
        required("batch_id", TEXT),
        *(optional(name, TEXT) for name in GROUP),
        *(required(name, LONG) for name in TOTAL_COLUMNS),
    ),
)


def inserts_to_changes(docs: DataFrame) -> DataFrame:
    """Convert inserted documents to change rows: source, lang, text and a ``sign`` of 1."""
    return docs.select("source", "lang", "text", lit(1).alias("sign"))


def deletes_to_changes(docs: DataFrame) -> DataFrame:
    """Convert deleted documents to change rows. Pass the versions that were previously counted."""
    return docs.select("source", "lang", "text", lit(-1).alias("sign"))


def cdc_to_changes(
    change_feed: DataFrame, before: str = "before", after: str = "after"
) -> DataFrame:
    """Convert a CDC feed of before and after (source, lang, text) structs to change rows.

    A null ``before`` is an insert and a null ``after`` a delete. An update retracts the old version
    and adds the new one, so a document can also move between groups. Unchanged rows are dropped.
    """
    row_images = [
        struct(col(name).alias("doc"), lit(sign).alias("sign"))
        for name, sign in ((before, -1), (after, 1))
    ]
    changes = change_feed.filter(~col(before).eqNullSafe(col(after))).select(
        inline(array(*row_images))
    )
    return changes.filter(isnotnull("doc")).select(
        "doc.source", "doc.lang", "doc.text", "sign"
    )


def count_deltas(
    changes: DataFrame, tokenizers: Sequence[BytePairTokenizer]
) -> DataFrame:
    """Tokenize each changed text in full with every tokenizer, and sum the signed ``TOTAL_COLUMNS``.

    A null or empty text counts as a document with zero tokens. A null source or language forms its
    own group, and rows are not deduplicated.
    """
    kernel = partial(_count_tokens, tokenizers)
    count_udf = make_arrow_udf(
        changes.sparkSession, kernel, "array<long>", TOKENIZER_SLICE_SIZE
    )
    text = sanitize_text("text")
    sign = col("sign").cast("long")
    size_cols = octet_length(text).alias("bytes"), count_udf(text).alias("counts")
    doc_counts = changes.select("source", "lang", "sign", *size_cols)
    versions = lit([tokenizer.version for tokenizer in tokenizers])
    tokens_by_version = explode(map_from_arrays(versions, "counts")).alias(
        "tokenizer", "tokens"
    )
    deltas = sign, sign * col("tokens"), sign * col("bytes")
    sums = [F.sum(delta).alias(name) for delta, name in zip(deltas, TOTAL_COLUMNS)]
    return doc_counts.select("*", tokens_by_version).groupBy(*GROUP).agg(*sums)


def _count_tokens(
    tokenizers: Sequence[BytePairTokenizer], texts: pa.Array
) -> pa.ListArray:
    counts = np.column_stack(
        [tokenizer.count_tokens(texts) for tokenizer in tokenizers]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(tokenizers), counts.ravel()
    )


class TokenRollup:
    """Stores the token count deltas of one corpus in a directory shared by all executors.

    Each batch is one plain Parquet partition, written to a hidden staging directory and renamed when
    complete. A directory containing other data is rejected, because the totals would omit that data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        for name in files.list_names(spark, path):
            if not name.startswith((_PARTITION_PREFIX, "_", ".")):
                raise ValueError(f"{path} holds {name}, which is not a batch partition")

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Commit a ``count_deltas`` batch and return whether it was new. Works with ``foreachBatch``.

        Already committed batch ids are skipped without evaluation. Empty batches are committed too.
        """
        id_hash = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        partition_path = f"{self._path}/{_PARTITION_PREFIX}{id_hash}"
        staging_path = f"{self._path}/_{uuid.uuid4()}"
        if files.exists(self._spark, partition_path):
            return False
        batch_df = deltas.withColumn("batch_id", lit(str(batch_id))).selectExpr(
            *_DELTAS.casts
        )
        batch_df.write.parquet(staging_path)
        return files.rename_if_free(self._spark, staging_path, partition_path)

    def history(self) -> DataFrame:
        """Return the committed deltas by ``batch_id`` and group."""
        # List partition paths explicitly: Spark would treat two reads of the root as the same data,
        # even if a batch was committed between them.
        names = files.list_names(self._spark, self._path)
        paths = [
            f"{self._path}/{name}"
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        ]
        if not paths:
            return empty_df(self._spark, _DELTAS)
        return files.read_folders(self._spark, _DELTAS.schema, paths)

    def totals(self) -> DataFrame:
        """Return the current totals per group, omitting groups whose totals are all zero.

        Batches may arrive out of order, so a delete shows as negative until its insert is committed.
        """
        sums = (
            self.history()
            .groupBy(*GROUP)
            .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
        )
        return sums.filter(" OR ".join(f"{name} != 0" for name in TOTAL_COLUMNS))
