"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Sketch every text in one pass and deduplicate identical shingle sets to one representative.
2. Assign the representatives to LSH buckets by MinHash band, and prune texts that provably have no
   match from hot buckets. Split large buckets into blocks, with one tile per pair of blocks, so
   that each task holds a bounded part of a bucket.
3. Within each tile, prune candidate pairs with a Bayesian test that uses only their signatures.
4. Fetch only the texts in the remaining candidate pairs and compute their exact similarity.

Candidate pairs exist only inside a task: shuffles carry one row per text and tile.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from lakewarden.llm import batches, minhash
from lakewarden.llm.minhash import SimilarityConfig
from lakewarden.llm.tables import join_by_row_key, apply_bloom_filter, row_key, store
from lakewarden.llm.text import (
    sizes_to_bounds,
    flatten_bytes,
    segment_ids,
    segment_sums,
)
from lakewarden.operators.components import connected_components
from lakewarden.operators.joins import join_skewed, unique_column_name

BLOCK_TEXTS = 256
SHINGLES_PER_BLOCK = 400_000
HOT_BUCKET_BLOCKS = 4
PAIRS_PER_STEP = 2**17

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()

_MEMBER_SCHEMA = "tile long, side int, band int, doc struct<id: long, content: long>"
_LINK_SUMMARY_SCHEMA = "doc_id long, fingerprint binary, root long, n_partners long"
_PAIR_SCHEMA = "doc_id long, partner_id long, jaccard double"


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Assign each document in ``docs`` (doc_id, text) to a cluster and count its matches.

    Returns ``doc_id``; ``class_id``, the minimum id in its connected component; ``n_links``, the
    number of other documents at or above the threshold, including exact duplicates; and
    ``representative_id``, the minimum id with the same shingle set. Texts are lowercased and split
    on whitespace. A text shorter than one shingle matches only its exact duplicates, and a text
    that is null or has no words matches nothing.

    Duplicate rows count as one document, and rows with a null id are dropped. Different texts with
    the same id each get a row and share a cluster.
    """
    members = _assign_clusters(docs, similarity)
    return members.select(
        col("doc.id").alias("doc_id"), "class_id", "n_links", "representative_id"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return each matching pair of representatives once (see ``cluster_near_duplicates``).

    The columns are ``doc_id``, ``partner_id`` (the larger id) and the exact ``jaccard`` similarity.
    """
    tiles = _build_candidate_tiles(
        docs, _deduplicate_sketches(_compute_sketches(docs, similarity)), similarity
    )
    return batches.map_batches(tiles, partial(_list_links, similarity), _PAIR_SCHEMA)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Deduplicate to one row per cluster, keeping the minimum id. The schema is unchanged.

    Rows with a null id are not clustered and are always kept.
    """
    members = _assign_clusters(docs, similarity)
    id_stats = members.groupBy(col("doc.id").alias("id")).agg(
        (F.min("class_id") < F.min("doc.id")).alias("loses"),
        F.sum("n_rows").alias("n_rows"),
    )
    duplicate_ids = id_stats.filter(col("loses") | (col("n_rows") > 1)).select(
        "id", "loses"
    )
    duplicate_ids = store(duplicate_ids, "duplicates")
    flagged, drop_flag_col = join_by_row_key(docs, col("doc_id"), duplicate_ids)
    deduplicated = flagged.filter(col(drop_flag_col).isNull())
    if not duplicate_ids.filter(~col("loses")).isEmpty():
        # When several rows share a retained id, break the tie by row content.
        row_col = unique_column_name(flagged, "row")
        row_struct = struct("*")
        first_row = min_by(row_struct, to_json(row_struct)).alias(row_col)
        canonical_rows = (
            flagged.filter(~col(drop_flag_col)).groupBy("doc_id").agg(first_row)
        )
        deduplicated = deduplicated.union(canonical_rows.select(f"{row_col}.*"))
    return deduplicated.drop(drop_flag_col)


def _keyed_texts(docs: DataFrame) -> DataFrame:
    rows = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    return rows.select(row_key("doc_id", "text"), batches.sanitize_text("text")).toDF(
        "doc", "text"
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    kernel = partial(minhash.sketch, similarity)
    sketch_udf = batches.make_arrow_udf(
        docs.sparkSession, kernel, minhash.SKETCH_SCHEMA
    )
    sketches = _keyed_texts(docs).select("doc", sketch_udf("text").alias("sketch"))
    return store(sketches.select("doc", "sketch.*"), "sketches")


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set, with its minimum ``doc`` and its number of ``copies``."""
    documents = sketches.filter(col("n_shingles") > 0).distinct()
    grouped = documents.groupBy("fingerprint", "n_shingles", "signature")
    return store(
        grouped.agg(F.min("doc").alias("doc"), count("*").alias("copies")), "texts"
    )


def _assign_lsh_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``doc`` and non-singleton ``bucket``, with its ``band`` and ``blocks``."""
    band_bytes = similarity.band_rows * minhash.SIGNATURE_DTYPE.itemsize
    banded = texts.select(
        "*", explode(lit(list(range(similarity.bands)))).alias("band")
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    banded = banded.select("doc", "band", "n_shingles", bucket.alias("bucket"))
    load = greatest(count("*") / BLOCK_TEXTS, F.sum("n_shingles") / SHINGLES_PER_BLOCK)
    n_blocks = least(ceil(load), count("*")).alias("blocks")
    buckets = banded.groupBy("bucket").agg(count("*").alias("size"), n_blocks)
    shared_buckets = store(buckets.filter(col("size") > 1), "buckets")
    members = join_skewed(
        banded,
        shared_buckets.drop("size"),
        "bucket",
        "doc",
        shared_buckets.drop("blocks"),
    )
    return store(members.drop("n_shingles"), "bucket-members")


def _prune_hot_buckets(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove texts that cannot match from hot buckets, such as those of a widely quoted passage.

    Two texts can match only if the fraction of shared shingles in each reaches the threshold.
    Counting the shingles unique to one text across all hot buckets takes linear time, and pruning
    on that count introduces no false negatives.
    """
    is_hot = col("blocks") >= HOT_BUCKET_BLOCKS
    doc_hash = xxhash64("doc")
    hot_members = members.filter(is_hot)
    if hot_members.isEmpty():
        return members
    kernel = partial(minhash.shingle_lists, similarity.shingle_words)
    shingle_udf = batches.make_arrow_udf(docs.sparkSession, kernel, "array<long>")
    shingle_sets = _prefilter_texts(docs, hot_members).select(
        doc_hash.alias("owner"), shingle_udf("text").alias("set")
    )
    exploded = shingle_sets.withColumn("size", size("set")).withColumn(
        "shingle", explode("set")
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        F.min("owner"), F.min("size"), count("*")
    )
    unshared = shingle_stats.toDF("shingle", "owner", "size", "holders").filter(
        col("holders") == 1
    )
    shared_ratio = (col("size") - col("count")) / col("size")
    unmatchable = (
        unshared.groupBy("owner", "size")
        .count()
        .filter(shared_ratio < similarity.threshold)
    )
    candidates = hot_members.join(unmatchable, doc_hash == col("owner"), "left_anti")
    return members.filter(~is_hot).union(candidates)


def _prefilter_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select the texts for ``candidates.doc`` with a Bloom filter, allowing false positives."""
    return apply_bloom_filter(_keyed_texts(docs), candidates, xxhash64("doc.id"))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each bucket member to every ``tile`` containing its block, and set its ``side``.

    In a tile of two blocks, the lower-numbered block is side 0 and the other is side 1. A block
    paired with itself is side -1.
    """
    block = pmod(xxhash64("doc"), col("blocks"))
    other_block = col("other")
    replicated = members.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile = xxhash64("bucket", least(block, other_block), greatest(block, other_block))
    side = when(block == other_block, -1).otherwise((block > other_block).cast("int"))
    return replicated.withColumns({"tile": tile, "side": side}).drop(
        "bucket", "blocks", "other"
    )


def _build_candidate_tiles(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the tile members that remain candidates after pruning, with texts, sorted by tile."""
    members = _prune_hot_buckets(
        _assign_lsh_buckets(texts, similarity), docs, similarity
    )
    tiles = _assign_tiles(members.join(texts.drop("fingerprint", "copies"), "doc"))
    pruned = batches.map_batches(
        _partition_by_tile(tiles), partial(_prune_tiles, similarity), _MEMBER_SCHEMA
    )
    candidates = store(pruned, "survivors")
    contents = _prefilter_texts(docs, candidates)
    return _partition_by_tile(
        candidates.join(texts, "doc").join(contents.dropDuplicates(["doc"]), "doc")
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile", "side", "doc")


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = _compute_sketches(docs, similarity)
    texts = _deduplicate_sketches(sketches)
    tiles = _build_candidate_tiles(docs, texts, similarity)
    link_summary = store(
        batches.map_batches(
            tiles, partial(_summarize_links, similarity), _LINK_SUMMARY_SCHEMA
        ),
        "links",
    )
    components = connected_components(link_summary.select("doc_id", "root")).toDF(
        "representative_id", "root"
    )
    neighbor_counts = link_summary.groupBy("fingerprint").agg(
        F.sum("n_partners").alias("n_partners")
    )
    linked = (
        texts.select("fingerprint", "copies", col("doc.id").alias("representative_id"))
        .join(neighbor_counts, "fingerprint", "left")
        .withColumn("n_links", col("copies") - 1 + zeroifnull("n_partners"))
        .filter(col("n_links") > 0)
        .join(components, "representative_id", "left")
    )
    linked = store(linked.drop("n_partners"), "linked-texts")
    documents = sketches.groupBy("doc", "fingerprint").agg(count("*").alias("n_rows"))
    key_counts = linked.select("fingerprint", "copies")
    return join_skewed(
        documents, linked, "fingerprint", "doc", key_counts, "left"
    ).select(
        "doc",
        "n_rows",
        coalesce("root", "representative_id", "doc.id").alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
        coalesce("representative_id", "doc.id").alias("representative_id"),
    )


def _iter_candidate_pairs(
    similarity: SimilarityConfig, rows: pa.RecordBatch, tile_bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs that pass the Bayesian test, in chunks of bounded size."""
    signatures = np.frombuffer(
        flatten_bytes(rows["signature"])[0], minhash.SIGNATURE_DTYPE
    ).reshape(len(rows), -1)
    sizes = rows["n_shingles"].to_numpy()
    band = rows["band"].to_numpy()
    pair_filter = minhash.PairFilter(similarity, signatures, sizes, band)
    side = rows["side"].to_numpy()
    tile_idx = segment_ids(tile_bounds)
    row_idx = np.arange(len(rows))
    tile_end = tile_bounds[1:][tile_idx]
    second_side_start = tile_end - segment_sums(side == 1, tile_bounds)[tile_idx]
    # Pair each row with the rows in the range [right_start, tile_end).
    right_start = np.select(
        [side < 0, side == 0], [row_idx + 1, second_side_start], tile_end
    )
    for start, stop in batches.split_ranges_by_size(
        tile_end - right_start, PAIRS_PER_STEP
    ):
        pair_bounds = sizes_to_bounds((tile_end - right_start)[start:stop])
        left = segment_ids(pair_bounds)
        right = right_start[start + left] + np.arange(len(left)) - pair_bounds[left]
        yield pair_filter.survivors(start + left, right)


def _prune_tiles(
    similarity: SimilarityConfig, members: batches.Batches
) -> Iterator[pa.RecordBatch]:
    for rows, tile_bounds in batches.rebatch_by_group(members, "tile"):
        is_candidate = np.zeros(len(rows), bool)
        for left, right in _iter_candidate_pairs(similarity, rows, tile_bounds):
            is_candidate[left] = is_candidate[right] = True
        yield rows.select(["tile", "side", "band", "doc"]).filter(is_candidate)


def _iter_verified_links(
    similarity: SimilarityConfig, members: batches.Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of complete tiles with the row indices and similarity of each matching pair."""
    for batch, all_bounds in batches.rebatch_by_group(members, "tile"):
        tile_costs = (
            segment_sums(batches.value_sizes(batch["text"]), all_bounds)
            + np.diff(all_bounds) ** 2
        )
        for start, stop in batches.split_ranges_by_size(
            tile_costs, batches.DEFAULT_SLICE_SIZE
        ):
            tile_bounds = all_bounds[start : stop + 1] - all_bounds[start]
            rows = batch.slice(all_bounds[start], tile_bounds[-1])
            left, right = map(
                np.concatenate,
                zip(*_iter_candidate_pairs(similarity, rows, tile_bounds)),
            )
            jaccard = _exact_similarity(
                rows, tile_bounds, left, right, similarity.shingle_words
            )
            is_match = jaccard >= similarity.threshold
            yield rows, left[is_match], right[is_match], jaccard[is_match]


def _exact_similarity(
    rows: pa.RecordBatch,
    tile_bounds: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    width: int,
) -> np.ndarray:
    chunks = batches.slice_batches([rows], "text")
    sets = [
        shingles
        for chunk in chunks
        for shingles in minhash.shingle_sets(chunk["text"], width)
    ]
    split_indices = np.searchsorted(left, tile_bounds[1:-1])
    by_tile = zip(
        pairwise(tile_bounds),
        np.split(left, split_indices),
        np.split(right, split_indices),
        strict=True,
    )
    return np.concatenate(
        [
            minhash.exact_jaccard(sets[start:end], a - start, b - start)
            for (start, end), a, b in by_tile
        ]
    )


def _list_links(
    similarity: SimilarityConfig, members: batches.Batches
) -> Iterator[pa.RecordBatch]:
    for rows, left, right, jaccard in _iter_verified_links(similarity, members):
        ids = rows["doc"].field("id").to_numpy()
        pair_ids = ids[left], ids[right]
        min_ids = np.minimum(*pair_ids)
        max_ids = np.maximum(*pair_ids)
        yield pa.record_batch(
            {"doc_id": min_ids, "partner_id": max_ids, "jaccard": jaccard}
        )


def _summarize_links(
    similarity: SimilarityConfig, members: batches.Batches
) -> Iterator[pa.RecordBatch]:
    """Aggregate links to one row per text and tile, with its match count and local component root."""
    for rows, left, right, _ in _iter_verified_links(similarity, members):
        ids = rows["doc"].field("id").to_numpy()
        copies = rows["copies"].to_numpy()
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        neighbor_counts = np.zeros(len(rows), np.int64)
        root = np.arange(len(rows))
        np.add.at(neighbor_counts, src, copies[dst])
        while (root[left] != root[right]).any():
            np.minimum.at(root, src, root[dst])
            root = root[root]
        summary = {"doc_id": ids, "fingerprint": rows["fingerprint"], "root": ids[root]}
        yield pa.record_batch(summary | {"n_partners": neighbor_counts}).filter(
            neighbor_counts > 0
        )
