"""Near-duplicate clustering using DartMinHash signatures, LSH banding and exact verification.

1. Every document is sketched, and one representative is chosen among documents with identical shingles.
2. Representatives whose signatures match in a band share an LSH *bucket*.
3. Documents sharing a bucket are compared in *tiles* of bounded size. Each tile computes exact similarities from the
   texts and emits at most one edge per document instead of all pairs. The connected components are the clusters.

Step 3 runs twice. The first pass assigns each member of an oversized bucket to two random tiles, which connects even
a very large group of near duplicates at linear cost. The second pass compares all candidate pairs that are still in
different clusters. No bucket is capped, so the result matches an all-pairs comparison within every bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    equal_null,
    explode,
    expr,
    first,
    flatten,
    inline,
    least,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from stagewise.llm import darts
from stagewise.llm.arrays import (
    Words,
    lengths_to_bounds,
    combine_hashes,
    compute_fingerprints,
    mix64,
    segment_ids,
    pack,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from stagewise.llm.corpus import select_matching_rows, text_hash, select_texts
from stagewise.llm.tasks import MEGABYTE, Columns, map_groups, map_slices
from stagewise.operators.components import connected_components
from stagewise.operators.skew import lookup_join
from stagewise.sources.scratch import stash, stash_measured

BLOCK_BYTES = 2 * MEGABYTE

# Minimum size counted per document, which also limits the number of documents in a block.
_MIN_DOCUMENT_BYTES = 4096
_MAX_CELLS_PER_CHUNK = 1 << 20
_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, digest binary, bytes long, buckets array<long>"
)


def damped_count(counts: np.ndarray) -> np.ndarray:
    """Return sublinear shingle weights, ``1 + log(count)``, so that a repeated line cannot dominate a text."""
    return 1 + np.log(counts)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for weighted Jaccard similarity over ASCII-lowercased word shingles, and for LSH banding.

    ``weight`` maps a shingle's count in a text to its weight, and must be positive and non-decreasing;
    ``numpy.ones_like`` gives unweighted Jaccard similarity. A pair with similarity ``s`` shares a bucket
    with probability ``1 - (1 - s**rows)**bands``: by default 99.98% at the threshold, and higher above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    rows: int = 7
    weight: Callable[[np.ndarray], np.ndarray] = damped_count

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct shingles, counts and bounds. A text shorter than a shingle counts as one."""
        words = Words.of(pc.ascii_lower(texts))
        num_shingles = np.maximum(np.diff(words.bounds) - self.shingle_words + 1, 1)
        text_idx = segment_ids(num_shingles)
        starts = concat_ranges(words.bounds[:-1], num_shingles)
        bounds = lengths_to_bounds(num_shingles)
        fingerprints = compute_fingerprints(
            words.hashes(),
            starts,
            np.minimum(starts + self.shingle_words, words.bounds[1:][text_idx]),
        )
        for segment in np.split(fingerprints, bounds[1:-1]):
            segment.sort()
        run_starts = np.flatnonzero(run_start_mask(text_idx, fingerprints))
        return (
            fingerprints[run_starts],
            np.diff(run_starts, append=len(fingerprints)),
            np.searchsorted(run_starts, bounds),
        )

    def matrix(self, texts: pa.Array) -> np.ndarray:
        """Return exact pairwise similarities. The n-th occurrence of a shingle adds the same weight in every text."""
        shingles, counts, bounds = self.shingles(texts)
        total_weights = segment_sums(self.weight(counts).astype(float), bounds)
        shingle_idx = segment_ids(counts)
        occurrence_idx = concat_ranges(0, counts)
        marginal_weights = np.diff(
            self.weight(np.arange(1, counts.max() + 1)), prepend=0
        )[occurrence_idx]
        text_idx = segment_ids(np.diff(bounds))[shingle_idx]
        intersection = _compute_intersection_weights(
            len(texts),
            text_idx,
            combine_hashes(shingles[shingle_idx], occurrence_idx),
            marginal_weights,
        )
        np.fill_diagonal(intersection, total_weights)
        return intersection / (total_weights[:, None] + total_weights - intersection)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``kept`` and ``text_hash`` for each row.

    A cluster is a connected component of similar pairs. Its ``class_id`` is its smallest ``doc_id``, and that
    document is kept. ``block_bytes`` is about half the text that a task compares at once; it does not affect which
    pairs are candidates.

    Texts shorter than a shingle match only texts with the same words. Texts with no words, including nulls, form one
    cluster. Repeated rows get the same result, and different texts with the same id count as one document. A row with
    a null id takes the cluster of a document with identical shingles; if there is none, it has no cluster and is kept.
    """
    texts = select_texts(docs, text_hash())
    sketches = stash(
        map_slices(
            texts,
            partial(_compute_sketches, similarity),
            _SKETCH_SCHEMA,
            size=MEGABYTE // 2,
            row_size=4096,
        )
    )
    agg_exprs = [
        F.min("doc_id").alias("doc_id"),
        F.max("bytes").alias("bytes"),
        first("buckets").alias("buckets"),
    ]
    representatives = stash(
        sketches.filter("doc_id IS NOT NULL").groupBy("digest").agg(*agg_exprs)
    )
    components = _cluster_similar_documents(
        representatives,
        partial(_get_distinct_texts, texts, sketches),
        similarity,
        block_bytes,
    )
    clusters = _with_class_id(representatives, components).select("digest", "class_id")
    is_kept = equal_null("doc_id", "class_id").alias("kept")
    return lookup_join(sketches, clusters, "digest", "left").select(
        "doc_id", "class_id", is_kept, "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original rows kept by :func:`find_near_duplicates`, deduplicated by id and text."""
    return select_matching_rows(
        docs, find_near_duplicates(docs, similarity).filter("kept")
    )


def _get_distinct_texts(
    texts: DataFrame, sketches: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the distinct ``doc_id`` and ``text`` pairs for the documents in ``members``."""
    member_keys = (
        sketches.select("doc_id", "text_hash")
        .distinct()
        .join(members, "doc_id", "semi")
    )
    return select_matching_rows(texts.select("doc_id", "text"), member_keys)


def _cluster_similar_documents(
    representatives: DataFrame,
    get_texts: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return the connected components of the candidate pairs that meet the similarity threshold."""
    members, max_bucket_stats = stash_measured(
        _find_candidate_documents(representatives),
        bytes=F.max(array_max("shared.bucket_bytes")),
    )
    candidate_texts = stash(get_texts(members))

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        tiles = tile_assignments.join(candidate_texts, "doc_id").distinct()
        return map_groups(
            tiles,
            ["tile"],
            partial(_find_tile_edges, similarity),
            "node long, component long",
        )

    components = members.selectExpr("doc_id AS node", "doc_id AS component").limit(0)
    if (max_bucket_stats["bytes"] or 0) > block_bytes:
        components = connected_components(
            find_edges(_assign_large_bucket_tiles(members, block_bytes))
        )
    return connected_components(
        components.union(
            find_edges(
                _assign_cross_cluster_tiles(
                    _with_class_id(members, components), block_bytes
                )
            )
        )
    )


def _find_candidate_documents(representatives: DataFrame) -> DataFrame:
    """Return documents that share a bucket. ``shared`` lists those buckets with their sizes and smallest ids."""
    doc_buckets = representatives.select(
        "doc_id", "bytes", explode("buckets").alias("bucket")
    )
    bucket_aggs = (
        count("*").alias("members"),
        F.sum("bytes").alias("bucket_bytes"),
        F.min("doc_id").alias("leader"),
    )
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(*bucket_aggs)
        .filter("members > 1")
        .drop("members")
    )
    doc_aggs = F.max("bytes").alias("bytes"), collect_list(
        struct(*shared_buckets.columns)
    ).alias("shared")
    return (
        lookup_join(doc_buckets, shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(*doc_aggs)
    )


def _assign_large_bucket_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each document a random tile in both the first and last of its buckets that exceed ``block_bytes``."""
    large_buckets = F.filter(
        "shared", lambda bucket: bucket["bucket_bytes"] > block_bytes
    )
    selected_buckets = posexplode(
        array(array_min(large_buckets), array_max(large_buckets))
    ).alias("deal", "crowd")
    doc_buckets = members.filter(size(large_buckets) > 0).select(
        "doc_id", selected_buckets
    )
    return doc_buckets.select(
        "doc_id",
        _block(["deal", "crowd.bucket"], "crowd.bucket_bytes", block_bytes).alias(
            "tile"
        ),
    )


def _assign_cross_cluster_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each candidate pair that spans two clusters to the tile for its pair of blocks.

    At least one document in each pair is outside the bucket's largest cluster and is flagged ``outsider``. Every
    document is therefore paired with the blocks of the bucket's outsiders, and outsiders are also paired with the
    remaining blocks. This avoids a self-join of the largest cluster.
    """
    doc_buckets = members.select("doc_id", "bytes", "class_id", inline("shared"))
    cluster_sizes = doc_buckets.groupBy("bucket", "class_id").count()
    largest_cluster = max_by("class_id", struct("count", "class_id")).alias("main")
    mixed_buckets = (
        cluster_sizes.groupBy("bucket")
        .agg(largest_cluster, count("*").alias("classes"))
        .filter("classes > 1")
    )
    unresolved = stash(
        lookup_join(doc_buckets, mixed_buckets, "bucket").withColumn(
            "outsider", expr("class_id <> main")
        )
    )

    # Group documents by bucket and block so that the joins operate on groups rather than individual documents.
    with_blocks = unresolved.join(_assign_blocks(unresolved, block_bytes), "doc_id")
    block_groups = stash(
        with_blocks.groupBy("bucket", "outsider", "block").agg(
            collect_set("doc_id").alias("party")
        )
    )
    target_blocks = block_groups.selectExpr(
        "bucket", "outsider AS hosts_outsiders", "block AS host"
    )
    block_pairs = block_groups.join(
        target_blocks.filter("hosts_outsiders"), "bucket"
    ).union(
        block_groups.filter("outsider").join(
            target_blocks.filter("NOT hosts_outsiders"), "bucket"
        )
    )
    by_tile = block_pairs.groupBy(
        expr("xxhash64(least(block, host), greatest(block, host)) AS tile")
    )
    tile_members = by_tile.agg(
        array_distinct(flatten(collect_list("party"))).alias("seated")
    )
    return tile_members.select(explode("seated").alias("doc_id"), "tile")


def _assign_blocks(unresolved: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each document a block. Any assignment is correct, but co-locating a bucket's members needs fewer tiles."""
    doc_groups = unresolved.groupBy("doc_id").agg(
        F.min(least("leader", "main")).alias("home"),
        F.max(struct("bucket_bytes", "outsider"))["outsider"].alias("side"),
        F.max("bytes").alias("bytes"),
    )
    group_sizes = doc_groups.groupBy("home", "side").agg(
        F.sum("bytes").alias("home_bytes")
    )
    large_groups = group_sizes.filter(col("home_bytes") > block_bytes)
    with_sizes = lookup_join(doc_groups, large_groups, ["home", "side"], "left").fillna(
        {"home_bytes": 1}
    )
    return with_sizes.select(
        "doc_id", _block(["home", "side"], "home_bytes", block_bytes).alias("block")
    )


def _block(group_cols: list[str], group_bytes_col: str, block_bytes: int) -> Column:
    """Return a salted key that splits each group's documents into blocks of about ``block_bytes``."""
    return xxhash64(
        *group_cols,
        pmod(xxhash64("doc_id", *group_cols), ceil(col(group_bytes_col) / block_bytes)),
    )


def _with_class_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("class_id", coalesce("component", "doc_id")).drop(
        "component"
    )


def _compute_sketches(similarity: SimilarityConfig, rows: pa.RecordBatch) -> Columns:
    shingles, counts, bounds = similarity.shingles(rows["text"])
    weights = similarity.weight(counts).astype(float)
    signatures = darts.compute_signatures(
        shingles, weights, bounds, similarity.bands * similarity.rows
    )
    band_keys = darts.compute_band_keys(signatures, similarity.bands).view(np.int64)
    hashes = combine_hashes(shingles, counts)
    row_offsets = np.arange(len(rows) + 1)
    return {
        "doc_id": rows["doc_id"],
        "text_hash": rows["text_hash"],
        "digest": pack(
            np.column_stack(
                (segment_sums(hashes, bounds), segment_sums(mix64(hashes), bounds))
            ).ravel(),
            2 * row_offsets,
        ),
        "bytes": np.maximum(
            pc.binary_length(rows["text"]).to_numpy(), _MIN_DOCUMENT_BYTES
        ),
        "buckets": pa.ListArray.from_arrays(
            similarity.bands * row_offsets, band_keys.ravel()
        ),
    }


def _find_tile_edges(similarity: SimilarityConfig, tile: pa.Table) -> Columns:
    """Return edges linking each document to the smallest id in its connected component within the tile."""
    tile = tile.sort_by("doc_id")
    doc_ids = tile["doc_id"].to_numpy()
    is_similar = (
        similarity.matrix(tile["text"].combine_chunks()) >= similarity.threshold - 1e-9
    )
    labels = np.arange(len(doc_ids))
    while not np.array_equal(
        labels, min_labels := np.where(is_similar, labels, len(doc_ids)).min(axis=1)
    ):
        labels = min_labels[min_labels]
    has_edge = doc_ids != doc_ids[labels]
    return {"node": doc_ids[has_edge], "component": doc_ids[labels][has_edge]}


def _compute_intersection_weights(
    texts: int, text_idx: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights of shared features for each pair of different texts, using a column-chunked matrix product."""
    order = np.argsort(features)
    is_run_start = run_start_mask(features[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    order = order[is_shared]
    col_idx = np.cumsum(is_run_start[is_shared]) - 1
    intersection = np.zeros((texts, texts))
    chunk_width = _MAX_CELLS_PER_CHUNK // texts + 1
    for chunk in np.split(
        np.arange(len(order)), np.flatnonzero(run_start_mask(col_idx // chunk_width))
    )[1:]:
        incidence = np.zeros((texts, col_idx[chunk[-1]] % chunk_width + 1))
        incidence[text_idx[order[chunk]], col_idx[chunk] % chunk_width] = np.sqrt(
            weights[order[chunk]]
        )
        intersection += incidence @ incidence.T
    return intersection
