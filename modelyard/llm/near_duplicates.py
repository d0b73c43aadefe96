"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

The more copies a text has, the lower the IDF of its shingles, while edited shingles keep a high
IDF. To stop similarity from falling as a cluster grows, the IDF of shingles that differ between
two texts is capped at the mean IDF of their shared shingles.

A shingle that occurs in only one document cannot match, so each document's singleton shingles are
collapsed into one element with their total weight. This preserves all similarities and identifies
documents with too little overlap to have a near duplicate. The rest are MinHashed and split into
LSH bands, once per distinct text.

To avoid all-pairs comparison within an LSH bucket, each member is first verified against a pivot,
the bucket's most typical member. This connects a group of near duplicates in linear time. Then only
members outside the bucket's largest component are verified against the rest, in tiles that return
at most a spanning forest. Any two similar texts that share a bucket therefore end up connected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    substring,
    unhex,
    zeroifnull,
)

from modelyard.functions.columns import as_column
from modelyard.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    mix64,
    chunk_by_size,
    hash_windows,
)
from modelyard.llm.blocks import (
    BLOCK_BYTES,
    MAX_TASKS,
    CountLookup,
    partition_into_blocks,
    find_repeated_keys,
    map_blocks,
    choose_partition_count,
)
from modelyard.llm.components import connected_components
from modelyard.llm.texts import (
    BYTES_PER_WORD,
    select_id_and_text,
    iter_text_slices,
    split_words,
    text_or_empty,
)
from modelyard.llm.weighted_minhash import WeightedSampler, WeightedSets, band_keys
from modelyard.operators.joins import skew_safe_join
from modelyard.runtime.scratch import Scratch, release_shuffles

# Bytes shuffled per counted shingle. Hash collisions inflate the document frequency of about four in a billion.
SHINGLE_WIDTH = 6
SHINGLES_PER_TASK = 2**21
SHINGLES_PER_SLICE = 2**14
# Each task verifies about TILE_SIZE x TILE_SIZE text pairs at a time.
TILE_SIZE = 256
# Allows for rounding error in single-precision weights.
_TOLERANCE = 1e-6
_VECTOR_SCHEMA = (
    "shingles array<bigint>, counts array<int>, idf array<float>, rarity double"
)


class SimilarityConfig(NamedTuple):
    """Similarity and LSH parameters for near-duplicate detection.

    A pair whose MinHash samples agree with probability ``s`` shares no band with probability
    ``(1 - s ** band_size) ** bands``: by default 1 in 100 at 0.7, 5 in 100,000 at 0.8 and 2 in 10 billion
    at 0.9. Signatures are computed before candidate pairs are known, so ``s`` only approximates their similarity.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents that are connected by a weighted Jaccard similarity at or above the threshold.

    Shingles are lowercase word n-grams; a shorter text forms a single shingle. A shingle's weight is its
    count in the text times its IDF, ``1 + ln((1 + num_docs) / (1 + doc_freq))``, computed over all rows.
    The IDF of shingles that differ between two texts is capped at the mean IDF of their shared shingles,
    so their similarity is never below the unweighted one, however many copies they have.

    Returns, per input row: ``doc_id``, ``class_id`` (the smallest id in its cluster), ``class_size`` and
    ``is_duplicate``, which is false for the cluster's representative document. Identical texts are always
    in the same cluster, and null text is treated as empty. Null ids sort last, and duplicate rows get
    identical results. Texts are not truncated. Empty input returns no rows.
    """
    return _with_clusters(docs, config, block_bytes).drop("digest")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``cluster_near_duplicates``."""
    representatives = _with_clusters(docs, config, block_bytes).where(
        "NOT is_duplicate"
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        _digest(text_or_empty()).alias("digest"),
    )
    keyed_docs = docs.select(
        join_key.alias("identity"), struct(*map(as_column, docs.columns)).alias("row")
    )
    # The optimizer would push a semi join below the deduplication, shuffling all duplicates of a row to one task.
    representative_keys = representatives.select(
        struct("doc_id", "digest").alias("identity")
    ).distinct()
    return (
        _deduplicate_by_key("identity", keyed_docs)
        .join(representative_keys, "identity")
        .select("row.*")
    )


def _with_clusters(
    docs: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    if not 0 < config.threshold <= 1:
        raise ValueError("The threshold lies above 0 and at most at 1.")
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        doc_vectors = _vectorize_documents(docs, config, block_bytes, scratch)
        texts = scratch.store(_minhash_distinct_texts(doc_vectors, config))
        release_shuffles(spark)
        components = _find_duplicate_components(texts, config.threshold, scratch)
        clustered_docs = Scratch(spark).store(
            _assign_cluster_ids(
                doc_vectors.select("doc_id", "digest"), texts, components, scratch
            )
        )
    release_shuffles(spark)
    return clustered_docs


def _deduplicate_by_key(key: str, df: DataFrame) -> DataFrame:
    """Keep one row per key. Each task deduplicates its own rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("copy", row_number).where("copy = 1").drop("copy")


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def _vectorize_documents(
    docs: DataFrame, config: SimilarityConfig, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each row's id, digest and shingle vector. The vector is empty if the row cannot have a near duplicate."""
    with Scratch(scratch.spark) as count_scratch:
        blocks = partition_into_blocks(
            select_id_and_text(docs), count_scratch, block_bytes
        )
        num_docs = blocks.documents

        def extract_distinct_shingles(texts: pa.Array, _: CountLookup) -> np.ndarray:
            return _hash_shingles(texts, config.shingle_words).tally()[0].values

        def vectorize_block(block: pa.Table, count_lookup: CountLookup) -> pa.Table:
            chunks = [
                _build_shingle_vectors(texts, count_lookup, num_docs, config)
                for _, texts in iter_text_slices(block["text"])
            ]
            vectors = pa.concat_tables(chunks)
            return vectors.append_column("doc_id", block["doc_id"]).append_column(
                "digest", block["digest"]
            )

        estimated_shingle_count = blocks.text_bytes // BYTES_PER_WORD
        shared_shingles = find_repeated_keys(
            blocks,
            extract_distinct_shingles,
            count_scratch,
            estimated_shingle_count,
            SHINGLE_WIDTH,
        )
        docs_with_digest = blocks.table.select(
            "block", "doc_id", "text", _digest(col("text")).alias("digest")
        )
        return scratch.store(
            map_blocks(
                docs_with_digest,
                shared_shingles,
                vectorize_block,
                f"{_VECTOR_SCHEMA}, doc_id bigint, digest binary",
            )
        )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Ragged:
    words = split_words(pc.utf8_lower(texts)).keys
    keys = hash_windows(words.values, shingle_words)
    is_valid = words.fits(shingle_words)
    for length in range(1, shingle_words):
        short_rows = np.flatnonzero(words.lengths == length)
        keys[words.bounds[short_rows]] = hash_windows(
            words.take(short_rows).values, length
        )[::length]
        is_valid[words.bounds[short_rows]] = True
    return Ragged(keys, words.bounds).where(is_valid)


def _build_shingle_vectors(
    texts: pa.Array, count_lookup: CountLookup, num_docs: int, config: SimilarityConfig
) -> pa.Table:
    """Return each text's shingles with their ``counts`` and ``idf``, and the text's mean IDF as ``rarity``."""
    occurrences = _hash_shingles(texts, config.shingle_words)
    shingles, counts = occurrences.tally()
    doc_freqs = count_lookup(shingles.values)
    row_indices = shingles.owners()
    idf = (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)
    singleton_counts = np.bincount(
        row_indices, counts * (doc_freqs == 1), shingles.rows
    )
    # Singleton shingles have the highest IDF, so the fraction of shared shingles is an upper bound on similarity.
    is_eligible = (
        occurrences.lengths - singleton_counts
        >= config.threshold * (1 - 2 * _TOLERANCE) * occurrences.lengths
    )
    keep_mask = (doc_freqs > 1) & is_eligible[row_indices]
    shared_shingles = shingles.where(keep_mask)
    collapse_mask = is_eligible & (singleton_counts > 0)
    prefix_sums = np.append(np.uint64(0), np.cumsum(shingles.values))
    collapsed_keys = mix64(np.diff(prefix_sums[shingles.bounds])[collapse_mask])
    row_ends = shared_shingles.bounds[1:][collapse_mask]
    bounds = lengths_to_offsets(shared_shingles.lengths + collapse_mask)
    return pa.table(
        {
            "shingles": Ragged(
                np.insert(shared_shingles.values, row_ends, collapsed_keys).view(
                    np.int64
                ),
                bounds,
            ).to_lists(),
            "counts": Ragged(
                np.insert(
                    counts[keep_mask], row_ends, singleton_counts[collapse_mask]
                ).astype(np.int32),
                bounds,
            ).to_lists(),
            "idf": Ragged(
                np.insert(idf[keep_mask], row_ends, 1 + np.log((1 + num_docs) / 2)),
                bounds,
            ).to_lists(),
            "rarity": np.bincount(row_indices, counts * idf, shingles.rows)
            / np.maximum(occurrences.lengths, 1),
        }
    )


def _sampling_weights(counts: Ragged, idf: np.ndarray, threshold: float) -> np.ndarray:
    """Compute TF-IDF weights with each text's IDF capped at its ``threshold`` quantile.

    The rarest shingles, up to as many as a near duplicate may lack, get the IDF of the next rarest.
    """
    row_indices = counts.owners()
    order = np.lexsort((idf, row_indices))
    cumulative_counts = lengths_to_offsets(counts.values[order])
    min_overlap = np.ceil(
        np.diff(cumulative_counts[counts.bounds]) * threshold * (1 - _TOLERANCE)
    )
    idf_caps = idf[
        order[
            np.searchsorted(
                cumulative_counts, cumulative_counts[counts.bounds[:-1]] + min_overlap
            )
            - 1
        ]
    ]
    return counts.values * np.minimum(idf, idf_caps[row_indices])


def _minhash_distinct_texts(
    doc_vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each distinct candidate text with its LSH ``buckets`` and a ``node`` id that the caller must materialize."""

    @arrow_udf("array<bigint>")
    def compute_buckets(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        sampler = WeightedSampler(config.bands * config.band_size, config.seed)
        for shingles, counts, idf in batches:
            signatures = []
            for chunk in chunk_by_size(
                shingles.value_lengths().to_numpy(), SHINGLES_PER_SLICE
            ):
                keys, bounds = Ragged.from_lists(shingles[chunk])
                chunk_counts = Ragged.from_lists(counts[chunk])
                chunk_idf = Ragged.from_lists(idf[chunk]).values
                weights = _sampling_weights(chunk_counts, chunk_idf, config.threshold)
                signatures.append(
                    sampler.signatures(Ragged(keys.view(np.uint64), bounds), weights)
                )
            keys = (
                band_keys(np.concatenate(signatures), config.bands)
                .ravel()
                .view(np.int64)
            )
            yield Ragged(keys, np.arange(len(shingles) + 1) * config.bands).to_lists()

    vectors = doc_vectors.where("size(counts) > 0").drop("doc_id")
    num_shingles = vectors.agg(zeroifnull(F.sum(size("counts")))).first()[0]
    distinct_vectors = _deduplicate_by_key("digest", vectors)
    repartitioned = distinct_vectors.repartition(
        min(
            choose_partition_count(vectors, num_shingles, SHINGLES_PER_TASK), MAX_TASKS
        ),
        "digest",
    )
    with_buckets = repartitioned.withColumn(
        "buckets", compute_buckets("shingles", "counts", "idf")
    )
    return with_buckets.withColumn("node", monotonically_increasing_id())


def _find_duplicate_components(
    texts: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Find connected components over the verified edges between texts that share an LSH bucket."""
    bucket_entries = texts.select("node", "rarity", explode("buckets").alias("bucket"))
    pivot_node = F.min(struct("rarity", "node"))["node"].alias("pivot")
    pivots = (
        bucket_entries.groupBy("bucket")
        .agg(pivot_node, count("*").alias("size"))
        .where("size > 1")
        .drop("size")
    )
    members = scratch.store(
        skew_safe_join(
            bucket_entries.drop("rarity"),
            scratch.store(pivots),
            ["bucket"],
            ["node"],
            "inner",
        )
    )

    pivot_groups = members.selectExpr(
        "pivot AS group", "node", "node AS root", "node = pivot AS probes"
    )
    pivot_components = connected_components(
        _find_edges_within_groups(pivot_groups, texts, threshold, scratch), scratch
    )

    member_roots = members.join(pivot_components, "node", "left").select(
        "bucket", "node", coalesce("root", "node").alias("root")
    )
    components_by_bucket = (
        member_roots.groupBy("bucket", "root").count().groupBy("bucket")
    )
    largest_components = components_by_bucket.agg(
        F.max(struct("count", "root"))["root"].alias("group"), count("*").alias("parts")
    )
    unresolved_members = skew_safe_join(
        member_roots,
        scratch.store(largest_components.where("parts > 1").drop("parts")),
        ["bucket"],
        ["node"],
        "inner",
    )
    unresolved_groups = unresolved_members.selectExpr(
        "group", "node", "root", "root <> group AS probes"
    )
    return connected_components(
        pivot_components.union(
            _find_edges_within_groups(unresolved_groups, texts, threshold, scratch)
        ),
        scratch,
    )


def _find_edges_within_groups(
    members: DataFrame, texts: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Find enough edges between roots to connect each member flagged by ``probes`` to all similar members of its group.

    Large groups are split into a grid of tiles, with probes hashed to rows (``line``) and all members to columns.
    """
    members = scratch.store(members.distinct())
    grid_dims = [
        ceil(count_if("probes") / TILE_SIZE).alias("lines"),
        ceil(count("*") / TILE_SIZE).alias("columns"),
    ]
    large_groups = scratch.store(
        members.groupBy("group").agg(*grid_dims).where("columns > 1")
    )
    probe_tiles_sql = "transform(sequence(0, columns - 1), column -> (pmod(hash(node), lines) AS line, column, true AS probe))"
    member_tiles_sql = "transform(sequence(0, lines - 1), line -> (line, pmod(hash(node), columns) AS column, false AS probe))"
    tiles = (
        skew_safe_join(members, large_groups, ["group"], ["node"])
        .fillna(1, ["lines", "columns"])
        .join(texts.select("node", "shingles", "counts", "idf"), "node")
        .selectExpr(
            "*",
            f"inline(concat(IF(probes, {probe_tiles_sql}, array()), {member_tiles_sql}))",
        )
        .groupBy("group", "line", "column")
    )
    edges = scratch.store(
        tiles.applyInArrow(
            lambda tile: _find_tile_edges(tile, threshold), "node bigint, root bigint"
        )
    )
    release_shuffles(scratch.spark)
    return edges


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify each probe against members of other components, skipping those whose shingle counts rule out a match."""
    shingles, counts, idf = (
        Ragged.from_lists(tile[name]) for name in ("shingles", "counts", "idf")
    )
    vectors = WeightedSets(shingles, counts.values, idf.values)
    is_probe = tile["probe"].to_numpy()
    shared_counts, singleton_counts = vectors.shared_and_private(
        np.unique(tile["node"].to_numpy(), return_index=True)[1]
    )
    roots, root_indices = np.unique(tile["root"].to_numpy(), return_inverse=True)
    root_labels = np.arange(len(roots))
    for probe in np.flatnonzero(is_probe):
        row_labels = root_labels[root_indices]
        max_overlap = np.minimum(shared_counts, shared_counts[probe])
        can_meet_threshold = max_overlap >= threshold * (1 - 2 * _TOLERANCE) * (
            max_overlap + singleton_counts + singleton_counts[probe]
        )
        is_candidate = (
            ~is_probe & (row_labels != row_labels[probe]) & can_meet_threshold
        )
        if is_candidate.any():
            is_similar = vectors.similarities(
                probe, np.flatnonzero(is_candidate)
            ) >= threshold * (1 - _TOLERANCE)
            root_labels[np.isin(root_labels, row_labels[is_candidate][is_similar])] = (
                row_labels[probe]
            )
    return pa.table({"node": roots, "root": roots[root_labels]}).filter(
        roots != roots[root_labels]
    )


def _assign_cluster_ids(
    docs: DataFrame, texts: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add each row's cluster id, cluster size and duplicate flag. A text with no edges forms its own cluster."""
    with_roots = components.union(
        components.select("root").distinct().select("root", "root")
    )
    digest_roots = scratch.store(
        texts.join(with_roots, "node").select("digest", "root")
    )
    clustered_docs = skew_safe_join(
        docs, digest_roots, ["digest"], ["doc_id"]
    ).withColumn("class", expr("nvl(binary(hex(root)), digest)"))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    clusters = clustered_docs.groupBy("class").agg(
        F.min(sort_key).alias("first"), count("*").alias("class_size")
    )
    return skew_safe_join(
        clustered_docs,
        scratch.store(clusters.where("class_size > 1")),
        ["class"],
        ["doc_id"],
    ).select(
        "doc_id",
        "digest",
        coalesce("first.doc_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce(sort_key != col("first"), lit(False)).alias("is_duplicate"),
    )
