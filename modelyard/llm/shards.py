"""Detect duplicate substrings within each shard of regions, then merge the remaining suffixes across shards."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from modelyard.llm.anchors import find_anchor_spans, rolling_hashes
from modelyard.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    consecutive_runs,
    extract_spans,
    mix64,
    chunk_by_size,
    ranges,
    run_bounds,
    single_chunk,
)
from modelyard.llm.blocks import KeyLayout
from modelyard.llm.suffix_arrays import lcp_array, find_duplicate_suffixes, suffix_array

# A range flags the substrings at ``count`` consecutive positions from ``start`` in a row as duplicates. If
# ``source`` is set, they are duplicates only if the identical substrings at that offset in the same row are.
DUPLICATE_RANGES_SCHEMA = pa.schema(
    dict.fromkeys(["row", "start", "count", "source"], pa.int64())
)
_EXCERPT_TYPE = pa.struct(dict.fromkeys(["row", "doc_id", "start", "size"], pa.int64()))
RUNS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "data": pa.binary(),
        "suffixes": pa.binary(),
        "excerpts": pa.list_(_EXCERPT_TYPE),
    }
)
RANGES_AND_RUNS_SCHEMA = pa.unify_schemas([DUPLICATE_RANGES_SCHEMA, RUNS_SCHEMA])


class BucketPartitioner(NamedTuple):
    """Assigns each substring to a merge bucket based only on its bytes."""

    buckets: int
    layout: KeyLayout
    hot_anchors: np.ndarray

    def buckets_of(
        self, data: np.ndarray, positions: np.ndarray, anchors: np.ndarray, length: int
    ) -> np.ndarray:
        is_hot = pd.Index(self.layout.shorten(anchors)).isin(self.hot_anchors)
        keys = (
            np.where(is_hot, mix64(rolling_hashes(data, length)[positions]), anchors)
            if is_hot.any()
            else anchors
        )
        return (keys % self.buckets).view(np.int64)


class _Excerpts(NamedTuple):
    """Concatenated document excerpts, each with its source row, document id and start offset."""

    text: Ragged
    row: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, text: Ragged, metadata: pa.RecordBatch) -> "_Excerpts":
        return cls(
            text, *(metadata[name].to_numpy() for name in ("row", "doc_id", "start"))
        )

    def locate(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map each position in ``text`` to its row, document id and offset within the document."""
        excerpt_idx = self.text.owners_of(positions)
        return (
            self.row[excerpt_idx],
            self.doc_id[excerpt_idx],
            self.start[excerpt_idx] + positions - self.text.bounds[excerpt_idx],
        )

    def marks(
        self, positions: np.ndarray, sources: np.ndarray | None = None
    ) -> pa.Table:
        """Return one duplicate range per consecutive run of ``positions``, which must be sorted."""
        bounds = (
            consecutive_runs(positions)
            if sources is None
            else consecutive_runs(positions, positions - sources)
        )
        rows, _, starts = self.locate(positions[bounds[:-1]])
        source_starts = (
            pa.nulls(len(rows), pa.int64())
            if sources is None
            else self.locate(sources[bounds[:-1]])[2]
        )
        return pa.table(
            [rows, starts, np.diff(bounds), source_starts],
            schema=DUPLICATE_RANGES_SCHEMA,
        )


def index_shards(
    length: int,
    shard_bytes: int,
    routing: BucketPartitioner,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split regions, already grouped by document, into shards and yield their duplicate ranges and sorted runs."""
    for batch in batches:
        for shard_rows in chunk_by_size(
            Ragged.from_bytes(batch["data"]).lengths, shard_bytes
        ):
            regions = batch[shard_rows]
            excerpts = _Excerpts.of(Ragged.from_bytes(regions["data"]), regions)
            region_buckets = _assign_buckets(
                excerpts, Ragged.from_lists(regions["holders"]).values, length, routing
            )
            is_duplicate, region_ranges = _find_duplicate_regions(
                excerpts, regions["data"], length
            )
            doc_order = np.lexsort((excerpts.row, excerpts.doc_id))
            doc_order = doc_order[~is_duplicate[doc_order]]
            deduped_regions = regions.take(doc_order)
            buckets = region_buckets.take(doc_order).values
            shard = _Excerpts.of(
                Ragged.from_bytes(deduped_regions["data"]), deduped_regions
            )
            distinct_suffixes, substring_ranges = _group_equal_strings(shard, length)
            runs = _split_into_runs(
                shard,
                distinct_suffixes[buckets[distinct_suffixes] >= 0],
                buckets,
                length,
            )
            yield from pa.concat_tables(
                [region_ranges, substring_ranges, runs], promote_options="default"
            ).to_batches()


def merge_runs(length: int, runs: pa.Table) -> pa.Table:
    """Merge one bucket's sorted runs and return the ranges of substrings that also occur in an earlier document."""
    metadata = pa.RecordBatch.from_struct_array(
        single_chunk(runs["excerpts"]).flatten()
    )
    data = Ragged.from_bytes(runs["data"])
    packed_offsets = Ragged.from_bytes(runs["suffixes"])
    excerpts = _Excerpts.of(
        Ragged(data.values, lengths_to_offsets(metadata["size"].to_numpy())), metadata
    )
    offsets = Ragged(packed_offsets.values.view(np.uint32), packed_offsets.bounds // 4)
    suffixes = Ragged(
        offsets.values + np.repeat(data.bounds[:-1], offsets.lengths), offsets.bounds
    )
    duplicates = find_duplicate_suffixes(
        data.values, suffixes, length, excerpts.locate(suffixes.values)[1]
    )
    return excerpts.marks(np.sort(duplicates))


def duplicate_start_mask(
    block: Ragged, rows: np.ndarray, duplicate_ranges: pa.Table
) -> np.ndarray:
    """Return a byte mask of where duplicate substrings start. The block's texts must be sorted by ``rows``."""

    def expand_ranges(selected: pa.Table, start_column: str) -> np.ndarray:
        row_offsets = block.bounds[np.searchsorted(rows, selected["row"].to_numpy())]
        return ranges(
            row_offsets + selected[start_column].to_numpy(),
            selected["count"].to_numpy(),
        )

    mask = np.zeros(len(block.values), bool)
    backrefs = duplicate_ranges.drop_null()
    mask[
        expand_ranges(
            duplicate_ranges.filter(duplicate_ranges["source"].is_null()), "start"
        )
    ] = True
    mask[expand_ranges(backrefs, "start")] = mask[expand_ranges(backrefs, "source")]
    return mask


def _find_duplicate_regions(
    regions: _Excerpts, data: pa.Array, length: int
) -> tuple[np.ndarray, pa.Table]:
    """Return the mask and ranges of regions identical to one in an earlier document. These need no indexing."""
    content_ids = data.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(content_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, regions.doc_id)
    is_duplicate = regions.doc_id > min_doc_ids[content_ids]
    columns = [
        regions.row,
        regions.start,
        regions.text.lengths - length + 1,
        pa.nulls(len(content_ids), pa.int64()),
    ]
    return is_duplicate, pa.table(columns, schema=DUPLICATE_RANGES_SCHEMA).filter(
        is_duplicate
    )


def _group_equal_strings(shard: _Excerpts, length: int) -> tuple[np.ndarray, pa.Table]:
    """Return each distinct substring's position in its earliest document, in suffix order, and ranges for the rest."""
    data = shard.text.values
    suffixes = suffix_array(data, length)
    group_ids = np.cumsum(lcp_array(data, suffixes, length) < length, dtype=np.int32)
    valid_idx = np.flatnonzero(shard.text.fits(length).take(suffixes))
    suffixes = suffixes.take(valid_idx)
    bounds = run_bounds(group_ids.take(valid_idx))

    # Excerpts are sorted by document id and row, so a group's minimum position is its first occurrence.
    positions = np.arange(len(data), dtype=np.int32)
    first_pos = positions.copy()
    first_pos[suffixes] = np.repeat(
        np.minimum.reduceat(suffixes.astype(np.int32), bounds[:-1]), np.diff(bounds)
    )
    doc_bounds, row_bounds = (
        shard.text.bounds[run_bounds(column)] for column in (shard.doc_id, shard.row)
    )
    is_duplicate = first_pos < np.repeat(
        doc_bounds[:-1].astype(np.int32), np.diff(doc_bounds)
    )
    is_backref = (first_pos < positions) & (
        first_pos >= np.repeat(row_bounds[:-1].astype(np.int32), np.diff(row_bounds))
    )
    range_tables = [
        shard.marks(np.flatnonzero(is_duplicate)),
        shard.marks(np.flatnonzero(is_backref), first_pos[is_backref]),
    ]
    return suffixes.compress(
        ~(is_duplicate | is_backref).take(suffixes)
    ), pa.concat_tables(range_tables)


def _assign_buckets(
    shard: _Excerpts, doc_counts: np.ndarray, length: int, routing: BucketPartitioner
) -> Ragged:
    """Return the bucket of the substring at each position, or -1 if it cannot occur in another shard."""
    starts, sizes, anchors = find_anchor_spans(shard.text, length)
    row_anchors = Ragged(anchors, run_bounds(shard.locate(starts)[0])).tally()[0]
    # Exclude the first and last documents from the local counts, since they may continue in another shard.
    local_counts = pd.Series(
        row_anchors.values[row_anchors.bounds[1] : row_anchors.bounds[-2]]
    ).value_counts(sort=False)
    is_shared = local_counts.reindex(anchors, fill_value=0).to_numpy() < doc_counts
    positions = ranges(starts[is_shared], sizes[is_shared])
    shared_anchors = np.repeat(anchors[is_shared], sizes[is_shared])
    buckets = np.full(len(shard.text.values), -1, np.int32)
    buckets[positions] = routing.buckets_of(
        shard.text.values, positions, shared_anchors, length
    )
    return Ragged(buckets, shard.text.bounds)


def _split_into_runs(
    shard: _Excerpts, suffixes: np.ndarray, bucket_by_position: np.ndarray, length: int
) -> pa.Table:
    """Build one run per bucket: the excerpts containing its substrings and their offsets in them, in suffix order."""
    data = shard.text.values
    positions = np.sort(suffixes)
    buckets = bucket_by_position[positions]
    span_bounds = consecutive_runs(positions, buckets)
    bucket_order = np.argsort(buckets[span_bounds[:-1]], kind="stable")
    start_idx = span_bounds[:-1][bucket_order]
    counts = np.diff(span_bounds)[bucket_order]
    starts = positions[start_idx]
    excerpts = extract_spans(
        data, positions[start_idx], positions[start_idx] + counts + length - 1
    )
    runs = Ragged(start_idx, run_bounds(buckets[start_idx]))

    rank = np.empty(len(data), np.int64)
    rank[suffixes] = np.arange(len(suffixes))
    offsets = ranges(
        excerpts.bounds[:-1] - excerpts.bounds[runs.bounds[runs.owners()]], counts
    )
    suffix_order = np.argsort(
        np.repeat(runs.owners(), counts) * len(data) + rank[ranges(starts, counts)]
    )
    metadata = pa.StructArray.from_arrays(
        [*shard.locate(starts), excerpts.lengths], fields=list(_EXCERPT_TYPE)
    )
    columns = [
        buckets[start_idx[runs.bounds[:-1]]],
        Ragged(excerpts.values, excerpts.bounds[runs.bounds]).to_binary(),
        Ragged(
            offsets[suffix_order].astype(np.uint32),
            lengths_to_offsets(counts)[runs.bounds],
        ).to_binary(),
        Ragged(metadata, runs.bounds).to_lists(),
    ]
    return pa.table(columns, schema=RUNS_SCHEMA)
