"""Pack document pieces into training sequences using best-fit bin packing over a length histogram.

Best-fit decreasing treats pieces of equal length as interchangeable, and likewise sequences with
equal remaining capacity. The plan is therefore built from counts, and its size depends on the
capacity rather than the number of documents. Pieces are then assigned to the planned slots by
their rank among pieces of the same length.
"""

import bisect
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, broadcast, col, collect_list, struct

from modelyard.functions.columns import as_column
from modelyard.llm.tokenization import SEQUENCE_TOKENS
from modelyard.operators.ordering import with_row_number
from modelyard.runtime.scratch import Scratch


class Slots(NamedTuple):
    """Slots for pieces of one length in consecutive sequences: ``each`` per sequence, starting at ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Allocate slots for ``histogram[length]`` pieces of each length using best-fit decreasing.

    Each length creates at most two new groups of sequences, and a group holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, which bounds the plan at ``(2 * capacity) ** 1.5`` entries.
    """
    plan, next_sequence = [], 0
    # Sorted groups of consecutive sequences with the same layout, as (remaining capacity, first sequence, count).
    groups: list[tuple[int, int, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        num_assigned = 0
        while num_assigned < count:
            best_fit_index = bisect.bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                remaining_capacity, first_sequence, num_sequences = groups.pop(
                    best_fit_index
                )
            else:
                remaining_capacity = capacity
                first_sequence = next_sequence
                num_sequences = -((num_assigned - count) // (capacity // length))
                next_sequence += num_sequences
            pieces_per_sequence = min(
                remaining_capacity // length, count - num_assigned
            )
            sequences_used = min(
                num_sequences, (count - num_assigned) // pieces_per_sequence
            )
            plan.append(
                Slots(
                    length,
                    num_assigned,
                    first_sequence,
                    sequences_used,
                    pieces_per_sequence,
                    capacity - remaining_capacity,
                )
            )
            num_assigned += sequences_used * pieces_per_sequence
            bisect.insort(
                groups,
                (
                    remaining_capacity - pieces_per_sequence * length,
                    first_sequence,
                    sequences_used,
                ),
            )
            if sequences_used < num_sequences:
                bisect.insort(
                    groups,
                    (
                        remaining_capacity,
                        first_sequence + sequences_used,
                        num_sequences - sequences_used,
                    ),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row, given its ``doc_id``, ``piece`` and ``length``.

    Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are kept. Sequences are
    numbered from 0 and filled without gaps. Pieces of equal length are ranked by id (nulls first), then
    piece; duplicate rows each get a slot. A length outside 1 to ``capacity`` raises ``ValueError``.
    Empty input returns no rows. Ranking is done in slices, so it tolerates any skew in lengths.
    """
    spark = pieces.sparkSession
    passthrough_cols = struct(
        *(
            as_column(name)
            for name in pieces.columns
            if name.lower() not in ("sequence_id", "offset")
        )
    )
    with Scratch(spark) as scratch:
        stored_pieces = scratch.store(
            pieces.select("length", "doc_id", "piece", passthrough_cols.alias("given"))
        )
        histogram = dict(
            stored_pieces.groupBy("length").count().limit(capacity + 1).collect()
        )
        if not all(length and 0 < length <= capacity for length in histogram):
            raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
        ranked_pieces = with_row_number(
            stored_pieces, ["length"], ["doc_id", "piece"]
        ).withColumn("rank", col("place") - 1)
    plan_rows = [slots._asdict() for slots in plan_best_fit(histogram, capacity)]
    plan = spark.createDataFrame(
        pa.Table.from_pylist(
            plan_rows, pa.schema(dict.fromkeys(Slots._fields, pa.int64()))
        )
    )
    packed_pieces = ranked_pieces.join(broadcast(plan), "length").where(
        "rank - first_rank BETWEEN 0 AND sequences * each - 1"
    )
    return packed_pieces.selectExpr(
        "given.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces' ``ids`` in offset order per ``sequence_id``, and collect their ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
