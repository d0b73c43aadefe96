"""Distributed connected components for graphs whose edges do not fit on one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from modelyard.operators.joins import skew_safe_join
from modelyard.runtime.scratch import Scratch

EDGES_PER_TASK = 2**20


def connected_components(
    edges: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` is a materialized table with two integer columns. In each iteration, every task reduces its
    partition to star graphs, then pointer jumping redirects each edge to its target's root, halving long
    chains. Edges are partitioned by their larger endpoint, which distributes each star across all tasks.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    partitioned = edges.repartition(num_tasks)
    while True:
        stars = scratch.store(
            partitioned.mapInArrow(_reduce_to_stars, "node bigint, root bigint")
        )
        parents = stars.groupBy("node").agg(
            F.min("root").alias("least"), count("*").alias("roots")
        )
        with_grandparents = skew_safe_join(
            stars, parents.selectExpr("node AS root", "least"), ["root"], ["node"]
        )
        if (
            num_tasks == 1
            or parents.where("roots > 1").isEmpty()
            and with_grandparents.dropna().isEmpty()
        ):
            return stars
        partitioned = with_grandparents.selectExpr(
            "node", "coalesce(least, root) AS root"
        ).repartition(num_tasks, "node")


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = [
        np.column_stack([batch["node"], batch["root"]]) for batch in batches
    ]
    if not edge_batches:
        return
    nodes, endpoints = np.unique(np.concatenate(edge_batches), return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )
