"""Resolve nested run hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import skew_safe_join
from modelyard.runtime.scratch import materialize_as_files


def run_ancestry(runs: DataFrame) -> DataFrame:
    """Compute each run's ``root_run_id``, ``depth`` and number of ``descendants``.

    A run whose parent is null or unknown is a root. All three are null if the parent chain reaches a cycle.

    Pointer doubling takes log2(depth) iterations and never builds the transitive closure. At jump
    distance r, a run points to its ``ancestor`` r levels up, or stores its root if that is closer,
    and its ``size`` counts the runs fewer than r levels below it, including itself.
    """
    edges = runs.select("run_id", "parent_run_id")
    parents = runs.selectExpr("run_id AS parent_run_id", "run_id AS ancestor")
    state = skew_safe_join(edges, parents, ["parent_run_id"], ["run_id"]).selectExpr(
        "run_id",
        "ancestor",
        "IF(ancestor IS NULL, run_id, NULL) AS root_run_id",
        "IF(ancestor IS NULL, 0, NULL) AS depth",
        "1L AS size",
    )
    jump_distance, prev_unresolved_count = 1, None
    while True:
        state = materialize_as_files(_pointer_jump(state, jump_distance))
        unresolved_count = state.where("ancestor IS NOT NULL").count()
        # If an iteration resolves no new runs, the remaining ones are in a cycle or descend from one.
        if unresolved_count in (0, prev_unresolved_count):
            return state.selectExpr(
                "run_id",
                "root_run_id",
                "depth",
                "IF(depth >= 0, size - 1, NULL) AS descendants",
            )
        jump_distance = 2 * jump_distance
        prev_unresolved_count = unresolved_count


def _pointer_jump(state: DataFrame, jump_distance: int) -> DataFrame:
    ancestors = state.selectExpr(
        "run_id AS ancestor", "struct(ancestor, root_run_id, depth) AS above"
    )
    subtree_sizes = (
        state.dropna(subset=["ancestor"])
        .groupBy("ancestor")
        .agg(F.sum("size"))
        .toDF("run_id", "below")
    )
    return (
        skew_safe_join(state, ancestors, ["ancestor"], ["run_id"])
        .join(subtree_sizes, "run_id", "left")
        .selectExpr(
            "run_id",
            "above.ancestor",
            "coalesce(root_run_id, above.root_run_id) AS root_run_id",
            f"coalesce(depth, above.depth + {jump_distance}) AS depth",
            "size + coalesce(below, 0) AS size",
        )
    )
