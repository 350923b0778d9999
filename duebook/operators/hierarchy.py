"""Root resolution for parent-child hierarchies of any depth, with cycle handling."""

from pyspark.sql import DataFrame

from duebook.functions.expressions import derive, aliased_columns
from duebook.operators.grouping import join_lookup
from duebook.sources.scratch import WorkingTable


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its root (``top``) and ``depth``.

    Expects unique (``node``, ``parent``) rows. The root is the first node reached whose parent is
    null or does not exist. If the path enters a cycle, the root is the smallest node in that cycle.
    The depth is the number of edges traversed to first reach the root.
    """
    parents_df = edges_df.selectExpr("node AS parent", "true AS parent_exists")
    edges_df = join_lookup(edges_df, parents_df, ["parent"], "left")
    paths_df = _find_roots_by_pointer_doubling(
        edges_df.selectExpr("node", "IF(parent_exists, parent, NULL) AS parent")
    )

    # Doubling can traverse a cycle several times. Break each cycle at its root and recompute depth.
    cyclic_df = paths_df.where("looped")
    if not cyclic_df.isEmpty():
        acyclic_edges_df = cyclic_df.selectExpr(
            "node", "IF(node = reached, NULL, parent) AS parent"
        )
        paths_df = paths_df.where("NOT looped").unionByName(
            _find_roots_by_pointer_doubling(acyclic_edges_df)
        )
    return paths_df.selectExpr("node", "reached AS top", "int(steps) AS depth")


def _find_roots_by_pointer_doubling(edges_df: DataFrame) -> DataFrame:
    """Find roots by pointer doubling, in about log2(n) iterations for a chain of n edges."""
    working_table = WorkingTable()
    paths_df = working_table.replace(
        derive(
            edges_df,
            reached="coalesce(parent, node)",
            steps="IF(parent IS NULL, 0L, 1L)",
            least_passed="parent",
            arrived="parent IS NULL",
            looped="false",
        )
    )
    while not (unresolved_df := paths_df.where("NOT arrived")).isEmpty():
        paths_df = working_table.replace(
            paths_df.where("arrived").unionByName(_extend(unresolved_df, paths_df))
        )
    return paths_df


def _extend(unresolved_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current endpoint.

    If both segments have the same minimum node, that node was visited twice with a full cycle in
    between, so it is the smallest node in the cycle.
    """
    next_paths_df = paths_df.selectExpr("node AS reached", "struct(*) AS onward")
    closes_cycle = "(NOT onward.arrived AND least_passed = onward.least_passed)"
    extended_columns = aliased_columns(
        reached=f"IF({closes_cycle}, least_passed, onward.reached)",
        steps="steps + onward.steps",
        least_passed="least(least_passed, onward.least_passed)",
        arrived=f"onward.arrived OR {closes_cycle}",
        looped=f"onward.looped OR {closes_cycle}",
    )
    return join_lookup(unresolved_df, next_paths_df, ["reached"]).select(
        "node", "parent", *extended_columns
    )
