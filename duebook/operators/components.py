"""Connected components of records linked, directly or transitively, by shared values."""

import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.functions.expressions import derive, aliased_columns
from duebook.operators.grouping import SkewAwareGrouping, join_lookup
from duebook.sizing import task_rows
from duebook.sources.scratch import WorkingTable, materialize, reusable, scratch_scope


def linked_components(memberships: DataFrame) -> DataFrame:
    """Find connected components of nodes that share a link, given non-null (``node``, ``link``) rows.

    Returns ``node``, ``component`` (the component's minimum node) and ``size``, omitting isolated
    nodes. Each link connects its nodes only to its minimum node, so a value shared by n nodes
    produces n - 1 edges rather than all pairs.
    """
    # A link may be a long string or a struct. Leading with its hash lets the sort compare numbers.
    hashed = derive(memberships, link_hash="hash(link)")
    edges = SkewAwareGrouping.measure(hashed, "link_hash", "link").with_aggregates(
        hashed, hub="min(node)"
    )
    return connected_components(
        edges.where("node != hub").selectExpr("hub AS a", "node AS b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node) and ``size`` for nodes in edges (``a``, ``b``).

    The graph is contracted iteratively until the edge count fits in a single task. Each round
    removes a constant fraction of the nodes on average (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    labels = _label_graph(edges, WorkingTable())
    components = labels.groupBy("leader").agg(
        *aliased_columns(component="min(node)", size="count(*)")
    )
    return join_lookup(labels, reusable(components), ["leader"]).drop("leader")


@scratch_scope()
def _label_graph(edges: DataFrame, labelling: WorkingTable) -> DataFrame:
    """Label each ``node`` with its component's ``leader``. Only ``labelling`` survives scratch cleanup."""
    graph = WorkingTable()
    edges = graph.replace(edges.select("a", "b").distinct())
    contractions = []
    while edges.count() > task_rows(edges.sparkSession):
        leaders = materialize(_elect_leaders(edges, seed=len(contractions)))
        edges = graph.replace(_contract_edges(edges, leaders))
        contractions.append(leaders)

    labels = labelling.replace(_union_find_components(edges))
    for leaders in reversed(contractions):
        labels = labelling.replace(_relabel(leaders, "leader", labels))
    return labels


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: the node with the lowest hash among itself and its neighbours."""

    def rank_expr(column: str) -> str:
        return f"struct(xxhash64({seed}, {column}) AS rank, {column} AS node)"

    candidate_expr = f"least({rank_expr('a')}, {rank_expr('b')})"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{candidate_expr} AS candidate"
        )
        .groupBy("node")
        .agg(*aliased_columns(leader="min(candidate).node"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace edge endpoints with their leaders, dropping self-loops and duplicate edges."""
    return (
        _relabel(reusable(_relabel(edges, "a", leaders)), "b", leaders)
        .where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.selectExpr(f"node AS {column}", "leader AS replacement")
    joined = join_lookup(df, lookup, [column], "left")
    return derive(joined, **{column: f"coalesce(replacement, {column})"}).drop(
        "replacement"
    )


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's ``leader`` using union-find in a single task."""

    def label_partition(batches):
        parents = {}

        def find(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for batch in batches:
            node_type = batch.schema.field("a").type
            for a, b in zip(
                batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
            ):
                parents[find(b)] = find(a)
        if parents:
            columns = {
                "node": list(parents),
                "leader": [find(node) for node in parents],
            }
            yield pa.record_batch(
                {name: pa.array(values, node_type) for name, values in columns.items()}
            )

    sql_type = dict(edges.dtypes)["a"]
    return edges.coalesce(1).mapInArrow(
        label_partition, f"node {sql_type}, leader {sql_type}"
    )
