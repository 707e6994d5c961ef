"""Hierarchy operators for bill headings and crews. Both tolerate cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from normwright.operators.frames import aggregate_by
from normwright.operators.joins import anti_join, join_on, join_salted, semi_join
from normwright.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_EDGE_COLUMNS = ["parent", "child"]

# Paths never revisit a node, so the recursion always terminates and Spark's depth and row limits can be lifted.
_SIMPLE_PATHS_SQL = """
    WITH RECURSIVE paths (parent, child, weight, met) MAX RECURSION LEVEL 2147483647 AS (
        SELECT parent, child, weight, array(parent, child) FROM {edges} WHERE parent != child
        UNION ALL
        SELECT p.parent, e.child, p.weight * e.weight, array_append(p.met, e.child)
        FROM paths p JOIN {edges} e ON e.parent = p.child
        WHERE NOT array_contains(p.met, e.child)
    )
    SELECT parent, child, weight FROM paths LIMIT ALL
"""


def compute_leaf_weights(edges: DataFrame) -> DataFrame:
    """Compute the `weight` of each `leaf` per unit of each `root` from (`parent`, `child`, `weight`) edges.

    Weights are multiplied along a path and summed across paths; paths that revisit a node are dropped. Each
    iteration doubles the path length and aggregates by endpoints, so the iteration count is logarithmic in the
    depth. Paths are enumerated individually only within cycles, where visited nodes must be tracked.
    """
    merged_edges, edge_count = materialize_with_count(
        aggregate_by(edges, _EDGE_COLUMNS, weight="sum(weight)")
    )
    path_weights, unresolved_count = _sum_path_weights(merged_edges, edge_count)
    if unresolved_count:
        candidate_edges = semi_join(
            merged_edges, path_weights.filter("grew"), ["parent"]
        )
        path_weights, _ = _sum_path_weights(
            _eliminate_cycles(merged_edges, candidate_edges), edge_count
        )
    endpoints = path_weights.selectExpr("parent AS root", "child AS leaf", "weight")
    return materialize(anti_join(endpoints, merged_edges, [("leaf", "parent")]))


def _extend_paths(
    paths: DataFrame, extensions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Extend each path with every extension that starts at its end node. `grew` flags the extended paths."""
    steps = extensions.selectExpr(
        "parent AS via", "child AS end", "weight AS factor", "true AS grew"
    )
    return join_salted(
        paths.select(*_EDGE_COLUMNS, "weight"),
        steps,
        [("child", "via")],
        how,
        spread_by=["parent"],
    ).selectExpr(
        "parent",
        "if(grew, end, child) AS child",
        "if(grew, weight * factor, weight) AS weight",
        "grew",
    )


def _sum_path_weights(edges: DataFrame, max_path_length: int) -> tuple[DataFrame, int]:
    """Double path lengths until all paths end in leaves. Paths still growing past `max_path_length` contain a cycle."""
    for _ in range(max_path_length.bit_length() + 1):
        doubled = aggregate_by(
            _extend_paths(edges, edges, "left"),
            _EDGE_COLUMNS,
            weight="sum(weight)",
            grew="bool_or(grew)",
        )
        edges, metrics = materialize_with_metrics(doubled, growing="count_if(grew)")
        if not metrics["growing"]:
            break
    return edges, metrics["growing"]


def _eliminate_cycles(edges: DataFrame, candidate_edges: DataFrame) -> DataFrame:
    """Replace cycle edges with direct edges to each cycle's exits. `candidate_edges` must include all cycle edges."""
    (closure, size), previous_size = (
        materialize_with_count(
            candidate_edges.selectExpr(*_EDGE_COLUMNS, "1D AS weight")
        ),
        None,
    )
    while size != previous_size:
        expanded_closure = closure.union(
            _extend_paths(closure, closure).drop("grew")
        ).distinct()
        previous_size, (closure, size) = size, materialize_with_count(expanded_closure)
    reversed_keys = [("parent", "child"), ("child", "parent")]
    cycle_edges, acyclic_edges = (
        materialize(join_on(edges, closure.select(_EDGE_COLUMNS), reversed_keys, how))
        for how in ("semi", "anti")
    )
    cycle_paths = aggregate_by(
        edges.sparkSession.sql(_SIMPLE_PATHS_SQL, edges=cycle_edges),
        _EDGE_COLUMNS,
        weight="sum(weight)",
    )
    return materialize(
        acyclic_edges.union(
            _extend_paths(materialize(cycle_paths), acyclic_edges).drop("grew")
        )
    )


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures` over each node and its descendants, given (`node`, `parent`, measures) rows.

    Pointer doubling keeps one row per node and takes O(log depth) iterations. After k iterations, a node holds the
    totals of all nodes fewer than 2^k levels below it, and `jump` points to its ancestor 2^k levels above.
    """
    own_measures = [f"{name} AS own_{name}" for name in measures]
    state = materialize(
        nodes.selectExpr(
            "node", "parent AS jump", "node AS lowest", *measures, *own_measures
        )
    )
    previous_target_count = None
    while True:
        state, metrics = materialize_with_metrics(
            _double_pointers(state, measures),
            pointers="count(jump)",
            targets="count_if(reached)",
            moved="count_if(relabelled)",
        )
        if not metrics["pointers"]:
            return state.select("node", *measures)
        # Once the set of pointer targets stops shrinking, it is exactly the set of nodes on cycles.
        if metrics["targets"] == previous_target_count and not metrics["moved"]:
            return _resolve_cycle_totals(state, measures)
        previous_target_count = metrics["targets"]


def _double_pointers(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add each node's totals to its `jump` target and double the jump distance. `lowest` is the minimum id visited."""
    active_nodes = state.filter("jump IS NOT NULL")
    contributions = aggregate_by(
        active_nodes,
        ["jump"],
        senders="count(*)",
        **{f"up_{name}": f"sum({name})" for name in measures},
    )
    next_pointers = state.selectExpr(
        "node", "jump AS next_jump", "lowest AS next_lowest"
    )
    joined_df = join_salted(
        state, next_pointers, [("jump", "node")], "left", spread_by=["node"]
    )
    return join_on(joined_df, contributions, [("node", "jump")], "left").selectExpr(
        "node",
        "next_jump AS jump",
        "least(lowest, next_lowest) AS lowest",
        "senders IS NOT NULL AS reached",
        "senders IS NOT NULL AND next_lowest < lowest AS relabelled",
        *(f"{name} + coalesce(up_{name}, 0) AS {name}" for name in measures),
        *(f"own_{name}" for name in measures),
    )


def _resolve_cycle_totals(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Assign each cycle node the totals of all nodes that reach its cycle, counting each node once."""
    cycle_nodes = state.filter("reached").selectExpr("node", "lowest AS cycle")
    contributing_nodes = join_on(state, cycle_nodes, [("jump", "node")])
    cycle_totals = aggregate_by(
        contributing_nodes, ["cycle"], **{name: f"sum(own_{name})" for name in measures}
    )
    resolved_nodes = join_on(cycle_nodes, cycle_totals, ["cycle"]).drop("cycle")
    return (
        state.filter("NOT reached")
        .select("node", *measures)
        .unionByName(resolved_nodes)
    )
