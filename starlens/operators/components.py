"""Connected components by randomised contraction.

In each iteration, every node merges into the member of its neighbourhood with the smallest hash,
using a new seed each time. This removes a constant fraction of the nodes for any graph shape, so
even a chain takes a logarithmic number of ever smaller iterations. See Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starlens.operators.lookups import MaterializedLookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph given as two columns of non-null integer ids.

    Returns `node` and `component`, the id of an arbitrary node in the same component. Nodes with
    only self-loops are omitted. Edges of high-degree nodes are spread across tasks to avoid skew.
    """
    active_edges = MaterializedLookup(_deduplicate_edges(edges.toDF("a", "b")))
    mappings = []
    while active_edges.count:
        mapping = MaterializedLookup(
            _select_merge_targets(active_edges.rows, seed=len(mappings))
        )
        mappings.append(mapping)
        relabeled_a = _relabel_nodes(active_edges.rows, "a", mapping, spread="b")
        active_edges = MaterializedLookup(
            _deduplicate_edges(
                _relabel_nodes(relabeled_a.distinct(), "b", mapping, spread="a")
            )
        )
    if not mappings:
        return active_edges.rows.toDF("node", "component")

    # Resolve labels in reverse order, so each join is only as large as that iteration's mapping.
    labels = mappings.pop()
    while mappings:
        labels = MaterializedLookup(
            _relabel_nodes(mappings.pop().rows, "component", labels, spread="node")
        )
    return labels.rows


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS target"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(target, xxhash64({seed}, target)) AS component")
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: MaterializedLookup, spread: str
) -> DataFrame:
    """Replace each node in `column` with its merge target, if it has one."""
    pairs = df.selectExpr(f"{column} AS node", f"{spread} AS other")
    joined = mapping.join_to(pairs, ["node"], "other", "left")
    return joined.selectExpr(
        f"coalesce(component, node) AS {column}", f"other AS {spread}"
    ).select(*df.columns)
