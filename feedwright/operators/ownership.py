"""Finds the root of each ownership chain, at any depth and including chains that end in a cycle.

Uses pointer jumping (Wyllie, 1979): each node is repointed to its target's target, so the distance covered multiplies in
each pass and the number of passes is logarithmic in the depth. Every pass is written to shared storage, which truncates
lineage, survives executor loss and gives the optimizer accurate sizes. Resolved nodes are not written again.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct, when

from feedwright import storage
from feedwright.session import checkpoint, saved, scratch_folder

JUMPS_PER_PASS = 3


def find_ultimate_owners(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Return ``key``, ``top_id`` (the root) and ``depth`` for each node. Keys must be unique and non-null.

    The root is the first node reached whose parent is null or unknown or, if the path enters a cycle, the smallest key
    in that cycle. ``depth`` is the number of hops until the root is first reached.
    """
    edges = nodes.select(col(key).alias("node"), col(parent).alias("parent"))
    node_ids = edges.select(col("node").alias("known"))
    has_valid_parent = (col("parent") == col("known")) & (col("parent") != col("node"))
    edges = edges.join(node_ids, has_valid_parent, "left").select(
        "node", col("known").alias("parent")
    )
    with scratch_folder(nodes.sparkSession, "owners") as temp_folder:
        roots = _resolve_roots(edges, storage.join(temp_folder, "tops"))
        # Jumps can overshoot in a cycle, so recompute those depths after breaking each cycle at its root.
        acyclic_edges = roots.filter("circular").withColumn(
            "parent", when(col("node") != col("target"), col("parent"))
        )
        resolved = roots.filter("NOT circular").union(
            _resolve_roots(acyclic_edges, storage.join(temp_folder, "depths"))
        )
        return checkpoint(
            resolved.select("node", "target", col("steps").cast("int")).toDF(
                key, "top_id", "depth"
            )
        )


def _resolve_roots(edges: DataFrame, folder: str) -> DataFrame:
    """Advance every node's ``target`` to its root. ``steps`` is the distance to it, unless the path is ``circular``."""
    is_root = col("parent").isNull()
    state = edges.select(
        "node",
        "parent",
        coalesce("parent", "node").alias("target"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("steps"),
        col("node").alias("least"),
        is_root.alias("done"),
        lit(False).alias("circular"),
    )
    resolved_dfs = []
    for pass_no in count():
        progress = Observation()
        observed_df = state.observe(progress, count_if(~col("done")).alias("open"))
        state = saved(observed_df, storage.join(folder, str(pass_no)))
        resolved_dfs.append(state.filter("done"))
        if not progress.get["open"]:
            return reduce(DataFrame.union, resolved_dfs)
        state = _advance_pointers(
            state.filter("NOT done"), reduce(DataFrame.union, resolved_dfs[:-1], state)
        )


def _advance_pointers(active_nodes: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Extend each active node's path with its target's path. ``least`` is the smallest key on a path, excluding its end.

    If a path and its extension share the same smallest key, that key was visited twice, so it is the minimum of a cycle.
    Both sides of each join are plain shuffles, which lets adaptive query execution split a large owner's skewed partition.
    """
    target_states = all_nodes.select(
        col("node").alias("target"), struct("*").alias("onward")
    )
    is_done = col("done")
    cycle_found = ~is_done & ~col("onward.done") & (col("least") == col("onward.least"))
    updates = {
        "target": when(is_done, col("target"))
        .when(cycle_found, col("least"))
        .otherwise(col("onward.target")),
        "steps": col("steps") + when(is_done, 0).otherwise(col("onward.steps")),
        "least": least("least", "onward.least"),
        "done": is_done | cycle_found | col("onward.done"),
        "circular": col("circular") | cycle_found | col("onward.circular"),
    }
    for _ in range(JUMPS_PER_PASS):
        active_nodes = (
            active_nodes.join(target_states, "target")
            .withColumns(updates)
            .select(*active_nodes.columns)
        )
    return active_nodes
