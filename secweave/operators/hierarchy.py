"""Traverse parent-child hierarchies of any depth.

Each pass self-joins the partial results, at least doubling the depth covered: a tree 1,000 levels
deep takes ten passes, not 1,000. Passes are checkpointed, so losing an executor recomputes only one.
Views cannot checkpoint, so `build_flatten_query` expresses the same result as a recursive CTE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions.text import empty_to_null, fill_null
from secweave.operators.lookups import lookup, lookup_matched
from secweave.operators.skew import mark_subset_of, is_broadcastable
from secweave.sources.catalog import quote_literal, qualified
from secweave.sources.scratch import IterationCheckpointer

PATH_SEPARATOR = " > "
COPIES_PER_CHUNK = 65_536
UNLIMITED_DEPTH = 2**31 - 1
CYCLE_MESSAGE = "A root reaches the cycle through '%s'"

# Up to this many open paths, extending them is cheaper than counting the nodes to decide whether to prune.
SMALL_PATH_COUNT = 256


def joins_per_pass(df: DataFrame) -> int:
    """Return how many times to join `df` per pass. Broadcast joins share a stage, so extra ones are nearly free."""
    return 3 if is_broadcastable(df) else 1


def is_root(parent_key: str) -> Column:
    """Return a predicate that is true when the parent key is null or empty."""
    return fill_null(parent_key, "") == ""


def filter_roots(nodes: DataFrame, parent_key: str) -> DataFrame:
    """Return the rows that have no parent."""
    return nodes.filter(is_root(parent_key))


def flatten_hierarchy(
    nodes: DataFrame,
    key: str,
    parent_key: str,
    name_col: str,
    separator: str = PATH_SEPARATOR,
    max_depth: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add `top_level_code`, `top_level_name`, `hierarchy_path` and `resolved_depth` to every node.

    A row appears once per occurrence of its parent, so duplicate codes fan out and rows unreachable from
    a root are dropped. A null name makes the path null for that node and its descendants. Paths that would
    form a cycle are dropped or, if `strict`, fail the job. Exceeding `max_depth` always fails the job.
    """
    return explode_copies(
        flatten_hierarchy_with_counts(
            nodes, key, parent_key, name_col, separator, max_depth, strict
        )
    )


def build_flatten_query(
    nodes_query: str,
    columns: Sequence[str],
    key: str,
    parent_key: str,
    name_col: str,
    separator: str = PATH_SEPARATOR,
    max_depth: int = UNLIMITED_DEPTH,
    strict: bool = False,
) -> str:
    """Build SQL equivalent to applying `flatten_hierarchy` to `nodes_query` and selecting `columns`.

    The query recurses one level per step, carrying only codes and names, and joins the other columns at the end.
    The session's recursion level and row limits do not apply. Exceeding `max_depth` fails the query
    instead of truncating the result.
    """
    key, parent_key, name_col, separator = *map(
        qualified, (key, parent_key, name_col)
    ), quote_literal(separator)
    is_root = f"coalesce(node.{parent_key}, '') = ''"
    join_condition = f"nullif(node.{parent_key}, '') = above.code"
    on_cycle = (
        f"raise_error(format_string({quote_literal(CYCLE_MESSAGE)}, node.{key}))"
        if strict
        else "false"
    )
    is_acyclic = f"CASE WHEN array_contains(above.codes, node.{key}) THEN {on_cycle} ELSE true END"
    return f"""
        WITH RECURSIVE nodes AS ({nodes_query}),
        paths (code, codes, root_name, names) MAX RECURSION LEVEL {max_depth} AS (
            SELECT {key}, array({key}), {name_col}, {name_col} FROM nodes node WHERE {is_root}
            UNION ALL
            SELECT /*+ MERGE(node) */ node.{key}, array_append(above.codes, node.{key}), above.root_name,
                concat(above.names, {separator}, node.{name_col})
            FROM paths above JOIN nodes node ON {join_condition}
            WHERE {is_acyclic}
        ),
        placed AS (
            SELECT /*+ MERGE(above) */ node.*,
                if({is_root}, node.{key}, above.codes[0]) AS top_level_code,
                if({is_root}, node.{name_col}, above.root_name) AS top_level_name,
                if({is_root}, node.{name_col}, concat(above.names, {separator}, node.{name_col})) AS hierarchy_path,
                if({is_root}, 1, array_size(above.codes) + 1) AS resolved_depth
            FROM nodes node LEFT JOIN (SELECT * FROM paths LIMIT ALL) above ON {join_condition}
            WHERE {is_root} OR above.code IS NOT NULL AND {is_acyclic}
        )
        SELECT {", ".join(map(qualified, columns))} FROM placed
    """


def flatten_hierarchy_with_counts(
    nodes: DataFrame,
    key: str,
    parent_key: str,
    name_col: str,
    separator: str = PATH_SEPARATOR,
    max_depth: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Like `flatten_hierarchy`, but collapse the fan-out from duplicate ancestors into a `copies` count per row."""
    paths = _paths_to_roots(nodes, key, parent_key, name_col)
    ancestors = F.col("_above")
    resolved = lookup(
        nodes.withColumn("_parent", empty_to_null(parent_key)),
        mark_subset_of(
            paths,
            paths.selectExpr(
                "code AS _parent", "struct(codes, names, copies) AS _above"
            ),
        ),
        "_parent",
        stored=True,
    ).filter(F.col("_parent").isNull() | ancestors.isNotNull())

    on_cycle = F.raise_error(F.format_string(CYCLE_MESSAGE, key)) if strict else False
    depth = F.when(ancestors.isNull(), 1).otherwise(F.size(ancestors["codes"]) + 1)
    is_valid = F.when(F.array_contains(ancestors["codes"], F.col(key)), on_cycle)
    if max_depth is not None:
        depth_message = F.format_string(
            f"'%s' lies deeper than {max_depth} levels", key
        )
        is_valid = is_valid.when(depth > max_depth, F.raise_error(depth_message))

    def inherit_unless_root(inherited_value: Column, fallback_col: str) -> Column:
        return F.when(ancestors.isNull(), F.col(fallback_col)).otherwise(
            inherited_value
        )

    has_all_names = F.array_size(F.array_compact(ancestors["names"])) == F.array_size(
        ancestors["names"]
    )
    parent_path = F.when(has_all_names, F.array_join(ancestors["names"], separator))
    return resolved.filter(is_valid.otherwise(True)).select(
        *nodes.columns,
        inherit_unless_root(ancestors["codes"][0], key).alias("top_level_code"),
        inherit_unless_root(ancestors["names"][0], name_col).alias("top_level_name"),
        inherit_unless_root(
            F.concat(parent_path, F.lit(separator), name_col), name_col
        ).alias("hierarchy_path"),
        depth.alias("resolved_depth"),
        fill_null(ancestors["copies"], 1).alias("copies"),
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Replicate each row `copies` times, exploding in chunks to keep the arrays small."""
    copies = F.col("copies").cast("bigint")
    chunks = df.withColumn(
        "_left", F.explode(F.sequence(copies, F.lit(1), F.lit(-COPIES_PER_CHUNK)))
    )
    copy_indices = F.sequence(F.lit(1), F.least("_left", F.lit(COPIES_PER_CHUNK)))
    return chunks.withColumn("_copy", F.explode(copy_indices)).drop(
        "copies", "_left", "_copy"
    )


def _paths_to_roots(
    nodes: DataFrame, key: str, parent_key: str, name_col: str
) -> DataFrame:
    """Return every acyclic path from a parent code to a root, with `codes` and `names` ordered root first.

    A path is open while it has a `next` ancestor to resolve. It is joined to the paths starting at that code,
    and dropped on a missing parent or a cycle. Duplicate rows are collapsed into one path with a `copies` count.
    """
    edges = (
        lookup_matched(nodes, nodes.filter(~is_root(parent_key)), {key: parent_key})
        .groupBy(
            F.col(key).alias("code"),
            empty_to_null(parent_key).alias("next"),
            F.col(name_col).alias("name"),
        )
        # Use a double so the product cannot overflow along a path that is unreachable from any root.
        .agg(F.count("*").cast("double").alias("copies"))
        .selectExpr(
            "next", "code", "array(code) AS codes", "array(name) AS names", "copies"
        )
    )
    checkpointer = IterationCheckpointer()
    is_open = F.col("next").isNotNull()
    pruned = False
    paths, open_count = checkpointer.store_counting(edges, is_open)
    while open_count:
        extended = _extend_paths(paths.filter(is_open), paths)
        paths, open_count = checkpointer.store_counting(
            paths.filter(~is_open).union(extended), is_open
        )
        # More paths than nodes means codes with multiple parents are causing fan-out. Paths that cannot reach
        # a root could keep multiplying without producing any output, so prune them now.
        if not pruned and open_count > SMALL_PATH_COUNT and open_count > nodes.count():
            reachable = lookup_matched(
                paths, _reachable_codes(nodes, key, parent_key), {"next": "code"}
            )
            paths = checkpointer.store(paths.filter(~is_open).union(reachable))
            pruned = True
    return paths


def _extend_paths(open_paths: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend open paths with the paths starting at their `next` code, as many times as one pass allows."""
    parent_paths = mark_subset_of(
        paths,
        paths.selectExpr("code AS next", "struct(next, codes, names, copies) AS upper"),
    )
    for _ in range(joins_per_pass(paths)):
        joined = lookup(open_paths, parent_paths, "next", stored=True)
        open_paths = joined.filter(
            "next IS NULL OR NOT arrays_overlap(codes, upper.codes)"
        ).selectExpr(
            "upper.next",
            "code",
            "coalesce(concat(upper.codes, codes), codes) AS codes",
            "coalesce(concat(upper.names, names), names) AS names",
            "coalesce(upper.copies, 1D) * copies AS copies",
        )
    return open_paths.filter("next IS NULL OR NOT array_contains(codes, next)")


def _reachable_codes(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return each `code` that is a root or a descendant of one."""
    roots = filter_roots(nodes, parent_key).select(F.col(key).alias("code"))
    ancestors = find_ancestors(nodes.filter(~is_root(parent_key)), key, parent_key)
    return roots.union(
        lookup_matched(ancestors, roots, {"ancestor": "code"}).select("code")
    )


def find_ancestors(edges: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return the transitive closure as (`code`, `ancestor`) pairs, with the shortest path length as `distance`.

    A code is its own ancestor if and only if it is part of a cycle.
    """
    pairs = edges.select(
        F.col(key).alias("code"),
        F.col(parent_key).alias("ancestor"),
        F.lit(1).alias("distance"),
    )
    checkpointer = IterationCheckpointer()
    max_distance = 1
    pairs, frontier_count = checkpointer.store_counting(
        pairs.dropna().distinct(), F.lit(True)
    )
    while frontier_count:
        # Extend only the pairs at the maximum distance, so each pair in a tree is generated exactly once.
        next_hops = mark_subset_of(pairs, pairs.toDF("ancestor", "further", "extra"))
        stride = max_distance
        frontier = pairs.filter(F.col("distance") == max_distance)
        for _ in range(joins_per_pass(next_hops)):
            joined = lookup(frontier, next_hops, "ancestor", "inner", stored=True)
            extended = joined.select(
                "code", "further", F.col("distance") + F.col("extra")
            ).toDF(*pairs.columns)
            max_distance += stride
            frontier = extended.filter(F.col("distance") == max_distance).distinct()
            pairs = pairs.unionByName(extended)
        shortest_paths = pairs.groupBy("code", "ancestor").agg(
            F.min("distance").alias("distance")
        )
        pairs, frontier_count = checkpointer.store_counting(
            shortest_paths, F.col("distance") == max_distance
        )
    return pairs
