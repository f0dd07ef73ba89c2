"""Build a prefix trie of conversations to measure how much prefix sharing saves in training or serving.

Each conversation is encoded as a path of 20 bytes per turn, so no text is shuffled. Paths are range-partitioned, and
each task builds the forest for its partition (see `trie_forest`). Partial nodes at partition boundaries are merged in
groups until one group remains. Even a node with a third of all conversations is therefore stored as a few totals per
partition, never as a list of members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from secweave.llm.frames import text_or_empty
from secweave.llm.tasks import ship_package
from secweave.llm.trie_forest import (
    DIGEST_BYTES,
    END,
    NAME,
    NODE,
    PART,
    TOTALS,
    WEIGHT_BYTES,
    Forest,
    PartialNode,
    Row,
)
from secweave.operators.lookups import lookup, union_tiers
from secweave.sources.scratch import materialize

# Number of ranges whose partial nodes are merged by one task. Each range has at most two per turn.
FAN_IN = 64

ROWS_PER_BATCH = 10_000

NODE_KEY = ["conv_id", "depth"]

_ROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        **dict.fromkeys(
            (*NODE_KEY, "parent_conv_id", *TOTALS, "stretch", "place"), pa.int64()
        ),
        **dict.fromkeys(("turn_key", "parent_name", "path"), pa.binary()),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
)
_RUN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "depth": pa.int64(),
        "first": pa.int64(),
        "listed": pa.string(),
    }
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    `nodes` is keyed by the lowest member id, `conv_id`, and by `depth`; the root has depth 0. It also holds
    `parent_conv_id`, the member count `n_convs`, `n_children`, the subtree's `n_leaves`, the last turn's `turn_key`,
    and `saved_tokens`: the sum over the subtree of each turn's weight times (members sharing it - 1).

    `ends` maps each conversation, as `member`, to the `conv_id` and `depth` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def with_turns(self) -> DataFrame:
        """Return the nodes with their last turn's `role` and `text`: the corpus with shared prefixes deduplicated."""
        join_keys = ["conv_id", "turn_key"]
        return lookup(
            self.nodes,
            self.turns.select(*join_keys, "role", "text").dropDuplicates(join_keys),
            join_keys,
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a hash of the sorted, comma-separated ids of conversations ending there.

        Partial SHA-256 hashes cannot be combined, so the ids are sorted and serialised in parallel, and a single task
        streams each node's sorted runs through the hash.
        """
        ordered = self.ends.repartitionByRange(
            *NODE_KEY, "member"
        ).sortWithinPartitions(*NODE_KEY, "member")
        runs = ordered.select(*NODE_KEY, "member").mapInArrow(
            _serialise_runs, from_arrow_schema(_RUN_SCHEMA)
        )
        by_node = runs.repartition(*NODE_KEY).sortWithinPartitions(*NODE_KEY, "first")
        digests = by_node.mapInArrow(_hash_runs, from_arrow_schema(_DIGEST_SCHEMA))
        return self.nodes.join(digests.hint("merge"), NODE_KEY, "left").fillna(
            {"ends_sha256": sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    weight: Column | None = None,
    fan_in: int = FAN_IN,
) -> PrefixTrie:
    """Build the trie from conversation turns, given as rows of `conv_id`, `turn`, `role` and full `text`.

    Turns are equal if their role, text and `weight` match; role and text are compared by 128 bits of their SHA-256.
    The weight defaults to the text's length in UTF-8 bytes; null or negative weights count as 0. `conv_ids` may list
    additional conversations, so that those with no turns count as members of the root.

    A null role or text is treated as empty, and rows with a null `conv_id` are ignored. A null `turn` sorts first,
    ties are broken by hash, and duplicate rows count as separate turns. Each conversation is held in a single record
    of 20 bytes per turn. With no conversations there are no nodes, not even a root. No other column is read.
    """
    if fan_in < 2:
        raise ValueError("Ranges are merged at least two at a time")
    ship_package(turns.sparkSession)
    key = _turn_key(F.octet_length(text_or_empty()) if weight is None else weight)
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    keyed_turns = turns.select(
        conv_id,
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        key.alias("turn_key"),
    )
    steps = keyed_turns.select("conv_id", F.struct("turn", "turn_key").alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    path = F.unhex(
        F.array_join(
            F.transform(F.sort_array(F.collect_list("step"))["turn_key"], F.hex), ""
        )
    )
    paths = materialize(
        steps.dropna(subset="conv_id").groupBy("conv_id").agg(path.alias("path"))
    )

    trie_rows = _build_trie_rows(paths, fan_in)
    parent_lookup = materialize(
        _filter_by_kind(trie_rows, NAME).select(
            "parent_name", F.col("conv_id").alias("named_parent")
        )
    )
    parent_id = F.coalesce("parent_conv_id", "named_parent")
    nodes, ends = (
        lookup(_filter_by_kind(trie_rows, kind), parent_lookup, "parent_name")
        for kind in (NODE, END)
    )
    return PrefixTrie(
        nodes.select(*NODE_KEY, parent_id.alias("parent_conv_id"), *TOTALS, "turn_key"),
        ends.select(
            F.col("conv_id").alias("member"), parent_id.alias("conv_id"), "depth"
        ),
        keyed_turns,
    )


def _turn_key(weight: Column) -> Column:
    content = F.concat(
        F.octet_length(text_or_empty("role")).cast("string"),
        F.lit(":"),
        text_or_empty("role"),
        text_or_empty(),
    )
    weight_hex = F.lpad(
        F.hex(F.greatest(weight.cast("int"), F.lit(0))), 2 * WEIGHT_BYTES, "0"
    )
    return F.unhex(
        F.concat(F.sha2(content, 256).substr(1, 2 * DIGEST_BYTES), weight_hex)
    )


def _filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.where(F.col("kind") == kind)


def _build_trie_rows(paths: DataFrame, fan_in: int) -> DataFrame:
    """Build a forest per range partition, tree-reduce the partial nodes, and return the rows from all passes."""
    n_ranges = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = from_arrow_schema(_ROW_SCHEMA)
    # Including the id in the sort key spreads even identical conversations across partitions.
    sorted_paths = paths.repartitionByRange(
        n_ranges, "path", "conv_id"
    ).sortWithinPartitions("path", "conv_id")
    forest_rows = sorted_paths.mapInArrow(_build_range_forest, schema).withColumn(
        "stretch", F.spark_partition_id().cast("long")
    )
    passes = [materialize(forest_rows)]
    is_last = False
    while not is_last:
        n_ranges = -(-n_ranges // fan_in)
        is_last = n_ranges == 1
        partial_nodes = _filter_by_kind(passes[-1], PART).withColumn(
            "group", F.floor(F.col("stretch") / fan_in)
        )
        passes.append(
            materialize(
                partial_nodes.groupBy("group").applyInArrow(
                    _make_range_merger(is_last), schema
                )
            )
        )
    return union_tiers(*passes)


def _build_range_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = Forest()
    for batch in batches:
        yield from _to_record_batches(
            forest.add_conversations(
                batch["path"].to_pylist(), batch["conv_id"].to_pylist()
            )
        )
    yield from _to_record_batches(forest.contract())


def _make_range_merger(is_last: bool) -> Callable[[pa.Table], pa.Table]:
    def merge(partial_nodes: pa.Table) -> pa.Table:
        ordered = partial_nodes.sort_by(
            [("stretch", "ascending"), ("place", "ascending")]
        ).select(["path", "conv_id", *TOTALS])
        forest = Forest()
        range_key = {"stretch": partial_nodes["group"][0].as_py()}
        rows = forest.add(
            [PartialNode(**values, is_named=True) for values in ordered.to_pylist()]
        )
        rows += (
            forest.finish()
            if is_last
            else (row | range_key for row in forest.contract())
        )
        return pa.Table.from_pylist(rows, _ROW_SCHEMA)

    return merge


def _to_record_batches(
    rows: Iterable[Row], schema: pa.Schema = _ROW_SCHEMA
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, ROWS_PER_BATCH)
    )


def _group_by_node(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Row, Iterator[tuple]]]:
    """Group consecutive rows by node key, yielding the key and the remaining columns of each row."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for node_key, run in groupby(rows, lambda row: row[:2]):
        yield dict(zip(NODE_KEY, node_key)), (row[2:] for row in run)


def _serialise_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def serialise_run(node_key: Row, run: Iterator[tuple]) -> Row:
        members = [member for (member,) in run]
        return node_key | {"first": members[0], "listed": ",".join(map(str, members))}

    for batch in batches:
        yield from _to_record_batches(
            starmap(serialise_run, _group_by_node([batch])), _RUN_SCHEMA
        )


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node_runs(node_key: Row, runs: Iterator[tuple]) -> Row:
        digest = sha256()
        for index, (_, ids_csv) in enumerate(runs):
            digest.update(f",{ids_csv}".encode() if index else ids_csv.encode())
        return node_key | {"ends_sha256": digest.hexdigest()}

    return _to_record_batches(
        starmap(hash_node_runs, _group_by_node(batches)), _DIGEST_SCHEMA
    )
