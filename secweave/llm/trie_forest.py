"""Build the portion of a prefix trie that one task can finalize from a contiguous range of sorted conversations.

Adjacent conversations are connected by an edge whose depth is the length of their longest common prefix. Running
union-find over these edges, deepest first, builds the trie bottom-up: each union at a new depth creates a branching
node and finalizes the subtrees below it. Nodes that may cross either range boundary cannot be finalized. They are
emitted as partial aggregates and merged with those of the adjacent ranges using the same algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import pairwise
from math import inf

# A path is a concatenation of turns, each encoded as a content digest followed by a weight.
DIGEST_BYTES, WEIGHT_BYTES = 16, 4
TURN_BYTES = DIGEST_BYTES + WEIGHT_BYTES

# Output row kinds: a finalized node, a conversation at its terminal node, the minimum conversation ID of a node
# that other rows reference only by name, and a partial aggregate.
NODE = "node"
END = "end"
NAME = "name"
PART = "part"

TOTALS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

type Row = dict[str, object]


@dataclass(slots=True)
class PartialNode:
    """A subset of the conversations under the node at `path`, with totals for their finalized subtrees.

    `waiting` buffers rows that need the node's minimum conversation ID. `is_named` is set if any were emitted
    before that ID was known, and so reference the node by name.
    """

    path: bytes
    conv_id: int
    n_convs: int = 1
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    is_named: bool = False
    waiting: list[Row] = field(default_factory=list)

    @property
    def depth(self) -> int:
        return len(self.path) // TURN_BYTES

    @property
    def name(self) -> bytes:
        return blake2b(self.path, digest_size=DIGEST_BYTES).digest()

    def absorb(self, other: PartialNode) -> None:
        """Merge another partial aggregate of the same node into this one."""
        self.conv_id = min(self.conv_id, other.conv_id)
        for metric in TOTALS:
            setattr(self, metric, getattr(self, metric) + getattr(other, metric))
        self.is_named |= other.is_named
        self.waiting += other.waiting


class Forest:
    """Incremental trie builder that consumes sorted batches and retains only the nodes on the range boundaries."""

    def __init__(self) -> None:
        self._open: list[PartialNode] = []
        self._rows: list[Row] = []

    def add_conversations(self, paths: list[bytes], conv_ids: list[int]) -> list[Row]:
        """Append complete conversations to the range and return the rows that are ready to emit."""
        nodes = list(map(PartialNode, paths, conv_ids))
        for node in nodes:
            node.waiting.append(
                {"kind": END, "conv_id": node.conv_id, "depth": node.depth}
            )
        return self.add(nodes)

    def add(self, nodes: list[PartialNode]) -> list[Row]:
        """Append partial nodes to the range and return the rows that are ready to emit."""
        self._open = self._unite([*self._open, *nodes], beyond=inf)
        for node in self._open:
            if node.waiting:
                self._release(node, parent_name=node.name)
                node.is_named = True
        return self._take_rows()

    def contract(self) -> Iterator[Row]:
        """Yield a partial aggregate row for each unfinalized node, in sort order."""
        for position, node in enumerate(self._open):
            totals = {metric: getattr(node, metric) for metric in TOTALS}
            yield {
                "kind": PART,
                "place": position,
                "path": node.path,
                "conv_id": node.conv_id,
                **totals,
            }

    def finish(self) -> list[Row]:
        """Finalize the trie up to the root and return the remaining rows. The range must cover all conversations."""
        for top_node in self._unite(self._open, beyond=-1):
            root = self._raise_to(top_node, 0)
            self._close(root)
            self._rows.append(_make_node_row(root, 0, parent_conv_id=None))
        return self._take_rows()

    def _unite(self, nodes: list[PartialNode], beyond: float) -> list[PartialNode]:
        """Merge adjacent nodes, deepest edge first. `beyond` is the depth of the edges crossing the range boundaries.

        Each component is a contiguous run of nodes, rooted at its first node and tracked with its end index.
        """
        edges = [
            beyond,
            *(
                _count_common_prefix_turns(left.path, right.path)
                for left, right in pairwise(nodes)
            ),
            beyond,
        ]
        roots = list(range(len(nodes)))
        ends = list(range(1, len(nodes) + 1))

        def find_root(index: int) -> int:
            while roots[index] != index:
                roots[index] = roots[roots[index]]
                index = roots[index]
            return index

        for right in sorted(range(1, len(nodes)), key=lambda index: -edges[index]):
            left, depth = find_root(right - 1), edges[right]
            # A remaining deeper edge leads outside the range, so that side is incomplete.
            if max(edges[left], edges[ends[right]]) <= depth:
                nodes[left] = self._raise_to(nodes[left], depth)
                nodes[left].absorb(self._raise_to(nodes[right], depth))
                roots[right], ends[left] = left, ends[right]
        return [node for index, node in enumerate(nodes) if roots[index] == index]

    def _raise_to(self, node: PartialNode, depth: int) -> PartialNode:
        """Finalize a complete node and the single-child chain above it, rolling them up to the ancestor at `depth`."""
        if node.depth == depth:
            return node
        self._close(node)
        for level in range(node.depth, depth, -1):
            turn = node.path[(level - 1) * TURN_BYTES : level * TURN_BYTES]
            node.saved_tokens += (node.n_convs - 1) * int.from_bytes(
                turn[DIGEST_BYTES:]
            )
            self._rows.append(
                _make_node_row(node, level, parent_conv_id=node.conv_id, turn_key=turn)
            )
            node.n_children = 1
        node.path, node.is_named, node.waiting = (
            node.path[: depth * TURN_BYTES],
            False,
            [self._rows.pop()],
        )
        return node

    def _close(self, node: PartialNode) -> None:
        node.n_leaves = node.n_leaves or 1
        self._release(node, parent_conv_id=node.conv_id)
        if node.is_named:
            self._rows.append(
                {"kind": NAME, "parent_name": node.name, "conv_id": node.conv_id}
            )

    def _release(self, node: PartialNode, **parent_fields: object) -> None:
        self._rows += (
            row | {"parent_conv_id": None} | parent_fields for row in node.waiting
        )
        node.waiting = []

    def _take_rows(self) -> list[Row]:
        rows, self._rows = self._rows, []
        return rows


def _make_node_row(node: PartialNode, depth: int, **extra_fields: object) -> Row:
    totals = {metric: getattr(node, metric) for metric in TOTALS}
    return {
        "kind": NODE,
        "conv_id": node.conv_id,
        "depth": depth,
        **totals,
        **extra_fields,
    }


def _count_common_prefix_turns(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    offsets = range(0, length, TURN_BYTES)
    mismatches = (
        start
        for start in offsets
        if left[start : start + TURN_BYTES] != right[start : start + TURN_BYTES]
    )
    return next(mismatches, length) // TURN_BYTES
