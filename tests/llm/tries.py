"""Reference prefix trie, built by enumerating every prefix of every conversation."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    conv_ids_by_prefix = defaultdict(list)
    children_by_prefix = defaultdict(list)
    leaf_counts = {}
    saved_tokens = {}
    nodes = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in sorted(conv_ids_by_prefix, key=len, reverse=True):
        conv_ids, children = conv_ids_by_prefix[prefix], children_by_prefix[prefix]
        leaf_counts[prefix] = sum(leaf_counts[child] for child in children) or 1
        saved_tokens[prefix] = sum(saved_tokens[child] for child in children)
        parent_conv_id = None
        if prefix:
            saved_tokens[prefix] += (len(conv_ids) - 1) * len(prefix[-1][1].encode())
            children_by_prefix[prefix[:-1]].append(prefix)
            parent_conv_id = conv_ids_by_prefix[prefix[:-1]][0]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        digest = sha256(terminal_ids.encode()).hexdigest()
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent_conv_id,
                len(conv_ids),
                len(children),
                leaf_counts[prefix],
                saved_tokens[prefix],
                digest,
            )
        )
    return nodes
