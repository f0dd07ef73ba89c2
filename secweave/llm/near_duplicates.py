"""Near-duplicate grouping: SuperMinHash LSH finds candidates, exact Jaccard verifies them, union-find clusters them.

Bucket sizes are not capped, and document pairs are never materialized as rows. Documents that share a bucket are
assigned to blocks of bounded size. Each task compares one or two blocks (a tile) and returns only a spanning forest
of their links:

1. Documents with identical shingle sets are linked by digest and reduced to one representative.
2. Documents are compared within each block. The lowest-id document of each large bucket is replicated to all of
   that bucket's blocks, so a huge cluster of near-duplicates is connected in linear time.
3. If a bucket still has unconnected documents in different blocks, those blocks are compared pairwise, which
   resolves all remaining candidates. Hot buckets with many unconnected documents, such as pages built from one
   template, first go through exact prefix and length filters: a pair must share one of its rarest shingles and
   have compatible set sizes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.llm.frames import deduplicate_by_key, split_by_keys, text_or_empty
from secweave.llm.superminhash import (
    LshBanding,
    hash_shingles,
    factorize_shingles,
    sign,
)
from secweave.llm.tasks import Columns, map_texts
from secweave.llm.words import run_offsets, run_indices, run_sums
from secweave.operators.components import connected_components
from secweave.operators.lookups import lookup
from secweave.sources.scratch import materialize, materialize_and_count

# Approximate block size in documents or bytes of text, whichever limit is reached first.
BLOCK_DOCUMENTS = 256
BLOCK_BYTES = 4 << 20

# With up to this many blocks of unconnected documents in a bucket, direct comparison is cheaper than prefix filtering.
FEW_BLOCKS = 4

# Counts are broadcast for at most this many of the most frequent shingles. All others rank as equally rare.
MAX_RANKED_SHINGLES = 2_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words forms a single
    shingle. `miss_rate` is the LSH false negative rate for a pair exactly at the threshold; it drops
    steeply at higher similarities.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def holds(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold with integer arithmetic, so a pair exactly at the threshold is linked."""
        ratio = self.ratio
        return intersection_sizes * ratio.denominator >= union_sizes * ratio.numerator


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the lowest id in the connected component, and that document is the one kept. Texts that
    are null or have no words are never linked. Neither are rows with a null id, which are kept and get a
    null component. Rows that share an id count as one document, with the links of all its texts.
    Empty input returns no rows. Only `doc_id` and `text` are read.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    banding = LshBanding.for_threshold(similarity.threshold, similarity.miss_rate)
    signatures = materialize(
        sign(texts, similarity.shingle_words, banding).drop("text")
    )

    linkable = signatures.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    by_digest = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("root"), F.first("buckets").alias("buckets")
    )
    unique_docs = materialize(by_digest)
    links = lookup(
        linkable.select("doc_id", "digest"),
        unique_docs.select("digest", "root"),
        "digest",
        stored=True,
    )
    links = links.drop("digest")

    candidates, n_candidates = materialize_and_count(
        _find_candidates(unique_docs, texts)
    )
    if n_candidates:
        placed = _assign_blocks(candidates, "anchor")
        contents = candidates.select("doc_id", "buckets", "text")
        intra_block_links = materialize(
            _compare(_build_intra_block_assignments(placed, contents), similarity)
        )
        assignments = materialize(
            _seats_across_blocks(placed, intra_block_links, contents, similarity)
        )
        cross_block_links = _compare(
            lookup(assignments, contents, "doc_id", "inner", stored=True), similarity
        )
        links = links.union(intra_block_links).union(cross_block_links)

    components = connected_components(links, "doc_id", "root").toDF(
        "doc_id", "component_id"
    )
    grouped = lookup(
        signatures.select("doc_id", "n_shingles"), components, "doc_id", stored=True
    )
    return grouped.withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "kept": F.col("component_id").isNull(),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` keeps, deduplicated by `doc_id`."""
    groups = group_near_duplicates(docs, similarity)
    doc_id = F.col("doc_id").cast("long")
    _, kept_docs = split_by_keys(
        docs, doc_id, groups.where(~F.col("kept")).select("doc_id").distinct()
    )
    return deduplicate_by_key(kept_docs, doc_id, docs.select(doc_id))


def _find_candidates(unique_docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return documents that share `buckets` with others, with their `text` and `weight` (share of a block's capacity).

    `anchor` is the lowest id across those buckets and is used to co-locate similar documents in one block.
    `visitors` holds the lowest id of each large bucket.
    """
    postings = unique_docs.select(
        F.col("root").alias("doc_id"), F.explode("buckets").alias("bucket")
    )
    bucket_stats = postings.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    candidates = (
        lookup(postings, bucket_stats.where(F.col("size") > 1), "bucket", "inner")
        .groupBy("doc_id")
        .agg(
            F.min("first").alias("anchor"),
            F.collect_set("bucket").alias("buckets"),
            F.collect_set(
                F.when(F.col("size") > BLOCK_DOCUMENTS // 4, F.col("first"))
            ).alias("visitors"),
        )
    )
    weight = F.greatest(
        F.lit(1 / BLOCK_DOCUMENTS), F.octet_length("text") / BLOCK_BYTES
    )
    return (
        lookup(texts, candidates, "doc_id", "inner")
        .dropDuplicates(["doc_id", "text"])
        .withColumn("weight", weight)
    )


def _assign_blocks(candidates: DataFrame, group_col: str) -> DataFrame:
    """Assign a `block` per group, salting oversized groups across several blocks and flagging them as `is_split`."""
    oversized = (
        candidates.groupBy(group_col)
        .agg(F.ceil(F.sum("weight")).alias("n_blocks"))
        .where(F.col("n_blocks") > 1)
    )
    block = F.xxhash64(
        F.lit(group_col), group_col, F.pmod(F.xxhash64("doc_id"), "n_blocks")
    )
    assigned = lookup(candidates, oversized, group_col).withColumns(
        {"block": block, "is_split": F.col("n_blocks").isNotNull()}
    )
    return assigned.drop("n_blocks")


def _build_intra_block_assignments(placed: DataFrame, contents: DataFrame) -> DataFrame:
    replicas = placed.select("block", F.explode("visitors").alias("doc_id")).distinct()
    assignments = placed.select(*contents.columns, "block").unionByName(
        lookup(replicas, contents, "doc_id", stored=True)
    )
    return assignments.withColumns(
        {"label": F.col("doc_id"), "other_block": F.col("block")}
    )


def _seats_across_blocks(
    placed: DataFrame,
    links: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Pair each document with every block in which it has an unresolved candidate.

    Documents with the same `label` are already connected. Large components get dedicated blocks, which do not
    need to be compared with each other.
    """
    labels = links.groupBy("doc_id").agg(F.min("root").alias("label"))
    projected = placed.select(
        "doc_id", "anchor", "buckets", "weight", F.col("block").alias("compared_in")
    )
    labelled = materialize(
        lookup(projected, labels, "doc_id").withColumn(
            "label", F.coalesce("label", "doc_id")
        )
    )
    by_label = _assign_blocks(labelled, "label").withColumn(
        "crowd", F.when(F.col("is_split"), F.col("label"))
    )
    reassigned = by_label.where("is_split").unionByName(
        _assign_blocks(by_label.where(~F.col("is_split")), "anchor")
    )
    members = materialize(
        reassigned.select("doc_id", "label", "crowd", "compared_in", "block", "buckets")
    )

    unfiltered_posting_cols = {
        "bucket": F.explode("buckets"),
        "size": F.lit(0),
        "room": F.lit(0.0),
    }
    cells = _find_unresolved_cells(members.withColumns(unfiltered_posting_cols))
    unconnected_counts = cells.where("is_stranger").groupBy("bucket").count()
    hot_buckets, n_hot_buckets = materialize_and_count(
        unconnected_counts.where(F.col("count") > FEW_BLOCKS)
    )
    cell_pairs = _find_candidate_cell_pairs(
        lookup(cells, hot_buckets, "bucket", "left_anti")
    )
    if n_hot_buckets:
        hot_doc_ids = (
            lookup(cells, hot_buckets, "bucket", "left_semi")
            .select(F.explode("ids").alias("doc_id"))
            .distinct()
        )
        prefixes = _select_prefix_shingles(
            materialize(lookup(contents, hot_doc_ids, "doc_id", "left_semi")),
            similarity,
        )
        enriched = lookup(
            prefixes, members.drop("buckets"), "doc_id", "inner", stored=True
        )
        postings = enriched.select(
            "*", F.inline(F.arrays_zip("shingles", "rooms")).alias("bucket", "room")
        )
        cell_pairs = cell_pairs.union(
            _find_candidate_cell_pairs(_find_unresolved_cells(postings))
        )

    sides = cell_pairs.select(
        F.stack(
            F.lit(2), "block", "other_block", "ids", "other_block", "block", "other_ids"
        )
    )
    assignments = sides.toDF("block", "other_block", "ids").select(
        "block", "other_block", F.explode("ids").alias("doc_id")
    )
    return lookup(
        materialize(assignments.distinct()),
        members.select("doc_id", "label").distinct(),
        "doc_id",
        "inner",
    )


def _find_unresolved_cells(postings: DataFrame) -> DataFrame:
    """Return the `ids` per (`bucket`, `block`) cell, for buckets with documents not yet connected or compared.

    `is_stranger` is false only if all of a cell's documents belong to the bucket's main component, which is the
    large component with the lowest label.
    """
    cells = materialize(
        postings.groupBy("bucket", "block").agg(
            F.collect_set("doc_id").alias("ids"),
            *(
                F.min(name).alias(name)
                for name in ("label", "compared_in", "size", "crowd")
            ),
            *(F.max(name).alias(f"last_{name}") for name in ("label", "compared_in")),
            F.max("room").alias("room"),
        )
    )
    is_unresolved = (F.min("label") < F.max("last_label")) & (
        F.min("compared_in") < F.max("last_compared_in")
    )
    is_unresolved &= F.min("size") <= F.max("room")
    unresolved_buckets = (
        cells.groupBy("bucket")
        .agg(F.min("crowd").alias("main"), is_unresolved.alias("is_open"))
        .where("is_open")
    )
    only_label = F.when(F.col("label") == F.col("last_label"), F.col("label")).alias(
        "only_label"
    )
    is_outside_main = F.coalesce(only_label != F.col("main"), F.lit(True)).alias(
        "is_stranger"
    )
    unresolved_cells = lookup(cells, unresolved_buckets, "bucket", "inner")
    return materialize(
        unresolved_cells.select(
            "bucket", "block", "ids", "size", "room", only_label, is_outside_main
        )
    )


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Self-join the cells of each bucket to find pairs that may produce a new link.

    The smaller document of a link always satisfies `size <= room`, so the right side of the join only needs
    cells with such a document.
    """
    cell_cols = ["block", "ids", "only_label", "size", "room"]
    join_flag = F.explode(
        F.when(F.col("is_stranger"), F.lit([True, False])).otherwise(F.lit([True]))
    )
    right_cells = cells.where(F.col("size") <= F.col("room")).select(
        "bucket", join_flag, *cell_cols
    )
    right_cells = right_cells.toDF(
        "bucket", "is_stranger", *(f"other_{name}" for name in cell_cols)
    )
    return (
        lookup(cells, right_cells, ["bucket", "is_stranger"], "inner")
        .where(
            F.coalesce(F.col("only_label") != F.col("other_only_label"), F.lit(True))
        )
        .where(
            (F.col("size") <= F.col("other_room"))
            & (F.col("other_size") <= F.col("room"))
        )
        .select("block", "ids", "other_block", "other_ids")
    )


def _select_prefix_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's `size` and prefix `shingles`: those that could be the rarest it shares with a match.

    The overlap of two documents consists of their rarest common shingle and some more frequent ones. Each shingle
    therefore bounds the size of a match, given in `rooms`, and the most frequent allow no match at all (Xiao et al.,
    2008). Any global shingle order is correct; ordering by frequency only makes the filter more selective.
    """
    spark = docs.sparkSession
    ratio = float(similarity.ratio)

    def extract_shingles(texts: pa.Array) -> Columns:
        return {
            "shingles": [
                hashes.view(np.int64)
                for hashes in hash_shingles(texts, similarity.shingle_words)
            ]
        }

    all_shingles = docs.select(
        F.explode(
            map_texts(spark, extract_shingles, "shingles array<long>")["shingles"]
        ).alias("shingle")
    )
    broadcast_counts = spark.sparkContext.broadcast(
        _collect_frequent_shingles(all_shingles)
    )

    def extract_prefixes(texts: pa.Array) -> Columns:
        (frequent, counts), shingle_sets = (
            broadcast_counts.value,
            extract_shingles(texts)["shingles"],
        )
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        doc_indices = run_indices(sizes)
        positions = np.searchsorted(frequent, shingles)
        shingles = shingles[
            np.lexsort(
                (
                    np.where(frequent[positions] == shingles, counts[positions], 0),
                    doc_indices,
                )
            )
        ]
        max_overlaps = run_offsets(sizes)[doc_indices + 1] - np.arange(len(shingles))
        # Sizes are integers, so a tolerance of 0.5 absorbs rounding errors and adds almost no false positives.
        max_match_sizes = max_overlaps * (1 + 1 / ratio) - sizes[doc_indices] + 0.5
        in_prefix = max_match_sizes >= ratio * sizes[doc_indices]
        to_list_array = partial(
            pa.ListArray.from_arrays, run_offsets(run_sums(in_prefix, sizes))
        )
        return {
            "size": sizes,
            "shingles": to_list_array(shingles[in_prefix]),
            "rooms": to_list_array(max_match_sizes[in_prefix]),
        }

    prefix_col = map_texts(
        spark, extract_prefixes, "size long, shingles array<long>, rooms array<double>"
    )
    return materialize(
        docs.select("doc_id", prefix_col.alias("rarest")).select("doc_id", "rarest.*")
    )


def _collect_frequent_shingles(listed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the most frequent `shingle` values and their counts, sorted by value, ending in a max-int64 sentinel."""
    counts = materialize(listed.groupBy("shingle").count().where(F.col("count") > 1))
    min_count, n_ranked = 2**62, 0
    for magnitude, n_shingles in sorted(
        counts.groupBy(F.floor(F.log2("count"))).count().collect(), reverse=True
    ):
        if (n_ranked := n_ranked + n_shingles) <= MAX_RANKED_SHINGLES:
            min_count = 2**magnitude
    shingles, counts = (
        counts.where(F.col("count") >= min_count).toArrow().sort_by("shingle").columns
    )
    return np.append(shingles, np.iinfo(np.int64).max), np.append(counts, 0)


def _compare(seats: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare the documents in each tile and link each `label`, as `doc_id`, to the lowest label connected to it."""

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile.sort_by("block").combine_chunks(), similarity)

    block_cols = ("block", "other_block")
    tiles = seats.select(
        F.least(*block_cols).alias("low"),
        F.greatest(*block_cols).alias("high"),
        "block",
        "label",
        "buckets",
        "text",
    )
    return tiles.groupBy("low", "high").applyInArrow(
        find_links, "doc_id long, root long"
    )


class _PackedSets:
    """Non-empty sets of small integers, packed into one flat array."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        self._elements = elements
        self._bounds = run_offsets(sizes)
        self._marked = np.zeros(elements.max() + 1, bool)

    def overlaps(self, index: int, first: int) -> np.ndarray:
        """Return the intersection size of the set at `index` with each set before position `first`."""
        query_set = self._elements[self._bounds[index] : self._bounds[index + 1]]
        self._marked[query_set] = True
        is_shared = self._marked.take(self._elements[: self._bounds[first]])
        self._marked[query_set] = False
        return np.add.reduceat(is_shared, self._bounds[:first], dtype=np.int64)


class _UnionFind:
    """Disjoint sets in which every member points directly to its root, the lowest label in the set."""

    def __init__(self, labels: np.ndarray):
        self.roots = labels.copy()

    def unite(self, members: np.ndarray) -> None:
        member_roots = self.roots[members]
        self.roots[np.isin(self.roots, member_roots)] = member_roots.min()


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    labels = tile["label"].to_numpy()
    blocks = tile["block"].to_numpy()
    bucket_lists = tile["buckets"].chunk(0)
    buckets = _PackedSets(
        pd.factorize(bucket_lists.flatten().to_numpy())[0],
        bucket_lists.value_lengths().to_numpy(),
    )
    shingle_sets = factorize_shingles(tile["text"].chunk(0), similarity.shingle_words)
    shingles = _PackedSets(
        np.concatenate(shingle_sets),
        np.array([len(elements) for elements in shingle_sets]),
    )

    # With two blocks, compare the second against the first. With one, compare each document against all earlier ones.
    second_block_start = int(np.searchsorted(blocks, blocks[-1]))
    forest = _UnionFind(labels)
    for index in range(second_block_start or 1, len(labels)):
        n_targets = second_block_start or index
        is_candidate = (buckets.overlaps(index, n_targets) > 0) & (
            forest.roots[:n_targets] != forest.roots[index]
        )
        if is_candidate.any():
            overlaps = shingles.overlaps(index, n_targets)
            is_similar = similarity.holds(
                overlaps, shingles.sizes[:n_targets] + shingles.sizes[index] - overlaps
            )
            forest.unite(np.append(np.flatnonzero(is_candidate & is_similar), index))
    is_merged = labels != forest.roots
    return pa.table({"doc_id": labels[is_merged], "root": forest.roots[is_merged]})
