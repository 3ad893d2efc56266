"""Near-duplicate clustering by weighted Jaccard similarity of word shingles, using BagMinHash.

1. Documents with identical bags (multisets) of shingles are deduplicated into one node.
2. Node signatures are banded into LSH buckets. Overlapping buckets are merged into candidate groups (the ``area``
   column), so each bag is shuffled roughly once instead of once per band.
3. Areas too large for one task, e.g. because of common boilerplate, are regrouped by prefix filtering on their nodes'
   rarest shingles, which is guaranteed to keep similar nodes together.
4. Each task computes exact multiset overlaps within one block of an area and emits clusters rather than pairs. The
   area's most central node, its anchor, is replicated to every block, so a near-duplicate group of any size is merged
   in linear time. Only nodes not connected to the anchor are compared across blocks. No candidate is left unchecked.
5. The clusters from all tasks are merged using connected components.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shelfrank.functions.sampling import as_ratio, bucket
from shelfrank.llm.components import find_connected_components
from shelfrank.llm.frames import (
    map_texts,
    filter_by_keys,
    row_key,
    small_batches,
    unpack_row,
    pack_and_join,
)
from shelfrank.llm.kernels.bags import cluster_similar_sets, occurrences, sketch
from shelfrank.operators.joins import skew_join
from shelfrank.sources.scratch import materialize

_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_SKETCH_SCHEMA = "digest_1 bigint, digest_2 bigint, size bigint, bands array<bigint>"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Clusters documents that are transitively connected by text similarity.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Shingles are weighted by
    occurrence count. Every edge is verified. With the default settings, the false negative rate for a pair exactly at
    the threshold is 3 in a million.

    Attributes:
        threshold: Minimum similarity for two texts to be linked.
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        n_bands: Number of LSH bands per signature.
        band_slots: Number of signature slots per band.
        block_docs: Approximate maximum number of texts per block. Bounds memory without affecting the clusters.
        block_shingles: Like ``block_docs``, but for the total number of shingles per block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_slots: int = 5
    block_docs: int = 1024
    block_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.n_bands,
            self.band_slots,
            self.block_docs,
            self.block_shingles,
        )
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "threshold must lie above 0 and up to 1, and all sizes must be at least 1"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` (its cluster's smallest ID) and ``keep`` (is the representative) per row.

        Texts with no words match only if identical, and null is treated as empty. Duplicate rows yield duplicate
        results. A null ID sorts first. Other columns are ignored, and empty input yields empty output.
        """
        is_representative = col("key") == col("leader")
        return self._leaders(docs).select(
            "key.doc_id",
            col("leader.doc_id").alias("class_id"),
            is_representative.alias("keep"),
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to one full row per cluster in :meth:`classes`, even if that row has exact duplicates."""
        key_counts = self._leaders(docs).groupBy("key", "leader").count()
        duplicate_keys = materialize(
            key_counts.filter("key != leader OR count > 1").selectExpr(
                "key", "key = leader AS leads"
            )
        )
        unique_docs = filter_by_keys(docs, duplicate_keys, "left_anti")
        repeated_representatives = duplicate_keys.filter("leads")
        if repeated_representatives.isEmpty():
            return unique_docs
        return unique_docs.union(
            unpack_row(
                pack_and_join(
                    docs, row_key(), repeated_representatives, "left_semi"
                ).dropDuplicates(["key"])
            )
        )

    def _leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key`` and the key of its cluster representative (``leader``)."""
        kernel = partial(
            sketch,
            width=self.shingle_words,
            n_bands=self.n_bands,
            band_slots=self.band_slots,
        )
        sketched_df = docs.select(
            row_key().alias("key"), map_texts(kernel, _SKETCH_SCHEMA).alias("sketch")
        )
        with small_batches(docs.sparkSession):
            sketches = materialize(sketched_df.select("key", "sketch.*"))
            nodes = _deduplicate_bags(sketches)
            roots = find_connected_components(self._verified_links(docs, nodes))

        root_keys = nodes.selectExpr("node AS root", "key AS root_key")
        nodes_with_roots = nodes.join(
            skew_join(roots, root_keys, "root"), "node", "left"
        )
        representatives = nodes_with_roots.selectExpr(
            *_DIGEST_COLUMNS, "coalesce(root_key, key) AS leader"
        )
        return skew_join(
            sketches.select("key", *_DIGEST_COLUMNS), representatives, _DIGEST_COLUMNS
        ).select("key", "leader")

    def _verified_links(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        members = self._areas(_assign_lsh_buckets(nodes), nodes)
        texts = filter_by_keys(docs.select("doc_id", "text"), members, "left_semi")
        texts = texts.select(row_key().alias("key"), "text").dropDuplicates(["key"])
        elements = map_texts(
            partial(occurrences, width=self.shingle_words), "array<bigint>"
        ).alias("elements")
        bags = materialize(
            texts.join(nodes.select("key", "node"), "key").select("node", elements)
        )

        is_oversized = col("n_blocks") > 1
        if not members.filter(is_oversized).isEmpty():
            regrouped_members = self._areas(
                self._prefix_buckets(
                    bags.join(members.filter(is_oversized), "node", "semi")
                ),
                nodes,
            )
            members = members.filter(~is_oversized).unionByName(
                regrouped_members.withColumn("area", -1 - col("area"))
            )
        block_clusters = materialize(
            self._compare_within_blocks(members.join(bags, "node"))
        )
        edges = block_clusters.select("node", "root")
        oversized_members = members.filter(is_oversized)
        return (
            edges
            if oversized_members.isEmpty()
            else edges.unionByName(
                self._compare_across_blocks(oversized_members, block_clusters, bags)
            )
        )

    def _areas(self, buckets: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return (``area``, ``node``) rows with node ``key`` and ``size``, and area ``anchor`` and ``n_blocks``."""
        members = materialize(
            _merge_buckets(buckets).join(nodes.select("node", "key", "size"), "node")
        )
        anchor = F.max(struct("centrality", "node"))["node"].alias("anchor")
        areas = members.groupBy("area").agg(anchor, self._n_blocks().alias("n_blocks"))
        return members.join(materialize(areas), "area")

    def _n_blocks(self) -> Column:
        return ceil(
            greatest(count("*") / self.block_docs, F.sum("size") / self.block_shingles)
        ).cast("int")

    def _compare_within_blocks(self, members: DataFrame) -> DataFrame:
        """Cluster each block, returning each node's ``root`` and whether it is in the anchor's cluster (``anchored``)."""
        numerator, denominator = as_ratio(self.threshold).as_integer_ratio()

        def cluster_block(block: pa.Table) -> pa.Table:
            roots = cluster_similar_sets(block, numerator, denominator)["root"]
            is_anchored = pc.is_in(
                roots, roots.filter(pc.equal(block["label"], block["anchor"]))
            )
            return pa.table(
                {
                    "area": block["area"],
                    "node": block["label"],
                    "root": roots,
                    "anchored": is_anchored,
                }
            )

        block_ids = when(
            col("node") == col("anchor"), _all_blocks("n_blocks")
        ).otherwise(_assigned_block("n_blocks"))
        return (
            members.select(
                "area",
                explode(block_ids).alias("block"),
                "anchor",
                col("node").alias("label"),
                "elements",
            )
            .groupBy("area", "block")
            .applyInArrow(
                cluster_block, "area bigint, node bigint, root bigint, anchored boolean"
            )
        )

    def _compare_across_blocks(
        self, members: DataFrame, block_clusters: DataFrame, bags: DataFrame
    ) -> DataFrame:
        """Find edges by comparing nodes outside the anchor's cluster against every block of their area."""
        numerator, denominator = as_ratio(self.threshold).as_integer_ratio()
        labels = block_clusters.groupBy("area", "node").agg(
            F.min("root").alias("root"), F.max("anchored").alias("anchored")
        )
        members = materialize(
            members.join(labels, ["area", "node"])
            .join(bags, "node")
            .withColumn(
                "label", when(col("anchored"), col("anchor")).otherwise(col("root"))
            )
        )
        unanchored_members = members.filter(~col("anchored"))
        grid_sizes = unanchored_members.groupBy("area").agg(
            self._n_blocks().alias("n_rows")
        )

        def replicate_to_tiles(
            nodes: DataFrame, row_ids: Column, column_ids: Column
        ) -> DataFrame:
            exploded_df = skew_join(nodes, grid_sizes, "area").withColumn(
                "row", explode(row_ids)
            )
            return exploded_df.select(
                "area", "row", explode(column_ids).alias("column"), "label", "elements"
            )

        tiles = replicate_to_tiles(
            unanchored_members, _assigned_block("n_rows"), _all_blocks("n_blocks")
        ).unionByName(
            replicate_to_tiles(
                members, _all_blocks("n_rows"), _assigned_block("n_blocks")
            )
        )
        return (
            tiles.groupBy("area", "row", "column")
            .applyInArrow(
                lambda tile: cluster_similar_sets(tile, numerator, denominator),
                "label bigint, root bigint",
            )
            .withColumnRenamed("label", "node")
        )

    def _prefix_buckets(self, bags: DataFrame) -> DataFrame:
        """Emit each node's rarest elements as ``bucket`` values, such that similar nodes share at least one bucket.

        The overlap of two nodes is bounded by their rarest shared element plus all more frequent ones (``rest``). An
        element is pruned for a node if even that overlap would not make it similar to the smallest node containing
        the element. This is the prefix and positional filtering of Xiao, Wang, Lin and Yu (2008).
        """
        numerator, denominator = as_ratio(self.threshold).as_integer_ratio()
        node_elements = bags.select(
            "node", size("elements").cast("long").alias("size"), "elements"
        )
        node_elements = node_elements.select(
            "node", "size", explode("elements").alias("element")
        )
        element_stats = node_elements.groupBy("element").agg(
            count("*").alias("n_holders"), F.min("size").alias("smallest")
        )
        max_overlap = (
            row_number()
            .over(Window.partitionBy("node").orderBy(desc("n_holders"), "element"))
            .cast("long")
        )
        return materialize(
            skew_join(node_elements, element_stats.filter("n_holders > 1"), "element")
            .withColumn("rest", max_overlap)
            .filter(
                f"rest * {denominator} >= (size + greatest(smallest, rest) - rest) * {numerator}"
            )
            .selectExpr("node", "element AS bucket")
        )


def _deduplicate_bags(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per bag with its smallest ``key``. IDs follow key order and are materialized for stability."""
    bags = sketches.groupBy(*_DIGEST_COLUMNS, "size").agg(
        F.min("key").alias("key"), first("bands").alias("bands")
    )
    sorted_bags = bags.repartitionByRange("key").sortWithinPartitions("key")
    return materialize(sorted_bags.withColumn("node", monotonically_increasing_id()))


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    bands = nodes.select("node", posexplode("bands").alias("band", "value"))
    return bands.select("node", xxhash64("band", "value").alias("bucket"))


def _merge_buckets(buckets: DataFrame) -> DataFrame:
    """Return ``area``, ``node`` and ``centrality`` such that any two nodes in the same ``bucket`` share an area.

    Each bucket is assigned in full to the area of the smallest node ID that shares a bucket with any of its members.
    """
    bucket_stats = buckets.groupBy("bucket").agg(
        count("*").alias("n_nodes"), F.min("node").alias("lowest")
    )
    candidates = buckets.join(materialize(bucket_stats.filter("n_nodes > 1")), "bucket")
    candidates = materialize(
        candidates.withColumn(
            "lowest", F.min("lowest").over(Window.partitionBy("node"))
        )
    )
    areas = candidates.groupBy("bucket").agg(F.min("lowest").alias("area"))
    return (
        skew_join(candidates, areas, "bucket")
        .groupBy("area", "node")
        .agg(F.sum("n_nodes").alias("centrality"))
    )


def _assigned_block(n_blocks_col: str) -> Column:
    return array(bucket(col(n_blocks_col), 0, "node"))


def _all_blocks(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)
