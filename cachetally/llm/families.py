"""Cluster similar vectors that share an LSH band, without materialising all pairs in a bucket.

1. Vectors are grouped by their leader, the minimum node they share a band with, and each group is
   partitioned into cells of bounded size. A task links the similar nodes in its cell, skipping
   pairs that are already connected. This resolves nearly all clusters, however large, with a few
   comparisons per node.
2. A bucket that still spans several cells and components is split into blocks (the `side` column).
   Pairs of blocks form tiles, in which nodes outside the largest component are compared with all
   other nodes, so no edge is missed and no bucket is truncated. Only this phase can be quadratic,
   in the number of texts that share a band but fall below the similarity threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.llm.arrays import lengths_to_offsets, concat_ranges
from cachetally.llm.postings import unpack
from cachetally.llm.shingles import Similarity
from cachetally.llm.tasks import Columns, map_groups
from cachetally.operators.components import connected_components
from cachetally.operators.joins import look_up, with_group_aggregates
from cachetally.scratch import materialise

CELL_SIZE = 128

# When a group spans several cells, about this many of its nodes are replicated to all of them.
_ENVOYS = 8

# Larger tiles shuffle fewer vectors, but only grow once a bucket has enough blocks for many tasks.
_MIN_SIDES = 8
_MAX_CELLS_PER_SIDE = 4


def cluster_near_duplicates(
    vectors_df: DataFrame,
    similarity: Similarity,
    text_count: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return the `connected_components` of materialised `shingle_vectors`.

    The result is independent of `cell_size`.
    """

    def find_edges(assignments_df: DataFrame) -> DataFrame:
        link_nodes = partial(_link_similar_nodes, similarity, text_count)
        cell_vectors_df = assignments_df.join(vectors_df.hint("merge"), "node")
        return map_groups(
            cell_vectors_df, ["cell"], link_nodes, "node binary, component binary"
        )

    primary_cells_df = materialise(_assign_primary_cells(vectors_df, cell_size))
    components_df = connected_components(
        find_edges(_build_cell_assignments(primary_cells_df))
    )
    nodes_df = (
        vectors_df.select("node", "bands")
        .join(primary_cells_df, "node")
        .join(components_df, "node", "left")
        .select(
            "node", "cell", F.coalesce("component", "node").alias("component"), "bands"
        )
    )
    tile_edges_df = find_edges(
        _build_tile_assignments(materialise(nodes_df), cell_size)
    )
    return connected_components(components_df.unionByName(tile_edges_df))


def _assign_primary_cells(vectors_df: DataFrame, cell_size: int) -> DataFrame:
    """Assign a `leader` and a `cell` to each node that shares a bucket with another node.

    `crowd` and `cells` hold the number of nodes and cells in the leader's group.
    """
    buckets_df = with_group_aggregates(
        vectors_df.select("node", F.explode("bands").alias("bucket")),
        {"leader": (F.min, F.col("node")), "size": (F.sum, F.lit(1))},
        groups=["bucket"],
        spread_by=["node"],
    )
    leaders_df = (
        buckets_df.filter("size > 1")
        .groupBy("node")
        .agg(F.min("leader").alias("leader"))
    )
    size_agg = {"crowd": (F.sum, F.lit(1))}
    return (
        with_group_aggregates(
            leaders_df, size_agg, groups=["leader"], spread_by=["node"]
        )
        .withColumn("cells", F.ceil(F.col("crowd") / cell_size))
        .withColumn("cell", F.expr("xxhash64(leader, pmod(xxhash64(node), cells))"))
    )


def _build_cell_assignments(primary_cells_df: DataFrame) -> DataFrame:
    """Map nodes to cells, replicating each group's leader and a node sample to all its cells."""
    is_replicated = f"pmod(xxhash64(leader, node), crowd) < {_ENVOYS}"
    all_cells = "transform(sequence(0L, cells - 1), number -> xxhash64(leader, number))"
    return (
        primary_cells_df.withColumn(
            "cell", F.expr(f"explode(IF({is_replicated}, {all_cells}, array(cell)))")
        )
        .selectExpr("explode(array(node, leader)) AS node", "cell")
        .distinct()
        .selectExpr(
            "node", "cell", "node AS component", "int(NULL) AS band", "0L AS side"
        )
    )


def _build_tile_assignments(nodes_df: DataFrame, cell_size: int) -> DataFrame:
    """Hash-partition each unresolved bucket into blocks, and pair the blocks into tiles.

    Nodes outside the largest component go to the first blocks, and the rest to the later ones.
    """
    bucket_nodes_df = nodes_df.select(
        "*", F.posexplode("bands").alias("band", "bucket")
    ).drop("bands")
    block_size = f"greatest(outsiders / {_MIN_SIDES}, {cell_size})"
    block_size = f"least({block_size}, {_MAX_CELLS_PER_SIDE * cell_size})"
    unresolved_buckets_df = (
        bucket_nodes_df.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("size"),
            F.min("cell").alias("low"),
            F.max("cell").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(size, component)) AS largest"),
            F.expr("sum(size) - max(size) AS outsiders"),
            F.expr("min(low) < max(high) AS is_scattered"),
        )
        .filter("outsiders > 0 AND is_scattered")
        .selectExpr(
            "bucket",
            "largest.component AS largest",
            f"ceil(outsiders / {block_size}) AS outer_sides",
            f"ceil(largest.size / {block_size}) AS inner_sides",
        )
    )
    block = F.expr(
        "IF(component = largest, outer_sides + pmod(xxhash64(node), inner_sides),"
        " pmod(xxhash64(node), outer_sides))"
    )
    paired_blocks = F.expr(
        "sequence(0L, outer_sides + IF(component = largest, 0, inner_sides) - 1)"
    )
    tile_id = F.xxhash64(
        "bucket", F.least("side", "other"), F.greatest("side", "other")
    )
    return (
        look_up(bucket_nodes_df, unresolved_buckets_df, ["bucket"], spread_by="node")
        .select("*", block.alias("side"), F.explode(paired_blocks).alias("other"))
        .select("node", tile_id.alias("cell"), "component", "band", "side")
    )


def _link_similar_nodes(
    similarity: Similarity, text_count: int, cell: pa.Table
) -> Columns:
    """Merge the components of similar nodes, linking each to the minimum id it was merged with."""
    component_ids, labels = np.unique(cell["component"].to_numpy(), return_inverse=True)
    old_labels = labels.copy()
    postings, offsets = unpack(cell["postings"])
    weights = similarity.weights(postings, text_count)
    totals = cell["total"].to_numpy()
    shingles, features = np.unique(postings["shingle"], return_inverse=True)

    is_candidate = _find_candidate_pairs(cell)
    lengths = np.diff(offsets)
    dense = np.zeros(len(shingles))
    for node in np.flatnonzero(is_candidate.any(axis=1)):
        if not len(
            candidates := np.flatnonzero(is_candidate[node] & (labels != labels[node]))
        ):
            continue
        node_slice = slice(offsets[node], offsets[node + 1])
        candidate_postings = concat_ranges(offsets[candidates], lengths[candidates])
        dense[features[node_slice]] = weights[node_slice]
        overlaps = np.minimum(
            dense[features[candidate_postings]], weights[candidate_postings]
        )
        dense[features[node_slice]] = 0
        intersection = np.add.reduceat(
            overlaps, lengths_to_offsets(lengths[candidates])[:-1]
        )
        matches = candidates[
            similarity.is_reached(
                intersection, totals[node] + totals[candidates] - intersection
            )
        ]
        merged_labels = labels[np.append(matches, node)]
        labels[np.isin(labels, merged_labels)] = merged_labels.min()
    src, dst = np.unique(
        [old_labels[labels != old_labels], labels[labels != old_labels]], axis=1
    )
    return {"node": component_ids[src], "component": component_ids[dst]}


def _find_candidate_pairs(cell: pa.Table) -> np.ndarray:
    """Return an upper-triangular mask of the pairs that share a band.

    A tile only includes a pair in its first shared band. If the tile has two blocks, only
    cross-block pairs are included.
    """
    bands = cell["bands"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    band = cell["band"][0].as_py()
    blocks = cell["side"].to_numpy()
    shares_band = np.zeros((len(cell), len(cell)), bool)
    for buckets in bands.T[:band]:
        shares_band |= buckets[:, None] == buckets
    if band is None:
        return np.triu(shares_band, 1)
    return np.triu(
        ~shares_band & ((blocks[:, None] != blocks) | (blocks.min() == blocks.max())), 1
    )
