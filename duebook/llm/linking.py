"""Find connected components from a pairwise predicate within groups, without materializing the pairs.

Each task processes a tile of bounded weight, compares only members that are not yet connected, and
returns a spanning forest. Most groups fit in a single tile. Larger groups take two passes:

1. Split the group into blocks and replicate a few pivot nodes to every block. This connects a large
   cluster of near-duplicates in linear time.
2. Compare the members still outside the group's largest component with all other members, one block
   pair per tile, so that no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, explode, expr, struct

from duebook.llm.arrays import run_start_mask
from duebook.llm.corpus import Batches
from duebook.operators.components import connected_components, union_components
from duebook.operators.joins import attach
from duebook.session import checkpoint

NUM_PIVOTS = 16

# Takes a table and returns a vectorized predicate that tests whether pairs of rows, given by index, are linked.
PairPredicateFactory = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    test: PairPredicateFactory,
    block_weight: int,
) -> DataFrame:
    """Return each `node` linked to another member of a group, with its connected `component` across all groups.

    members: `group`, `node` and `weight`; a node may belong to several groups.
    payloads: one row per `node`, with the columns that `test` reads.
    """
    num_blocks = ceil(F.sum("weight") / block_weight)
    sizes = (
        members.groupBy("group")
        .agg(count("*").alias("size"), num_blocks.alias("blocks"))
        .filter("size > 1")
    )
    members = checkpoint(attach(members, checkpoint(sizes), "group", "inner"))
    hash_block = "array(pmod(xxhash64(node), blocks))"
    tiles = f"if(pmod(xxhash64(node, group), size) < {NUM_PIVOTS}, sequence(0, blocks - 1), {hash_block})"
    edges = _build_spanning_forest(
        members.selectExpr("group", "node", "node AS label", f"{tiles} AS tiles"),
        payloads,
        test,
    )
    components = connected_components(edges)
    large_groups = members.filter("blocks > 1")
    if large_groups.isEmpty():
        return components
    extra_edges = _build_spanning_forest(
        _build_remaining_tiles(large_groups, components, block_weight), payloads, test
    )
    return connected_components(
        extra_edges.union(components.filter("node <> component"))
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Assign tiles that pair each block outside a group's largest component with every other block in the group."""
    labelled_df = attach(members, components, "node").withColumn(
        "label", coalesce("component", "node")
    )
    labelled_df = checkpoint(labelled_df.drop("component"))
    component_weights = labelled_df.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("group").agg(
        F.max(struct("weight", "label")).label.alias("core"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer_blocks"),
    )
    block = "if(label = core, outer_blocks + pmod(xxhash64(node), blocks), pmod(xxhash64(node), outer_blocks))"
    paired_blocks = "sequence(0, outer_blocks - 1 + if(label = core, 0, blocks))"
    tiles = f"transform({paired_blocks}, other -> greatest(block, other) * outer_blocks + least(block, other))"
    joined_df = attach(
        labelled_df,
        checkpoint(group_stats.filter("outer_blocks > 0")),
        "group",
        "inner",
    )
    return joined_df.withColumn("block", expr(block)).selectExpr(
        "group", "node", "label", f"{tiles} AS tiles"
    )


def _build_spanning_forest(
    members: DataFrame, payloads: DataFrame, test: PairPredicateFactory
) -> DataFrame:
    """Return spanning edges between the labels connected by matching pairs within each of the `tiles`."""
    exploded_df = (
        members.join(payloads, "node")
        .withColumn("tile", explode("tiles"))
        .drop("tiles")
    )
    sorted_df = exploded_df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "node"
    )
    return sorted_df.mapInArrow(
        partial(_find_spanning_edges, test=test), "a long, b long"
    ).distinct()


def _find_spanning_edges(batches: Batches, test: PairPredicateFactory) -> Batches:
    """Yield spanning edges by comparing rows at increasing distances within a tile, vectorized across tiles."""
    for table in _rebatch_by_tile(batches):
        is_tile_start = _tile_start_mask(table)
        starts = np.flatnonzero(is_tile_start)
        tile_ids = np.cumsum(is_tile_start) - 1
        tile_end = np.append(starts[1:], len(table))[tile_ids]
        labels, label_ids = np.unique(table["label"].to_numpy(), return_inverse=True)
        root = np.arange(len(labels))
        component = label_ids
        is_linked = test(table)
        active, distance = np.arange(len(table)), 1
        while len(active := active[active + distance < tile_end[active]]):
            candidates = active[component[active] != component[active + distance]]
            if len(matches := candidates[is_linked(candidates, candidates + distance)]):
                root = union_components(
                    root, label_ids[matches], label_ids[matches + distance]
                )
                component = root[label_ids]
                is_disconnected = np.minimum.reduceat(
                    component, starts
                ) != np.maximum.reduceat(component, starts)
                active = active[is_disconnected[tile_ids[active]]]
            distance += 1
        is_non_root = labels[root] != labels
        yield pa.record_batch(
            {"a": labels[root][is_non_root], "b": labels[is_non_root]}
        )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile is split across batches."""
    carryover = None
    for batch in batches:
        table = (
            pa.table(batch)
            if carryover is None
            else pa.concat_tables([carryover, pa.table(batch)])
        )
        last_tile_start = np.flatnonzero(_tile_start_mask(table))[-1]
        carryover = table.slice(last_tile_start)
        if last_tile_start:
            yield table.slice(0, last_tile_start)
    if carryover is not None:
        yield carryover


def _tile_start_mask(table: pa.Table) -> np.ndarray:
    return run_start_mask(table["group"].to_numpy(), table["tile"].to_numpy())
