"""Connected components under a pairwise predicate in groups of any size, without materialising pairs.

Each task processes tiles: bounded subsets of a group's members. It flood-fills each tile, comparing
against unvisited members only, and emits one edge per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starwright.llm.ragged import slice_by_size, run_starts
from starwright.llm.tasks import Batches, Columns, intermediates, map_partitions
from starwright.operators.joins import lookup
from starwright.operators.linking import connected_components
from starwright.operators.rows import first_per_key

# Returns a mask of the linked row index pairs. Within a call, a tile's pairs share the same left row.
PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds the predicate for a batch of rows, given each row's tile index.
TestMaker = Callable[[pa.RecordBatch, np.ndarray], PairTest]

_LABELLED_NODES_SCHEMA = (
    "group long, node long, weight long, label long, in_main boolean"
)


def connected_components_by_group(
    members: DataFrame, payloads: DataFrame, make_predicate: TestMaker, capacity: int
) -> DataFrame:
    """Return ``node, root`` for every non-root node, where the root is the lowest node in its component.

    ``members`` has ``group, node, weight``, and ``payloads`` has one row per ``node`` with the columns
    the predicate reads. A group with a total weight of at most ``capacity`` forms a single tile.

    A larger group is hash-partitioned into blocks, and one anchor block is paired with each of the
    others to form tiles. This links a large cluster of similar members to the anchors' main component
    in linear time. Only members outside that component are then compared with all other members, so
    no edge that would merge two components is missed.
    """

    def label_components(tiled: DataFrame) -> DataFrame:
        rows = lookup(
            tiled.select("tile", "group", "node", "weight", "label", "anchor"),
            payloads,
            ["node"],
        )
        rows = rows.repartition("tile").sortWithinPartitions("tile", "label", "node")
        return map_partitions(
            rows,
            lambda batches: _label_tile_components(batches, make_predicate, capacity),
            _LABELLED_NODES_SCHEMA,
        )

    with intermediates(members.sparkSession) as materialise:
        labelled = materialise(
            label_components(_build_initial_tiles(members, capacity))
        )
        oversized_groups = labelled.filter(isnotnull("group"))
        if oversized_groups.filter("NOT in_main").count():
            labelled = labelled.union(
                label_components(_build_unlinked_tiles(oversized_groups, capacity))
            )
        return connected_components(labelled.selectExpr("node", "label AS other"))


def _build_initial_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Tile multi-member groups. ``group`` is non-null only on one row per member of an oversized group."""
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("node")).alias("roster"),
        ceil(F.sum("weight") / capacity).alias("blocks"),
    )
    # Deduplicate groups with identical members, since they would produce the same edges.
    groups = first_per_key(
        group_stats.filter("size > 1"), ["size", "roster"], ["group"]
    )
    block = _assign_block(col("blocks"), seed=1)
    last_block = col("blocks") - 1
    is_anchor = (block == 0) & (last_block > 0)
    partners = when(is_anchor, sequence(lit(1), last_block)).otherwise(array(block))
    paired = (
        lookup(members, groups, ["group"])
        .filter(last_block >= 0)
        .withColumn("partner", explode(partners))
    )
    return paired.withColumns(
        {
            "tile": xxhash64("group", "partner"),
            "group": when(
                (last_block > 0) & (col("partner") == greatest(block, lit(1))),
                col("group"),
            ),
            "label": col("node"),
            "anchor": is_anchor,
        }
    )


def _build_unlinked_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Pair each block outside the main component (numbered first) with every block in its group."""
    in_main = col("in_main")
    unlinked_blocks = col("stray_blocks")
    main_blocks = col("main_blocks")
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(col("weight") * in_main.cast("int")) / capacity).alias(
            "main_blocks"
        ),
        ceil(F.sum(col("weight") * (~in_main).cast("int")) / capacity).alias(
            "stray_blocks"
        ),
    )
    block = when(
        in_main, unlinked_blocks + _assign_block(main_blocks, seed=2)
    ).otherwise(_assign_block(unlinked_blocks, seed=2))
    partners = sequence(
        lit(0),
        when(in_main, unlinked_blocks).otherwise(unlinked_blocks + main_blocks) - 1,
    )
    paired = (
        lookup(members, block_counts, ["group"])
        .filter(unlinked_blocks > 0)
        .withColumn("partner", explode(partners))
    )
    tile = xxhash64("group", least(block, "partner"), greatest(block, "partner"))
    return paired.withColumns({"tile": tile, "anchor": lit(False)})


def _assign_block(num_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("group", "node", lit(seed)), num_blocks)


def _label_tile_components(
    batches: Batches, make_predicate: TestMaker, capacity: int
) -> Iterator[Columns]:
    """Label each row with a representative of its component; a group's main component has one label."""
    for batch in _batch_by_tile(batches, capacity):
        labels = batch["label"].to_numpy()
        tile_ids = np.cumsum(run_starts(batch["tile"].to_numpy())) - 1
        predicate = make_predicate(batch, tile_ids)
        anchors = np.flatnonzero(batch["anchor"])
        # Flood-fill only the anchors first, so that all their tiles select the same main component.
        roots = _flood_fill(anchors, tile_ids, labels, predicate)
        anchor_counts = np.bincount(roots[anchors], minlength=len(tile_ids))
        main_roots = np.lexsort((-anchor_counts, tile_ids))[run_starts(tile_ids)][
            tile_ids
        ]

        roots = _flood_fill(
            np.arange(len(tile_ids)), tile_ids, labels[roots], predicate
        )
        in_main = (roots == roots[main_roots]) & (anchor_counts[main_roots] > 0)
        yield batch["group"], batch["node"], batch["weight"], labels[
            np.where(in_main, main_roots, roots)
        ], in_main


def _batch_by_tile(batches: Batches, capacity: int) -> Batches:
    """Rebatch rows sorted by tile to a total weight of about ``capacity``, without splitting tiles."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        offsets = np.append(
            np.flatnonzero(run_starts(rows["tile"].to_numpy())), len(rows)
        )
        weights = np.add.reduceat(rows["weight"].to_numpy(), offsets[:-1])
        chunks = [
            rows[offsets[span.start] : offsets[span.stop]]
            for span in slice_by_size(weights, capacity)
        ]
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder


def _flood_fill(
    pending: np.ndarray, tile_ids: np.ndarray, labels: np.ndarray, predicate: PairTest
) -> np.ndarray:
    """Return the first row of each row's component within ``pending``. Equal labels count as linked.

    All tiles are processed in lockstep. Each iteration compares one pivot row per tile with the unvisited
    rows. The pivot is a visited row if one is pending; otherwise it starts a new component.
    """
    num_rows = len(tile_ids)
    roots = np.arange(num_rows)
    visited = np.zeros(num_rows, bool)
    while len(pending):
        tile_starts = np.flatnonzero(run_starts(tile_ids[pending]))
        pivots = (
            np.minimum.reduceat(pending + num_rows * ~visited[pending], tile_starts)
            % num_rows
        )
        visited[pivots] = True
        pivots = np.repeat(pivots, np.diff(tile_starts, append=len(pending)))
        left = pivots[~visited[pending]]
        right = pending[~visited[pending]]

        linked = labels[left] == labels[right]
        linked[~linked] = predicate(left[~linked], right[~linked])
        visited[right[linked]], roots[right[linked]] = True, roots[left[linked]]
        has_unvisited = (
            np.bincount(tile_ids[right[~linked]], minlength=tile_ids[-1] + 1) > 0
        )
        pending = pending[(pending != pivots) & has_unvisited[tile_ids[pending]]]
    return roots
