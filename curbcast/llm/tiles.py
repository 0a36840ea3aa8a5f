"""Tiled matching within groups, without materializing all pairs of a group.

The result is a set of edges with the same connected components as the full set of matching pairs.
Each group is split into blocks, and a task processes tiles of at most two blocks, regardless of the
group's size:

1. Every block is compared with itself and with the group's first block, the anchors. Members
   connected to a majority of the anchors are transitively connected to each other. This resolves a
   group of duplicates in linear time.
2. Only the remaining, unresolved members are compared with every other block, so no match is lost.
   If there are many, the caller may first split the group using its own finer-grained rule.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from curbcast.llm.batches import SLICE_BYTES
from curbcast.llm.components import merge_labels
from curbcast.llm.joins import full_salt_mask, join_group_summaries
from curbcast.session import materialize

# Takes a batch and each row's tile start index; returns a predicate over pairs of row indices.
Matcher = Callable[
    [pa.RecordBatch, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Each row is an edge from ``id`` to ``partner``, or an unresolved member if ``partner`` is null.
_MATCHES_SCHEMA = "id bigint, partner bigint, group bigint, blocks bigint"
# A group is shuffled once per block of unresolved members. Above this count, splitting is cheaper.
_SPLIT_THRESHOLD_BLOCKS = 8


def find_spanning_edges(
    members: DataFrame,
    features: DataFrame,
    matcher: Matcher,
    rows_per_block: int,
    split_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges ``a, b`` that connect the matching members of each group.

    ``members`` has the bigint columns ``group``, ``id`` and the group's ``size``. ``features`` has
    ``id`` and the columns that ``matcher`` reads. ``split_groups`` takes a subset of ``features``
    and returns those rows as members of new groups; it must keep matching rows together.
    """
    assigned = members.select(
        "group", "id", ceil(col("size") / rows_per_block).alias("blocks")
    )
    assigned = materialize(assigned.withColumn("block", _block_id("blocks")))

    is_anchor = col("block") == 0
    non_anchor_blocks = sequence(lit(1), col("blocks") - 1)
    tiles = when(is_anchor & (col("blocks") > 1), non_anchor_blocks).otherwise(
        array("block")
    )
    anchor_pass_rows = assigned.withColumns({"tiles": tiles, "side": is_anchor})
    matches = materialize(
        _compare_tiles(anchor_pass_rows, features, matcher, across_only=False)
    )

    unresolved = matches.filter(col("partner").isNull()).drop("partner")
    unresolved_blocks = ceil(count("*") / rows_per_block).alias("loose_blocks")
    unresolved_groups = unresolved.groupBy("group").agg(
        unresolved_blocks, full_salt_mask()
    )
    edges = _matches_to_edges(matches)
    max_unresolved_blocks = unresolved_groups.agg(F.max("loose_blocks")).first()[0] or 0
    if split_groups and max_unresolved_blocks > _SPLIT_THRESHOLD_BLOCKS:
        is_oversized = col("loose_blocks") > _SPLIT_THRESHOLD_BLOCKS
        members_to_split = join_group_summaries(
            assigned, unresolved_groups.filter(is_oversized), ["group"], "id"
        )
        subgroups = split_groups(features.join(members_to_split, "id", "semi"))
        edges = edges.union(
            find_spanning_edges(subgroups, features, matcher, rows_per_block)
        )
        unresolved_groups = unresolved_groups.filter(~is_oversized)
    if max_unresolved_blocks:
        rows = assigned.filter(~is_anchor).unionByName(
            unresolved, allowMissingColumns=True
        )
        rows = join_group_summaries(rows, unresolved_groups, ["group"], "id")
        is_unresolved = col("block").isNull()
        first_tile = _block_id("loose_blocks") * col("blocks")
        last_tile = col("loose_blocks") * col("blocks") - 1
        tiles = when(
            is_unresolved,
            transform(non_anchor_blocks, lambda block: first_tile + block),
        )
        tiles = tiles.otherwise(sequence("block", last_tile, "blocks"))
        rows = rows.withColumns({"tiles": tiles, "side": is_unresolved})
        edges = edges.union(
            _matches_to_edges(_compare_tiles(rows, features, matcher, across_only=True))
        )
    return edges


def _matches_to_edges(matches: DataFrame) -> DataFrame:
    return matches.filter(col("partner").isNotNull()).selectExpr(
        "id AS a", "partner AS b"
    )


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("group", "id", lit(block_count_col)), col(block_count_col))


def _compare_tiles(
    rows: DataFrame, features: DataFrame, matcher: Matcher, across_only: bool
) -> DataFrame:
    rows = rows.select("group", "id", "blocks", "side", "tiles").join(features, "id")
    tiled = rows.withColumn("tile", explode("tiles")).drop("tiles")
    # Edges point to a tile's smallest ids, so overlapping groups mostly produce the same edges.
    sorted_rows = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "id"
    )
    return sorted_rows.mapInArrow(
        partial(_match_batches, matcher=matcher, across_only=across_only),
        _MATCHES_SCHEMA,
    )


def _match_batches(
    batches: Iterator[pa.RecordBatch], matcher: Matcher, across_only: bool
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        tile_starts = _tile_start_indices(batch)
        side = batch["side"].to_numpy(zero_copy_only=False)
        labels = _label_components(
            tile_starts, matcher(batch, tile_starts), side if across_only else None
        )
        members = batch.select(["id", "group", "blocks"])
        has_edge = labels != np.arange(len(labels))
        yield members.add_column(1, "partner", batch["id"].take(labels)).filter(
            has_edge
        )
        if not across_only:
            is_resolved = (
                2 * np.bincount(labels, side)[labels]
                > np.bincount(tile_starts, side)[tile_starts]
            )
            is_unresolved = ~is_resolved & ~side & (batch["blocks"].to_numpy() > 2)
            yield members.add_column(
                1, "partner", pa.nulls(len(batch), pa.int64())
            ).filter(is_unresolved)


def _label_components(
    tile_starts: np.ndarray, is_match: Callable, side: np.ndarray | None
) -> np.ndarray:
    """Label components in all tiles at once, comparing unconnected pairs 1, 2, ... rows apart."""
    labels = np.arange(len(tile_starts))
    rows_remaining = np.searchsorted(tile_starts, tile_starts, "right") - labels - 1
    rows, offset = np.flatnonzero(rows_remaining), 1
    while len(rows):
        is_candidate = labels[rows] != labels[rows + offset]
        if side is not None:
            is_candidate &= side[rows] != side[rows + offset]
        candidates = rows[is_candidate]
        matched = candidates[is_match(candidates, candidates + offset)]
        if len(matched):
            labels = merge_labels(labels, matched, matched + offset)
            is_disconnected = np.bincount(tile_starts, labels != tile_starts) > 0
            rows = rows[is_disconnected[tile_starts[rows]]]
        offset += 1
        rows = rows[rows_remaining[rows] >= offset]
    return labels


def _tile_start_indices(batch: pa.RecordBatch) -> np.ndarray:
    group_ids = batch["group"].to_numpy()
    tile_ids = batch["tile"].to_numpy()
    is_tile_start = np.append(
        True, (group_ids[1:] != group_ids[:-1]) | (tile_ids[1:] != tile_ids[:-1])
    )
    return np.maximum.accumulate(np.where(is_tile_start, np.arange(len(batch)), 0))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of a few megabytes each, split only at tile boundaries."""
    pending = []
    for batch in batches:
        rows_per_slice = 1 + len(batch) * SLICE_BYTES // batch.nbytes
        for start in range(0, len(batch), rows_per_slice):
            rows = pa.concat_batches([*pending, batch.slice(start, rows_per_slice)])
            last_tile_start = _tile_start_indices(rows)[-1]
            if last_tile_start:
                yield rows.slice(0, last_tile_start)
            pending = [rows.slice(last_tile_start)]
    yield from pending
