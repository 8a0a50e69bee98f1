"""Utilities for skewed groups: salted joins to group aggregates and pairwise comparisons in bounded tiles."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickflow.operators.skew import fits_broadcast
from wickflow.workspace import Scratch

_MIN_ROWS_PER_SALT = 200
_MAX_SKEWED_GROUPS = 100_000
_OUTPUT_ROWS = 10_000


def join_document_results(
    docs: DataFrame, results: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join documents to materialized ``results`` (at most one row each), broadcasting the results if small enough.

    ``join_key`` includes the document id, so duplicate texts do not cause skew. If entire rows are heavily
    duplicated, adaptive query execution splits the skewed partition, as neither side is pre-partitioned.
    """
    return docs.join(
        F.broadcast(results) if fits_broadcast(results) else results, join_key, how
    )


def salted_join(
    df: DataFrame, groups: DataFrame, join_key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups``, a materialized table with one row per ``join_key`` and its row count in ``size``.

    Skewed keys are salted by hashing ``spread_by``. The target size of a salt bucket is at least
    1/100,000 of all rows, which limits the broadcast to 100,000 skewed keys.
    """
    total_rows, max_group_size = groups.agg(F.sum("size"), F.max("size")).first()
    rows_per_salt = max(_MIN_ROWS_PER_SALT, (total_rows or 0) // _MAX_SKEWED_GROUPS)
    if (max_group_size or 0) <= rows_per_salt:
        return df.join(groups, join_key, how)
    salt_count = F.ceil(F.col("size") / rows_per_salt)
    skewed_keys = F.broadcast(
        groups.where(salt_count > 1).select(join_key, salt_count.alias("_lanes"))
    )
    salt = F.coalesce(F.pmod(F.xxhash64(spread_by), "_lanes"), F.lit(0))
    salted_df = (
        df.join(skewed_keys, join_key, "left").withColumn("_lane", salt).drop("_lanes")
    )
    replicated_groups = groups.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_groups, [join_key, "_lane"], how).drop("_lane")


def add_block_counts(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each group's total (``blocks``) and unsettled (``open_blocks``) block counts to its members.

    ``members`` must have the columns ``group``, ``key``, ``share`` (the fraction of a block the member
    occupies) and ``settled`` (true for members that need not be compared with each other).
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("share")).otherwise(0)))

    open_blocks = count_blocks(~F.col("settled"))
    settled_blocks = count_blocks(F.col("settled"))
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        open_blocks.alias("open_blocks"),
        (open_blocks + settled_blocks).alias("blocks"),
    )
    groups = scratch.table(groups.where("size > 1 AND open_blocks > 0"), "groups")
    return salted_join(members, groups, "group", spread_by="key")


def assign_all_pairs_tiles(blocked_members: DataFrame) -> DataFrame:
    """Assign ``tiles`` so that every pair of members in a group shares a tile, unless both are ``settled``.

    A tile contains one or two blocks. ``block`` is the id of the tile containing only the member's own block.
    """
    key_hash = F.xxhash64("key")
    open_blocks = F.col("open_blocks")
    block = F.when(
        F.col("settled"), open_blocks + F.pmod(key_hash, F.col("blocks") - open_blocks)
    )
    block = block.otherwise(F.pmod(key_hash, open_blocks))
    paired_blocks = F.sequence(
        F.lit(0), F.when(F.col("settled"), open_blocks).otherwise(F.col("blocks")) - 1
    )

    def get_tile_id(other_block: Column) -> Column:
        return F.xxhash64(
            "group", F.least(block, other_block), F.greatest(block, other_block)
        )

    return blocked_members.select(
        "key",
        get_tile_id(block).alias("block"),
        F.transform(paired_blocks, get_tile_id).alias("tiles"),
    )


def assign_random_tiles(
    blocked_members: DataFrame, deals: int, seed: int = 0
) -> DataFrame:
    """Assign ``tiles`` by randomly partitioning each multi-block group ``deals`` times.

    Unlike :func:`assign_all_pairs_tiles`, this has linear cost but may not cover every pair.
    """

    def get_tile_id(round_id: Column) -> Column:
        return F.xxhash64(
            "group",
            round_id,
            F.pmod(F.xxhash64("key", round_id, F.lit(seed)), "blocks"),
        )

    round_ids = F.sequence(F.lit(1), F.when(F.col("blocks") > 1, deals).otherwise(1))
    return blocked_members.select(
        "key", F.transform(round_ids, get_tile_id).alias("tiles")
    )


def spanning_forest_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each component's first node to its other nodes, given a symmetric adjacency matrix."""
    nodes = roots = np.arange(len(adjacency))
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return roots[roots != nodes], nodes[roots != nodes]


def compare_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch], Sequence],
    schema: StructType,
) -> DataFrame:
    """Replicate rows to each of their ``tiles``, apply ``compare`` per tile and combine the columns it returns."""
    arrow_schema = to_arrow_schema(schema)

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_batches, row_count = [], 0
        for tile in _rebatch_by_tile(batches):
            if len(tile) > 1 and len((columns := compare(tile))[0]):
                output_batches.append(pa.record_batch(list(columns), arrow_schema))
                row_count += len(output_batches[-1])
            if row_count >= _OUTPUT_ROWS:
                yield pa.concat_batches(output_batches)
                output_batches, row_count = [], 0
        if output_batches:
            yield pa.concat_batches(output_batches)

    tiled = members.withColumn("tile", F.explode("tiles")).drop("tiles")
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile", "key")
        .mapInArrow(compare_partition, schema)
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile from batches sorted by tile.

    Most tiles are tiny, so this is much cheaper than having Spark send a separate batch for each.
    """
    slices, current_tile = [], None
    for batch in filter(len, batches):
        tiles = batch["tile"].to_numpy()
        boundaries = [
            0,
            *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(),
            len(tiles),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            if slices and tiles[start] != current_tile:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch[start:end])
            current_tile = tiles[start]
    if slices:
        yield pa.concat_batches(slices)
