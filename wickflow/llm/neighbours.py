"""Near-duplicate detection for embeddings, using a nearest-neighbour graph built with NN-descent.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction" (2011). Each vector keeps a
list of its nearest known neighbours, initialised from random projections. Each iteration compares vectors
that share a neighbour and keeps the best candidates. A list that fills up with links (pairs at or above
the similarity threshold) doubles in capacity, since there may be more. Iteration stops once the link count
converges and recall, measured by brute force on a sample of probe vectors, reaches the target.

Identical vectors are deduplicated into one node, so exact copies add no comparisons. Large clusters never
have all their pairs materialised: neighbour lists are capped, each tile emits a spanning forest of its links,
and the links of saturated vectors (those at the cap) are then counted exactly, block by block within their
component. A group skips only the pairs covered by that count, so a vector on a cluster's boundary is still
compared with the whole cluster.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickflow.llm.grouping import (
    compare_tiles,
    assign_all_pairs_tiles,
    add_block_counts,
    salted_join,
    assign_random_tiles,
    spanning_forest_edges,
)
from wickflow.llm.ragged import split_by_size, to_lists
from wickflow.operators.components import component_roots
from wickflow.operators.relational import top_n_per_group
from wickflow.sources.inputs import create_empty_df
from wickflow.workspace import Scratch

_LOG = logging.getLogger(__name__)

_EDGE_SCHEMA = "key long, other long, cosine double"
_BLOCK_VECTORS = 256
_BUCKET_VECTORS = 64
_AUDIT_ROWS = 2048
_NO_MIN_COSINE = -2.0
# Sentinel cosine value that marks a spanning forest edge.
_SPANNING_EDGE_SENTINEL = 2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Vectors link at cosine similarity >= ``threshold``; the other fields control search effort.

    Neighbour lists start with capacity ``neighbours``, are seeded from ``projections`` LSH tables, and hold up to
    ``listed_links`` links. The search stops when an iteration adds at most the fraction ``settled`` of links and
    the mean recall over ``probes`` sampled vectors reaches ``recall``. Otherwise it stops after ``max_rounds``,
    with a warning if recall is below target. To keep a large cluster from dominating, ``settled`` is relative to
    the links in unsaturated lists, and ``recall`` must hold separately for saturated and unsaturated probes.
    """

    threshold: float = 0.98
    neighbours: int = 5
    projections: int = 6
    listed_links: int = 64
    settled: float = 0.001
    probes: int = 1000
    recall: float = 0.99
    max_rounds: int = 12


def duplicate_classes(
    vectors: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Group linked vectors into connected components. If ``within`` is set, links must match on that column.

    For each integer id, returns ``n_links``, ``component_id`` (the smallest id in its component),
    ``kept`` (whether it is that id) and the run's ``audit_recall``. Cosines are exact, in double precision.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or
    has a null in ``within``. Vectors of different dimensions never link. Rows with a null id are dropped,
    and duplicate ids resolve to the row that sorts last. Ties between neighbours go to the smaller id.
    """
    with Scratch() as scratch:
        id_digests, points = _deduplicate_vectors(
            vectors, vec_id, embedding, within, scratch
        )
        graph, forest_edges, recall = _build_neighbour_graph(points, config, scratch)
        links = graph.where(F.col("cosine") >= config.threshold).select("key", "other")
        nodes = points.drop("vector").join(
            component_roots(forest_edges).toDF("root", "key"), "key", "left"
        )
        is_unsaturated = F.coalesce("count", F.lit(0)) < config.listed_links
        nodes = nodes.join(links.groupBy("key").count(), "key", "left").withColumn(
            "settled", is_unsaturated
        )
        nodes = scratch.table(nodes, "nodes")
        node_stats = nodes.join(
            _compute_degrees(nodes, links, points, config, scratch), "key", "left"
        )
        id_digests, node_stats = scratch.keep(id_digests), scratch.keep(
            scratch.table(node_stats, "classes")
        )
    component_id = F.coalesce("root", "key", "id")
    return salted_join(
        id_digests, node_stats, "digest", spread_by="id", how="left"
    ).select(
        F.col("id").alias(vec_id),
        F.expr("coalesce(degree, 0) + coalesce(size, 1) - 1 AS n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
        F.lit(recall).alias("audit_recall"),
    )


def _deduplicate_vectors(
    vectors: DataFrame,
    vec_id: str,
    embedding: str,
    within: str | None,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return an id-to-digest table and a table of distinct valid vectors with their minimum id, id count and scope."""
    label = F.col(within) if within else F.lit(0)
    version = F.struct(label.alias("label"), F.col(embedding).alias("vector"))
    unique_by_id = vectors.groupBy(F.col(vec_id).cast("long").alias("id")).agg(
        F.max(version).alias("version")
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    digest = F.concat_ws(
        ":", *(F.xxhash64(F.lit(seed), "label", "vector") for seed in range(2))
    )
    annotated = (
        unique_by_id.where("id IS NOT NULL")
        .select("id", "version.*")
        .withColumn("usable", is_valid)
    )
    annotated = annotated.withColumn(
        "digest", F.when(F.col("usable"), digest).otherwise(F.col("id").cast("string"))
    )
    annotated = scratch.table(annotated, "vectors")
    points = (
        annotated.where("usable")
        .groupBy("digest")
        .agg(
            F.min("id").alias("key"),
            F.count("*").alias("size"),
            F.first(F.xxhash64("label", F.size("vector"))).alias("scope"),
            F.first("vector").alias("vector"),
        )
    )
    tables = scratch.table(annotated.select("id", "digest"), "rows"), scratch.table(
        points, "points"
    )
    scratch.free(annotated)
    return tables


def _build_neighbour_graph(
    points: DataFrame, config: NNDescentConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame, float]:
    """Run NN-descent and return the graph (``key``, ``other``, ``cosine``), spanning forest edges and measured recall."""
    max_scope_size = points.groupBy("scope").count().agg(F.max("count")).first()[0] or 1
    num_bits = max(0, math.ceil(math.log2(max_scope_size / _BUCKET_VECTORS)))
    true_counts = _exact_link_counts(points, config)
    graph = create_empty_df(
        points.sparkSession,
        StructType.fromDDL(f"{_EDGE_SCHEMA}, fresh boolean, last boolean"),
    )
    forest_edges, link_count, recall = (
        graph.select("other", "key").toDF("low", "high"),
        0,
        0.0,
    )

    def refine_graph(
        tiles: DataFrame, neighbours: DataFrame, links: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        with Scratch() as step_scratch:
            candidates = step_scratch.table(
                _find_candidate_edges(tiles, points, neighbours, config), "candidates"
            )
            is_spanning = F.col("cosine") == _SPANNING_EDGE_SENTINEL
            neighbours = scratch.table(
                _update_neighbour_lists(
                    neighbours, candidates.where(~is_spanning), config
                ),
                "neighbours",
            )
            links = scratch.table(
                links.union(
                    candidates.where(is_spanning).select("other", "key")
                ).distinct(),
                "links",
            )
        scratch.free(graph, forest_edges)
        return neighbours, links

    for iteration in range(config.max_rounds + 1):
        with Scratch() as step_scratch:
            groups = (
                _neighbourhoods(graph, config, step_scratch)
                if iteration
                else _lsh_buckets(points, config, num_bits, iteration)
            )
            if iteration > 1 and recall < config.recall:
                groups = groups.union(_lsh_buckets(points, config, num_bits, iteration))
            members = step_scratch.table(groups, "members").withColumns(
                {"share": _block_fraction(), "settled": F.lit(False)}
            )
            blocked_members = step_scratch.table(
                add_block_counts(members, step_scratch), "blocks"
            )
            tiles = assign_random_tiles(
                blocked_members, deals=2, seed=iteration
            ).withColumn("block", F.col("key"))
            graph, forest_edges = refine_graph(
                tiles, graph.withColumn("fresh", F.lit(False)), forest_edges
            )
            large_groups = blocked_members.where("blocks > 1")
            if not large_groups.isEmpty():
                roots = component_roots(forest_edges)
                graph, forest_edges = refine_graph(
                    _remaining_tiles(
                        large_groups,
                        roots,
                        _find_saturated_nodes(graph, config),
                        step_scratch,
                    ),
                    graph,
                    roots,
                )
        prev_link_count, (link_count, unsaturated_link_count, recall) = (
            link_count,
            _evaluate_recall(graph, true_counts, config),
        )
        _LOG.info(
            "round %d: %d listed links, audited recall %.4f",
            iteration,
            link_count,
            recall,
        )
        if (
            iteration
            and recall >= config.recall
            and link_count - prev_link_count <= config.settled * unsaturated_link_count
        ):
            break
    if recall < config.recall:
        _LOG.warning(
            "the audited recall is only %.3f after %d rounds", recall, config.max_rounds
        )
    return graph, forest_edges, recall


def _find_saturated_nodes(graph: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Return the ``key`` of each vector at the link cap, and the smallest id in its neighbourhood as ``leader``."""
    node_links = graph.where(F.col("cosine") >= config.threshold).groupBy("key")
    node_links = node_links.agg(
        F.count("*").alias("links"), F.least("key", F.min("other")).alias("leader")
    )
    return node_links.where(F.col("links") >= config.listed_links).drop("links")


def _remaining_tiles(
    large_groups: DataFrame, roots: DataFrame, saturated: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build tiles covering each pair in a group, unless both nodes are saturated and in its largest component.

    Connectivity alone is not enough to skip a pair, because unsaturated nodes take their degree from neighbour lists.
    """
    members = large_groups.join(roots.toDF("root", "key"), "key", "left").join(
        saturated, "key", "left"
    )
    members = members.selectExpr(
        "group",
        "key",
        "share",
        "coalesce(root, key) AS root",
        "leader IS NOT NULL AS crowded",
    )
    members = scratch.table(members, "placed")
    component_sizes = members.groupBy("group", "root").count().groupBy("group")
    largest_components = component_sizes.agg(
        F.max(F.struct("count", "root"))["root"].alias("core"),
        F.sum("count").alias("size"),
    )
    flagged = salted_join(
        members, scratch.table(largest_components, "cores"), "group", spread_by="key"
    )
    flagged = scratch.table(
        flagged.selectExpr(
            "group", "key", "share", "crowded AND root = core AS settled"
        ),
        "marked",
    )
    return assign_all_pairs_tiles(add_block_counts(flagged, scratch))


def _block_fraction() -> Column:
    return F.lit(1 / _BLOCK_VECTORS)


def _lsh_buckets(
    points: DataFrame, config: NNDescentConfig, num_bits: int, seed: int
) -> DataFrame:
    """Assign each vector to one LSH bucket per projection, using ``num_bits`` random hyperplanes for each."""
    num_tables = config.projections

    def hash_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                dim_rows = batch.filter(dims == dim)
                hyperplanes = np.random.default_rng(seed).normal(
                    size=(dim, num_tables * num_bits)
                )
                sign_bits = (
                    _l2_normalize(dim_rows["vector"]) @ hyperplanes > 0
                ).reshape(len(dim_rows), num_tables, num_bits)
                buckets = to_lists(
                    (sign_bits @ (1 << np.arange(num_bits))).ravel(),
                    num_tables * np.arange(len(dim_rows) + 1),
                )
                yield pa.record_batch(
                    [dim_rows["key"], dim_rows["scope"], buckets],
                    ["key", "scope", "cells"],
                )

    hashed = points.select("key", "scope", "vector").mapInArrow(
        hash_vectors, "key long, scope long, cells array<long>"
    )
    buckets = hashed.select("key", "scope", F.posexplode("cells"))
    return buckets.select(F.xxhash64("scope", "pos", "col").alias("group"), "key")


def _neighbourhoods(
    graph: DataFrame, config: NNDescentConfig, scratch: Scratch
) -> DataFrame:
    """Group each vector with its neighbours and nearest reverse neighbours, keeping only groups with a new edge.

    Linked vectors have nearly identical neighbourhoods, so these are merged under the smallest id.
    Otherwise the whole cluster would be compared again for each member. A merged group is kept in full,
    and also includes every unsaturated vector that has one of its saturated members as a neighbour.
    """
    reverse_edges = graph.select(
        F.col("other").alias("key"), F.col("key").alias("other"), "cosine", "fresh"
    )
    reverse_edges = top_n_per_group(
        reverse_edges, ["key"], [F.desc("cosine"), "other"], config.neighbours
    ).drop("rank_no")
    edges = graph.select(*reverse_edges.columns).union(reverse_edges)
    key_window = Window.partitionBy("key")
    leader = F.least(
        "key",
        F.min(F.when(F.col("cosine") >= config.threshold, F.col("other"))).over(
            key_window
        ),
    )
    members = edges.withColumn("group", leader).select(
        "group", F.explode(F.array("key", "other")), "fresh"
    )
    saturated = _find_saturated_nodes(graph, config)
    boundary_edges = graph.join(saturated, "key", "anti").join(
        saturated.toDF("other", "group"), "other"
    )
    members = (
        boundary_edges.select("group", "key", "fresh")
        .union(members)
        .groupBy("group", "key")
    )
    members = scratch.table(
        members.agg(F.max("fresh").alias("fresh")), "neighbourhoods"
    )
    changed_groups = (
        members.groupBy("group")
        .agg(F.count("*").alias("size"), F.max("fresh").alias("changed"))
        .where("changed")
    )
    return salted_join(
        members, scratch.table(changed_groups, "changed"), "group", spread_by="key"
    ).select("group", "key")


def _find_candidate_edges(
    tiles: DataFrame, points: DataFrame, graph: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return each tile's spanning forest and the candidate edges that could improve its members' neighbour lists."""

    def find_tile_edges(tile: pa.RecordBatch) -> list:
        keys = tile["key"].to_numpy()
        unit_vectors = _l2_normalize(tile["vector"])
        cosines = np.where(
            _assigned_pairs_mask(tile), unit_vectors @ unit_vectors.T, _NO_MIN_COSINE
        )
        link_mask = cosines >= config.threshold
        candidate_mask = link_mask & (link_mask.cumsum(axis=1) <= config.listed_links)
        nearest = np.argsort(
            np.where(link_mask, np.inf, -cosines), axis=1, kind="stable"
        )[:, : config.neighbours]
        candidate_mask[np.arange(len(keys))[:, None], nearest] = True
        rows, columns = np.nonzero(
            candidate_mask & (cosines > tile["floor"].to_numpy()[:, None])
        )
        roots, children = spanning_forest_edges(link_mask)
        edge_cosines = np.concatenate(
            [cosines[rows, columns], np.full(len(roots), _SPANNING_EDGE_SENTINEL)]
        )
        return [
            keys[np.concatenate([rows, children])],
            keys[np.concatenate([columns, roots])],
            edge_cosines,
        ]

    min_cosines = graph.where("last").select("key", F.col("cosine").alias("floor"))
    nodes = (
        points.select("key", "vector")
        .join(min_cosines, "key", "left")
        .fillna(_NO_MIN_COSINE, "floor")
    )
    return compare_tiles(
        tiles.join(nodes, "key"), find_tile_edges, StructType.fromDDL(_EDGE_SCHEMA)
    )


def _assigned_pairs_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs assigned to this tile. Pairs within a block belong to that block's diagonal tile."""
    blocks = tile["block"].to_numpy()
    comparison_ids = (
        tile["key"].to_numpy() if blocks[0] == tile["tile"][0].as_py() else blocks
    )
    return comparison_ids[:, None] != comparison_ids


def _update_neighbour_lists(
    graph: DataFrame, candidates: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Merge the best candidates into the graph. ``fresh`` flags new edges and ``last`` the worst edge of a full list.

    A list over the link cap keeps the links to the smallest ids, so all nodes in a cluster share the same leader.
    """
    edges = candidates.withColumn("fresh", F.lit(True)).union(
        graph.select(*candidates.columns, "fresh")
    )
    edges = edges.groupBy("key", "other").agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )
    key_window = Window.partitionBy("key")
    is_link = F.col("cosine") >= config.threshold
    rank = F.row_number().over(
        key_window.orderBy(F.desc(F.least("cosine", F.lit(config.threshold))), "other")
    )
    ranked = edges.withColumns(
        {"links": F.count_if(is_link).over(key_window), "rank": rank}
    )
    capped_links = F.least("links", F.lit(config.listed_links))
    capacity = config.neighbours * F.pow(
        2, F.greatest(F.ceil(F.log2((capped_links + 1) / config.neighbours)), F.lit(0))
    )
    max_rank = F.when(is_link, capped_links).otherwise(
        F.col("links") + capacity - capped_links
    )
    is_last = ~is_link & (F.col("rank") == max_rank)
    return ranked.where(F.col("rank") <= max_rank).select(
        *edges.columns, is_last.alias("last")
    )


def _compute_degrees(
    nodes: DataFrame,
    links: DataFrame,
    points: DataFrame,
    config: NNDescentConfig,
    scratch: Scratch,
) -> DataFrame:
    """Count the ids linked to each node, using neighbour lists for unsaturated pairs and tiled comparison otherwise."""

    def count_links(tile: pa.RecordBatch) -> list:
        keys = tile["key"].to_numpy()
        unit_vectors = _l2_normalize(tile["vector"])
        link_mask = (
            unit_vectors @ unit_vectors.T >= config.threshold
        ) & _assigned_pairs_mask(tile)
        return [keys, link_mask @ tile["size"].to_numpy()]

    members = nodes.select(
        F.coalesce("root", "key").alias("group"),
        "key",
        _block_fraction().alias("share"),
        "settled",
    )
    tiles = assign_all_pairs_tiles(add_block_counts(members, scratch)).join(
        points.select("key", "size", "vector"), "key"
    )
    tile_counts = compare_tiles(
        tiles, count_links, StructType.fromDDL("key long, size long")
    )
    unsaturated = nodes.where("settled").select("key", "size")
    pairs = links.join(unsaturated, "key").join(
        unsaturated.toDF("other", "other_size"), "other"
    )
    symmetric_edges = (
        pairs.select("other", "key", "size")
        .union(pairs.select("key", "other", "other_size"))
        .distinct()
    )
    return (
        tile_counts.union(symmetric_edges.select("other", "size"))
        .groupBy("key")
        .agg(F.sum("size").alias("degree"))
    )


def _exact_link_counts(points: DataFrame, config: NNDescentConfig) -> dict[int, int]:
    """Count each probe's links by blockwise brute-force comparison with all vectors, omitting probes with none."""
    points = points.select("key", "scope", "vector")
    sample = points.orderBy(F.xxhash64("key")).limit(config.probes).toArrow()
    probes_by_scope = {}
    for scope in set(sample["scope"].to_pylist()):
        scope_rows = sample.filter(sample["scope"].to_numpy() == scope)
        probes_by_scope[scope] = scope_rows["key"].to_numpy(), _l2_normalize(
            scope_rows["vector"].combine_chunks()
        )

    def count_probe_links(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in split_by_size(np.ones(len(batch)), _AUDIT_ROWS)
        ):
            scopes = block["scope"].to_numpy()
            for scope in probes_by_scope.keys() & set(scopes.tolist()):
                (probe_keys, probe_vectors), scope_rows = probes_by_scope[
                    scope
                ], block.filter(scopes == scope)
                link_mask = (
                    probe_vectors @ _l2_normalize(scope_rows["vector"]).T
                    >= config.threshold
                )
                link_mask &= probe_keys[:, None] != scope_rows["key"].to_numpy()
                yield pa.record_batch(
                    [probe_keys, link_mask.sum(axis=1)], ["key", "links"]
                )

    partial_counts = points.mapInArrow(count_probe_links, "key long, links long").where(
        "links > 0"
    )
    return dict(partial_counts.groupBy("key").sum("links").collect())


def _evaluate_recall(
    graph: DataFrame, true_counts: dict[int, int], config: NNDescentConfig
) -> tuple[int, int, float]:
    """Return the total link count, the link count in unsaturated lists, and the recall.

    A probe's recall is the number of links found divided by its true link count, capped at ``listed_links``.
    Saturated and unsaturated probes are averaged separately, and the lower mean is returned.
    """
    link_counts = (
        graph.where(F.col("cosine") >= config.threshold).groupBy("key").count()
    )
    probe_key = F.when(F.col("key").isin(list(true_counts)), F.col("key"))
    unsaturated_links = F.when(
        F.col("count") < config.listed_links, F.col("count")
    ).otherwise(0)
    totals = (
        link_counts.groupBy(probe_key)
        .agg(F.sum("count"), F.sum(unsaturated_links))
        .collect()
    )
    found_counts = {key: links for key, links, _ in totals}
    recalls_by_group = {}
    for key, true_count in true_counts.items():
        probe_recall = min(
            1.0, found_counts.get(key, 0) / min(true_count, config.listed_links)
        )
        recalls_by_group.setdefault(true_count < config.listed_links, []).append(
            probe_recall
        )
    recall = min(
        (math.fsum(recalls) / len(recalls) for recalls in recalls_by_group.values()),
        default=1.0,
    )
    return sum(found_counts.values()), sum(links for *_, links in totals), recall


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Return same-dimension vectors as unit-norm rows. Rescaling first avoids overflow and underflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
