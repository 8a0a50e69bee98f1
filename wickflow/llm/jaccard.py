"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). No step causes false negatives:

1. Deduplicate identical sets and prune those with too many shingles that occur in no other set.
2. Compute PartEnum signatures for the remaining sets and drop as many of the most frequent as is safe.
3. Group sets that still share a signature and compute their exact overlaps in bounded tiles.

Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle size
produces a single shingle containing all its words. Shingles are compared by 64-bit hashes.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickflow.llm.columns import annotate, unique_column_name
from wickflow.llm.grouping import (
    compare_tiles,
    assign_all_pairs_tiles,
    add_block_counts,
    salted_join,
    join_document_results,
    assign_random_tiles,
    spanning_forest_edges,
)
from wickflow.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    split_by_size,
    concat_ranges,
    sums,
    to_lists,
)
from wickflow.llm.words import mix_hash, split_words, to_text_buffer
from wickflow.operators.components import component_roots
from wickflow.operators.skew import fits_broadcast
from wickflow.workspace import Scratch, materialize

_BLOCK_SETS = 256
_BLOCK_SHINGLES = 250_000
_MATRIX_CELLS = 2**22
_MIN_TURN_SETS = 50_000
_SMALLEST_BAND = 8


@dataclass(frozen=True)
class PartEnum:
    """Similarity threshold and signature scheme that guarantees similar texts share a signature.

    Two sets match if their Jaccard similarity is at least ``percent`` percent, which bounds their Hamming
    distance. For each size band, shingles are hashed into enough partitions that at least one has at most
    ``slack`` differences. Each partition has ``cells`` cells, and every subset that omits ``slack`` cells
    produces a signature, so at least one subset contains no differences.

    ``surplus`` is the fraction of extra partitions beyond the minimum. These make similar sets share
    several signatures, so the most frequent ones, which come from boilerplate, can be pruned.
    """

    percent: int = 80
    shingle_words: int = 5
    cells: int = 3
    slack: int = 1
    surplus: float = 0.25

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 <= self.slack < self.cells
            and self.shingle_words > 0 <= self.surplus
        ):
            raise ValueError(f"invalid settings: {self}")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(to_text_buffer(texts))
        lengths = np.diff(words.offsets)
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(lengths + padding)
        padded = np.zeros(starts[-1] + padding, np.int64)
        padded[concat_ranges(starts[:-1], lengths)] = words.hashes
        shingles = padded[: starts[-1]]
        for shift in range(1, self.shingle_words):
            shingles = mix_hash(shingles) + padded[shift : starts[-1] + shift]
        shingles = mix_hash(shingles)
        counts = np.maximum(lengths - padding, lengths > 0)
        sorted_hashes = (
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, counts)
        )
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_hashes
        ]

    def bands(self, size: int) -> Iterator[int]:
        """Yield the upper bounds of the size bands that contain ``size`` or the size of a larger potential match."""
        upper_bound = _SMALLEST_BAND
        while upper_bound < size * 100 // self.percent:
            if upper_bound >= size:
                yield upper_bound
            upper_bound = max(upper_bound * 100 // self.percent, upper_bound * 5 // 4)
        yield upper_bound

    def signatures(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return one signature hash for each cell subset of each partition."""
        cells = np.zeros((self._parts(band), self.cells), np.int64)
        np.add.at(cells.reshape(-1), mix_hash(shingles, band) % cells.size, shingles)
        subsets = list(combinations(range(self.cells), self.cells - self.slack))
        subset_sums = cells[:, subsets].sum(axis=2).reshape(-1)
        return mix_hash(subset_sums, (band << 32) + np.arange(len(subset_sums)))

    def spare(self, size: int, band: int) -> int:
        """Return how many signatures a set can drop and still share one with every similar set in the band.

        Assumes the worst case, where differences are spread evenly across partitions.
        """
        partition_count = self._parts(band)
        base_diffs, remainder = divmod(
            self._distance(size, min(band, size * 100 // self.percent)), partition_count
        )
        shared_counts = [
            math.comb(self.cells - diffs, self.cells - self.slack)
            for diffs in (base_diffs, base_diffs + 1)
        ]
        return (
            (partition_count - remainder) * shared_counts[0]
            + remainder * shared_counts[1]
            - 1
        )

    def _distance(self, size: int, other_size: int) -> int:
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def _parts(self, band: int) -> int:
        return math.ceil(
            ((self._distance(band, band) + 1) * (1 + self.surplus) + _SMALLEST_BAND)
            / (self.slack + 1)
        )


def similarity_classes(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster documents into connected components of the similarity graph.

    Returns each row's id, ``n_shingles``, ``representative_id`` (the minimum id with the same shingle set)
    and ``component_id`` (the minimum id in its component). Texts that are null or have no words match
    nothing. Rows with a null id also match nothing, and their other two ids are null. Duplicate rows
    get identical results, and rows that share an id are each evaluated on their own text.

    Sets already known to be connected are not compared, so the cost of a large cluster of
    near-duplicates is roughly linear in its size.
    """
    with Scratch() as scratch:
        doc_digests, distinct_sets, candidate_sets = _deduplicate_shingle_sets(
            docs, scheme, doc_id, text, scratch
        )
        roots = _connect(
            _candidate_groups(candidate_sets, scheme, scratch),
            candidate_sets,
            scheme,
            scratch,
        )
        root_lookup = roots.select("high.*", F.col("low.id").alias("root"))
        distinct_sets = distinct_sets.join(
            root_lookup, ["id", "key"], "left"
        ).selectExpr("digest", "size", "root", "id AS first")
        doc_digests, distinct_sets = scratch.keep(doc_digests), scratch.keep(
            scratch.table(distinct_sets, "classes")
        )
    return salted_join(
        doc_digests, distinct_sets, "digest", spread_by="row", how="left"
    ).select(
        F.col("id").alias(doc_id),
        "n_shingles",
        F.coalesce("first", "id").alias("representative_id"),
        F.coalesce("root", "first", "id").alias("component_id"),
    )


def similar_pairs(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``similarity`` for every similar pair of distinct shingle sets.

    Each set is identified by its ``representative_id``. See :func:`similarity_classes` for that column
    and for the handling of nulls, empty texts and duplicate rows.
    """

    def find_tile_pairs(tile: pa.RecordBatch) -> list:
        nodes, overlaps, unions = _pairwise_overlaps(tile)
        left, right = np.nonzero(np.triu(100 * overlaps >= scheme.percent * unions, 1))
        return [
            nodes.take(left),
            nodes.take(right),
            overlaps[left, right] / unions[left, right],
        ]

    with Scratch() as scratch:
        _, _, candidate_sets = _deduplicate_shingle_sets(
            docs, scheme, doc_id, text, scratch
        )
        tiles = assign_all_pairs_tiles(
            add_block_counts(
                _candidate_groups(candidate_sets, scheme, scratch), scratch
            )
        )
        edges = _compare_sets(
            tiles,
            candidate_sets,
            find_tile_pairs,
            _link_schema(candidate_sets).add("similarity", "double"),
            scratch,
        ).distinct()
        pairs = edges.select(
            F.col("low.id").alias("left_id"),
            F.col("high.id").alias("right_id"),
            "similarity",
        )
        return scratch.keep(scratch.table(pairs, "pairs"))


def drop_near_duplicates(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the minimum id from each :func:`similarity_classes` cluster, preserving all columns.

    Exact duplicate rows are also reduced to one. Null ids sort last.
    """
    doc_key = F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("text"),
    )
    key_col = unique_column_name(docs, "_identity")
    count_col = unique_column_name(docs, "_copies")
    keyed_docs = docs.withColumn(key_col, doc_key)
    clusters = similarity_classes(keyed_docs, scheme, key_col, text)
    root_counts = clusters.groupBy(key_col).agg(
        F.count_if(F.col(key_col) == F.col("component_id")).alias(count_col)
    )
    duplicates = materialize(root_counts.where(F.col(count_col) != 1), "duplicates")
    deduplicated = join_document_results(keyed_docs, duplicates, key_col, "anti")
    repeated_roots = duplicates.where(F.col(count_col) > 1)
    if not repeated_roots.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_document_results(
                keyed_docs, repeated_roots, key_col, "semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def _deduplicate_shingle_sets(
    docs: DataFrame, scheme: PartEnum, doc_id: str, text: str, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return tables of each row's set digest, the distinct sets, and the candidate sets that may have a match."""
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    set_hash = F.xxhash64("digest").alias("holder")
    unique_id = F.monotonically_increasing_id()
    is_eligible = F.col("id").isNotNull() & (F.col("n_shingles") > 0)

    # A match must contain ``percent`` percent of a set's shingles. Sampling part of the hash space
    # usually finds enough shingles exclusive to the set to prove that it has no match.
    sampled = scratch.table(
        _with_shingle_sets(texts, scheme, min(1.0, (100 - scheme.percent) / 60)),
        "slices",
    )
    exclusive_counts = _count_exclusive_shingles(
        sampled.where(is_eligible).select(
            set_hash, F.explode("shingles").alias("shingle")
        ),
        scratch,
    )

    # Give each ineligible row a unique digest to avoid skew on a single join key.
    digest = F.when(is_eligible, F.col("digest")).otherwise(
        F.col("row").cast("string").cast("binary")
    )
    doc_digests = scratch.table(
        sampled.drop("shingles")
        .withColumn("row", unique_id)
        .withColumn("digest", digest),
        "rows",
    )
    scratch.free(sampled)
    distinct_sets = doc_digests.where(is_eligible).groupBy("digest", "n_shingles")
    distinct_sets = distinct_sets.agg(
        F.min("id").alias("id"), F.count("*").alias("size"), set_hash
    )
    distinct_sets = scratch.table(distinct_sets.withColumn("key", unique_id), "sets")

    can_match = 100 * (
        F.col("n_shingles") - F.coalesce("own", F.lit(0))
    ) >= scheme.percent * F.col("n_shingles")
    candidates = distinct_sets.join(exclusive_counts, "holder", "left").where(can_match)
    candidates = scratch.table(candidates.select("id", "digest", "key"), "suspects")
    candidate_sets = _with_shingle_sets(
        join_document_results(texts, candidates.select("id"), "id", "semi"), scheme
    )
    candidate_sets = candidate_sets.dropDuplicates(["id", "digest"]).join(
        candidates, ["id", "digest"]
    )
    return (
        doc_digests,
        distinct_sets,
        scratch.table(
            candidate_sets.select(
                "key", F.struct("id", "key").alias("node"), "shingles"
            ),
            "shingles",
        ),
    )


def _count_exclusive_shingles(set_shingles: DataFrame, scratch: Scratch) -> DataFrame:
    """Count the shingles exclusive to each set (``holder``). This is the largest shuffle, so it runs in three passes."""
    counts = []
    for bucket in range(3):
        by_shingle = set_shingles.where(F.pmod("shingle", 3) == bucket).groupBy(
            "shingle"
        )
        exclusive = by_shingle.agg(
            F.min("holder").alias("holder"), F.max("holder").alias("last")
        ).where("holder = last")
        counts.append(
            scratch.table(exclusive.groupBy("holder").count(), "own-shingles")
        )
    return (
        reduce(DataFrame.union, counts)
        .groupBy("holder")
        .agg(F.sum("count").alias("own"))
    )


def _with_shingle_sets(
    texts: DataFrame, scheme: PartEnum, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace the text with its shingle set's digest, size, and shingles in ``sample_fraction`` of the hash space."""

    def compute_shingle_columns(chunk: pa.Array) -> list:
        shingle_sets = scheme.shingle_sets(chunk)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        in_sample = (shingles & 1023) < 1024 * sample_fraction
        digests = [hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets]
        return [
            digests,
            sizes,
            to_lists(
                shingles[in_sample],
                lengths_to_offsets(sums(in_sample, lengths_to_offsets(sizes))),
            ),
        ]

    return annotate(
        texts,
        "text",
        "digest binary, n_shingles long, shingles array<long>",
        compute_shingle_columns,
    ).drop("text")


def _candidate_groups(
    candidate_sets: DataFrame, scheme: PartEnum, scratch: Scratch
) -> DataFrame:
    """Build candidate groups such that every pair of similar sets shares at least one group.

    All sets prune signatures in the same order, most frequent first, so two similar sets both keep
    their rarest shared signature. Signatures with the same minimum set key form a single group, which
    avoids comparing near-duplicates once per signature.
    """

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, (shingles, offsets) = batch["key"].to_pylist(), from_lists(
                batch["shingles"]
            )
            keyed_sets = list(zip(keys, np.split(shingles, offsets[1:-1])))
            for chunk_slice in split_by_size(np.diff(offsets), _BLOCK_SHINGLES):
                signature_rows = [
                    (
                        key,
                        band,
                        scheme.spare(len(hashes), band),
                        scheme.signatures(hashes, band),
                    )
                    for key, hashes in keyed_sets[chunk_slice]
                    for band in scheme.bands(len(hashes))
                ]
                yield pa.record_batch(
                    list(map(pa.array, zip(*signature_rows))),
                    ["key", "band", "spare", "signatures"],
                )

    signatures = candidate_sets.select("key", "shingles").mapInArrow(
        compute_signatures, "key long, band long, spare long, signatures array<long>"
    )
    signatures = signatures.select(
        "key", "band", "spare", F.explode("signatures").alias("signature")
    )
    signature_stats = signatures.groupBy("signature").agg(
        F.count("*").alias("size"), F.min("key").alias("group")
    )
    shared_signatures = scratch.table(signature_stats.where("size > 1"), "signatures")

    # Signatures with the same group and frequency are adjacent in pruning order, so only their count is needed.
    grouped = salted_join(
        signatures, shared_signatures, "signature", spread_by="key"
    ).groupBy("key", "band", "spare", "size", "group")
    running_count = F.sum("count").over(
        Window.partitionBy("key", "band").orderBy(F.desc("size"), "group")
    )
    retained_signatures = (
        grouped.count().withColumn("reached", running_count).where("reached > spare")
    )
    block_fraction = F.least(
        F.greatest(F.min("band") / _BLOCK_SHINGLES, F.lit(1 / _BLOCK_SETS)), F.lit(0.5)
    )
    members = scratch.table(
        retained_signatures.groupBy("group", "key").agg(block_fraction.alias("share")),
        "candidates",
    )
    scratch.free(shared_signatures)
    return members.withColumn("settled", F.lit(False))


def _connect(
    members: DataFrame, candidate_sets: DataFrame, scheme: PartEnum, scratch: Scratch
) -> DataFrame:
    """Compute connected components, returned as edges from each component's minimum node to its other nodes.

    The first pass fully resolves single-block groups and connects most members of larger groups. The
    second compares members outside their group's largest component against the whole group.
    """

    def connect_tile(tile: pa.RecordBatch) -> list:
        nodes, overlaps, unions = _pairwise_overlaps(tile)
        return [
            nodes.take(endpoints)
            for endpoints in spanning_forest_edges(
                100 * overlaps >= scheme.percent * unions
            )
        ]

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _compare_sets(
            tiles, candidate_sets, connect_tile, _link_schema(candidate_sets), scratch
        )

    blocked_members = scratch.table(add_block_counts(members, scratch), "blocks")
    roots = component_roots(
        scratch.table(
            find_edges(assign_random_tiles(blocked_members, deals=2)).distinct(),
            "links",
        )
    )
    multi_block_members = blocked_members.where("blocks > 1")
    if multi_block_members.isEmpty():
        return roots

    root_lookup = roots.select(
        F.col("high.key").alias("key"), F.col("low.key").alias("root")
    )
    member_roots = multi_block_members.join(root_lookup, "key", "left").selectExpr(
        "group", "key", "share", "coalesce(root, key) AS root"
    )
    member_roots = scratch.table(member_roots, "placed")
    component_sizes = member_roots.groupBy("group", "root").count().groupBy("group")
    largest_components = component_sizes.agg(
        F.max(F.struct("count", "root"))["root"].alias("core"),
        F.sum("count").alias("size"),
    )
    flagged_members = salted_join(
        member_roots,
        scratch.table(largest_components, "cores"),
        "group",
        spread_by="key",
    )
    flagged_members = scratch.table(
        flagged_members.select(
            "group", "key", "share", F.expr("root = core AS settled")
        ),
        "outsiders",
    )
    remaining_edges = find_edges(
        assign_all_pairs_tiles(add_block_counts(flagged_members, scratch))
    )
    return component_roots(
        scratch.table(roots.unionByName(remaining_edges).distinct(), "links")
    )


def _compare_sets(
    tiles: DataFrame,
    candidate_sets: DataFrame,
    compare: Callable[[pa.RecordBatch], list],
    schema: StructType,
    scratch: Scratch,
) -> DataFrame:
    """Apply ``compare`` to every tile and union the results.

    Each set is replicated to all its tiles, and the replication factor grows with the corpus. Tiles are therefore
    processed in passes of about one copy per set, with each pass's shuffle files removed before the next begins.
    """
    assignments = scratch.table(
        tiles.select("key", F.explode("tiles").alias("tile")), "places"
    )
    pass_count = max(
        1, math.ceil(assignments.count() / max(candidate_sets.count(), _MIN_TURN_SETS))
    )
    can_broadcast = fits_broadcast(assignments)

    def compare_pass(pass_id: int) -> DataFrame:
        pass_tiles = assignments.where(F.pmod("tile", pass_count) == pass_id).select(
            "key", F.array("tile").alias("tiles")
        )
        return compare_tiles(
            candidate_sets.join(
                F.broadcast(pass_tiles) if can_broadcast else pass_tiles, "key"
            ),
            compare,
            schema,
        )

    materialized_results = [
        scratch.table(compare_pass(pass_id), "found")
        for pass_id in range(1, pass_count)
    ]
    return reduce(DataFrame.union, materialized_results, compare_pass(0))


def _link_schema(candidate_sets: DataFrame) -> StructType:
    node_type = candidate_sets.schema["node"].dataType
    return StructType().add("low", node_type).add("high", node_type)


def _pairwise_overlaps(tile: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a tile's nodes in ascending order, with the pairwise intersection and union sizes of their sets."""
    tile = tile.take(_struct_sort_indices(tile["node"]))
    shingles, offsets = from_lists(tile["shingles"])
    codes, _ = pd.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = parent_indices(offsets)[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    column_count = int(is_shared.sum())
    chunk_width = _MATRIX_CELLS // len(tile)
    overlaps = np.zeros((len(tile), len(tile)), np.int64)
    for chunk_start in range(0, column_count, chunk_width):
        in_chunk = (chunk_start <= columns) & (columns < chunk_start + chunk_width)
        incidence_matrix = np.zeros(
            (len(tile), min(chunk_width, column_count - chunk_start)), np.float32
        )
        incidence_matrix[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        overlaps += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
    sizes = np.diff(offsets)
    np.fill_diagonal(overlaps, sizes)
    return tile["node"], overlaps, sizes[:, None] + sizes - overlaps


def _struct_sort_indices(nodes: pa.Array) -> pa.Array:
    """Return the indices that sort a struct array in the same order as Spark."""
    fields = pa.table({"node": nodes})
    while any(pa.types.is_struct(data_type) for data_type in fields.schema.types):
        fields = fields.flatten()
    return pc.sort_indices(
        fields,
        [(name, "ascending") for name in fields.schema.names],
        null_placement="at_start",
    )
