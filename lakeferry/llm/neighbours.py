"""Exact top-k search by inner product, as a k-nearest-neighbour join over Voronoi cells (Lu et al., 2012).

An extra coordinate maps all data vectors onto the unit sphere, and queries are normalised onto its equator. In that
space the largest inner products are the smallest distances, so candidates can be pruned with the triangle inequality.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    row_number,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from lakeferry.functions.frames import create_empty_df
from lakeferry.llm.arrays import lengths_to_offsets, runs, mix64
from lakeferry.llm.steps import Steps, stored

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
# ``overflow`` is 1 for a score above the int64 range, -1 for a score below it, and 0 otherwise.
SCORES_SCHEMA = "query_id long, vec_id long, overflow long, score long"

# Dtypes for computing inner products, fastest first, and the squared norms below which the first two are exact.
SCORE_DTYPES = (np.float64, np.int64, object)
EXACT_DTYPE_LIMITS = (2.0**52, 2.0**62)
# Bounds are widened by this tolerance so that floating-point error never prunes a neighbour or a tie.
DISTANCE_TOLERANCE = 1e-6
# Number of nearby cells whose innermost rows are used to bound a query's k-th nearest distance.
NUM_NEAREST_CELLS = 16
ROW_BATCH_SIZE = 1024
REPLICA_BATCH_SIZE = 16_384
SCORE_BATCH_SIZE = 2_000_000
# Size limit for each side of a tile (queries and data).
TILE_SIDE_BYTES = 32 << 20
# Each data slice emits k rows per query, so the minimum slice size is this multiple of k.
ROWS_PER_RESULT = 100


def quantise(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component, as doubles so that large values do not overflow."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled)).otherwise(scaled)

    return transform(vector, quantise_component)


@dataclass(frozen=True)
class SphericalSpace:
    """The space in which distances are computed; ``radius`` is the largest norm of any data vector."""

    dimensions: int
    radius: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Return a matrix with one row per vector, zero-padding shorter vectors."""
        components = vectors.flatten().to_numpy()
        rows = np.zeros((len(vectors), self.dimensions), components.dtype)
        rows[runs(pc.list_value_length(vectors).to_numpy())] = components
        return rows

    def points(self, vectors: pa.Array, is_query: np.ndarray) -> np.ndarray:
        rows = self.matrix(vectors).astype(float)
        norms = np.linalg.norm(rows, axis=1)
        rows /= np.maximum(np.where(is_query, norms, self.radius), 1)[:, None]
        extra_coord = np.sqrt(np.maximum(1 - (rows**2).sum(axis=1), 0))
        return np.column_stack([rows, np.where(is_query, 0, extra_coord)])


class TileRouting(NamedTuple):
    """Routing table that assigns rows to tiles. Its size depends only on the number of pivots.

    Nearby query cells form a region. A region's queries are hash-partitioned into groups and its candidate data rows
    into slices. Each tile pairs one group with one slice.
    """

    region_of: np.ndarray  # region index per cell
    nearest_needed: (
        np.ndarray
    )  # per cell and region: data closer than this to the cell's pivot is pruned
    groups: np.ndarray  # number of query groups per region
    slices: np.ndarray  # number of data slices per region


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    max_pivots: int = 1024,
    group_queries: int | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Return up to ``k`` data rows with the highest inner product per query, breaking ties by smaller ``vec_id``.

    Both inputs have ``vec_id`` and an array ``vector`` of whole numbers, stored as integers or doubles. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. It is exact for any choice of pivots, which only affect
    how much data is replicated. Vectors may be arbitrarily large; the job fails only if a returned score overflows a
    long.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored. The result
    is empty if either input is empty.

    :param max_pivots: limits the size of the sample and the summaries that are collected and broadcast.
    :param group_queries: approximate number of queries per task; larger cells are split. A data row is replicated at
        most once per group, so the default is as many queries as fit in ``TILE_SIDE_BYTES``.
    :param slice_rows: approximate number of data rows per task. Defaults to as many as fit in ``TILE_SIDE_BYTES``, or
        fewer to keep all tasks busy.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = data.sparkSession
    with Steps(spark) as steps:
        element_types = (
            df.schema["vector"].dataType.elementType for df in (queries, data)
        )
        kind = (
            "array<long>"
            if all(isinstance(dtype, IntegralType) for dtype in element_types)
            else "array<double>"
        )
        rows = steps.store(
            _filter_valid_vectors(queries, kind, True).unionByName(
                _filter_valid_vectors(data, kind, False)
            )
        )
        is_data = ~col("is_query")
        n_queries, n_data, dimensions, max_squared_norm = rows.agg(
            count_if("is_query"),
            count_if(is_data),
            F.max(F.size("vector")),
            F.max(when(is_data, col("norm"))),
        ).first()
        if not n_queries or not n_data:
            return create_empty_df(spark, StructType.fromDDL(RESULT_SCHEMA))

        space = SphericalSpace(dimensions, math.sqrt(max_squared_norm))
        sample_df = (
            rows.filter(is_data)
            .orderBy(xxhash64("vec_id"))
            .limit(min(max_pivots, math.isqrt(n_data)))
        )
        vectors = sample_df.select("vector").toArrow()["vector"].combine_chunks()
        pivots = space.points(vectors, np.zeros(len(vectors), bool))
        assigned_df = steps.store(_assign_cells(rows, space, pivots))

        max_rows = TILE_SIDE_BYTES // (8 * (dimensions + 4)) + 1
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        group_queries = group_queries or max_rows
        rows_per_task = math.ceil(
            n_data * math.ceil(n_queries / group_queries) / n_tasks
        )
        slice_rows = slice_rows or min(
            max_rows, max(rows_per_task, ROWS_PER_RESULT * k)
        )
        routes = _plan_tile_routing(
            assigned_df,
            space,
            pivots,
            min(k, n_data) + exclude_own_id,
            group_queries,
            slice_rows,
        )
        tile_top_k_df = (
            _with_tiles(assigned_df, routes)
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _compute_tile_top_k(tile, space, k, exclude_own_id),
                SCORES_SCHEMA,
            )
        )
        window = Window.partitionBy("query_id").orderBy(
            desc("overflow"), desc("score"), "vec_id"
        )
        top_k_df = tile_top_k_df.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= k
        )
        score_expr = "IF(overflow = 0, score, raise_error('a score of ' || query_id || ' fits no long')) AS score"
        return stored(top_k_df.selectExpr("query_id", "rank", "vec_id", score_expr))


def _filter_valid_vectors(rows: DataFrame, kind: str, is_query: bool) -> DataFrame:
    """Drop invalid rows, deduplicate by ``vec_id``, and add ``is_query`` and the squared norm as ``norm``."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        rows.select(col("vec_id").cast("long"), col("vector").cast(kind))
        .filter(
            "vec_id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
        )
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .select(
            "vec_id",
            "vector",
            lit(is_query).alias("is_query"),
            squared_norm.alias("norm"),
        )
    )


def _row_schema_ddl(rows: DataFrame) -> str:
    return f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}, is_query boolean"


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, ROW_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), ROW_BATCH_SIZE)
    )


def _assign_cells(
    rows: DataFrame, space: SphericalSpace, pivots: np.ndarray
) -> DataFrame:
    """Add each row's nearest pivot as ``cell`` and the distance to it as ``distance``."""
    pivots_bc = rows.sparkSession.sparkContext.broadcast(pivots)

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            distances = _pairwise_distances(
                space.points(batch["vector"], batch["is_query"].to_numpy(False)),
                pivots_bc.value,
            )
            yield batch.append_column(
                "cell", pa.array(distances.argmin(axis=1))
            ).append_column("distance", pa.array(distances.min(axis=1)))

    schema = f"{_row_schema_ddl(rows)}, cell long, distance double"
    return rows.select("vec_id", "vector", "is_query").mapInArrow(
        assign_batches, schema
    )


def _plan_tile_routing(
    placed: DataFrame,
    space: SphericalSpace,
    pivots: np.ndarray,
    k: int,
    group_queries: int,
    slice_rows: int,
) -> TileRouting:
    """Build the routing table from each cell's size, its radius, and the ``k`` data rows closest to its pivot."""
    sizes = np.zeros((2, len(pivots)), np.int64)
    radii = np.zeros((2, len(pivots)))
    cell_stats_df = placed.groupBy("is_query", "cell").agg(
        count("*"), F.max("distance")
    )
    for is_query, cell, size, radius in cell_stats_df.collect():
        sizes[int(is_query), cell], radii[int(is_query), cell] = size, radius
    (data_sizes, query_sizes), (data_radii, _) = sizes, radii
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    innermost_df = (
        placed.filter("NOT is_query")
        .select("cell", "distance", rank.alias("place"))
        .filter(f"place <= {k}")
    )
    cells, distances, ranks = (column.to_numpy() for column in innermost_df.toArrow())
    inner_distances = np.full((len(pivots), k), np.inf)
    inner_distances[cells, ranks - 1] = distances

    pruning_bounds = _compute_pruning_bounds(
        placed.filter("is_query"), space, pivots, inner_distances
    )
    region_of = np.zeros(len(pivots), np.int64)
    region_bounds = []
    region_sizes = []
    for cell in _order_cells_by_proximity(
        _pairwise_distances(pivots, pivots), np.flatnonzero(query_sizes)
    ):
        cell_bounds = pruning_bounds[cell] - DISTANCE_TOLERANCE
        if region_sizes and region_sizes[-1] + query_sizes[cell] <= group_queries:
            region_bounds[-1] = np.minimum(region_bounds[-1], cell_bounds)
            region_sizes[-1] += query_sizes[cell]
        else:
            region_bounds.append(cell_bounds)
            region_sizes.append(query_sizes[cell])
        region_of[cell] = len(region_sizes) - 1

    min_distances = np.stack(region_bounds, axis=1)
    max_candidates = data_sizes @ (min_distances <= data_radii[:, None])
    n_groups = -(-np.array(region_sizes) // group_queries)
    n_slices = np.maximum(-(-max_candidates // slice_rows), 1)
    return TileRouting(region_of, min_distances, n_groups, n_slices)


def _compute_pruning_bounds(
    queries: DataFrame,
    space: SphericalSpace,
    pivots: np.ndarray,
    inner_distances: np.ndarray,
) -> np.ndarray:
    """Return, per query cell and data cell, the minimum distance from its pivot at which a data row is a candidate.

    Each query has k data rows within its ``search_radius``, so rows that must be farther away are pruned. Bounds use
    each query's own distances to the pivots: a cell's radius would be too loose, since queries lie far from all data.
    """
    summary_bc, (n_cells, k) = (
        queries.sparkSession.sparkContext.broadcast((pivots, inner_distances)),
        inner_distances.shape,
    )

    def compute_partition_bounds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (pivot_points, cell_distances), min_bounds = summary_bc.value, np.full(
            (n_cells, n_cells), np.inf
        )
        for batch in _split_batches(batches):
            distances = _pairwise_distances(
                space.points(batch["vector"], np.ones(len(batch), bool)), pivot_points
            )
            nearest = distances.argsort(axis=1)[:, :NUM_NEAREST_CELLS]
            upper_bounds = (
                np.take_along_axis(distances, nearest, axis=1)[:, :, None]
                + cell_distances[nearest]
            )
            search_radius = np.partition(
                upper_bounds.reshape(len(batch), -1), k - 1, axis=1
            )[:, k - 1, None]
            np.minimum.at(
                min_bounds, batch["cell"].to_numpy(), distances - search_radius
            )
        pairs = np.flatnonzero(min_bounds < np.inf)
        yield pa.record_batch({"pair": pairs, "distance": min_bounds.flat[pairs]})

    bounds_df = queries.select("vector", "cell").mapInArrow(
        compute_partition_bounds, "pair long, distance double"
    )
    pairs, distances = (
        column.to_numpy()
        for column in bounds_df.groupBy("pair").min("distance").toArrow()
    )
    bounds = np.full((n_cells, n_cells), np.inf)
    bounds.flat[pairs] = distances
    return bounds


def _order_cells_by_proximity(between: np.ndarray, cells: np.ndarray) -> Iterator[int]:
    """Yield the cells in greedy nearest-neighbour order, so that cells packed into a region share candidate data."""
    current = cells[0]
    while len(cells):
        current = cells[between[current, cells].argmin()]
        cells = cells[cells != current]
        yield current


def _with_tiles(placed: DataFrame, routes: TileRouting) -> DataFrame:
    """Replicate each query to every slice of its group, and each data row to one slice of every group that needs it."""
    routes_bc = placed.sparkSession.sparkContext.broadcast(tuple(routes))

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region_of, min_distances, n_groups, n_slices = routes_bc.value
        tile_offsets = lengths_to_offsets(n_groups * n_slices)
        for batch in _split_batches(batches):
            is_query = batch["is_query"].to_numpy(False)
            cell = batch["cell"].to_numpy()
            in_region = region_of[cell, None] == np.arange(len(n_groups))
            is_candidate = batch["distance"].to_numpy()[:, None] >= min_distances[cell]
            row_idx, region_idx = np.nonzero(
                np.where(is_query[:, None], in_region, is_candidate)
            )
            id_hash = (
                mix64(batch["vec_id"].to_numpy().view(np.uint64)) >> np.uint64(1)
            ).astype(np.int64)
            offsets = lengths_to_offsets(
                np.where(is_query[row_idx], n_slices[region_idx], n_groups[region_idx])
            )
            for start in range(0, offsets[-1], REPLICA_BATCH_SIZE):
                output_idx = np.arange(
                    start, min(start + REPLICA_BATCH_SIZE, offsets[-1])
                )
                pair_idx = offsets.searchsorted(output_idx, "right") - 1
                row = row_idx[pair_idx]
                region = region_idx[pair_idx]
                replica_idx = output_idx - offsets[pair_idx]
                group_idx = np.where(
                    is_query[row], id_hash[row] % n_groups[region], replica_idx
                )
                slice_idx = np.where(
                    is_query[row], replica_idx, id_hash[row] % n_slices[region]
                )
                tile_ids = pa.array(
                    tile_offsets[region] + group_idx * n_slices[region] + slice_idx
                )
                yield batch.select(["vec_id", "vector", "is_query"]).take(
                    row
                ).append_column("tile", tile_ids)

    return placed.mapInArrow(route_batches, f"{_row_schema_ddl(placed)}, tile long")


def _compute_tile_top_k(
    tile: pa.Table, space: SphericalSpace, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return the tile's top ``k`` data rows for each of its queries."""
    tile = tile.sort_by("vec_id")
    is_query = tile["is_query"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    vectors = space.matrix(tile["vector"].combine_chunks())
    dtype_tiers = np.searchsorted(
        EXACT_DTYPE_LIMITS, np.square(vectors, dtype=float).sum(axis=1), "right"
    )

    results = [np.empty((4, 0), np.int64)]
    for query_tier, data_tier in product(
        np.unique(dtype_tiers[is_query]), np.unique(dtype_tiers[~is_query])
    ):
        masks = is_query & (dtype_tiers == query_tier), ~is_query & (
            dtype_tiers == data_tier
        )
        queries, data = (
            _cast_vectors(vectors[mask], SCORE_DTYPES[max(query_tier, data_tier)])
            for mask in masks
        )
        query_ids, data_ids = (ids[mask] for mask in masks)
        for query_idx, data_idx, scores in _select_top_k(
            queries, data, min(k + exclude_own_id, len(data))
        ):
            overflow = (scores > 2**63 - 1).astype(np.int64) - (scores < -(2**63))
            int64_scores = np.where(overflow, 0, scores).astype(np.int64)
            results.append(
                np.stack(
                    [query_ids[query_idx], data_ids[data_idx], overflow, int64_scores]
                )
            )
    top_k = np.concatenate(results, axis=1)
    if exclude_own_id:
        top_k = top_k[:, top_k[0] != top_k[1]]
    return pa.table(
        dict(
            zip(
                ("query_id", "vec_id", "overflow", "score"), np.ascontiguousarray(top_k)
            )
        )
    )


def _cast_vectors(vectors: np.ndarray, dtype: type) -> np.ndarray:
    return (
        np.frompyfunc(int, 1, 1)(vectors)
        if dtype is object
        else vectors.astype(dtype, copy=False)
    )


def _select_top_k(
    queries: np.ndarray, data: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the query indices, data indices and scores of each query's top ``k`` rows. Ties go to the earlier row."""
    batch_size = max(SCORE_BATCH_SIZE // len(data), 1)
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ data.T
        kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
        above = scores > kth_score
        tied = scores == kth_score
        is_top_k = above | tied & (
            tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
        )
        query_idx, data_idx = np.nonzero(is_top_k)
        yield start + query_idx, data_idx, scores[query_idx, data_idx]
