"""Exact top-k inner product search using an index of distances to pivots.

Each vector is keyed by its nearest pivot and its distance to it, and the table is range-partitioned
and sorted on that key. The vectors of one pivot in one partition form a *zone*, a spherical shell
that is stored as a sequence of thinner *annuli*. By the triangle inequality no vector of an annulus
is closer to a query than the difference of their distances to the pivot, which bounds its score.

A query first searches its most promising zone, its *home*. The k-th score found there becomes its
pruning threshold (``floor``): other zones, and the annuli within them, are searched only if their
upper bound meets it. Queries are batched by home zone, so each block is routed to few zones and
stays dense. The speedup depends on how clustered the vectors are; the result is always exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    floor,
    forall,
    lit,
    row_number,
    spark_partition_id,
    transform,
    when,
)

from ratecraft.llm.arrays import run_start_mask, to_matrix
from ratecraft.llm.frames import SAMPLE_ORDER, bounded_sample, broadcast_model, store
from ratecraft.sources.scratch import materialize, materialize_and_measure, release

ANNULUS_ROWS = 256
SEGMENT_ROWS = 8 * ANNULUS_ROWS
QUERY_BLOCK_ROWS = 1024
PIVOT_PASSES = 8
LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Bounds are computed in doubles and widened by this fraction, far more than their rounding error.
BOUND_TOLERANCE = 1e-6


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Map each component x to floor(scale * x); null if any is null, non-finite or beyond int64."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    in_range = forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return when(in_range, transform(scaled, lambda x: floor(x)))


class ZoneDirectory(NamedTuple):
    """Zone metadata for an index. There are fewer zones than pivots and partitions combined."""

    pivots: np.ndarray
    zone: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def pivot_of(self, zone: np.ndarray | int) -> np.ndarray:
        return self.pivots[zone % len(self.pivots)]

    def homes(self, queries: pa.Array) -> np.ndarray:
        """Return each query's home zone: the innermost zone of its highest-scoring pivot."""
        if not len(self.zone):
            return np.zeros(len(queries), np.int64)
        innermost = self.zone[
            np.unique(self.zone % len(self.pivots), return_index=True)[1]
        ]
        scores = to_matrix(queries, self.pivots.shape[1]) @ self.pivot_of(innermost).T
        return innermost[scores.argmax(axis=1)]


@dataclass(frozen=True)
class PivotIndex:
    """A vector index: ``segments`` of a few annuli each in shared storage, plus zone metadata.

    Vectors and queries are rows of ``vec_id`` and an integer ``vector``. Rows missing either
    are dropped, other columns are ignored, and shorter vectors are zero-padded.
    """

    segments: DataFrame
    zones: Broadcast

    @classmethod
    def build(
        cls, vectors: DataFrame, max_pivots: int = 1024, sample_size: int = 8192
    ) -> "PivotIndex":
        """Index every row. Only the pivots come from a sample, of at most ``sample_size`` rows."""
        vectors = _filter_valid_vectors(vectors)
        num_rows, dim = vectors.agg(count("*"), F.max(F.size("vector"))).first()
        sample = bounded_sample(vectors, ["vec_id"], sample_size).orderBy(SAMPLE_ORDER)
        points = to_matrix(sample.limit(sample_size).toArrow()["vector"], dim or 1)
        pivots = _cluster_centres(
            points.astype(float), min(max_pivots, math.isqrt(num_rows) // 4 + 1)
        )

        keyed_schema = (
            "vec_id bigint, pivot bigint, distance double, length double, vector binary"
        )
        keyed = materialize(
            vectors.mapInArrow(
                lambda batches: _assign_pivots(batches, pivots), keyed_schema
            )
        )
        # Include the id in the key to avoid skew: many identical vectors still spread across zones.
        sort_keys = ["pivot", "distance", "vec_id"]
        segments = store(
            keyed.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn(
                "zone", spark_partition_id().cast("long") * len(pivots) + col("pivot")
            )
            .mapInArrow(
                _build_segments,
                "zone bigint, inner double, outer double, longest double, "
                "ids binary, vectors binary",
            )
        )
        release(keyed)
        extents = segments.groupBy("zone").agg(
            F.min("inner"), F.max("outer"), F.max("longest")
        )
        columns = extents.toArrow().sort_by("zone").columns
        zones = ZoneDirectory(pivots, *(column.to_numpy() for column in columns))
        return cls(segments, broadcast_model(vectors.sparkSession, zones))

    def search(
        self, queries: DataFrame, k: int = 10, skip_own_id: bool = True
    ) -> DataFrame:
        """Return each query's top ``k`` inner products as ``query_id, rank, vec_id, score``.

        Ties go to the smaller ``vec_id``. Queries are deduplicated by id, a duplicate vector
        may be returned once per row, and scores that overflow are clamped to the int64 range.
        """
        zones = self.zones

        def find_home_zones(vectors: pa.Array) -> pa.Array:
            return pa.array(zones.value.homes(vectors))

        queries = _filter_valid_vectors(queries).groupBy(
            col("vec_id").alias("query_id")
        )
        queries = queries.agg(F.max("vector").alias("vector"))
        queries, metrics = materialize_and_measure(
            queries.withColumn("home", arrow_udf(find_home_zones, "long")("vector")),
            count=count("*"),
        )
        num_partitions = metrics["count"] // QUERY_BLOCK_ROWS + 1

        home_blocks = self._send(
            queries.withColumn("floor", lit(LOWEST)), num_partitions, home=True
        )
        home_hits = materialize(
            _top_k_per_query(self._visit(home_blocks, k, skip_own_id), k)
        )
        thresholds = home_hits.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        bounded = queries.join(thresholds, "query_id", "left")
        bounded = bounded.withColumn("floor", coalesce("floor", lit(LOWEST)))
        other_hits = self._visit(
            self._send(bounded, num_partitions, home=False), k, skip_own_id
        )
        return _top_k_per_query(other_hits.unionByName(home_hits.drop("rank")), k)

    def _send(self, queries: DataFrame, num_partitions: int, home: bool) -> DataFrame:
        zones, keys = self.zones, ["home", "query_id"]
        clustered = queries.repartitionByRange(
            num_partitions, *keys
        ).sortWithinPartitions(*keys)
        return clustered.mapInArrow(
            lambda batches: _route_queries(batches, zones.value, home),
            "zone bigint, query_ids binary, floors binary, queries binary",
        )

    def _visit(self, blocks: DataFrame, k: int, skip_own_id: bool) -> DataFrame:
        zones = self.zones
        # Spark cannot estimate the fan-out from routing and must not broadcast the queries.
        return blocks.join(self.segments.hint("merge"), "zone").mapInArrow(
            lambda batches: _search_segments(batches, zones.value, k, skip_own_id),
            "query_id bigint, vec_id bigint, score bigint",
        )


def score_upper_bounds(
    queries: np.ndarray,
    pivots: np.ndarray,
    inner: np.ndarray,
    outer: np.ndarray,
    max_norm: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the score for each query and annulus."""
    queries = queries.astype(float)
    query_norm = np.linalg.norm(queries, axis=1, keepdims=True)
    pivot_distance = _pivot_distances(queries, pivots)
    min_distance = np.maximum(
        0, np.maximum(pivot_distance - outer, inner - pivot_distance)
    )
    squared_norms = query_norm**2 + max_norm**2
    distance_bound = (squared_norms - min_distance**2) / 2
    radius_bound = queries @ pivots.T + query_norm * outer
    bounds = np.minimum(np.minimum(distance_bound, radius_bound), query_norm * max_norm)
    return np.maximum(
        bounds + BOUND_TOLERANCE * (squared_norms + pivot_distance**2 + 1), LOWEST
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k``. Spark also limits before the shuffle, so tasks stay small."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _cluster_centres(points: np.ndarray, max_clusters: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centres = points[:max_clusters]
    for _ in range(PIVOT_PASSES):
        labels = _pivot_distances(points, centres).argmin(axis=1)
        centres = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centres


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _assign_pivots(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in _split_batches(batches, SEGMENT_ROWS):
        vectors = to_matrix(block["vector"], pivots.shape[1])
        distances = _pivot_distances(vectors.astype(float), pivots)
        yield pa.record_batch(
            {
                "vec_id": block["vec_id"],
                "pivot": distances.argmin(axis=1),
                "distance": distances.min(axis=1),
                "length": np.linalg.norm(vectors.astype(float), axis=1),
                "vector": [vector.tobytes() for vector in vectors],
            }
        )


def _build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(run_start_mask(batch["zone"].to_numpy()))
        zone_batches = (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )
        for segment in _split_batches(zone_batches, SEGMENT_ROWS):
            yield pa.record_batch(
                {
                    "zone": segment["zone"][:1],
                    "inner": segment["distance"][:1],
                    "outer": segment["distance"][-1:],
                    "longest": [segment["length"].to_numpy().max()],
                    "ids": [segment["vec_id"].to_numpy().tobytes()],
                    "vectors": [b"".join(segment["vector"].to_pylist())],
                }
            )


def _route_queries(
    batches: Iterator[pa.RecordBatch], zones: ZoneDirectory, home: bool
) -> Iterator[pa.RecordBatch]:
    """Route queries to their home zone, or to all other zones whose bound meets their threshold."""
    for block in _split_batches(batches, QUERY_BLOCK_ROWS):
        if not len(zones.zone):
            continue
        ids, thresholds = block["query_id"].to_numpy(), block["floor"].to_numpy()
        queries = to_matrix(block["vector"], zones.pivots.shape[1])
        route_mask = block["home"].to_numpy()[:, None] == zones.zone
        if not home:
            pivots = zones.pivot_of(zones.zone)
            bounds = score_upper_bounds(
                queries, pivots, zones.inner, zones.outer, zones.longest
            )
            route_mask = ~route_mask & (bounds >= thresholds[:, None])
        for zone, query_mask in zip(zones.zone, route_mask.T):
            if query_mask.any():
                packed = (
                    [values[query_mask].tobytes()]
                    for values in (ids, thresholds, queries)
                )
                yield pa.record_batch(
                    [[zone], *packed], ["zone", "query_ids", "floors", "queries"]
                )


def _search_segments(
    batches: Iterator[pa.RecordBatch], zones: ZoneDirectory, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """For each query block and segment, yield each query's top ``k`` at or above its threshold."""
    for pair in _split_batches(batches, 1):
        query_ids, thresholds, queries, ids, vectors = (
            np.frombuffer(pair[name][0].as_buffer(), np.int64).copy()
            for name in ("query_ids", "floors", "queries", "ids", "vectors")
        )
        queries = queries.reshape(len(query_ids), -1)
        vectors = vectors.reshape(len(ids), -1)
        # Keep k + 1 ids per duplicate vector: ties go to smaller ids, and one may be the query's.
        can_rank = _count_preceding_duplicates(ids, vectors) <= k
        ids, vectors = ids[can_rank], vectors[can_rank]
        pivot = zones.pivot_of(pair["zone"][0].as_py())[None]
        starts = np.arange(0, len(ids), ANNULUS_ROWS)
        radii = np.linalg.norm(vectors - pivot, axis=1)
        inner = np.minimum.reduceat(radii, starts)
        outer = np.maximum.reduceat(radii, starts)
        max_norm = np.maximum.reduceat(
            np.linalg.norm(vectors.astype(float), axis=1), starts
        )
        bounds = score_upper_bounds(queries, pivot, inner, outer, max_norm)

        top_k = np.empty((3, 0), np.int64)
        for annulus in np.argsort(-bounds.mean(axis=0)):
            active = np.flatnonzero(bounds[:, annulus] >= thresholds)
            members = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
            scores = _inner_products(queries[active], vectors[members])
            is_hit = scores >= thresholds[active, None]
            if skip_own_id:
                is_hit &= query_ids[active, None] != ids[members]
            if is_hit.any():
                query, member = np.nonzero(is_hit)
                top_k = np.hstack(
                    [top_k, [active[query], ids[members][member], scores[is_hit]]]
                )
                top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
                rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
                thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
                top_k = top_k[:, rank < k]
        yield pa.record_batch(
            [query_ids[top_k[0]], *top_k[1:]], ["query_id", "vec_id", "score"]
        )


def _count_preceding_duplicates(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each row, count the distinct smaller ids preceding it in its run of identical vectors."""
    continues_run = (vectors[1:] == vectors[:-1]).all(axis=1) & (ids[1:] >= ids[:-1])
    id_count = run_start_mask(ids).cumsum()
    return id_count - np.maximum.accumulate(
        np.where(np.append(False, continues_run), 0, id_count)
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, in doubles if no rounding can occur, otherwise in integers."""
    left = queries.astype(float)
    right = vectors.astype(float)
    scores = left @ right.T
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0) < 2**53:
        return scores.astype(np.int64)
    return np.select(
        [scores >= HIGHEST, scores <= LOWEST], [HIGHEST, LOWEST], queries @ vectors.T
    )
