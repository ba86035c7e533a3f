"""Approximate maximum inner product search using learned partitions.

Vector tables have the columns ``vec_id`` and ``embedding``; any others are ignored. A row is excluded
if its id or vector is null, or its vector is zero or contains a null or non-finite component. Rows
are deduplicated by id, keeping the vector with the lowest hash. Vectors of different lengths are
compared as if zero-padded.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from starwright.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    positions_in_runs,
    ranges,
)
from starwright.llm.routing import Router, train_router
from starwright.llm.tasks import (
    Batches,
    Columns,
    intermediates,
    map_partitions,
    share,
    stored,
)
from starwright.operators.rows import first_per_key, top_k_per_group

logger = logging.getLogger(__name__)

_VECTORS_SCHEMA = "vec_id long, embedding array<double>"
_MATCHES_SCHEMA = "query_id long, vec_id long, score double, partition int"
_QUERIES_PER_MATMUL = 256
_SAMPLE_PER_PARTITION = 256


@dataclass(frozen=True)
class PartitionedIndex:
    """A vector index: the valid vectors with their ``partition``, the trained router and the partition sizes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        """The largest dimensionality among the indexed vectors."""
        return len(self.router.hidden_weights)


def build_index(
    vectors: DataFrame, sample_size: int = 16_384, partitions: int | None = None
) -> PartitionedIndex:
    """Train a router on at most ``sample_size`` vectors and assign every vector to a partition.

    The partition count defaults to half the square root of the vector count, capped so that
    ``sample_size`` allows 256 training examples per partition.
    """
    with intermediates(vectors.sparkSession) as store:
        valid_vectors = store(_clean_vectors(vectors))
        count, dimensions = valid_vectors.agg(
            F.count("*"), F.max(size("embedding"))
        ).first()
        sample = (
            _embedding_matrix(
                _collect_sample(valid_vectors, count, sample_size), dimensions
            )
            if count
            else np.ones((1, 1))
        )
        partitions = partitions or min(
            math.isqrt(count) // 2, sample_size // _SAMPLE_PER_PARTITION
        )
        router = train_router(sample, min(max(partitions, 1), len(sample)))
        router_bc = share(vectors.sparkSession, router)

        def assign_partitions(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield *batch.columns, router_bc.value.logits(
                    _embedding_matrix(batch, dimensions)
                ).argmax(axis=1)

        rows = stored(
            map_partitions(
                valid_vectors, assign_partitions, f"{_VECTORS_SCHEMA}, partition int"
            ),
            "vector-index",
        )
    return PartitionedIndex(
        rows, router, _partition_sizes(rows, len(router.output_biases))
    )


def nearest_neighbours(
    index: PartitionedIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    calibration_queries: int = 256,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate top ``k`` neighbours.

    Each query probes its most probable partitions. The probe count is calibrated to reach the target
    ``recall`` on a sample of queries, measured against brute-force search, and increases if the probed
    partitions contain too few rows. Candidates are ranked by exact inner product in double precision,
    with ties broken by lowest id. A query never matches the row with its own id. The result is empty
    if there are no queries or no indexed rows.

    To handle skew, a partition's indexed rows and queries are both split into blocks of about
    ``tile_rows``, and each task compares one row block with one query block.
    """
    with intermediates(queries.sparkSession) as store:
        queries = store(_clean_vectors(queries))
        recall_curve = recall_by_probes(
            index, _collect_sample(queries, queries.count(), calibration_queries), k
        )
        num_probes = int(np.searchsorted(recall_curve, recall)) + 1
        logger.info(
            "probing %d of %d partitions for a recall of %.3f",
            num_probes,
            len(recall_curve),
            recall_curve[num_probes - 1],
        )
        routes = stored(_route_queries(index, queries, num_probes, k), "routes")
    probes = routes.select("vec_id", "embedding", explode("route").alias("partition"))
    num_row_blocks = _block_count(index.sizes, tile_rows)
    dimensions = index.dimensions
    num_query_blocks = _block_count(
        _partition_sizes(probes, len(recall_curve)), tile_rows
    )
    tile_keys = ["partition", "row_block", "query_block"]
    probes = probes.withColumns(
        {
            "query_block": _assign_block(num_query_blocks),
            "row_block": _explode_blocks(num_row_blocks),
        }
    )
    rows = index.rows.withColumns(
        {
            "row_block": _assign_block(num_row_blocks),
            "query_block": _explode_blocks(num_query_blocks),
        }
    )

    def search_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _top_k_matches(query_block, row_block, dimensions, k)

    matches = (
        probes.groupBy(*tile_keys)
        .cogroup(rows.groupBy(*tile_keys))
        .applyInArrow(search_tile, _MATCHES_SCHEMA)
    )
    return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def recall_by_probes(index: PartitionedIndex, queries: pa.Table, k: int) -> np.ndarray:
    """Return a query sample's recall after probing 1, 2, ... partitions, relative to brute-force search."""
    queries_bc = share(index.rows.sparkSession, queries)
    dimensions = index.dimensions

    def search(batches: Batches) -> Batches:
        for batch in batches:
            yield from _top_k_matches(
                queries_bc.value, batch, dimensions, k
            ).to_batches()

    ground_truth = (
        _rank_top_k(index.rows.mapInArrow(search, _MATCHES_SCHEMA), k)
        .select("query_id", "partition")
        .collect()
    )
    probe_ranks = np.argsort(
        np.argsort(
            -index.router.logits(_embedding_matrix(queries, dimensions)), axis=1
        ),
        axis=1,
    )
    ranks_by_query = dict(zip(queries["vec_id"].to_pylist(), probe_ranks))
    hit_ranks = [
        ranks_by_query[query_id][partition] for query_id, partition in ground_truth
    ] or [0]
    return np.cumsum(np.bincount(hit_ranks, minlength=len(index.sizes))) / len(
        hit_ranks
    )


def _route_queries(
    index: PartitionedIndex, queries: DataFrame, num_probes: int, k: int
) -> DataFrame:
    """Add ``route``: each query's top ``num_probes`` partitions, extended to cover more than ``k`` rows."""
    router_bc = share(queries.sparkSession, index.router)
    dimensions = index.dimensions
    sizes = index.sizes

    def route_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            order = np.argsort(
                -router_bc.value.logits(_embedding_matrix(batch, dimensions)), axis=1
            )
            preceding_rows = np.cumsum(sizes[order], axis=1) - sizes[order]
            probe_mask = (
                (np.arange(len(sizes)) < num_probes) | (preceding_rows <= k)
            ) & (sizes[order] > 0)
            offsets = lengths_to_offsets(probe_mask.sum(axis=1))
            yield *batch.columns, pa.LargeListArray.from_arrays(
                offsets, order[probe_mask]
            )

    return map_partitions(
        queries, route_batches, f"{_VECTORS_SCHEMA}, route array<int>"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    df = df.filter(
        isnotnull("vec_id")
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    return first_per_key(df, ["vec_id"], [xxhash64("embedding")])


def _collect_sample(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    sample_key = xxhash64("vec_id") / 2.0**64 + 0.5
    return (
        df.filter(sample_key <= (1.1 * sample_size + 20) / max(row_count, 1))
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )


def _partition_sizes(df: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(partitions)])


def _block_count(sizes: np.ndarray, tile_rows: int) -> Column:
    return lit((sizes // tile_rows + 1).tolist())[col("partition")]


def _assign_block(num_blocks: Column) -> Column:
    return pmod(F.hash("vec_id"), num_blocks)


def _explode_blocks(num_blocks: Column) -> Column:
    return explode(sequence(lit(0), num_blocks - 1))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)


def _embedding_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    embeddings = pa.table(rows)["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), lengths.max(initial=dimensions)))
    matrix[parent_indices(lengths), ranges(0, lengths)] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _top_k_matches(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, dimensions: int, k: int
) -> pa.Table:
    """Return the top ``k`` rows by inner product for each query.

    Rounding in a matrix product varies by position, so it is only used to shortlist candidates. Final
    scores are summed one dimension at a time, so that identical vectors get identical scores.
    """
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_vectors = _embedding_matrix(queries, dimensions)
    row_vectors = _embedding_matrix(rows, dimensions)
    query_idx, row_idx = _shortlist_candidates(
        query_ids, query_vectors, row_ids, row_vectors, k
    )
    scores = np.zeros(len(query_idx))
    for query_values, row_values in zip(query_vectors.T, row_vectors.T):
        scores += query_values[query_idx] * row_values[row_idx]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_k = order[positions_in_runs(query_idx[order]) < k]
    columns = [
        query_ids[query_idx[top_k]],
        row_ids[row_idx[top_k]],
        scores[top_k],
        rows["partition"].take(row_idx[top_k]),
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score", "partition"])


def _shortlist_candidates(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    row_ids: np.ndarray,
    row_vectors: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the query and row indices of the pairs scoring within rounding error of a query's top ``k``."""
    # Among duplicate vectors, only those with the lowest ids can reach the top k.
    duplicate_groups = np.unique(row_vectors, axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((row_ids, duplicate_groups))
    eligible = order[positions_in_runs(duplicate_groups[order]) <= k]
    row_vectors = row_vectors[eligible]
    pairs = [np.zeros((2, 0), np.int64)]
    for start in range(
        0, len(query_vectors) if len(eligible) else 0, _QUERIES_PER_MATMUL
    ):
        query_slice = slice(start, start + _QUERIES_PER_MATMUL)
        not_self = query_ids[query_slice, None] != row_ids[eligible]
        approx_scores = np.where(
            not_self, query_vectors[query_slice] @ row_vectors.T, -np.inf
        )
        kth = max(len(eligible) - k, 0)
        tolerance = (
            1e-12
            * np.abs(query_vectors[query_slice]).sum(axis=1)
            * np.abs(row_vectors).max()
        )
        min_scores = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        query_idx, row_idx = np.nonzero(
            not_self & (approx_scores >= min_scores[:, None])
        )
        pairs.append(np.array([start + query_idx, eligible[row_idx]]))
    return np.hstack(pairs)
