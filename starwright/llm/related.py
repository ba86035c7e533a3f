"""Find each document's top BM25 neighbour in the corpus and group documents by those links.

The search is exact: every index shard is queried with all terms of every document. Runtime is
quadratic in corpus size, but the work is split into tasks of bounded size and no text is shuffled.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    array_union,
    col,
    element_at,
    floor,
    monotonically_increasing_id,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from starwright.llm.bm25 import BatchIndex, PostingLists, most_frequent_terms
from starwright.llm.ragged import slice_by_size
from starwright.llm.tasks import (
    SMALL_BATCH_CONF,
    Batches,
    Columns,
    byte_lengths,
    coalesce_partitions,
    map_partitions,
    rebatch,
)
from starwright.operators.joins import lookup
from starwright.session import session_settings

Store = Callable[[DataFrame], DataFrame]

# Per-row overhead: every query ranks a whole shard, so even empty documents count towards its size.
ROW_BYTES = 256

_SHARDS_PER_SORT = 8
_SHARDS_PER_TASK = 16
_QUERY_BYTES_PER_TASK = 32 << 20
# Each index row holds a whole shard, so default batch and Parquet page sizes would exhaust memory.
_SINGLE_ROW_FILE_CONF = {"spark.sql.files.maxRecordsPerFile": "1"}
_SINGLE_ROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
}


def find_best_neighbours(
    docs: DataFrame, statistics: Broadcast, shard_bytes: int, materialize: Store
) -> DataFrame:
    """For each ``node``, return the highest-scoring ``neighbour``, using the node's ``text`` as the query.

    Ties go to the lowest node id. A node that shares no terms with any other is its own neighbour.
    """

    def build_shards(batches: Batches) -> Iterator[Columns]:
        for batch in _shard_by_similarity(batches, shard_bytes):
            sorted_batch = batch.sort_by("node")
            postings = PostingLists.of(sorted_batch["text"], statistics.value)
            yield [[pickle.dumps((sorted_batch["node"].to_numpy(), *postings))]]

    shards = map_partitions(
        coalesce_partitions(docs.select("node", "text")), build_shards, "shard binary"
    )
    with session_settings(docs.sparkSession, SMALL_BATCH_CONF | _SINGLE_ROW_FILE_CONF):
        shards = materialize(shards.withColumn("number", monotonically_increasing_id()))
    matches = map_partitions(
        _pair_shards(shards),
        _search_shard_pairs,
        "node long, score float, neighbour long",
    )
    best_neighbour = F.min(struct(-col("score"), "neighbour"))["neighbour"]
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": str(_QUERY_BYTES_PER_TASK),
        "spark.sql.files.openCostInBytes": str(_QUERY_BYTES_PER_TASK // 64),
    }
    with session_settings(
        docs.sparkSession, _SINGLE_ROW_BATCH_CONF | small_partition_conf
    ):
        return materialize(
            matches.groupBy("node").agg(best_neighbour.alias("neighbour"))
        )


def group_linked_nodes(
    edges: DataFrame, group_bytes: int, materialize: Store
) -> DataFrame:
    """Assign each ``node``, whose size is given by ``bytes``, to the same ``group`` as its ``neighbour``.

    Linked nodes form trees. Trees larger than ``group_bytes`` are split in depth-first order to keep
    subtrees together.
    """
    paths = _find_root_paths(edges, materialize)
    path_from_root = reverse(
        F.slice("path", 1, array_position("path", col("root")).cast("int"))
    )
    byte_offset = F.sum("bytes").over(
        Window.partitionBy("root").orderBy(path_from_root)
    ) - col("bytes")
    return paths.select(
        "node", xxhash64("root", floor(byte_offset / group_bytes)).alias("group")
    )


def _find_root_paths(edges: DataFrame, materialize: Store) -> DataFrame:
    """Follow edges by pointer doubling. Every ``path`` ends in a cycle, whose lowest node id is ``root``."""
    paths = materialize(
        edges.select(
            "node", "bytes", array_distinct(array("node", "neighbour")).alias("path")
        )
    )
    while True:
        suffixes = paths.select(col("node").alias("last"), col("path").alias("onward"))
        extended_path = array_union("path", "onward")
        paths = materialize(
            lookup(
                paths.withColumn("last", element_at("path", -1)), suffixes, ["last"]
            ).select(
                "node",
                "bytes",
                extended_path.alias("path"),
                array_min("onward").alias("root"),
                (size(extended_path) > size("path")).alias("grew"),
            )
        )
        if paths.filter("grew").isEmpty():
            return paths


def _shard_by_similarity(batches: Batches, shard_bytes: int) -> Batches:
    """Group texts with similar terms and length into shards, which are faster to search than mixed ones."""
    chunks = rebatch(batches, shard_bytes, ROW_BYTES)
    while buffer := list(islice(chunks, _SHARDS_PER_SORT)):
        sizes = (
            np.concatenate([byte_lengths(chunk["text"]) for chunk in buffer])
            + ROW_BYTES
        )
        order = np.lexsort(
            (
                sizes,
                np.concatenate(
                    [most_frequent_terms(chunk["text"]) for chunk in buffer]
                ),
            )
        )
        split_points = np.cumsum([len(chunk) for chunk in buffer])[:-1]
        for shard_slice in slice_by_size(
            sizes[order], math.ceil(sizes.sum() / len(buffer))
        ):
            masks = np.split(
                np.isin(np.arange(len(sizes)), order[shard_slice]), split_points
            )
            yield pa.concat_batches(
                [chunk.filter(mask) for chunk, mask in zip(buffer, masks)]
            )
        buffer.clear()


def _pair_shards(shards: DataFrame) -> DataFrame:
    """Cross join index shards (``shard``) with query shards (``asking``). Repeats within a task are null."""
    # The lower 33 bits of these ids hold the row number within the partition.
    is_first = monotonically_increasing_id() % (1 << 33) == 0
    # Each task streams its left partition and buffers only its right partition.
    index_shards = shards.select("shard").coalesce(
        max(math.ceil(shards.count() / _SHARDS_PER_TASK), 1)
    )
    index_shards = index_shards.withColumn("first_searched", is_first)
    query_shards = shards.select(
        "number", col("shard").alias("asking"), is_first.alias("first_asking")
    )
    pairs = index_shards.hint("shuffle_replicate_nl").crossJoin(query_shards)
    return pairs.select(
        when(col("first_asking"), col("shard")).alias("shard"),
        "number",
        when(col("first_searched"), col("asking")).alias("asking"),
    )


def _load(shard: bytes) -> tuple[np.ndarray, PostingLists]:
    nodes, *postings = pickle.loads(shard)
    return nodes, PostingLists(*postings)


def _search_shard_pairs(pairs: Batches) -> Iterator[Columns]:
    """Yield the nodes of each query shard with their best score and neighbour across all shard pairs."""
    queries = {}
    results = {}
    current_shard = None
    past_first_shard = False
    for batch in pairs:
        for query_shard_id, query_shard, shard in zip(
            batch["number"].to_pylist(), batch["asking"], batch["shard"]
        ):
            if query_shard_id not in results:
                if past_first_shard:
                    raise RuntimeError(
                        "all asking shards must arrive with the first shard that is searched"
                    )
                nodes, postings = _load(query_shard.as_buffer())
                queries[query_shard_id] = postings.queries()
                results[query_shard_id] = (
                    nodes,
                    np.zeros(len(nodes), np.float32),
                    nodes.copy(),
                )
            if shard.is_valid and (
                current_shard is None or not shard.equals(current_shard)
            ):
                candidates, postings = _load(shard.as_buffer())
                past_first_shard = current_shard is not None
                index = None
                current_shard, index = shard, BatchIndex(postings)
            nodes, top_scores, neighbours = results[query_shard_id]
            scores, matches = index.best_matches(
                queries[query_shard_id], np.array_equal(nodes, candidates), top_scores
            )
            matches = candidates[matches]
            is_better = (scores > top_scores) | (
                (scores == top_scores) & (scores > 0) & (matches < neighbours)
            )
            top_scores[is_better], neighbours[is_better] = (
                scores[is_better],
                matches[is_better],
            )
    yield from results.values()
